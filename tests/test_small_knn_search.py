"""The search over k on a set with fewer learners than the largest k."""

from pyspark.sql import functions as F

from learnflow.operators import tuning


def test_every_k_has_a_row(spark):
    i = F.col("id")
    rows = spark.range(20).select(i.alias("user_id"), (i % 5).alias("x"), (i % 2).cast("int").alias("label"), (i % 4).cast("int").alias("fold"))
    got = {r["k"]: r["mean_accuracy"] for r in tuning.knn_fold_accuracy(rows, features=["x"]).collect()}
    # Each fold has 15 references: from there on all of them vote.
    assert sorted(got) == list(range(1, 30)) and len({round(got[k], 9) for k in range(15, 30)}) == 1
