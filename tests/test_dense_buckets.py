"""The approximate neighbour search where many different vectors share one hash bucket."""

from pyspark.sql import functions as F

from learnflow.operators import knn


def test_a_dense_bucket_needs_no_comparison_of_all_pairs(spark):
    rows = spark.range(30_000, numPartitions=8).select(
        F.col("id").alias("user_id"), (F.col("id") % 2).cast("int").alias("label"), (F.col("id") / 30_000).alias("x"), (F.col("id") % 173 / 173).alias("y")
    )
    found = knn.approx_nearest(rows, rows, 3, ["x", "y"], exclude_self=True)
    each = found.groupBy("qid").agg(F.count("*").alias("n"), F.max("dist2").alias("far"))
    got = each.agg(F.count("*").alias("queries"), F.min("n").alias("least"), F.avg("far").alias("far")).first()
    assert (got["queries"], got["least"]) == (30_000, 3)
    # Three neighbours lie within about 0.006 on a square with 30,000 points.
    assert got["far"] < 0.02**2
