"""Split and folds: exact sizes, balance and independence from partitioning."""

import math

from pyspark.sql import functions as F

from learnflow.operators import sampling


def _table(spark, n=503):
    return spark.range(n).select((F.col("id") * 7919 + 13).alias("user_id"), (F.col("id") % 3 == 0).cast("int").alias("label"))


def test_split_size_and_determinism(spark):
    df = _table(spark)
    a = sampling.split(df.repartition(1), 0.2, 42)
    b = sampling.split(df.repartition(7).orderBy(F.rand(3)), 0.2, 42)
    ta = {r["user_id"] for r in a.where("side = 'test'").collect()}
    tb = {r["user_id"] for r in b.where("side = 'test'").collect()}
    assert len(ta) == math.ceil(0.2 * 503) and ta == tb
    other = {r["user_id"] for r in sampling.split(df, 0.2, 7).where("side = 'test'").collect()}
    assert other != ta


def test_folds_are_dealt_within_label(spark):
    df = _table(spark)
    f = sampling.stratified_folds(df.repartition(5), 10)
    sizes = {}
    for r in f.groupBy("label", "fold").count().collect():
        sizes.setdefault(r["label"], {})[r["fold"]] = r["count"]
    for per in sizes.values():
        assert max(per.values()) - min(per.values()) <= 1 and per[0] >= per[9]
    first = f.where("label = 1").orderBy("user_id").limit(12).collect()
    assert [r["fold"] for r in first] == [0, 1, 2, 3, 4, 5, 6, 7, 8, 9, 0, 1]
