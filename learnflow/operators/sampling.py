"""Train/test split and stratified cross-validation folds.

Both are exact and deterministic: they depend on the seed and the rows, never
on partitioning or row order, and neither sorts the whole table in one task.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from learnflow.operators.ranking import running_totals

_BUCKET_BITS = 12


def seeded_order(key: str, seed: int):
    """A pseudo-random 64-bit order of ``key`` values for ``seed``."""
    return F.xxhash64(F.lit(seed), F.col(key))


def split(df: DataFrame, test_fraction: float = 0.2, seed: int = 42, key: str = "user_id") -> DataFrame:
    """Add ``side``: exactly ``ceil(test_fraction * n)`` rows are ``test``, chosen by a seeded hash.

    Rows are ordered by (hash of seed and key, key); the first rows are the
    test side. The hash is uniform, so its top bits cut the rows into
    balanced buckets; only the bucket holding the cut-off row is ordered.
    """
    n = df.count()
    # Exact decimal arithmetic: 0.2 * 15 is 3, not 3.0000000000000004.
    n_test = math.ceil(Fraction(str(test_fraction)) * n)
    h = seeded_order(key, seed)
    keyed = df.withColumns({"_h": h, "_hb": F.shiftright(h, 64 - _BUCKET_BITS)})
    if n_test == 0:
        return keyed.withColumn("side", F.lit("train")).drop("_h", "_hb")
    if n_test >= n:
        return keyed.withColumn("side", F.lit("test")).drop("_h", "_hb")
    sizes = sorted((r["_hb"], r["n"]) for r in keyed.groupBy("_hb").agg(F.count("*").alias("n")).collect())
    before = 0
    for bucket, size in sizes:
        if before + size >= n_test:
            break
        before += size
    w = Window.partitionBy("_hb").orderBy("_h", key)
    cut = (
        keyed.where(F.col("_hb") == bucket)
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == n_test - before)
        .select("_h", key)
        .first()
    )
    test = (F.col("_h") < cut["_h"]) | ((F.col("_h") == cut["_h"]) & (F.col(key) <= cut[key]))
    return keyed.withColumn("side", F.when(test, "test").otherwise("train")).drop("_h", "_hb")


def stratified_folds(df: DataFrame, k: int = 10, label: str = "label", key: str = "user_id", by: list[str] | None = None) -> DataFrame:
    """Add ``fold``: within each label (and ``by`` group), rows ordered by ``key`` are dealt to folds 0..k-1."""
    groups = [*(by or []), label]
    ranked = running_totals(df, groups, key, {}, position="_pos")
    return ranked.withColumn("fold", ((F.col("_pos") - 1) % k).cast("int")).drop("_pos")
