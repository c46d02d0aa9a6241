"""Ordered positions and running totals without a single-partition window.

A window with ``orderBy`` but no ``partitionBy`` sorts the whole table in one
task. ``running_totals`` instead cuts the ordering key into range buckets at
approximate quantiles (a fixed number of cut points), totals each bucket,
turns the bucket totals into offsets (a table of at most groups x buckets
rows), and runs the window inside each bucket only. The result is exact:
the approximate cut points only decide how the work is spread.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from learnflow.operators.joins import small_side

DEFAULT_BUCKETS = 256
# The offsets table (groups x buckets rows) is broadcast up to this size.
OFFSET_BROADCAST_ROWS = 1_000_000


def _cut_points(df: DataFrame, key: str, buckets: int) -> list[float]:
    probs = [i / buckets for i in range(1, buckets)]
    cuts = df.select(F.col(key).cast("double").alias(key)).approxQuantile(key, probs, 1.0 / (4 * buckets))
    return sorted(set(c for c in cuts if c is not None))


def _with_bucket(df: DataFrame, key: str, bucket: str, cuts: list[float]) -> DataFrame:
    """Add the index of the range bucket holding ``key`` (a binary search over the cut points)."""
    if not cuts:
        return df.withColumn(bucket, F.lit(0))
    from pyspark.ml.feature import Bucketizer

    dkey = f"{key}_d"
    splits = [float("-inf"), *cuts, float("inf")]
    out = Bucketizer(splits=splits, inputCol=dkey, outputCol=bucket).transform(df.withColumn(dkey, F.col(key).cast("double")))
    return out.withColumn(bucket, F.col(bucket).cast("int")).drop(dkey)


def running_totals(
    df: DataFrame,
    by: list[str],
    order: str,
    sums: dict[str, str | Column],
    descending: bool = False,
    buckets: int = DEFAULT_BUCKETS,
    position: str | None = None,
) -> DataFrame:
    """Add inclusive running sums of ``sums`` ordered by ``order`` within each ``by`` group.

    ``order`` must be a numeric column and unique within each group, so the
    order is total. ``position``, if given, names a 1-based row index column.
    """
    tag = uuid.uuid4().hex[:6]
    key = f"_k_{tag}"
    b = f"_b_{tag}"
    keyed = df.withColumn(key, (-F.col(order)) if descending else F.col(order))
    cuts = _cut_points(keyed, key, buckets)
    keyed = _with_bucket(keyed, key, b, cuts)
    values = {name: (F.col(c) if isinstance(c, str) else c) for name, c in sums.items()}
    if position:
        values[position] = F.lit(1)
    keyed = keyed.withColumns({f"_v_{n}_{tag}": v for n, v in values.items()})
    vcols = {n: f"_v_{n}_{tag}" for n in values}
    totals = keyed.groupBy(*by, b).agg(*[F.sum(c).alias(c) for c in vcols.values()])
    # At most (groups x buckets) rows: the offsets of each bucket within its group.
    before = Window.partitionBy(*by).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *by, b, *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_off") for c in vcols.values()]
    )
    inside = Window.partitionBy(*by, b).orderBy(key).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ran = keyed.withColumns({f"{c}_in": F.sum(c).over(inside) for c in vcols.values()})
    out = ran.join(small_side(offsets, OFFSET_BROADCAST_ROWS), [*by, b])
    out = out.withColumns({n: F.col(f"{c}_off") + F.col(f"{c}_in") for n, c in vcols.items()})
    drop = [key, b, *vcols.values(), *[f"{c}_off" for c in vcols.values()], *[f"{c}_in" for c in vcols.values()]]
    return out.drop(*drop)
