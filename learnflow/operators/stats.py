"""Distribution summaries and checks: quantiles, histograms, previews, shares.

Exact quantiles are found without holding all values in one task: values
are counted per distinct value, the counts are totalled per equal-width
range bucket (a fixed number of small rows), and only the buckets that hold
the wanted ranks are ordered. With whole-second data a bucket holds at most
``span / buckets`` distinct values however large the input grows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def exact_quantiles(df: DataFrame, column: str, qs: list[float], buckets: int = 4096) -> dict[float, float | None]:
    """Linearly interpolated quantiles at position ``q * (n - 1)`` of the sorted values.

    Returns ``{q: value}``; values are NULL (None) when the column has no
    non-NULL value. Only bucket totals (``buckets`` rows) and the values at
    the wanted ranks reach the driver.
    """
    values = df.select(F.col(column).cast("double").alias("v")).where(F.col("v").isNotNull())
    counts = values.groupBy("v").agg(F.count("*").alias("n"))
    st = counts.agg(F.min("v").alias("lo"), F.max("v").alias("hi"), F.sum("n").alias("total")).first()
    if st is None or st["total"] is None:
        return {q: None for q in qs}
    lo, hi, total = st["lo"], st["hi"], int(st["total"])
    if lo == hi:
        return {q: float(lo) for q in qs}
    width = (hi - lo) / buckets
    bucket = F.least(F.floor((F.col("v") - F.lit(lo)) / F.lit(width)), F.lit(buckets - 1)).cast("int")
    keyed = counts.withColumn("b", bucket)
    sizes = sorted((r["b"], int(r["n"])) for r in keyed.groupBy("b").agg(F.sum("n").alias("n")).collect())
    ranks = set()
    for q in qs:
        pos = q * (total - 1)
        ranks.update({math.floor(pos), math.ceil(pos)})
    # Locate the bucket of each wanted rank from the bucket totals.
    wanted: dict[int, list[tuple[int, int]]] = {}
    before = 0
    for b, n in sizes:
        for r in ranks:
            if before <= r < before + n:
                wanted.setdefault(b, []).append((r, r - before))
        before += n
    w = Window.partitionBy("b").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    spark = df.sparkSession
    targets = spark.createDataFrame(
        [(b, r, within) for b, needs in wanted.items() for r, within in needs], "b int, r long, within long"
    )
    ordered = keyed.where(F.col("b").isin(list(wanted))).withColumn("upto", F.sum("n").over(w))
    hits = (
        ordered.join(F.broadcast(targets), "b")
        .where((F.col("within") >= F.col("upto") - F.col("n")) & (F.col("within") < F.col("upto")))
        .select("r", "v")
        .collect()
    )
    at_rank = {row["r"]: row["v"] for row in hits}
    out = {}
    for q in qs:
        pos = q * (total - 1)
        a, c = at_rank[math.floor(pos)], at_rank[math.ceil(pos)]
        out[q] = a + (c - a) * (pos - math.floor(pos))
    return out


def histogram(df: DataFrame, column: str, bins: int = 10, count_col: str = "count") -> DataFrame:
    """Equal-width bins from the smallest to the largest value, last bin closed, empty bins kept.

    When all values are equal the range is widened by 0.5 on each side. No
    rows when there are no values. Minimum and maximum are scalar subqueries,
    so the bin grid has a fixed size whatever the input.
    """
    spark = df.sparkSession
    values = df.select(F.col(column).cast("double").alias("v")).where(F.col("v").isNotNull())
    lo0 = values.select(F.min("v")).scalar()
    hi0 = values.select(F.max("v")).scalar()
    same = lo0 == hi0
    lo = F.when(same, lo0 - 0.5).otherwise(lo0)
    hi = F.when(same, hi0 + 0.5).otherwise(hi0)
    width = (hi - lo) / F.lit(float(bins))
    binned = values.select(
        F.least(F.floor((F.col("v") - lo) / width) + 1, F.lit(bins)).cast("int").alias("bin")
    ).groupBy("bin").agg(F.count("*").alias(count_col))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    grid = grid.select(
        "bin",
        (lo + (F.col("bin") - 1) * width).alias("lower"),
        F.when(F.col("bin") == bins, hi).otherwise(lo + F.col("bin") * width).alias("upper"),
    ).where(F.col("lower").isNotNull())
    return grid.join(binned, "bin", "left").select(
        "bin", "lower", "upper", F.coalesce(count_col, F.lit(0).cast("bigint")).alias(count_col)
    )


def preview(df: DataFrame, keys: list[str], n: int = 5, last: bool = False) -> DataFrame:
    """First (or last) ``n`` rows in a fully determined order; ``last`` returns latest first.

    First rows sort ascending with NULLs last; last rows are the tail of the
    ascending order with NULLs first, returned in reverse. Planned as a
    distributed top-k, so no task sorts the whole table.
    """
    if last:
        order = [F.col(k).desc_nulls_last() for k in keys]
    else:
        order = [F.col(k).asc_nulls_last() for k in keys]
    return df.orderBy(*order).limit(n)


def class_shares(df: DataFrame, column: str) -> DataFrame:
    """Rows and share of all rows per value of ``column``."""
    total = df.select(F.count("*")).scalar()
    return df.groupBy(column).agg(F.count("*").alias("users")).withColumn(
        "share", F.col("users") / total.cast("double")
    )


def non_null_counts(df: DataFrame, by: str) -> DataFrame:
    """Per value of ``by``, the non-NULL count of every other column under its own name."""
    return df.groupBy(by).agg(*[F.count(c).alias(c) for c in df.columns if c != by])


def count_where(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))
