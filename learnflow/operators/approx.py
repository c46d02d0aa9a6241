"""Bounded-memory estimates: distinct counts with HyperLogLog++ and quantiles with a merging sketch.

These answer the same questions as the exact jobs in one pass with a fixed
memory per group, for logs too large for exact distinct sets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnflow.functions import epoch_day

# Relative standard deviation of the distinct-count sketch; 1% keeps a 5% bound with high probability.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def daily_active_users(events: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    return events.groupBy(epoch_day("timestamp").alias("day")).agg(
        F.approx_count_distinct("user_id", rsd).alias("users")
    )


def step_reach(events: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    return events.where(F.col("step_id").isNotNull()).groupBy("step_id").agg(
        F.approx_count_distinct("user_id", rsd).alias("users")
    )


def quantiles(
    df: DataFrame, column: str, qs: list[float], count_col: str = "count", accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """One row per q: an input value whose rank is within n / accuracy of q * n, and n; no rows if n = 0."""
    est = df.agg(F.percentile_approx(column, qs, accuracy).alias("v"), F.count(column).alias("n"))
    probs = F.array(*[F.lit(float(q)) for q in qs])
    return (
        est.where(F.col("n") > 0)
        .select(F.posexplode("v").alias("i", column), "n")
        .select(F.element_at(probs, F.col("i") + 1).alias("q"), column, F.col("n").alias(count_col))
    )
