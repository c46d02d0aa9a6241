"""Accounts that no single learner could produce, such as shared or test accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnflow.functions import epoch_day
from learnflow.operators.joins import small_side

#: Signs of an account used by several people or by a program, and from which value on they count.
LIMITS = {
    "busiest_day_hours": 16,  # hours of one UTC day with an action
    "busiest_minute": 60,  # actions and answers in one minute
    "active_share": 0.9,  # share of days with an action, over at least ``LEAST_DAYS`` days
    "passes_per_step": 10.0,  # times the same step was passed, on average
}
LEAST_DAYS = 90


def unusual_accounts(events: DataFrame, submissions: DataFrame, limits: dict[str, float] = LIMITS) -> DataFrame:
    """Accounts over any of ``limits``: ``user_id``, ``log_rows``, the measures, and ``reasons``, the names of those over their limit.

    Rows are folded per account and minute first, and from there on by hour
    and day, so the accounts looked for, which have the most rows, cost no
    more than others. Exact copies of a row count once in a minute's rows.
    """
    both = events.select("user_id", "step_id", "timestamp", F.col("action").alias("what")).unionByName(
        submissions.select("user_id", "step_id", "timestamp", F.col("submission_status").alias("what"))
    )
    distinct = both.groupBy("user_id", "timestamp", "step_id", "what").agg(F.count("*").alias("copies"))
    minutes = distinct.groupBy("user_id", F.floor(F.col("timestamp") / 60).alias("minute")).agg(F.count("*").alias("n"), F.sum("copies").alias("rows"))
    hours = minutes.groupBy("user_id", F.floor(F.col("minute") / 60).alias("hour")).agg(F.max("n").alias("busiest"), F.sum("rows").alias("rows"))
    days = hours.groupBy("user_id", epoch_day(F.col("hour") * 3600).alias("day")).agg(
        F.count("*").alias("hours"), F.max("busiest").alias("busiest"), F.sum("rows").alias("rows")
    )
    span = F.date_diff(F.max("day"), F.min("day")) + 1
    accounts = days.groupBy("user_id").agg(
        F.sum("rows").alias("log_rows"), F.max("hours").alias("busiest_day_hours"), F.max("busiest").alias("busiest_minute"),
        F.when(span >= LEAST_DAYS, F.count("*") / span).otherwise(0.0).alias("active_share"),
    )
    passed = events.where((F.col("action") == "passed") & F.col("step_id").isNotNull()).groupBy("user_id", "step_id").agg(F.count("*").alias("n"))
    repeated = passed.groupBy("user_id").agg(F.avg("n").alias("passes_per_step"))
    repeated = repeated.where(F.col("passes_per_step") >= limits["passes_per_step"])
    found = accounts.join(small_side(repeated), "user_id", "left").fillna(0.0, ["passes_per_step"])
    reasons = F.array_compact(F.array(*[F.when(F.col(name) >= least, name) for name, least in limits.items()]))
    return found.withColumn("reasons", reasons).where(F.size("reasons") > 0)
