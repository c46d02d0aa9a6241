"""Activity over time: daily active learners, per-value counts, visits and gaps.

Inputs are *valid* typed logs (see ``learnflow.sources``). A "visit day" is a
UTC day on which a learner has at least one event; the visit time of that day
is its earliest event. Gaps are measured between consecutive visit days in
time order, never in file order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from learnflow.functions import epoch_day
from learnflow.functions.columns import SECONDS_PER_DAY


def _day(log: DataFrame) -> Column:
    return F.col("day") if "day" in log.columns else epoch_day("timestamp")


def time_span(log: DataFrame) -> DataFrame:
    """One row: smallest and largest timestamp."""
    return log.agg(F.min("timestamp").alias("first_timestamp"), F.max("timestamp").alias("last_timestamp"))


def latest_time(events: DataFrame) -> Column:
    """The largest event timestamp, as a scalar-subquery column."""
    return events.select(F.max("timestamp")).scalar()


def daily_active_users(events: DataFrame) -> DataFrame:
    """Distinct learners per UTC day; days without events have no row.

    Grouping by (day, user) first lets every map task drop its own copies, so
    the final distinct count per day never sees more than one row per learner
    and a very busy account costs no more than any other.
    """
    per_user_day = events.select(_day(events).alias("day"), "user_id").distinct()
    return per_user_day.groupBy("day").agg(F.count("*").alias("users"))


def value_counts_per_user(log: DataFrame, column: str, count_col: str, counted: str | None = None) -> DataFrame:
    """Long form of a zero-filled pivot: rows per (user, value) for every value present.

    ``counted`` names a column whose non-NULL values are counted (the pivot's
    ``values``); by default all rows are counted. NULL values of ``column``
    count nowhere. A missing (user, value) pair means zero.
    """
    measure = F.count(counted) if counted else F.count("*")
    return (
        log.where(F.col(column).isNotNull())
        .groupBy("user_id", column)
        .agg(measure.alias(count_col))
    )


def daily_first_visits(events: DataFrame) -> DataFrame:
    """Each learner's earliest event time on each active UTC day."""
    return (
        events.select("user_id", _day(events).alias("day"), "timestamp")
        .groupBy("user_id", "day")
        .agg(F.min("timestamp").alias("first_timestamp"))
    )


def visit_arrays(events: DataFrame) -> DataFrame:
    """Each learner's visit times as one ascending array, one element per active day.

    The array length is bounded by the number of days the log spans, not by
    the number of events, so even the busiest account yields a small list.
    """
    return (
        daily_first_visits(events)
        .groupBy("user_id")
        .agg(F.sort_array(F.collect_list("first_timestamp")).alias("visits"))
        .withColumn("visit_days", F.size("visits"))
    )


def visit_gaps(events: DataFrame) -> DataFrame:
    """One row per pair of consecutive visit days: the later day and the gap in days."""
    w = Window.partitionBy("user_id").orderBy("day")
    visits = daily_first_visits(events)
    return (
        visits.withColumn("prev", F.lag("first_timestamp").over(w))
        .where(F.col("prev").isNotNull())
        .select(
            "user_id",
            "day",
            ((F.col("first_timestamp") - F.col("prev")) / F.lit(float(SECONDS_PER_DAY))).alias("gap_days"),
        )
    )


def array_gaps(arrays: DataFrame) -> DataFrame:
    """Gaps from visit arrays: adjacent differences of each list, flattened, in days."""
    diffs = F.zip_with(
        F.slice("visits", 2, F.greatest(F.size("visits") - 1, F.lit(0))),
        F.slice("visits", 1, F.greatest(F.size("visits") - 1, F.lit(0))),
        lambda later, earlier: (later - earlier) / F.lit(float(SECONDS_PER_DAY)),
    )
    return arrays.select("user_id", F.explode(diffs).alias("gap_days"))
