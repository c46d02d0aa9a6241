"""Per-learner profile: lifetime counts, first and last event, and outcome flags.

A learner is *gone* when the latest event in the whole log is more than
``dropout_seconds`` after the learner's own last event, and has *passed the
course* with more than ``pass_threshold`` ``passed`` actions (repeats count).
The profile covers every learner in either log; a learner who only answered
gets ``last_timestamp`` 0, both flags false, and NULL event-side columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learnflow.config import DEFAULT, Config
from learnflow.functions import epoch_day

PROFILE_COLUMNS = [
    "user_id",
    "last_timestamp",
    "is_gone_user",
    "correct",
    "wrong",
    "discovered",
    "passed",
    "viewed",
    "active_days",
    "passed_course",
    "min_timestamp",
]


def _count_where(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def event_stats(events: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Per learner: action counts (non-NULL step only), first and last time, active days.

    Aggregates (learner, day) first, so the distinct-day count needs no
    separate distinct aggregation and map-side combining shrinks the shuffle.
    """
    action_counts = {
        a: F.count(F.when((F.col("action") == a) & F.col("step_id").isNotNull(), F.lit(1))) for a in cfg.actions
    }
    daily = (
        events.select("user_id", epoch_day("timestamp").alias("day"), "timestamp", "action", "step_id")
        .groupBy("user_id", "day")
        .agg(
            F.min("timestamp").alias("t_min"),
            F.max("timestamp").alias("t_max"),
            *[c.alias(a) for a, c in action_counts.items()],
        )
    )
    return daily.groupBy("user_id").agg(
        F.min("t_min").alias("min_timestamp"),
        F.max("t_max").alias("last_timestamp"),
        F.count("*").alias("active_days"),
        *[F.sum(a).alias(a) for a in cfg.actions],
    )


def submission_stats(submissions: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Per learner: answers with each counted status (exact match)."""
    return submissions.groupBy("user_id").agg(
        *[_count_where(F.col("submission_status") == s).alias(s) for s in cfg.statuses]
    )


def user_profile(events: DataFrame, submissions: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """The learner profile from valid events and valid submissions."""
    now = F.lit(cfg.now) if cfg.now is not None else events.select(F.max("timestamp")).scalar()
    ev = event_stats(events, cfg)
    sub = submission_stats(submissions, cfg)
    joined = ev.join(sub, "user_id", "full")
    return profile_from_stats(joined, now, cfg)


def _action_order(cfg: Config) -> list[str]:
    """Action count columns in profile order: discovered, passed, viewed, then any others."""
    first = [a for a in ("discovered", "passed", "viewed") if a in cfg.actions]
    return first + [a for a in cfg.actions if a not in first]


def profile_from_stats(joined: DataFrame, now: Column, cfg: Config = DEFAULT) -> DataFrame:
    """Flags and zero fills from per-learner event and submission statistics."""
    return joined.select(
        "user_id",
        F.coalesce("last_timestamp", F.lit(0).cast("bigint")).alias("last_timestamp"),
        F.coalesce((now - F.col("last_timestamp")) > cfg.dropout_seconds, F.lit(False)).alias("is_gone_user"),
        *[F.coalesce(s, F.lit(0).cast("bigint")).alias(s) for s in cfg.statuses],
        *[F.col(a).cast("bigint").alias(a) for a in _action_order(cfg)],
        "active_days",
        F.coalesce(F.col("passed") > cfg.pass_threshold, F.lit(False)).alias("passed_course"),
        "min_timestamp",
    )
