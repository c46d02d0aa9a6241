"""Course-level analytics: step funnel, answer difficulty, drop-out points, cohorts, progress.

These join the logs with the course catalogue, a table whose size is fixed
by the course (one row per step), so it is broadcast after a size check.
Distinct-learner counts are computed by grouping on (key, learner) first,
which drops copies on the map side and keeps a very busy account from
becoming one hot task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from learnflow.config import DEFAULT, Config
from learnflow.functions import epoch_day, ratio_or
from learnflow.operators.features import anchor_table, starts, with_start
from learnflow.operators.joins import small_side
from learnflow.operators.stats import count_where



def _zero():
    return F.lit(0).cast("bigint")


def step_funnel(events: DataFrame, course_steps: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Per catalogue step, in course order: distinct learners who discovered, viewed and passed it."""
    per_user = (
        events.where(F.col("step_id").isNotNull() & F.col("action").isin(*cfg.actions))
        .groupBy("step_id", "user_id")
        .agg(*[F.max(F.col("action") == a).alias(a) for a in cfg.actions])
    )
    per_step = per_user.groupBy("step_id").agg(*[count_where(F.col(a)).alias(f"{a}_users") for a in cfg.actions])
    steps = course_steps.select("step_id", "position", "module_no")
    return (
        steps.join(per_step, "step_id", "left")
        .select(
            "step_id",
            "position",
            "module_no",
            *[F.coalesce(f"{a}_users", _zero()).alias(f"{a}_users") for a in ("discovered", "viewed", "passed")],
        )
        .orderBy("position")
    )


def step_difficulty(submissions: DataFrame, course_steps: DataFrame) -> DataFrame:
    """Per answered step: learners, correct, wrong and other answers, wrong share, catalogue membership."""
    status = F.col("submission_status")
    per_user = submissions.groupBy("step_id", "user_id").agg(
        count_where(status == "correct").alias("c"),
        count_where(status == "wrong").alias("w"),
        F.count("*").alias("n"),
    )
    per_step = per_user.groupBy("step_id").agg(
        F.count("*").alias("users"),
        F.sum("c").alias("correct"),
        F.sum("w").alias("wrong"),
        F.sum("n").alias("n"),
    )
    catalogue = small_side(course_steps.select("step_id").distinct().withColumn("in_catalogue", F.lit(True)))
    return per_step.join(catalogue, "step_id", "left").select(
        "step_id",
        "users",
        "correct",
        "wrong",
        (F.col("n") - F.col("correct") - F.col("wrong")).alias("other_answers"),
        ratio_or("wrong", F.col("correct") + F.col("wrong"), None).alias("wrong_share"),
        F.coalesce("in_catalogue", F.lit(False)).alias("in_catalogue"),
    )


def dropout_steps(events: DataFrame, profile: DataFrame, course_steps: DataFrame) -> DataFrame:
    """Per step: learners who left without finishing and were last seen there."""
    leavers = profile.where(
        F.col("is_gone_user") & ~F.col("passed_course") & F.col("min_timestamp").isNotNull()
    ).select("user_id")
    last = (
        events.where(F.col("step_id").isNotNull())
        .groupBy("user_id")
        .agg(F.max(F.struct("timestamp", "step_id")).alias("last"))
        .select("user_id", F.col("last.step_id").alias("step_id"))
    )
    per_step = last.join(leavers, "user_id").groupBy("step_id").agg(F.count("*").alias("leavers"))
    positions = small_side(course_steps.select("step_id", "position"))
    return per_step.join(positions, "step_id", "left").select("step_id", "position", "leavers")


def cohort_activity(events: DataFrame, weeks: int = 12) -> DataFrame:
    """Active learners per monthly start cohort and week since start (weeks 0 to ``weeks``)."""
    # A day reaches into two weeks at most, that of its first event and that of its last, so log rows fold into days before they are shuffled.
    days = events.groupBy("user_id", epoch_day("timestamp").alias("day")).agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))
    started = days.withColumn("start", F.min("first").over(Window.partitionBy("user_id"))).withColumn("cohort_month", F.trunc(epoch_day("start"), "month"))
    week_of = lambda c: F.floor((F.col(c) - F.col("start")) / 604800).cast("int")
    found = started.select("cohort_month", "user_id", F.explode(F.array_distinct(F.array(week_of("first"), week_of("last")))).alias("week"))
    active = (
        found.where(F.col("week").between(0, weeks))
        .distinct()
        .groupBy("cohort_month", "week")
        .agg(F.count("*").alias("active_users"))
    )
    # All are active in the week of their start. One row per cohort and week by now.
    size = F.max(F.when(F.col("week") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_month"))
    return active.withColumn("cohort_users", size).select(
        "cohort_month",
        "week",
        "cohort_users",
        "active_users",
        (F.col("active_users") / F.col("cohort_users")).alias("active_share"),
    )


def module_progress(events: DataFrame, course_steps: DataFrame) -> DataFrame:
    """Per learner and module: distinct steps of the module passed, module size and share."""
    steps = small_side(course_steps.select("step_id", "module_no"))
    module_size = course_steps.groupBy("module_no").agg(F.count("*").alias("module_steps"))
    passed = (
        events.where((F.col("action") == "passed") & F.col("step_id").isNotNull())
        .select("user_id", "step_id")
        .join(steps, "step_id")
        .distinct()
        .groupBy("user_id", "module_no")
        .agg(F.count("*").alias("passed_steps"))
    )
    return passed.join(F.broadcast(module_size), "module_no").select(
        "user_id",
        "module_no",
        "passed_steps",
        "module_steps",
        (F.col("passed_steps") / F.col("module_steps")).alias("share"),
    )


def completion_time(events: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """For learners with more than ``pass_threshold`` passes: start, time of the completing pass, duration.

    Only the first ``pass_threshold + 1`` passes of each learner matter, and
    the ranking filter is planned as a group limit that each map task applies
    before the shuffle, so no learner's whole history moves to one task.
    """
    nth = cfg.pass_threshold + 1
    passes = events.where((F.col("action") == "passed") & F.col("step_id").isNotNull()).select("user_id", "timestamp")
    finishers = passes.groupBy("user_id").agg(F.count("*").alias("passes")).where(F.col("passes") >= nth)
    w = Window.partitionBy("user_id").orderBy("timestamp")
    completed = (
        passes.withColumn("rn", F.row_number().over(w))
        .where(F.col("rn") <= nth)
        .groupBy("user_id")
        .agg(F.max("timestamp").alias("completed_at"))
    )
    return (
        finishers.join(completed, "user_id")
        .join(starts(events), "user_id")
        .select(
            "user_id",
            F.col("start").alias("start_timestamp"),
            "completed_at",
            (F.col("completed_at") - F.col("start")).alias("seconds"),
            ((F.col("completed_at") - F.col("start")) / 86400.0).alias("days"),
        )
    )


def pre_start_submissions(events: DataFrame, submissions: DataFrame) -> DataFrame:
    """Per learner: answers sent before the first logged event and the earliest offset."""
    return (
        with_start(submissions.select("user_id", "timestamp"), anchor_table(events, submissions))
        .where(F.col("timestamp") < F.col("start"))
        .groupBy("user_id")
        .agg(F.count("*").alias("answers"), F.min(F.col("timestamp") - F.col("start")).alias("earliest_offset"))
    )


def unknown_steps(events: DataFrame, submissions: DataFrame, course_steps: DataFrame) -> DataFrame:
    """Steps referenced by either log but missing from the catalogue, with row and learner counts."""
    refs = (
        events.select("step_id", "user_id", F.lit(1).alias("e"), F.lit(0).alias("s"))
        .unionByName(submissions.select("step_id", "user_id", F.lit(0).alias("e"), F.lit(1).alias("s")))
        .where(F.col("step_id").isNotNull())
    )
    known = small_side(course_steps.select("step_id").distinct())
    per_user = refs.join(known, "step_id", "left_anti").groupBy("step_id", "user_id").agg(
        F.sum("e").alias("e"), F.sum("s").alias("s")
    )
    return per_user.groupBy("step_id").agg(
        F.sum("e").cast("bigint").alias("event_rows"),
        F.sum("s").cast("bigint").alias("submission_rows"),
        F.count("*").alias("users"),
    )


def daily_activity_summary(events: DataFrame, submissions: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Per UTC day: actions by kind, answers by result and learners whose first event falls that day."""
    action, step = F.col("action"), F.col("step_id")
    counted = [count_where((action == a) & step.isNotNull()).alias(a) for a in ("discovered", "viewed", "passed")]
    ev = events.groupBy(epoch_day("timestamp").alias("day")).agg(*counted, F.count("*").alias("_all"))
    ev = ev.withColumn("other_events", F.col("_all") - F.col("discovered") - F.col("viewed") - F.col("passed"))
    status = F.col("submission_status")
    sub = submissions.groupBy(epoch_day("timestamp").alias("day")).agg(
        count_where(status == "correct").alias("correct"), count_where(status == "wrong").alias("wrong")
    )
    new = starts(events).groupBy(epoch_day("start").alias("day")).agg(F.count("*").alias("new_users"))
    cols = ["discovered", "viewed", "passed", "other_events", "correct", "wrong", "new_users"]
    return (
        ev.drop("_all")
        .join(sub, "day", "full")
        .join(new, "day", "full")
        .select("day", *[F.coalesce(c, _zero()).alias(c) for c in cols])
    )


def module_dropout_funnel(events: DataFrame, profile: DataFrame, course_steps: DataFrame) -> DataFrame:
    """Per catalogue module: learners who reached it, leavers last seen in it, and their share.

    A learner reaches a module with any valid event on one of its steps. A
    leaver (gone without finishing) is counted in the module of the step of
    the leaver's last event, as in ``dropout_steps``.
    """
    steps = small_side(course_steps.select("step_id", "module_no"))
    reached = (
        events.where(F.col("step_id").isNotNull())
        .select("user_id", "step_id")
        .join(steps, "step_id")
        .select("module_no", "user_id")
        .distinct()
        .groupBy("module_no")
        .agg(F.count("*").alias("reached_users"))
    )
    left = (
        dropout_steps(events, profile, course_steps.select("step_id", "position"))
        .join(steps, "step_id")
        .groupBy("module_no")
        .agg(F.sum("leavers").alias("leavers"))
    )
    modules = course_steps.select("module_no").distinct()
    return (
        modules.join(reached, "module_no", "left")
        .join(left, "module_no", "left")
        .select(
            "module_no",
            F.coalesce("reached_users", _zero()).alias("reached_users"),
            F.coalesce(F.col("leavers").cast("bigint"), _zero()).alias("leavers"),
            ratio_or("leavers", "reached_users", None).alias("leaver_share"),
        )
    )
