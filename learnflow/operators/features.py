"""Early-window features and the labelled training set.

A learner's window starts at the learner's first valid event and ends
``window_seconds`` later, inclusive. Early events are the learner's events in
that window. Early submissions have no lower bound: answers sent before the
first logged event (clock skew) still count. Six features come from the window; the label is whether the learner
went on to pass the course. Learners still active who have not passed are
censored: their outcome is unknown.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnflow.config import DEFAULT, Config
from learnflow.functions import epoch_day, ratio_or, user_time_key
from learnflow.operators.joins import attach
from learnflow.session import materialize, run_dir

FEATURES = ["days", "steps_tried", "correct", "wrong", "correct_ratio", "viewed"]


def starts(events: DataFrame) -> DataFrame:
    """Per learner: the first valid event time."""
    return events.groupBy("user_id").agg(F.min("timestamp").alias("start"))


def anchor_table(events: DataFrame, submissions: DataFrame | None = None) -> DataFrame:
    """Per learner with events: ``start`` and ``log_rows``, the learner's rows in the given logs, as a written table."""
    rows = events.select("user_id", F.col("timestamp").alias("start"))
    if submissions is not None:
        rows = rows.unionByName(submissions.select("user_id", F.lit(None).cast("long").alias("start")))
    found = rows.groupBy("user_id").agg(F.min("start").alias("start"), F.count("*").alias("log_rows"))
    return materialize(found.where(F.col("start").isNotNull()), run_dir(events.sparkSession, "anchors"))


def with_start(log: DataFrame, anchors: DataFrame) -> DataFrame:
    """The rows of learners in ``anchors`` with their ``start``; a busy learner's rows are not sent to one task."""
    return attach(log, anchors, ["user_id"], "log_rows", "inner")


def early_events(events: DataFrame, cfg: Config = DEFAULT, anchors: DataFrame | None = None) -> DataFrame:
    """Events at most ``window_seconds`` after the learner's start, with ``window_end``."""
    a = anchors if anchors is not None else anchor_table(events)
    return (
        with_start(events, a)
        .withColumn("window_end", F.col("start") + F.lit(cfg.window_seconds))
        .where(F.col("timestamp") <= F.col("window_end"))
        .drop("start")
    )


def early_submissions(
    events: DataFrame, submissions: DataFrame, cfg: Config = DEFAULT, anchors: DataFrame | None = None
) -> DataFrame:
    """Answers of learners with events, sent no later than the window end; ``offset_seconds`` from start."""
    a = anchors if anchors is not None else anchor_table(events, submissions)
    return (
        with_start(submissions, a)
        .withColumn("offset_seconds", F.col("timestamp") - F.col("start"))
        .where(F.col("offset_seconds") <= cfg.window_seconds)
        .drop("start")
    )


def user_time_keys(events: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """The text keys of learner and time, and of learner and window end, on each event."""
    ends = with_start(events, anchor_table(events)).withColumn("window_end", F.col("start") + F.lit(cfg.window_seconds))
    return ends.select(
        "user_id",
        "timestamp",
        user_time_key("user_id", "timestamp").alias("user_time"),
        user_time_key("user_id", "window_end").alias("threshold_key"),
        (F.col("timestamp") <= F.col("window_end")).alias("in_window"),
    )


def early_features(
    events: DataFrame, submissions: DataFrame, cfg: Config = DEFAULT, anchors: DataFrame | None = None
) -> DataFrame:
    """Six features per learner with a valid event, or per learner in ``anchors``; zeros where there is no early answer."""
    a = anchors if anchors is not None else anchor_table(events, submissions)
    viewed_events = events.where((F.col("action") == "viewed") & F.col("step_id").isNotNull())
    viewed = early_events(viewed_events, cfg, anchors=a).groupBy("user_id").agg(F.count("*").alias("viewed"))
    subs = early_submissions(events, submissions, cfg, anchors=a)
    answered = subs.groupBy("user_id").agg(
        F.count_distinct(epoch_day("timestamp")).alias("days"),
        F.count_distinct("step_id").alias("steps_tried"),
        F.count(F.when(F.col("submission_status") == "correct", 1)).alias("correct"),
        F.count(F.when(F.col("submission_status") == "wrong", 1)).alias("wrong"),
    )
    zero = F.lit(0).cast("bigint")
    return (
        a.select("user_id")
        .join(answered, "user_id", "left")
        .join(viewed, "user_id", "left")
        .select(
            "user_id",
            F.coalesce("days", zero).alias("days"),
            F.coalesce("steps_tried", zero).alias("steps_tried"),
            F.coalesce("correct", zero).alias("correct"),
            F.coalesce("wrong", zero).alias("wrong"),
            ratio_or("correct", F.col("correct") + F.col("wrong"), 0.0).alias("correct_ratio"),
            F.coalesce("viewed", zero).alias("viewed"),
        )
    )


def window_day_check(events: DataFrame, submissions: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Most distinct UTC days one learner has among early events and among early answers."""
    a = anchor_table(events, submissions)

    def most_days(rows: DataFrame, name: str) -> DataFrame:
        per_user = (
            rows.select("user_id", epoch_day("timestamp").alias("day")).distinct()
            .groupBy("user_id").agg(F.count("*").alias("n"))
        )
        return per_user.agg(F.coalesce(F.max("n"), F.lit(0).cast("bigint")).alias("max_days")).select(
            F.lit(name).alias("log_name"), "max_days"
        )

    return most_days(early_events(events, cfg, anchors=a), "events").unionByName(
        most_days(early_submissions(events, submissions, cfg, anchors=a), "submissions")
    )


def labelled(features: DataFrame, profile: DataFrame) -> DataFrame:
    """Features of learners whose outcome is known, with ``label`` 1 for passing the course."""
    flags = profile.select("user_id", "is_gone_user", "passed_course")
    return (
        features.join(flags, "user_id")
        .where(F.col("is_gone_user") | F.col("passed_course"))
        .select("user_id", *FEATURES, F.col("passed_course").cast("int").alias("label"))
    )


def training_set(events: DataFrame, submissions: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Early features plus label, without censored learners, from valid logs."""
    from learnflow.operators.profile import user_profile

    return labelled(early_features(events, submissions, cfg), user_profile(events, submissions, cfg))
