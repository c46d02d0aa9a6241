"""Early features and outcomes as they stood at earlier times, from one pass over each log.

``features_at`` gives a learner's features after windows of several lengths,
or after a window that a date cut short. A day or step counts from its first
occurrence on, so each log row is placed once and running sums do the rest.

``monthly_outcomes`` tells for every month start what was known of each
learner then. Rows dated later never play a part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from learnflow.config import DEFAULT, Config
from learnflow.functions import epoch_day, ratio_or
from learnflow.functions.columns import SECONDS_PER_DAY
from learnflow.operators.features import FEATURES, anchor_table, with_start
from learnflow.operators.joins import small_side
from learnflow.operators.stats import count_where
from learnflow.session import materialize, run_dir


def next_month(day: Column) -> Column:
    """The first day of the month after ``day``."""
    return F.add_months(F.trunc(day, "month"), 1)


def epoch(day: Column) -> Column:
    """The first second of a UTC day."""
    return F.unix_date(day).cast("long") * SECONDS_PER_DAY


def features_at(events: DataFrame, submissions: DataFrame, cuts: list[Column]) -> DataFrame:
    """The early features of each learner with an event at each of ``cuts``: ``user_id``, ``cut`` and the features.

    ``cuts`` are ascending times worked out from the learner's ``start``;
    log rows up to and including that time count. ``cut`` is the place in the
    list, from 0.
    """
    folder = run_dir(events.sparkSession, "features-at")
    learners = anchor_table(events, submissions)
    # The first cut that counts a row is the number of cuts before it.
    first = F.size(F.filter(F.array(*cuts), lambda c: c < F.col("timestamp")))

    def placed(log: DataFrame) -> DataFrame:
        return with_start(log, learners).where(F.col("timestamp") <= cuts[-1]).withColumn("cut", first)

    status = F.col("submission_status")
    answers = placed(submissions).groupBy("user_id", "step_id", epoch_day("timestamp").alias("day"), "cut").agg(
        count_where(status == "correct").alias("correct"), count_where(status == "wrong").alias("wrong")
    )
    answers = materialize(answers, f"{folder}/answers")

    def new(column: str, name: str) -> DataFrame:
        """How many values of ``column`` a learner has for the first time at each cut."""
        seen = answers.where(F.col(column).isNotNull()).groupBy("user_id", column).agg(F.min("cut").alias("cut"))
        return seen.groupBy("user_id", "cut").agg(F.count("*").alias(name))

    viewed = placed(events.where((F.col("action") == "viewed") & F.col("step_id").isNotNull()))
    parts = answers.groupBy("user_id", "cut").agg(F.sum("correct").alias("correct"), F.sum("wrong").alias("wrong"))
    for part in (new("day", "days"), new("step_id", "steps_tried"), viewed.groupBy("user_id", "cut").agg(F.count("*").alias("viewed"))):
        parts = parts.unionByName(part, allowMissingColumns=True)
    counted = [f for f in FEATURES if f != "correct_ratio"]
    last = F.lit(len(cuts) - 1)
    upto = parts.withColumn("cut", F.explode(F.sequence("cut", last))).groupBy("user_id", "cut").agg(*[F.sum(c).alias(c) for c in counted])
    every = learners.select("user_id", F.explode(F.sequence(F.lit(0), last)).alias("cut"))
    filled = every.join(upto, ["user_id", "cut"], "left").withColumns({c: F.coalesce(c, F.lit(0).cast("long")) for c in counted})
    ratio = ratio_or("correct", F.col("correct") + F.col("wrong"), 0.0)
    return filled.withColumn("correct_ratio", ratio).select("user_id", "cut", *FEATURES)


def month_starts(events: DataFrame) -> DataFrame:
    """``snapshot``, each first day of a month that follows a month with an event, up to the last event, and ``now``, the latest event before it."""
    months = events.groupBy(next_month(epoch_day("timestamp")).alias("snapshot")).agg(F.max("timestamp").alias("now"))
    last = events.select(F.max("timestamp")).scalar()
    return months.where(epoch(F.col("snapshot")) <= last)


def monthly_outcomes(events: DataFrame, snapshots: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Per snapshot and learner with an earlier event: ``start``, and ``gone`` and ``passed`` as they stood then."""
    passes = count_where((F.col("action") == "passed") & F.col("step_id").isNotNull())
    known_from = next_month(epoch_day("timestamp"))
    active = events.groupBy("user_id", known_from.alias("since")).agg(
        F.min("timestamp").alias("start"), F.max("timestamp").alias("last"), passes.alias("passes")
    )
    # One row per learner and active month, so even the busiest account has few.
    order = Window.partitionBy("user_id").orderBy("since")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end = snapshots.select(F.max("snapshot")).scalar()
    state = active.select(
        "user_id", "since", "last", F.min("start").over(upto).alias("start"), F.sum("passes").over(upto).alias("passes"),
        # What was known after one active month holds until the next.
        F.coalesce(F.date_sub(F.lead("since").over(order), 1), end).alias("until"),
    )
    months = F.sequence("since", "until", F.expr("interval 1 month"))
    held = state.where(F.col("since") <= F.col("until")).withColumn("snapshot", F.explode(months))
    return held.join(small_side(snapshots), "snapshot").select(
        "snapshot", "user_id", "start",
        (F.col("now") - F.col("last") > cfg.dropout_seconds).alias("gone"),
        (F.col("passes") > cfg.pass_threshold).alias("passed"),
    )


def features_by_month(events: DataFrame, submissions: DataFrame, outcomes: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """``monthly_outcomes`` with each learner's early features from the rows before the snapshot.

    Only a learner's first snapshot can fall into the window, which is shorter than a month.
    """
    if cfg.window_seconds >= 28 * SECONDS_PER_DAY:
        raise ValueError("the window must be shorter than a month")
    start, end = F.col("start"), F.col("start") + cfg.window_seconds
    first = next_month(epoch_day("start"))
    found = features_at(events, submissions, [F.least(end, epoch(first) - 1), end])
    cut = F.when(F.col("snapshot") == first, 0).otherwise(1)
    return outcomes.withColumn("cut", cut).join(found, ["user_id", "cut"]).drop("cut")
