"""How well the forecast works: replayed at past dates, with other window lengths, and for learners who start later."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from learnflow.config import DEFAULT, Config
from learnflow.functions import epoch_day
from learnflow.functions.columns import SECONDS_PER_DAY
from learnflow.operators import boosted_tuning, metrics, snapshots
from learnflow.operators.features import FEATURES
from learnflow.operators.joins import small_side
from learnflow.operators.stats import count_where
from learnflow.session import materialize, run_dir


def backtest(events: DataFrame, submissions: DataFrame, known: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """The risk ranking as it would have been at each month start, against what became of its candidates.

    At every snapshot a model is fitted on the learners whose outcome was
    known by then and scores those who were still active. ``known`` holds
    ``user_id`` and ``label`` of today. One row per snapshot: ``train_users``,
    ``candidates``, those ``known`` today and ``finished``, and ``roc_auc`` among the known.
    """
    folder = run_dir(events.sparkSession, "backtest")
    months = materialize(snapshots.month_starts(events), f"{folder}/months")
    then = snapshots.monthly_outcomes(events, months, cfg)
    rows = materialize(snapshots.features_by_month(events, submissions, then, cfg), f"{folder}/rows")
    train = rows.where("gone or passed").withColumn("label", F.col("passed").cast("int"))
    asked = rows.where("not gone and not passed").join(known.select("user_id", "label"), "user_id", "left")
    models = boosted_tuning.fit_groups(train, "snapshot", cfg)
    scored = materialize(boosted_tuning.score(models, asked.where("label is not null"), ("snapshot", "label"), "snapshot"), f"{folder}/scores")
    counts = asked.groupBy("snapshot").agg(
        F.count("*").alias("candidates"), F.count("label").alias("known"), count_where(F.col("label") == 1).alias("finished")
    )
    fitted = train.groupBy("snapshot").agg(F.count("*").alias("train_users"))
    found = metrics.roc_auc(scored, ["snapshot"]).select("snapshot", "roc_auc")
    out = months.select("snapshot").join(fitted, "snapshot", "left").join(counts, "snapshot", "left").join(found, "snapshot", "left")
    none = F.lit(0).cast("long")
    return out.select("snapshot", *[F.coalesce(c, none).alias(c) for c in ("train_users", "candidates", "known", "finished")], "roc_auc")


def window_lengths(
    events: DataFrame, submissions: DataFrame, profile: DataFrame, sides: DataFrame, days: range = range(1, 15), cfg: Config = DEFAULT
) -> DataFrame:
    """What waiting longer before forecasting brings, and what it costs, per window length in days.

    ``sides`` has ``user_id``, ``label`` and ``side`` of the training set.
    ``accuracy`` and ``roc_auc`` are those of the ``test`` side; ``lost_users``
    are the learners of label 0 whose last event is inside the window, too late to help them.
    """
    folder = run_dir(events.sparkSession, "window-lengths")
    start = F.col("start")
    found = snapshots.features_at(events, submissions, [start + d * SECONDS_PER_DAY for d in days])
    rows = found.join(sides.select("user_id", "label", "side"), "user_id").withColumn("window_days", (F.col("cut") + days[0]).cast("int"))
    rows = materialize(rows, f"{folder}/rows")
    models = boosted_tuning.fit_groups(rows.where("side = 'train'"), "window_days", cfg)
    scored = boosted_tuning.score(models, rows.where("side = 'test'"), ("window_days", "label"), "window_days")
    scored = materialize(scored, f"{folder}/scores")
    quality = metrics.accuracy(scored, ["window_days"]).join(metrics.roc_auc(scored, ["window_days"]), "window_days", "left")
    stay = F.col("last_timestamp") - F.col("min_timestamp")
    leavers = sides.where("label = 0").join(profile.select("user_id", stay.alias("stay")), "user_id")
    lost = leavers.agg(
        F.count("*").alias("leavers"), *[count_where(F.col("stay") <= d * SECONDS_PER_DAY).alias(f"_{d}") for d in days]
    ).select("leavers", F.explode(F.array(*[F.struct(F.lit(d).alias("window_days"), F.col(f"_{d}").alias("lost_users")) for d in days])).alias("w"))
    share = F.try_divide(F.col("lost_users").cast("double"), F.col("leavers").cast("double"))
    return lost.select("leavers", "w.*").join(quality, "window_days", "left").select(
        "window_days", "lost_users", share.alias("lost_share"), "accuracy", "roc_auc"
    )


def long_features(rows: DataFrame, *keep: str) -> DataFrame:
    """``keep`` with one row per ``feature`` and its ``value``."""
    pairs = [F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in FEATURES]
    return rows.select(*keep, F.explode(F.array(*pairs)).alias("_f")).select(*keep, "_f.*")


def feature_drift(features: DataFrame, starts: DataFrame, now: Column, training: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Per month in which learners started, how far their early behaviour is from the training set's.

    ``starts`` has ``user_id`` and ``start``; learners whose window is still
    open at ``now`` are left out. ``shift`` is the largest gap between the two
    cumulative distributions of a feature. Both are counted per distinct
    value first, so only values are ordered, not learners.
    """
    closed = starts.where(F.col("start") + cfg.window_seconds < now)
    month = F.trunc(epoch_day("start"), "month").alias("cohort_month")
    own = long_features(features.join(closed.select("user_id", month), "user_id"), "cohort_month")
    own = own.groupBy("cohort_month", "feature", "value").agg(F.count("*").alias("n"))
    own = materialize(own, run_dir(features.sparkSession, "feature-values"))
    months = own.groupBy("cohort_month", "feature").agg(F.sum("n").alias("users"), (F.sum(F.col("n") * F.col("value")) / F.sum("n")).alias("mean_value"))
    known = long_features(training).groupBy("feature", "value").agg(F.count("*").alias("known"))
    every = months.select("cohort_month", "feature").join(known, "feature")
    both = own.unionByName(every, allowMissingColumns=True).groupBy("cohort_month", "feature", "value").agg(F.sum("n").alias("n"), F.sum("known").alias("known"))
    # A partition holds the distinct values of one feature.
    group = Window.partitionBy("cohort_month", "feature")
    upto = group.orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    reached = lambda c: F.coalesce(F.sum(c).over(upto), F.lit(0)) / F.sum(c).over(group)
    gaps = both.select("cohort_month", "feature", F.abs(reached("n") - reached("known")).alias("gap"))
    shift = gaps.groupBy("cohort_month", "feature").agg(F.max("gap").alias("shift"))
    return months.join(small_side(shift), ["cohort_month", "feature"]).select("cohort_month", "feature", "users", "mean_value", "shift")
