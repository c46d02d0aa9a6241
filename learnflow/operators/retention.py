"""How long learners stay: ends of their time on the course, and the share still on it after so many days.

A *leaver* is gone without having finished. Nobody knows how long the others
would have stayed: finishers had no reason to, and active learners still do.
They are *censored*: they count as present until their end and as nothing
after it, instead of being left out.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import AFTSurvivalRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from learnflow.config import DEFAULT, Config
from learnflow.functions.columns import SECONDS_PER_DAY
from learnflow.operators import models
from learnflow.operators.course import completion_time
from learnflow.operators.features import FEATURES
from learnflow.operators.profile import event_stats
from learnflow.operators.stats import count_where
from learnflow.session import materialize, run_dir

#: A stay of a single event counts as an hour.
LEAST_DAYS = 1 / 24
#: Learners in one partition of the survival regression. Each of its many steps sends a result per partition to the driver.
FITTED_TOGETHER = 100_000


def stays(events: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Per learner with an event: ``start``, ``end`` and ``left``, whether the learner left at the end.

    The end is the pass that completed the course, or else the last event.
    """
    now = F.lit(cfg.now) if cfg.now is not None else events.select(F.max("timestamp")).scalar()
    finished = completion_time(events, cfg).select("user_id", "completed_at")
    gone = now - F.col("last_timestamp") > cfg.dropout_seconds
    return event_stats(events, cfg).join(finished, "user_id", "left").select(
        "user_id",
        F.col("min_timestamp").alias("start"),
        F.coalesce("completed_at", "last_timestamp").alias("end"),
        (gone & F.col("completed_at").isNull()).alias("left"),
    )


def retention_curve(stayed: DataFrame) -> DataFrame:
    """The estimated share of learners still on the course, per number of whole days that occurs in ``stays``.

    Of those still there after a number of days (``at_risk``) some leave on
    that day; the shares that stay multiply up. The table of day counts has at most
    one row per day that the log spans, so one task orders it.
    """
    days = F.floor((F.col("end") - F.col("start")) / SECONDS_PER_DAY)
    per_day = stayed.groupBy(days.alias("days")).agg(
        F.count("*").alias("users"), count_where(F.col("left")).alias("leavers"), count_where(~F.col("left")).alias("censored")
    )
    order = Window.partitionBy().orderBy("days")
    later = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at_risk = per_day.withColumn("at_risk", F.sum("users").over(later))
    return at_risk.select(
        "days", "at_risk", "leavers", "censored", F.product(1 - F.col("leavers") / F.col("at_risk")).over(upto).alias("retained_share")
    )


def forecast_stay(stayed: DataFrame, features: DataFrame, folds: int = 10, seed: int = 42) -> DataFrame:
    """After how many days each learner of ``stays`` will leave: ``user_id``, ``days`` so far, ``left`` and ``predicted_days``.

    A survival regression (Weibull) on the early features learns from
    leavers when they left, and from all others that they stayed at least as
    long as they did. Learners are dealt to ``folds`` at random; each gets the
    median predicted by a model fitted on the other folds, or NULL if
    nobody left there.
    """
    spark = stayed.sparkSession
    folder = run_dir(spark, "stay-forecast")
    days = (F.col("end") - F.col("start")) / SECONDS_PER_DAY
    # Counts matter by their order of magnitude; the model needs times above 0.
    scaled = [F.log1p(F.col(f).cast("double")).alias(f"_{f}") for f in FEATURES]
    rows = stayed.select("user_id", days.alias("days"), "left").join(features.select("user_id", *scaled), "user_id").withColumns({
        "label": F.greatest("days", F.lit(LEAST_DAYS)), "censor": F.col("left").cast("double"),
        "fold": F.pmod(F.xxhash64(F.lit(seed), "user_id"), F.lit(folds)).cast("int"),
    })
    rows = models.prepared(materialize(models.assemble(rows, [f"_{f}" for f in FEATURES]), f"{folder}/rows"), ["user_id"], FITTED_TOGETHER).persist()
    leavers = {r["fold"]: r["n"] for r in rows.where("left").groupBy("fold").agg(F.count("*").alias("n")).collect()}

    def predict(fold: int) -> DataFrame:
        own = rows.where(F.col("fold") == fold)
        if sum(leavers.values()) == leavers.get(fold, 0):
            return own.select("user_id", "days", "left", F.lit(None).cast("double").alias("predicted_days"))
        model = AFTSurvivalRegression(quantileProbabilities=[0.5], quantilesCol="median").fit(rows.where(F.col("fold") != fold))
        return model.transform(own).select("user_id", "days", "left", vector_to_array("median")[0].alias("predicted_days"))

    out = materialize(reduce(DataFrame.union, models.parallel(predict, list(range(folds)))), f"{folder}/forecast")
    rows.unpersist()
    return out
