"""Keeping the learner profile and the early-feature table current as log rows arrive.

Both stores are ``VersionedStore`` folders, merged one batch at a time.

The profile store keeps per-learner partial statistics that combine across
batches (counts add, first and last times take the minimum and maximum) and
the set of (learner, day) pairs seen, from which the active-day count is
recomputed for the learners a batch touches. The stored profile is an
upsert: learners untouched by a batch keep their rows, and only the two
flags are re-judged against the new latest event time.

The feature store holds one row per learner whose 72-hour window has closed.
Each run recomputes the features of learners whose window closed since the
last run and of learners with newly arrived rows (a late row can change a
feature, or move the start itself), and keeps everyone else's row. First and
last event times are kept beside the features, so only new rows are read for them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnflow.config import DEFAULT, Config
from learnflow.functions import epoch_day
from learnflow.operators import features as feat
from learnflow.operators.profile import PROFILE_COLUMNS, profile_from_stats
from learnflow.session import materialize, run_dir
from learnflow.sources import valid_rows
from learnflow.sources.versioned import VersionedStore

STAT_COLUMNS = {
    "user_id": "bigint",
    "min_timestamp": "bigint",
    "last_timestamp": "bigint",
    "discovered": "bigint",
    "viewed": "bigint",
    "passed": "bigint",
    "correct": "bigint",
    "wrong": "bigint",
    "has_subs": "boolean",
}


def _batch_stats(events: DataFrame, submissions: DataFrame, cfg: Config) -> DataFrame:
    step_ok = F.col("step_id").isNotNull()
    ev = events.groupBy("user_id").agg(
        F.min("timestamp").alias("min_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
        *[F.count(F.when((F.col("action") == a) & step_ok, 1)).alias(a) for a in cfg.actions],
    )
    sub = submissions.groupBy("user_id").agg(
        *[F.count(F.when(F.col("submission_status") == s, 1)).alias(s) for s in cfg.statuses],
        F.lit(True).alias("has_subs"),
    )
    return ev.join(sub, "user_id", "full")


def _combine(old: DataFrame, new: DataFrame) -> DataFrame:
    """Merged statistics of learners present in ``new``."""
    o = old.select(*[F.col(c).alias(f"o_{c}") if c != "user_id" else F.col(c) for c in STAT_COLUMNS])
    j = new.join(o, "user_id", "left")

    def add(c):
        return (F.coalesce(F.col(c), F.lit(0)) + F.coalesce(F.col(f"o_{c}"), F.lit(0))).cast("bigint")

    def any_events():
        return F.col("min_timestamp").isNotNull() | F.col("o_min_timestamp").isNotNull()

    return j.select(
        "user_id",
        F.least("min_timestamp", "o_min_timestamp").alias("min_timestamp"),
        F.greatest("last_timestamp", "o_last_timestamp").alias("last_timestamp"),
        *[F.when(any_events(), add(a)).alias(a) for a in ("discovered", "viewed", "passed")],
        *[add(s).alias(s) for s in ("correct", "wrong")],
        (F.coalesce("has_subs", F.lit(False)) | F.coalesce("o_has_subs", F.lit(False))).alias("has_subs"),
    )


def merge_profile(
    store: VersionedStore, batch: str, events: DataFrame, submissions: DataFrame, cfg: Config = DEFAULT
) -> bool:
    """Merge one batch of raw log rows into the profile store; False if the batch was merged before."""
    if store.has_batch(batch):
        return False
    spark = store.spark
    ev, sub = valid_rows(events), valid_rows(submissions)
    b_stats = _batch_stats(ev, sub, cfg).select(*STAT_COLUMNS)
    b_days = ev.select("user_id", epoch_day("timestamp").alias("day")).distinct()
    old_stats = store.read("stats")
    old_days = store.read("user_days")
    if old_stats is None:
        old_stats = spark.createDataFrame([], ", ".join(f"{c} {t}" for c, t in STAT_COLUMNS.items()))
        old_days = spark.createDataFrame([], "user_id bigint, day date")
    touched = b_stats.select("user_id")
    changed = _combine(old_stats.join(touched, "user_id", "left_semi"), b_stats)
    stats = old_stats.join(touched, "user_id", "left_anti").unionByName(changed.select(*STAT_COLUMNS))
    new_days = b_days.join(old_days, ["user_id", "day"], "left_anti")
    days = old_days.unionByName(new_days)
    store.commit({"stats": stats, "user_days": days}, batch)
    return True


def stored_profile(store: VersionedStore, cfg: Config = DEFAULT) -> DataFrame:
    """The learner profile of all merged rows, flags judged against the latest merged event time."""
    stats = store.read("stats")
    days = store.read("user_days")
    if stats is None:
        spark = store.spark
        return spark.createDataFrame([], "user_id bigint").select(
            "user_id", *[F.lit(None).alias(c) for c in PROFILE_COLUMNS[1:]]
        )
    active = days.groupBy("user_id").agg(F.count("*").alias("active_days"))
    now = F.lit(cfg.now) if cfg.now is not None else stats.select(F.max("last_timestamp")).scalar()
    joined = stats.join(active, "user_id", "left")
    return profile_from_stats(joined, now, cfg).select(*PROFILE_COLUMNS)


def upsert_profile(store: VersionedStore, profile_root: str, batch: str, cfg: Config = DEFAULT) -> DataFrame:
    """Write the current profile into the profile table store, replacing only changed rows."""
    profile_store = VersionedStore(store.spark, profile_root)
    current = stored_profile(store, cfg)
    previous = profile_store.read("profile")
    if previous is None:
        merged = current
    else:
        key = PROFILE_COLUMNS
        changed = current.join(previous, key, "left_anti")
        merged = previous.join(changed.select("user_id"), "user_id", "left_anti").unionByName(changed)
    profile_store.commit({"profile": merged}, batch)
    return profile_store.read("profile")


FEATURE_SCHEMA = "user_id bigint, days bigint, steps_tried bigint, correct bigint, wrong bigint, correct_ratio double, viewed bigint"


def _learners_seen(events: DataFrame, submissions: DataFrame) -> DataFrame:
    """Per learner in either log: ``start`` and ``last`` event time, if any, and ``log_rows``."""
    times = events.select("user_id", F.col("timestamp").alias("start"), F.col("timestamp").alias("last"))
    rows = times.unionByName(submissions.select("user_id"), allowMissingColumns=True)
    return rows.groupBy("user_id").agg(F.min("start").alias("start"), F.max("last").alias("last"), F.count("*").alias("log_rows"))


def update_features(
    store: VersionedStore,
    run: str,
    events: DataFrame,
    submissions: DataFrame,
    new_events: DataFrame | None = None,
    new_submissions: DataFrame | None = None,
    cfg: Config = DEFAULT,
) -> bool:
    """Bring the feature table up to date with all rows received so far (``events``, ``submissions``).

    ``new_events`` and ``new_submissions``, the rows received since the last
    run, limit recomputation to the learners they touch; without them every
    closed learner is recomputed. False if this run was recorded before.
    """
    if store.has_batch(run):
        return False
    spark = store.spark
    ev, sub = valid_rows(events), valid_rows(submissions)
    known = store.read("learners")
    if known is None or new_events is None or new_submissions is None:
        learners = _learners_seen(ev, sub)
    else:
        both = known.unionByName(_learners_seen(valid_rows(new_events), valid_rows(new_submissions)))
        learners = both.groupBy("user_id").agg(F.min("start").alias("start"), F.max("last").alias("last"), F.sum("log_rows").alias("log_rows"))
    learners = materialize(learners, run_dir(spark, "learners-seen"))
    now = F.lit(cfg.now) if cfg.now is not None else learners.select(F.max("last")).scalar()
    anchors = learners.where(F.col("start").isNotNull()).drop("last")
    closed = anchors.where(F.col("start") + cfg.window_seconds < now).select("user_id")
    previous = store.read("features")
    if previous is None:
        previous = spark.createDataFrame([], FEATURE_SCHEMA)
    newly_closed = closed.join(previous.select("user_id"), "user_id", "left_anti")
    if new_events is not None and new_submissions is not None:
        touched = (
            valid_rows(new_events).select("user_id").unionByName(valid_rows(new_submissions).select("user_id")).distinct()
        )
        redo = closed.join(touched, "user_id", "left_semi").unionByName(newly_closed).distinct()
    else:
        redo = closed
    chosen = materialize(anchors.join(redo, "user_id", "left_semi"), run_dir(spark, "closed-windows"))
    fresh = feat.early_features(ev, sub, cfg, anchors=chosen)
    table = previous.join(chosen.select("user_id"), "user_id", "left_anti").unionByName(fresh)
    store.commit({"features": table, "learners": learners}, run)
    return True
