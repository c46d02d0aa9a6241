"""Streaming daily activity, profile, inactivity alerts, early features and visit gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from learnflow.config import DEFAULT, Config
from learnflow.functions import epoch_day
from learnflow.functions.columns import SECONDS_PER_DAY
from learnflow.operators import incremental
from learnflow.sources import EVENT_COLUMNS, SUBMISSION_COLUMNS, valid_rows
from learnflow.sources.versioned import VersionedStore, append_batch, read_batch, read_batches

LOG_ROW = "kind string, user_id bigint, step_id bigint, timestamp bigint, value string"


def _schema(columns: dict[str, str]) -> str:
    return ", ".join(f"{c} {t}" for c, t in columns.items())


def read_log_stream(spark: SparkSession, folder: str, columns: dict[str, str], files_per_trigger: int = 1) -> DataFrame:
    """A log folder as a file stream with declared types; new files are picked up in arrival order."""
    return (
        spark.readStream.schema(_schema(columns))
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("recursiveFileLookup", "true")
        .parquet(folder)
    )


def both_logs_stream(spark: SparkSession, events_folder: str, submissions_folder: str, files_per_trigger: int = 1) -> DataFrame:
    """Both logs as one stream of tagged rows, so one micro-batch can merge them together."""
    ev = read_log_stream(spark, events_folder, EVENT_COLUMNS, files_per_trigger).select(
        F.lit("event").alias("kind"), "user_id", "step_id", "timestamp", F.col("action").alias("value")
    )
    sub = read_log_stream(spark, submissions_folder, SUBMISSION_COLUMNS, files_per_trigger).select(
        F.lit("submission").alias("kind"), "user_id", "step_id", "timestamp", F.col("submission_status").alias("value")
    )
    return ev.unionByName(sub)


def _split(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    ev = batch.where(F.col("kind") == "event").select("user_id", "step_id", "timestamp", F.col("value").alias("action"))
    sub = batch.where(F.col("kind") == "submission").select(
        "user_id", "step_id", "timestamp", F.col("value").alias("submission_status")
    )
    return ev, sub


def _run(stream_writer, checkpoint: str) -> StreamingQuery:
    q = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q


def daily_active_users(events: DataFrame, store: VersionedStore, checkpoint: str) -> StreamingQuery:
    """Distinct learners per day; each micro-batch upserts the days it changed.

    Spark's state holds the (day, learner) pairs seen, so copies and late
    rows of a known pair change nothing and a late new pair updates its day.
    """
    counts = (
        valid_rows(events)
        .select(epoch_day("timestamp").alias("day"), "user_id")
        .dropDuplicates(["day", "user_id"])
        .groupBy("day")
        .agg(F.count("*").alias("users"))
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        if store.has_batch(str(batch_id)):
            return
        # Kept, as each use of the batch would run its state update again.
        batch = batch.persist()
        prev = store.read("daily")
        table = batch if prev is None else prev.join(batch.select("day"), "day", "left_anti").unionByName(batch)
        store.commit({"daily": table}, str(batch_id))
        batch.unpersist()

    return _run(counts.writeStream.outputMode("update").foreachBatch(upsert), checkpoint)


def user_profile(logs: DataFrame, state: VersionedStore, profile_root: str, checkpoint: str, cfg: Config = DEFAULT) -> StreamingQuery:
    """Merge each micro-batch of both logs into the profile store and upsert the profile table."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        ev, sub = _split(batch)
        incremental.merge_profile(state, str(batch_id), ev, sub, cfg)
        incremental.upsert_profile(state, profile_root, str(batch_id), cfg)
        batch.unpersist()

    return _run(logs.writeStream.foreachBatch(merge), checkpoint)


def inactivity_alerts(events: DataFrame, store: VersionedStore, checkpoint: str, cfg: Config = DEFAULT) -> StreamingQuery:
    """Alerts for learners idle more than ``dropout_seconds`` of event time; a late row can cancel one.

    Spark's state keeps each learner's last event time; every micro-batch
    upserts the changed learners and re-judges idleness against the largest
    event time seen so far.
    """
    last = valid_rows(events).groupBy("user_id").agg(F.max("timestamp").alias("last_timestamp"))

    def judge(batch: DataFrame, batch_id: int) -> None:
        if store.has_batch(str(batch_id)):
            return
        # Kept, as each use of the batch would run its state update again.
        batch = batch.persist()
        prev = store.read("last_seen")
        seen = batch if prev is None else prev.join(batch.select("user_id"), "user_id", "left_anti").unionByName(batch)
        seen = seen.persist()
        now = seen.select(F.max("last_timestamp")).scalar()
        alerts = seen.withColumn("idle_seconds", now - F.col("last_timestamp")).where(
            F.col("idle_seconds") > cfg.dropout_seconds
        )
        store.commit({"last_seen": seen, "alerts": alerts}, str(batch_id))
        seen.unpersist()
        batch.unpersist()

    return _run(last.writeStream.outputMode("update").foreachBatch(judge), checkpoint)


def early_features(
    logs: DataFrame, store: VersionedStore, received_root: str, checkpoint: str, cfg: Config = DEFAULT
) -> StreamingQuery:
    """Emit each learner's 72-hour features once the event-time clock passes the window end.

    Received rows are kept by micro-batch (rewriting a replayed batch gives
    the same files); each micro-batch then updates the feature table for the
    learners it touches and those whose window has just closed.
    """

    def update(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        append_batch(batch, received_root, str(batch_id))
        received = read_batches(spark, received_root, LOG_ROW)
        ev, sub = _split(received)
        new_ev, new_sub = _split(read_batch(spark, received_root, str(batch_id), LOG_ROW))
        incremental.update_features(store, str(batch_id), ev, sub, new_ev, new_sub, cfg)

    return _run(logs.writeStream.foreachBatch(update), checkpoint)


def visit_gaps(events: DataFrame, store: VersionedStore, checkpoint: str) -> StreamingQuery:
    """Gaps between consecutive visit days, recomputed for the learners each micro-batch touches.

    Spark's state keeps each (learner, day)'s earliest time; a late row that
    adds a day or moves a day's first visit re-derives only that learner's
    gaps, from a per-learner list bounded by the days the log spans.
    """
    firsts = (
        valid_rows(events)
        .select("user_id", epoch_day("timestamp").alias("day"), "timestamp")
        .groupBy("user_id", "day")
        .agg(F.min("timestamp").alias("first_timestamp"))
    )

    def update(batch: DataFrame, batch_id: int) -> None:
        if store.has_batch(str(batch_id)):
            return
        batch = batch.persist()
        prev_visits = store.read("visits")
        prev_gaps = store.read("gaps")
        if prev_visits is None:
            visits = batch
        else:
            visits = prev_visits.join(batch.select("user_id", "day"), ["user_id", "day"], "left_anti").unionByName(batch)
        touched = batch.select("user_id").distinct()
        w = Window.partitionBy("user_id").orderBy("day")
        fresh = (
            visits.join(touched, "user_id", "left_semi")
            .withColumn("prev", F.lag("first_timestamp").over(w))
            .where(F.col("prev").isNotNull())
            .select("user_id", "day", ((F.col("first_timestamp") - F.col("prev")) / float(SECONDS_PER_DAY)).alias("gap_days"))
        )
        gaps = fresh if prev_gaps is None else prev_gaps.join(touched, "user_id", "left_anti").unionByName(fresh)
        store.commit({"visits": visits, "gaps": gaps}, str(batch_id))
        batch.unpersist()

    return _run(firsts.writeStream.outputMode("update").foreachBatch(update), checkpoint)
