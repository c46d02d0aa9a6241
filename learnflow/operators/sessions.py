"""Study sessions: a learner's actions divided by idle time, not by calendar day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from learnflow.session import materialize, run_dir

IDLE_SECONDS = 1_800


def active_spans(rows: DataFrame, idle_seconds: int) -> DataFrame:
    """``rows`` (``user_id``, ``slot``, ``first``, ``last``) with ``session_start``.

    A row starts a new session if it follows the learner's row before by more than ``idle_seconds``.
    """
    order = Window.partitionBy("user_id").orderBy("slot")
    follows = F.col("first") - F.lag("last").over(order) <= idle_seconds
    begun = rows.withColumn("_start", F.when(F.coalesce(follows, F.lit(False)), None).otherwise(F.col("first")))
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return begun.withColumn("session_start", F.last("_start", ignorenulls=True).over(upto)).drop("_start")


def learner_sessions(events: DataFrame, idle_seconds: int = IDLE_SECONDS) -> DataFrame:
    """One row per session: ``user_id``, ``session_start``, ``session_end``, ``seconds``, ``actions`` and distinct ``steps``.

    An action belongs to the session of the one before if it follows by at
    most ``idle_seconds``. Time is first cut into slots of that length: actions
    in one slot always share a session, so map tasks fold them before the
    shuffle and only slots are put in order. The busiest account has no more
    of them than the log's time span holds.
    """
    folder = run_dir(events.sparkSession, "sessions")
    slot = F.floor(F.col("timestamp") / idle_seconds)
    by_step = events.groupBy("user_id", slot.alias("slot"), "step_id").agg(
        F.min("timestamp").alias("first"), F.max("timestamp").alias("last"), F.count("*").alias("actions")
    )
    by_step = materialize(by_step, f"{folder}/steps")
    slots = by_step.groupBy("user_id", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("actions").alias("actions"))
    placed = materialize(active_spans(slots, idle_seconds), f"{folder}/slots")
    sessions = placed.groupBy("user_id", "session_start").agg(F.max("last").alias("session_end"), F.sum("actions").alias("actions"))
    of_slot = placed.select("user_id", "slot", "session_start")
    steps = by_step.where(F.col("step_id").isNotNull()).join(of_slot, ["user_id", "slot"]).select("user_id", "session_start", "step_id").distinct()
    steps = steps.groupBy("user_id", "session_start").agg(F.count("*").alias("steps"))
    return sessions.join(steps, ["user_id", "session_start"], "left").select(
        "user_id", "session_start", "session_end", (F.col("session_end") - F.col("session_start")).alias("seconds"),
        "actions", F.coalesce("steps", F.lit(0).cast("long")).alias("steps"),
    )


def status_history(events: DataFrame, completed: DataFrame, now: Column, idle_seconds: int) -> DataFrame:
    """Each learner's runs of being ``active``, ``gone`` or ``finished``: ``user_id``, ``status``, ``from_timestamp``, ``to_timestamp``.

    A learner is gone once idle for more than ``idle_seconds``, active again
    with the next event, and finished for good from ``completed_at`` in
    ``completed`` on. The run that reaches ``now`` has no end.
    """
    slots = events.groupBy("user_id", F.floor(F.col("timestamp") / idle_seconds).alias("slot")).agg(
        F.min("timestamp").alias("first"), F.max("timestamp").alias("last")
    )
    # An event in the first second of being gone leaves no such second, so one more second of idleness parts two spans.
    spans = active_spans(slots, idle_seconds + 1).groupBy("user_id", "session_start").agg(F.max("last").alias("end"))
    following = F.lead("session_start").over(Window.partitionBy("user_id").orderBy("session_start"))
    until = spans.withColumn("next", following).join(completed.select("user_id", "completed_at"), "user_id", "left")
    run = lambda status, start, end: F.struct(F.lit(status).alias("status"), start.alias("start"), end.alias("end"))
    gone = F.col("end") + idle_seconds + 1
    runs = F.array(run("active", F.col("session_start"), gone - 1), run("gone", gone, F.coalesce(F.col("next") - 1, now)))
    each = until.select("user_id", "completed_at", F.explode(runs).alias("r")).select("user_id", "completed_at", "r.*")
    before = each.withColumn("end", F.least("end", F.col("completed_at") - 1)).where((F.col("start") <= now) & (F.col("start") <= F.col("end")))
    # A run before finishing ends there; otherwise the last one is open.
    open_end = F.when((F.col("end") < now) | F.col("completed_at").isNotNull(), F.col("end"))
    done = completed.select("user_id", F.lit("finished").alias("status"), F.col("completed_at").alias("from_timestamp"), F.lit(None).cast("long").alias("to_timestamp"))
    return before.select("user_id", "status", F.col("start").alias("from_timestamp"), open_end.alias("to_timestamp")).unionByName(done)
