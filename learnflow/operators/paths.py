"""What learners go through on their way: sequences of failed steps before leaving, and chances of finishing from each step."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from learnflow.operators.joins import small_side
from learnflow.operators.stats import count_where
from learnflow.session import materialize, run_dir

#: A sequence is reported if one in so many leavers follow it.
ONE_IN = 20
#: Largest relative change at which the chances of finishing count as settled.
SETTLED = 1e-10


def failure_sequences(submissions: DataFrame, outcomes: DataFrame, least: float) -> DataFrame:
    """Distinct sequences of failed steps with how many leavers and finishers have each: ``failed``, ``leavers``, ``finishers``.

    Only steps that ``least`` leavers fail are listed. ``failed`` holds
    (``place``, ``step_id``); steps first failed in the same second share a place.
    """
    wrong = submissions.where((F.col("submission_status") == "wrong") & F.col("step_id").isNotNull())
    first = wrong.groupBy("user_id", "step_id").agg(F.min("timestamp").alias("at")).join(outcomes.select("user_id", "label"), "user_id")
    first = materialize(first, run_dir(submissions.sparkSession, "failures"))
    common = first.where("label = 0").groupBy("step_id").agg(F.count("*").alias("n")).where(F.col("n") >= least).select("step_id")
    place = F.dense_rank().over(Window.partitionBy("user_id").orderBy("at"))
    own = first.join(small_side(common), "step_id").withColumn("place", place)
    by_user = own.groupBy("user_id", "label").agg(F.sort_array(F.collect_list(F.struct("place", "step_id"))).alias("failed"))
    return by_user.groupBy("failed").agg(count_where(F.col("label") == 0).alias("leavers"), count_where(F.col("label") == 1).alias("finishers"))


def dropout_paths(submissions: DataFrame, outcomes: DataFrame, one_in: int = ONE_IN) -> DataFrame:
    """Sequences of failed steps that one in ``one_in`` leavers follow: ``steps``, and how many leavers and finishers do.

    A learner follows a sequence by failing its steps at strictly later
    times; other failures may lie between. ``outcomes`` holds ``user_id`` and
    ``label``, 0 for leavers. Sequences grow step by step: only those still
    common are extended, as leaving out a step never makes one rarer.
    Learners with the same failures in the same order are followed as one.
    """
    spark = submissions.sparkSession
    folder = run_dir(spark, "dropout-paths")
    leavers, finishers = outcomes.agg(count_where(F.col("label") == 0), count_where(F.col("label") == 1)).first()
    least = max(1.0, leavers / one_in)
    sequences = failure_sequences(submissions, outcomes, least).withColumn("id", F.monotonically_increasing_id())
    sequences = materialize(sequences, f"{folder}/sequences")
    items = sequences.select("id", F.inline("failed"))
    rows = sequences.select("id", "leavers", "finishers", F.inline("failed")).withColumn("steps", F.array("step_id")).drop("step_id")
    found = spark.createDataFrame([], "steps array<bigint>, leavers bigint, finishers bigint")
    length = 1
    while True:
        rows = materialize(rows, f"{folder}/followed-{length}")
        common = rows.groupBy("steps").agg(F.sum("leavers").alias("leavers"), F.sum("finishers").alias("finishers"))
        common = materialize(common.where(F.col("leavers") >= least), f"{folder}/common-{length}")
        if common.isEmpty():
            break
        found, length = found.unionByName(common), length + 1
        going = rows.join(small_side(common.select("steps")), "steps").withColumnRenamed("place", "_after")
        rows = going.join(items, "id").where(F.col("place") > F.col("_after")).select(
            "id", "leavers", "finishers", "place", F.concat("steps", F.array("step_id")).alias("steps")
        )
    share = lambda n, of: F.lit(None).cast("double") if not of else F.col(n) / F.lit(float(of))
    return found.select("steps", "leavers", share("leavers", leavers).alias("leaver_share"), "finishers", share("finishers", finishers).alias("finisher_share"))


def step_moves(events: DataFrame, outcomes: DataFrame) -> DataFrame:
    """How learners move on: ``previous_step_id``, ``step_id`` and ``next_step_id`` with ``users`` and, where the path ends, ``finished``.

    A learner's path holds each step once, by the first event on it.
    """
    first = events.where(F.col("step_id").isNotNull()).groupBy("user_id", "step_id").agg(F.min("timestamp").alias("at"))
    order = Window.partitionBy("user_id").orderBy("at", "step_id")
    near = first.join(outcomes.select("user_id", "label"), "user_id").select(
        F.lag("step_id").over(order).alias("previous_step_id"), "step_id", F.lead("step_id").over(order).alias("next_step_id"), "label"
    )
    ended = F.col("next_step_id").isNull() & (F.col("label") == 1)
    return near.groupBy("previous_step_id", "step_id", "next_step_id").agg(F.count("*").alias("users"), count_where(ended).alias("finished"))


def solve(start: np.ndarray, end: np.ndarray, share: np.ndarray, gained: np.ndarray) -> np.ndarray:
    """The values ``x`` with ``x[i] = gained[i] + sum(share * x[end])`` over the moves from ``i``, by repetition."""
    x = np.zeros(len(gained))
    while True:
        new = gained + np.bincount(start, share * x[end], len(gained))
        if (np.abs(new - x) <= SETTLED * new).all():
            return new
        x = new


def finish_chances(moves: DataFrame) -> DataFrame:
    """The chance of finishing from each pair of neighbouring steps: ``previous_step_id``, ``step_id``, ``users``, ``finish_chance``.

    From a pair, learners end or move on to the next pair as those before
    them did. ``moves`` counts learners per three neighbouring steps of the
    catalogue, so it does not grow with the log, and the equations are solved in one place.
    """
    rows = moves.collect()
    states = {pair: i for i, pair in enumerate(dict.fromkeys((r.previous_step_id, r.step_id) for r in rows))}
    here = np.array([states[r.previous_step_id, r.step_id] for r in rows], np.int64)
    count = np.array([r.users for r in rows], np.float64)
    users = np.bincount(here, count, len(states))
    share = count / users[here]
    goes = np.array([r.next_step_id is not None for r in rows], bool)
    then = np.array([states[r.step_id, r.next_step_id] for r in rows if r.next_step_id is not None], np.int64)
    gained = np.bincount(here, [r.finished for r in rows], len(states)) / users
    chance = solve(here[goes], then, share[goes], gained)
    out = [(*pair, int(users[i]), float(min(1.0, chance[i]))) for pair, i in states.items()]
    return moves.sparkSession.createDataFrame(out, "previous_step_id bigint, step_id bigint, users bigint, finish_chance double")
