"""Learners' skill and steps' difficulty, rated together from right and wrong answers.

The chance that an answer is right is ``1 / (1 + exp(difficulty - skill))``.
Skills and difficulties maximise the log-likelihood of all answers minus half
the sum of their squares. For given difficulties every learner's skill can be
found alone, so only the difficulties are searched, by Newton's method: each
pass over the learners adds up a gradient and a matrix of steps by steps. The
steps are those of a course, so both stay small however many learners there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnflow.operators.stats import count_where
from learnflow.session import materialize, run_dir

#: Learners worked on together, and the largest change at which a value counts as settled.
TOGETHER = 2_000
SETTLED = 1e-9


def chance(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def skills(right: np.ndarray, answers: np.ndarray, difficulty: np.ndarray) -> np.ndarray:
    """The skill of each learner (row) from right answers in all and ``answers`` per step."""
    low, high = -1 - answers.sum(axis=1), 1 + answers.sum(axis=1)
    x = np.zeros(len(answers))
    while True:
        p = chance(x[:, None] - difficulty)
        slope = right.sum(axis=1) - (answers * p).sum(axis=1) - x
        low, high = np.where(slope >= 0, x, low), np.where(slope <= 0, x, high)
        new = x + slope / (1 + (answers * p * (1 - p)).sum(axis=1))
        new = np.where((new < low) | (new > high), (low + high) / 2, new)
        if np.abs(new - x).max(initial=0) < SETTLED:
            return new
        x = new


def _tables(frame: pd.DataFrame, steps: int) -> Iterator[tuple[pd.DataFrame, np.ndarray, np.ndarray]]:
    """Learners in blocks, with right answers and all answers per step."""
    for at in range(0, len(frame), TOGETHER):
        part = frame.iloc[at : at + TOGETHER]
        row = np.repeat(np.arange(len(part)), part["place"].map(len))
        place = np.concatenate(part["place"].to_list()).astype(int)
        right, answers = np.zeros((len(part), steps)), np.zeros((len(part), steps))
        right[row, place], answers[row, place] = np.concatenate(part["correct"].to_list()), np.concatenate(part["answers"].to_list())
        yield part, right, answers


def skill_and_difficulty(submissions: DataFrame) -> DataFrame:
    """One row per learner and per step with a right or wrong answer: ``kind``, ``id``, ``answers``, ``correct``, ``right_chance``.

    ``right_chance`` is a learner's chance on a step of difficulty 0, and a
    step's chance to be answered right by a learner of skill 0.
    """
    spark = submissions.sparkSession
    folder = run_dir(spark, "skills")
    status = F.col("submission_status")
    judged = submissions.where(status.isin("correct", "wrong") & F.col("step_id").isNotNull())
    counts = judged.groupBy("user_id", "step_id").agg(F.count("*").alias("answers"), count_where(status == "correct").alias("correct"))
    counts = materialize(counts, f"{folder}/counts")
    per_step = counts.groupBy("step_id").agg(F.sum("answers").alias("answers"), F.sum("correct").alias("correct")).orderBy("step_id").collect()
    schema = "kind string, id bigint, answers bigint, correct bigint, right_chance double"
    if not per_step:
        return spark.createDataFrame([], schema)
    n = len(per_step)
    places = F.broadcast(spark.createDataFrame([(r.step_id, i) for i, r in enumerate(per_step)], "step_id bigint, place int"))
    lists = [F.col("all").getField(c).alias(c) for c in ("place", "correct", "answers")]
    learners = counts.join(places, "step_id").groupBy("user_id").agg(F.collect_list(F.struct("place", "correct", "answers")).alias("all"))
    learners = materialize(learners.select("user_id", *lists), f"{folder}/learners")

    def sums(difficulty: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How the likelihood rises with each difficulty, and how that changes, with every skill at its best."""

        def work(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            rise, bend = np.zeros(n), np.zeros((n, n))
            for f in frames:
                for _, right, answers in _tables(f, n):
                    p = chance(skills(right, answers, difficulty)[:, None] - difficulty)
                    w = answers * p * (1 - p)
                    rise += (answers * p - right).sum(axis=0)
                    bend += np.diag(w.sum(axis=0)) - (w / (1 + w.sum(axis=1, keepdims=True))).T @ w
            i, j = np.indices((n, n + 1)).reshape(2, -1)
            yield pd.DataFrame({"i": i, "j": j, "v": np.column_stack([bend, rise]).ravel()})

        total = np.zeros((n, n + 1))
        for r in learners.mapInPandas(work, "i int, j int, v double").groupBy("i", "j").agg(F.sum("v").alias("v")).collect():
            total[r.i, r.j] = r.v
        return total[:, n], total[:, :n]

    difficulty = np.zeros(n)
    while True:
        rise, bend = sums(difficulty)
        step = np.linalg.solve(bend + np.eye(n), rise - difficulty)
        difficulty = difficulty + step * min(1.0, 2.0 / max(np.abs(step).max(), 1e-300))
        if np.abs(step).max() < 1e-7:
            break

    def rated(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            for part, right, answers in _tables(f, n):
                own = {"answers": answers.sum(axis=1).astype(int), "correct": right.sum(axis=1).astype(int), "right_chance": chance(skills(right, answers, difficulty))}
                yield pd.DataFrame({"kind": "learner", "id": part["user_id"].to_numpy(), **own})

    steps = [("step", r.step_id, r.answers, r.correct, float(chance(-d))) for r, d in zip(per_step, difficulty)]
    return learners.mapInPandas(rated, schema).union(spark.createDataFrame(steps, schema))
