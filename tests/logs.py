"""Small hand-made logs for unit tests; the learners, steps and times are made up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

BASE = 1_500_000_000

# The edge-case action log: (user_id, step_id, offset from BASE, action).
EDGE_EVENTS = [
    (1, 10, 0, "discovered"),
    (1, 10, 10, "viewed"),
    (1, 10, 20, "passed"),
    (1, 11, 86400, "passed"),
    (1, 12, 259200, "viewed"),
    (1, 12, 259201, "viewed"),
    (1, 11, 8640000, "passed"),
    (2, 10, 0, "viewed"),
    (2, 10, 5, "passed"),
    (2, 11, 172800, "passed"),
    (3, 10, 6048000, "viewed"),
    (4, 10, 6047999, "discovered"),
]

# The edge-case answer log: (user_id, step_id, offset from BASE, status).
EDGE_SUBMISSIONS = [
    (1, 10, 15, "wrong"),
    (1, 10, 18, "correct"),
    (1, 11, 86400, "correct"),
    (1, 12, 172800, "wrong"),
    (1, 12, 259200, "correct"),
    (1, 12, 259201, "wrong"),
    (2, 10, -60, "wrong"),
    (5, 10, 100, "correct"),
]


def events(spark: SparkSession, rows=EDGE_EVENTS) -> DataFrame:
    return spark.createDataFrame(
        [(u, s, BASE + o, a) for u, s, o, a in rows], "user_id bigint, step_id bigint, timestamp bigint, action string"
    )


def submissions(spark: SparkSession, rows=EDGE_SUBMISSIONS) -> DataFrame:
    return spark.createDataFrame(
        [(u, s, BASE + o, a) for u, s, o, a in rows],
        "user_id bigint, step_id bigint, timestamp bigint, submission_status string",
    )
