"""Unusual accounts among made-up learners."""

from pyspark.sql import functions as F

from learnflow.operators import accounts

HOUR, DAY = 3_600, 86_400


def test_reasons(spark):
    rows = [(1, 1, h * HOUR, "viewed") for h in range(17)]  # seventeen hours of a day
    rows += [(2, k, 100, "viewed") for k in range(70)]  # seventy actions in a minute
    rows += [(3, 1, d * DAY, "viewed") for d in range(95)]  # every day for three months
    rows += [(4, 1, d * DAY * 30, "passed") for d in range(12)]  # the same step again and again
    rows += [(5, k, k * 600, "passed") for k in range(60)] + [(6, 1, 50, "viewed")] * 500  # a busy learner, and copies of one row
    rows += [(7, 1, d * DAY, "viewed") for d in range(60)]
    events = spark.createDataFrame(rows, "user_id long, step_id long, timestamp long, action string")
    answers = events.where("user_id = 2 or user_id = 6").withColumnRenamed("action", "submission_status")
    got = {r["user_id"]: r for r in accounts.unusual_accounts(events, answers).collect()}
    assert {u: r["reasons"] for u, r in got.items()} == {1: ["busiest_day_hours"], 2: ["busiest_minute"], 3: ["active_share"], 4: ["passes_per_step"]}
    assert got[2]["log_rows"] == 140 and got[2]["busiest_minute"] == 70
    assert accounts.unusual_accounts(events.where(F.lit(False)), answers.where(F.lit(False))).count() == 0
