"""Skill ratings, rolling activity, survival forecasts and permutation importance on small made-up tables."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F
from learnflow.operators import importance, retention, rolling, skills
from learnflow.operators.features import FEATURES
from learnflow.session import run_dir

DAY = 86_400


def test_ratings_are_at_the_maximum(spark, monkeypatch):
    monkeypatch.setattr(skills, "TOGETHER", 16)
    rng = np.random.default_rng(3)
    hard, skill = np.linspace(-2, 2, 8), rng.normal(size=60)
    rows = [(u, 10 * s, 1, "correct" if rng.random() < skills.chance(skill[u] - hard[s]) else "wrong") for u in range(60) for s in range(8) for _ in range(int(rng.integers(0, 4)))]
    rows += [(99, 10 * int(s), 1, "wrong") for s in rng.integers(0, 8, 2_000)] + [(5, 0, 1, "Correct"), (5, 0, 1, None), (70, 70, 1, "correct")]
    table = spark.createDataFrame(rows, "user_id long, step_id long, timestamp long, submission_status string")
    got = {(r["kind"], r["id"]): r for r in skills.skill_and_difficulty(table.repartition(5)).collect()}
    rate = {k: float(np.log(r["right_chance"] / (1 - r["right_chance"]))) for k, r in got.items()}
    judged = [r for r in rows if r[3] in ("correct", "wrong")]
    for (kind, i), r in got.items():
        own = [x for x in judged if x[0 if kind == "learner" else 1] == i]
        right = sum(x[3] == "correct" for x in own)
        assert (r["answers"], r["correct"]) == (len(own), right)
        # At the maximum a rating equals the right answers minus the expected ones.
        assert rate[kind, i] == pytest.approx(right - sum(skills.chance(rate["learner", x[0]] + rate["step", x[1]]) for x in own), abs=1e-5)
    order = [rate["step", 10 * s] for s in range(8)]
    assert np.corrcoef(order, -hard)[0, 1] > 0.95
    assert skills.skill_and_difficulty(table.where("false")).count() == 0


def test_rolling_activity_keeps_up_with_new_days(spark):
    log = spark.range(60_000).select((F.col("id") * 7919 % 5_003).alias("user_id"), (F.col("id") * 104_729 % (40 * DAY)).alias("timestamp"))
    log = log.where(~F.floor(F.col("timestamp") / DAY).isin(3, 4, 5))
    store = run_dir(spark, "day-summaries")
    late = F.col("user_id") % 10 == 0
    rolling.add_day_summaries(log.where((F.col("timestamp") < 20 * DAY) & ~late), store)
    rolling.add_day_summaries(log.where((F.col("timestamp") >= 20 * DAY) | late), store)  # new days, and late rows of old ones
    rolling.add_day_summaries(spark.createDataFrame([(1, 90 * DAY), (1, 90 * DAY + 5)], log.schema), store)
    got = {(r["day"] - dt.date(1970, 1, 1)).days: r for r in rolling.rolling_active_users(spark, store).collect()}
    seen = {}
    for u, t in [*log.collect(), (1, 90 * DAY)]:
        seen.setdefault(t // DAY, set()).add(u)
    exact = lambda day, n: len(set().union(*(seen.get(d, set()) for d in range(day - n + 1, day + 1))))
    assert set(got) == {d for d in range(91) if exact(d, 28)}
    for d, r in got.items():
        assert r["active_7"] == pytest.approx(exact(d, 7), rel=0.05) and r["active_28"] == pytest.approx(exact(d, 28), rel=0.05)
    assert got[60]["active_7"] == 0 and got[90]["active_28"] == 1


def _learners(spark, n):
    i = F.col("id")
    features = {f: (F.pmod(F.xxhash64(F.lit(k), i), F.lit(9))).cast("long").alias(f) for k, f in enumerate(FEATURES)}
    return spark.range(n).select(i.alias("user_id"), *features.values())


def test_forecast_orders_stays(spark):
    features = _learners(spark, 600)
    noise = F.pmod(F.xxhash64(F.lit(77), "user_id"), F.lit(1000)) / 1000
    stay = F.exp(F.col("correct") / 3 + noise) * DAY
    # A third of the learners is still there after half of their time.
    left = F.col("user_id") % 3 != 0
    stays = features.select("user_id", F.lit(0).cast("long").alias("start"), F.when(left, stay).otherwise(stay / 2).cast("long").alias("end"), left.alias("left"))
    got = retention.forecast_stay(stays, features, folds=3).collect()
    assert len(got) == 600 and all(r["predicted_days"] > 0 for r in got)
    pairs = [(a["predicted_days"] < b["predicted_days"]) for a in got[:200] if a["left"] for b in got if b["days"] > a["days"]]
    assert sum(pairs) / len(pairs) > 0.8
    none = retention.forecast_stay(stays.withColumn("left", F.lit(False)), features, folds=2)
    assert none.where("predicted_days is not null").count() == 0
