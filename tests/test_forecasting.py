"""Retention, features at earlier times, past rankings, window lengths and drift, on small logs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from learnflow.config import DEFAULT
from learnflow.operators import features, forecasting, retention, snapshots
from learnflow.operators.features import FEATURES
from learnflow.operators.profile import user_profile
from learnflow.plans.tables import load
from tests.logs import events, submissions

DAY = 86_400


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_retention_by_hand(spark):
    # Made-up stays: of six learners one leaves on day 0, one is censored on day 1, and two of the last four leave on day 3.
    stays = [(1, 0, 10, True), (2, 5, 5 + DAY, False), (3, 0, 3 * DAY, True), (4, 0, 3 * DAY + 9, True), (5, 0, 3 * DAY, False), (6, 0, 5 * DAY, False)]
    got = retention.retention_curve(spark.createDataFrame(stays, "user_id long, start long, end long, left boolean")).orderBy("days").collect()
    assert [tuple(r)[:4] for r in got] == [(0, 6, 1, 0), (1, 5, 0, 1), (3, 4, 2, 1), (5, 1, 0, 1)]
    assert [r["retained_share"] for r in got] == pytest.approx([5 / 6, 5 / 6, 5 / 12, 5 / 12])


def test_everybody_leaving_ends_the_curve(spark):
    stays = [(1, 0, 0, True), (2, 0, DAY, True)]
    got = retention.retention_curve(spark.createDataFrame(stays, "user_id long, start long, end long, left boolean")).orderBy("days").collect()
    assert [r["retained_share"] for r in got] == [0.5, 0.0]


def test_features_after_several_windows(spark, sf0001):
    t = load(spark, sf0001)
    for ev, sub in ((t.events, t.submissions), (events(spark), submissions(spark))):
        days = (1, 3, 14)
        got = snapshots.features_at(ev, sub, [F.col("start") + d * DAY for d in days]).cache()
        for cut, d in enumerate(days):
            want = features.early_features(ev, sub, DEFAULT.with_(window_seconds=d * DAY))
            assert _rows(got.where(F.col("cut") == cut).select("user_id", *FEATURES)) == _rows(want)


def test_snapshots_know_nothing_of_later_rows(spark, sf0001):
    t = load(spark, sf0001)
    months = snapshots.month_starts(t.events).cache()
    last = t.events.agg(F.max("timestamp")).first()[0]
    seen = {d.replace(day=1) for (d,) in t.events.select(F.to_date(F.timestamp_seconds("timestamp"))).distinct().collect()}
    want = {(d + dt.timedelta(days=32)).replace(day=1) for d in seen}
    days = {r["snapshot"] for r in months.collect()}
    assert days == {d for d in want if (d - dt.date(1970, 1, 1)).days * DAY <= last}
    then = snapshots.features_by_month(t.events, t.submissions, snapshots.monthly_outcomes(t.events, months)).cache()
    for day in sorted(days)[1::9]:
        upto = (day - dt.date(1970, 1, 1)).days * DAY
        ev, sub = (log.where(F.col("timestamp") < upto) for log in (t.events, t.submissions))
        own = then.where(F.col("snapshot") == day)
        known = own.where("gone or passed").select("user_id", *FEATURES, F.col("passed").cast("int"))
        assert _rows(known) == _rows(features.training_set(ev, sub))
        open_users = user_profile(ev, sub).where("min_timestamp is not null and not is_gone_user and not passed_course")
        assert _rows(own.where("not gone and not passed").select("user_id", *FEATURES)) == _rows(features.early_features(ev, sub).join(open_users.select("user_id"), "user_id"))


def test_equal_distributions_do_not_drift(spark, sf0001):
    t = load(spark, sf0001)
    found = features.early_features(t.events, t.submissions).cache()
    # All learners start in one month, and the training set is the same learners.
    starts = found.select("user_id", F.lit(1_600_000_000).cast("long").alias("start"))
    got = forecasting.feature_drift(found, starts, F.lit(1_700_000_000), found).collect()
    assert len(got) == 6 and all(r["shift"] == 0 and r["users"] == found.count() for r in got)
    assert all(r["shift"] is None for r in forecasting.feature_drift(found, starts, F.lit(1_700_000_000), found.where("false")).collect())


def test_stay_forecast_sends_few_results_to_the_driver(spark, monkeypatch):
    from learnflow.operators import models, retention

    laid_out, prepared = [], models.prepared
    monkeypatch.setattr(models, "prepared", lambda *a: laid_out.append(prepared(*a)) or laid_out[-1])
    i = F.col("id")
    stayed = spark.range(3000).select(i.alias("user_id"), F.lit(0).alias("start"), (86400 * (1 + i % 50)).alias("end"), (i % 3 > 0).alias("left"))
    features = spark.range(3000).select(i.alias("user_id"), *[(i % (3 + k)).alias(f) for k, f in enumerate(FEATURES)])
    got = retention.forecast_stay(stayed, features, folds=2)
    assert got.count() == 3000 and got.where("predicted_days > 0").count() == 3000
    # Every step of every fit sends one result per partition.
    assert laid_out[0].rdd.getNumPartitions() == 1
