"""Profile, features, gaps and coverage on the hand-made edge-case logs."""

import pytest
from pyspark.sql import functions as F

from learnflow.config import Config
from learnflow.operators import activity, features, profile, stats
from tests import logs

CFG = Config(pass_threshold=2)


@pytest.fixture(scope="module")
def edge(spark):
    return logs.events(spark), logs.submissions(spark)


def test_training_set(edge):
    ev, sub = edge
    got = sorted(tuple(r) for r in features.training_set(ev, sub, CFG).collect())
    assert got == [
        (1, 4, 3, 3, 2, 0.6, 2, 1),
        (2, 1, 1, 0, 1, 0.0, 1, 0),
        (4, 0, 0, 0, 0, 0.0, 0, 0),
    ]


def test_flags(edge):
    ev, sub = edge
    p = {r["user_id"]: r for r in profile.user_profile(ev, sub, CFG).collect()}
    assert [(u, p[u]["is_gone_user"], p[u]["passed_course"]) for u in sorted(p)] == [
        (1, False, True),
        (2, True, False),
        (3, False, False),
        (4, True, False),
        (5, False, False),
    ]
    assert p[5]["last_timestamp"] == 0 and p[5]["discovered"] is None and p[5]["min_timestamp"] is None
    assert p[4]["correct"] == 0 and p[4]["wrong"] == 0


def test_gaps_and_quantiles(edge):
    ev, _ = edge
    gaps = activity.visit_gaps(ev)
    assert sorted(round(r["gap_days"], 9) for r in gaps.collect()) == [1, 2, 2, 97]
    q = stats.exact_quantiles(gaps, "gap_days", [0.9, 0.95])
    assert q[0.9] == pytest.approx(68.5) and q[0.95] == pytest.approx(82.75)


def test_gaps_ignore_file_order(spark):
    shuffled = logs.events(spark, list(reversed(logs.EDGE_EVENTS))).repartition(5)
    gaps = activity.visit_gaps(shuffled)
    assert sorted(round(r["gap_days"], 9) for r in gaps.collect()) == [1, 2, 2, 97]


def test_coverage_counts_only_submitters(edge):
    ev, sub = edge
    p = profile.user_profile(ev, sub, CFG)
    assert p.count() == 5
    assert ev.select("user_id").distinct().count() == 4


def test_early_window_is_inclusive_and_answers_have_no_lower_bound(edge):
    ev, sub = edge
    e = features.early_events(ev, CFG).where(F.col("user_id") == 1)
    assert sorted(r["timestamp"] - logs.BASE for r in e.collect()) == [0, 10, 20, 86400, 259200]
    s = features.early_submissions(ev, sub, CFG).where(F.col("user_id") == 2).collect()
    assert [r["offset_seconds"] for r in s] == [-60]


def test_quantiles_interpolate_linearly(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "v double")
    q = stats.exact_quantiles(df, "v", [0.9, 0.5, 0.0, 1.0])
    assert q[0.9] == pytest.approx(7.9) and q[0.5] == pytest.approx(2.5) and q[0.0] == 1.0 and q[1.0] == 10.0


def test_histogram_widens_a_single_value(spark):
    df = spark.createDataFrame([(3.0,), (3.0,)], "v double")
    rows = stats.histogram(df, "v", 10, "n").orderBy("bin").collect()
    assert rows[0]["lower"] == pytest.approx(2.5) and rows[-1]["upper"] == pytest.approx(3.5)
    assert sum(r["n"] for r in rows) == 2 and len(rows) == 10


def test_array_differences_equal_window_gaps(spark, sf0001):
    from learnflow.plans.tables import load

    ev = load(spark, sf0001).events
    by_array = sorted(round(r["gap_days"], 9) for r in activity.array_gaps(activity.visit_arrays(ev)).collect())
    by_window = sorted(round(r["gap_days"], 9) for r in activity.visit_gaps(ev).collect())
    assert by_array == by_window and len(by_window) > 0


def test_cohort_weeks_need_no_join_of_log_rows(spark):
    from learnflow.operators import course

    week, noon = 604800, 1_600_000_000 // 86400 * 86400 + 43200
    # Made-up times: learner 1 is active on both sides of a week's end within one day, learner 2 only at the start.
    rows = [(1, noon), (1, noon + week - 60), (1, noon + week + 60), (1, noon + 13 * week), (2, noon + 5), (2, noon + 5)]
    got = course.cohort_activity(spark.createDataFrame(rows, "user_id bigint, timestamp bigint"))
    assert sorted((r["week"], r["cohort_users"], r["active_users"], r["active_share"]) for r in got.collect()) == [(0, 2, 2, 1.0), (1, 2, 1, 0.5)]
    assert "Join" not in got._jdf.queryExecution().optimizedPlan().toString()
