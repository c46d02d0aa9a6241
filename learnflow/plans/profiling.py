"""Learner profile, early-window features, training set and their checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnflow.config import DEFAULT, Config
from learnflow.operators import features as feat
from learnflow.operators import profile as prof
from learnflow.operators import stats
from learnflow.plans.tables import load
from learnflow.session import materialize, run_dir

_VALID = "user_id IS NOT NULL AND \"timestamp\" IS NOT NULL"
_DAY = "(DATE '1970-01-01' + CAST(floor(\"timestamp\" / 86400) AS INTEGER))"


def profile_of(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    t = load(spark, data_dir)
    return prof.user_profile(t.events, t.submissions, cfg)


def user_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The learner profile, written as a table and read back."""
    return materialize(profile_of(spark, data_dir), run_dir(spark, "user_profile"))


USER_PROFILE_SQL = f"""
WITH e AS (SELECT * FROM step_events WHERE {_VALID}),
s AS (SELECT * FROM step_submissions WHERE {_VALID}),
nw AS (SELECT max("timestamp") AS now FROM e),
es AS (SELECT user_id, max("timestamp") AS last_timestamp, min("timestamp") AS min_timestamp,
              count(DISTINCT {_DAY})::BIGINT AS active_days,
              count(*) FILTER (WHERE action = 'discovered' AND step_id IS NOT NULL)::BIGINT AS discovered,
              count(*) FILTER (WHERE action = 'passed' AND step_id IS NOT NULL)::BIGINT AS passed,
              count(*) FILTER (WHERE action = 'viewed' AND step_id IS NOT NULL)::BIGINT AS viewed
       FROM e GROUP BY user_id),
ss AS (SELECT user_id, count(*) FILTER (WHERE submission_status = 'correct')::BIGINT AS correct,
              count(*) FILTER (WHERE submission_status = 'wrong')::BIGINT AS wrong
       FROM s GROUP BY user_id)
SELECT coalesce(es.user_id, ss.user_id) AS user_id,
       coalesce(es.last_timestamp, 0) AS last_timestamp,
       coalesce((SELECT now FROM nw) - es.last_timestamp > 2592000, false) AS is_gone_user,
       coalesce(ss.correct, 0)::BIGINT AS correct, coalesce(ss.wrong, 0)::BIGINT AS wrong,
       es.discovered, es.passed, es.viewed, es.active_days,
       coalesce(es.passed > 170, false) AS passed_course,
       es.min_timestamp
FROM es FULL OUTER JOIN ss ON es.user_id = ss.user_id
"""


def user_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile learners against event learners: equal unless some learner only answered."""
    p = profile_of(spark, data_dir)
    return p.agg(
        F.count("*").alias("profile_users"),
        F.count("min_timestamp").alias("event_users"),
        stats.count_where(F.col("min_timestamp").isNull()).alias("only_submission_users"),
    ).withColumn("covered", F.col("profile_users") == F.col("event_users"))


USER_COVERAGE_SQL = f"""
SELECT count(*)::BIGINT AS profile_users, count(min_timestamp)::BIGINT AS event_users,
       count(*) FILTER (WHERE min_timestamp IS NULL)::BIGINT AS only_submission_users,
       count(*) = count(min_timestamp) AS covered
FROM ({USER_PROFILE_SQL})
"""


def class_non_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.non_null_counts(profile_of(spark, data_dir), "passed_course").select(
        "passed_course", *[c for c in prof.PROFILE_COLUMNS if c != "passed_course"]
    )


CLASS_NON_NULL_COUNTS_SQL = f"""
SELECT passed_course, count(user_id)::BIGINT AS user_id, count(last_timestamp)::BIGINT AS last_timestamp,
       count(is_gone_user)::BIGINT AS is_gone_user, count(correct)::BIGINT AS correct, count(wrong)::BIGINT AS wrong,
       count(discovered)::BIGINT AS discovered, count(passed)::BIGINT AS passed, count(viewed)::BIGINT AS viewed,
       count(active_days)::BIGINT AS active_days, count(min_timestamp)::BIGINT AS min_timestamp
FROM ({USER_PROFILE_SQL}) GROUP BY passed_course
"""


def completion_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.class_shares(profile_of(spark, data_dir), "passed_course")


COMPLETION_RATE_SQL = f"""
SELECT passed_course, count(*)::BIGINT AS users, count(*) / sum(count(*)) OVER () AS share
FROM ({USER_PROFILE_SQL}) GROUP BY passed_course
"""


def outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learners per (passed_course, is_gone_user) after censoring."""
    return (
        profile_of(spark, data_dir)
        .where(F.col("min_timestamp").isNotNull() & (F.col("is_gone_user") | F.col("passed_course")))
        .groupBy("passed_course", "is_gone_user")
        .agg(F.count("user_id").alias("users"))
    )


OUTCOME_COUNTS_SQL = f"""
SELECT passed_course, is_gone_user, count(user_id)::BIGINT AS users FROM ({USER_PROFILE_SQL})
WHERE min_timestamp IS NOT NULL AND (is_gone_user OR passed_course) GROUP BY 1, 2
"""


def censored_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learners left out of training because their outcome is unknown."""
    t = load(spark, data_dir)
    now = t.events.select(F.max("timestamp")).scalar()
    p = prof.user_profile(t.events, t.submissions)
    return p.where(~F.col("is_gone_user") & ~F.col("passed_course")).select(
        "user_id",
        F.when(F.col("min_timestamp").isNotNull(), now - F.col("last_timestamp")).alias("idle_seconds"),
        "passed",
        F.col("min_timestamp").isNotNull().alias("has_events"),
    )


CENSORED_USERS_SQL = f"""
SELECT user_id,
       CASE WHEN min_timestamp IS NOT NULL THEN (SELECT max("timestamp") FROM step_events WHERE {_VALID}) - last_timestamp END AS idle_seconds,
       passed, min_timestamp IS NOT NULL AS has_events
FROM ({USER_PROFILE_SQL}) WHERE NOT is_gone_user AND NOT passed_course
"""


def early_features(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load(spark, data_dir)
    return feat.early_features(t.events, t.submissions)


_STARTS = f"""starts AS (SELECT user_id, min("timestamp") AS start FROM step_events WHERE {_VALID} GROUP BY user_id)"""

EARLY_FEATURES_SQL = f"""
WITH {_STARTS},
es AS (SELECT s.* FROM step_submissions s JOIN starts a USING (user_id)
       WHERE s."timestamp" IS NOT NULL AND s."timestamp" - a.start <= 259200),
sa AS (SELECT user_id, count(DISTINCT {_DAY})::BIGINT AS days, count(DISTINCT step_id)::BIGINT AS steps_tried,
              count(*) FILTER (WHERE submission_status = 'correct')::BIGINT AS correct,
              count(*) FILTER (WHERE submission_status = 'wrong')::BIGINT AS wrong FROM es GROUP BY user_id),
ev AS (SELECT e.user_id, count(*)::BIGINT AS viewed FROM step_events e JOIN starts a USING (user_id)
       WHERE e."timestamp" IS NOT NULL AND e."timestamp" <= a.start + 259200 AND e.action = 'viewed' AND e.step_id IS NOT NULL
       GROUP BY e.user_id)
SELECT a.user_id, coalesce(days, 0)::BIGINT AS days, coalesce(steps_tried, 0)::BIGINT AS steps_tried,
       coalesce(correct, 0)::BIGINT AS correct, coalesce(wrong, 0)::BIGINT AS wrong,
       CASE WHEN coalesce(correct, 0) + coalesce(wrong, 0) = 0 THEN 0.0 ELSE correct / (correct + wrong) END AS correct_ratio,
       coalesce(viewed, 0)::BIGINT AS viewed
FROM starts a LEFT JOIN sa USING (user_id) LEFT JOIN ev USING (user_id)
"""


def training_set(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """The labelled early-feature table, written as a table and read back."""
    t = load(spark, data_dir)
    return materialize(feat.training_set(t.events, t.submissions, cfg), run_dir(spark, "training_set"))


TRAINING_SET_SQL = f"""
SELECT f.*, p.passed_course::INTEGER AS label
FROM ({EARLY_FEATURES_SQL}) f JOIN ({USER_PROFILE_SQL}) p USING (user_id)
WHERE p.is_gone_user OR p.passed_course
"""


def early_events(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = load(spark, data_dir).events
    return feat.early_events(ev).select("user_id", "step_id", "timestamp", "action", "window_end")


EARLY_EVENTS_SQL = f"""
WITH {_STARTS}
SELECT e.user_id, e.step_id, e."timestamp", e.action, a.start + 259200 AS window_end
FROM step_events e JOIN starts a USING (user_id) WHERE e."timestamp" <= a.start + 259200
"""


def early_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load(spark, data_dir)
    return feat.early_submissions(t.events, t.submissions).select(
        "user_id", "step_id", "timestamp", "submission_status", "offset_seconds"
    )


EARLY_SUBMISSIONS_SQL = f"""
WITH {_STARTS}
SELECT s.user_id, s.step_id, s."timestamp", s.submission_status, s."timestamp" - a.start AS offset_seconds
FROM step_submissions s JOIN starts a USING (user_id) WHERE s."timestamp" - a.start <= 259200
"""


def user_time_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.user_time_keys(load(spark, data_dir).events)


USER_TIME_KEYS_SQL = f"""
WITH {_STARTS}
SELECT e.user_id, e."timestamp", CAST(e.user_id AS VARCHAR) || '_' || CAST(e."timestamp" AS VARCHAR) AS user_time,
       CAST(e.user_id AS VARCHAR) || '_' || CAST(a.start + 259200 AS VARCHAR) AS threshold_key,
       e."timestamp" <= a.start + 259200 AS in_window
FROM step_events e JOIN starts a USING (user_id) WHERE e."timestamp" IS NOT NULL
"""


def window_day_check(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load(spark, data_dir)
    return feat.window_day_check(t.events, t.submissions)


WINDOW_DAY_CHECK_SQL = f"""
WITH {_STARTS},
e AS (SELECT e.user_id, count(DISTINCT {_DAY}) AS n FROM step_events e JOIN starts a USING (user_id)
      WHERE e."timestamp" <= a.start + 259200 GROUP BY 1),
s AS (SELECT s.user_id, count(DISTINCT {_DAY}) AS n FROM step_submissions s JOIN starts a USING (user_id)
      WHERE s."timestamp" - a.start <= 259200 GROUP BY 1)
SELECT 'events' AS log_name, coalesce(max(n), 0)::BIGINT AS max_days FROM e
UNION ALL SELECT 'submissions', coalesce(max(n), 0)::BIGINT FROM s
"""
