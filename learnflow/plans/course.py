"""Course-level jobs: funnel, difficulty, drop-out steps, cohorts, progress and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from learnflow.operators import course
from learnflow.operators import profile as prof
from learnflow.plans.profiling import USER_PROFILE_SQL
from learnflow.plans.tables import load

_VALID = "user_id IS NOT NULL AND \"timestamp\" IS NOT NULL"
_DAY = "(DATE '1970-01-01' + CAST(floor(\"timestamp\" / 86400) AS INTEGER))"
_E = f"(SELECT * FROM step_events WHERE {_VALID})"
_S = f"(SELECT * FROM step_submissions WHERE {_VALID})"
_STARTS = f"(SELECT user_id, min(\"timestamp\") AS start FROM step_events WHERE {_VALID} GROUP BY user_id)"


def step_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load(spark, data_dir)
    return course.step_funnel(t.events, t.course_steps)


STEP_FUNNEL_SQL = f"""
SELECT c.step_id, c.position, c.module_no,
       count(DISTINCT e.user_id) FILTER (WHERE e.action = 'discovered')::BIGINT AS discovered_users,
       count(DISTINCT e.user_id) FILTER (WHERE e.action = 'viewed')::BIGINT AS viewed_users,
       count(DISTINCT e.user_id) FILTER (WHERE e.action = 'passed')::BIGINT AS passed_users
FROM course_steps c LEFT JOIN {_E} e ON e.step_id = c.step_id
GROUP BY c.step_id, c.position, c.module_no
"""


def step_difficulty(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load(spark, data_dir)
    return course.step_difficulty(t.submissions, t.course_steps)


STEP_DIFFICULTY_SQL = f"""
SELECT step_id, count(DISTINCT user_id)::BIGINT AS users,
       count(*) FILTER (WHERE submission_status = 'correct')::BIGINT AS correct,
       count(*) FILTER (WHERE submission_status = 'wrong')::BIGINT AS wrong,
       (count(*) - count(*) FILTER (WHERE submission_status IN ('correct', 'wrong')))::BIGINT AS other_answers,
       CASE WHEN count(*) FILTER (WHERE submission_status IN ('correct', 'wrong')) = 0 THEN NULL
            ELSE count(*) FILTER (WHERE submission_status = 'wrong') / count(*) FILTER (WHERE submission_status IN ('correct', 'wrong')) END AS wrong_share,
       step_id IN (SELECT step_id FROM course_steps) AS in_catalogue
FROM {_S} GROUP BY step_id
"""


def dropout_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load(spark, data_dir)
    return course.dropout_steps(t.events, prof.user_profile(t.events, t.submissions), t.course_steps)


DROPOUT_STEPS_SQL = f"""
WITH p AS ({USER_PROFILE_SQL}),
l AS (SELECT user_id FROM p WHERE is_gone_user AND NOT passed_course AND min_timestamp IS NOT NULL),
last AS (SELECT user_id, arg_max(step_id, ("timestamp", step_id)) AS step_id FROM {_E} WHERE step_id IS NOT NULL GROUP BY user_id)
SELECT last.step_id, c.position, count(*)::BIGINT AS leavers
FROM last JOIN l USING (user_id) LEFT JOIN course_steps c ON c.step_id = last.step_id
GROUP BY last.step_id, c.position
"""


def cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return course.cohort_activity(load(spark, data_dir).events)


COHORT_ACTIVITY_SQL = f"""
WITH a AS (SELECT user_id, start, date_trunc('month', DATE '1970-01-01' + CAST(floor(start / 86400) AS INTEGER))::DATE AS cohort_month FROM {_STARTS}),
sz AS (SELECT cohort_month, count(*) AS cohort_users FROM a GROUP BY 1),
act AS (SELECT a.cohort_month, CAST(floor((e."timestamp" - a.start) / 604800) AS INTEGER) AS week, count(DISTINCT e.user_id) AS active_users
        FROM {_E} e JOIN a USING (user_id) WHERE floor((e."timestamp" - a.start) / 604800) BETWEEN 0 AND 12 GROUP BY 1, 2)
SELECT act.cohort_month, week, cohort_users::BIGINT AS cohort_users, active_users::BIGINT AS active_users,
       active_users / cohort_users AS active_share
FROM act JOIN sz USING (cohort_month)
"""


def module_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load(spark, data_dir)
    return course.module_progress(t.events, t.course_steps)


MODULE_PROGRESS_SQL = f"""
WITH ms AS (SELECT module_no, count(*) AS module_steps FROM course_steps GROUP BY 1)
SELECT e.user_id, c.module_no, count(DISTINCT e.step_id)::BIGINT AS passed_steps, ms.module_steps::BIGINT AS module_steps,
       count(DISTINCT e.step_id) / ms.module_steps AS share
FROM {_E} e JOIN course_steps c ON c.step_id = e.step_id JOIN ms ON ms.module_no = c.module_no
WHERE e.action = 'passed' GROUP BY e.user_id, c.module_no, ms.module_steps
"""


def completion_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return course.completion_time(load(spark, data_dir).events)


COMPLETION_TIME_SQL = f"""
WITH p AS (SELECT user_id, "timestamp", row_number() OVER (PARTITION BY user_id ORDER BY "timestamp") AS rn,
                  count(*) OVER (PARTITION BY user_id) AS n
           FROM {_E} WHERE action = 'passed' AND step_id IS NOT NULL)
SELECT p.user_id, a.start AS start_timestamp, p."timestamp" AS completed_at, p."timestamp" - a.start AS seconds,
       (p."timestamp" - a.start) / 86400.0 AS days
FROM p JOIN {_STARTS} a USING (user_id) WHERE p.n > 170 AND p.rn = 171
"""


def pre_start_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load(spark, data_dir)
    return course.pre_start_submissions(t.events, t.submissions)


PRE_START_SUBMISSIONS_SQL = f"""
SELECT s.user_id, count(*)::BIGINT AS answers, min(s."timestamp" - a.start) AS earliest_offset
FROM {_S} s JOIN {_STARTS} a USING (user_id) WHERE s."timestamp" < a.start GROUP BY s.user_id
"""


def unknown_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load(spark, data_dir)
    return course.unknown_steps(t.events, t.submissions, t.course_steps)


UNKNOWN_STEPS_SQL = f"""
WITH r AS (SELECT step_id, user_id, 1 AS e, 0 AS s FROM {_E} UNION ALL SELECT step_id, user_id, 0, 1 FROM {_S})
SELECT step_id, sum(e)::BIGINT AS event_rows, sum(s)::BIGINT AS submission_rows, count(DISTINCT user_id)::BIGINT AS users
FROM r WHERE step_id IS NOT NULL AND step_id NOT IN (SELECT step_id FROM course_steps) GROUP BY step_id
"""


def daily_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load(spark, data_dir)
    return course.daily_activity_summary(t.events, t.submissions)


DAILY_ACTIVITY_SUMMARY_SQL = f"""
WITH ev AS (SELECT {_DAY} AS day,
               count(*) FILTER (WHERE action = 'discovered' AND step_id IS NOT NULL) AS discovered,
               count(*) FILTER (WHERE action = 'viewed' AND step_id IS NOT NULL) AS viewed,
               count(*) FILTER (WHERE action = 'passed' AND step_id IS NOT NULL) AS passed,
               count(*) AS n FROM {_E} GROUP BY 1),
sb AS (SELECT {_DAY} AS day, count(*) FILTER (WHERE submission_status = 'correct') AS correct,
              count(*) FILTER (WHERE submission_status = 'wrong') AS wrong FROM {_S} GROUP BY 1),
nu AS (SELECT DATE '1970-01-01' + CAST(floor(start / 86400) AS INTEGER) AS day, count(*) AS new_users FROM {_STARTS} GROUP BY 1),
d AS (SELECT day FROM ev UNION SELECT day FROM sb UNION SELECT day FROM nu)
SELECT d.day, coalesce(discovered, 0)::BIGINT AS discovered, coalesce(viewed, 0)::BIGINT AS viewed,
       coalesce(passed, 0)::BIGINT AS passed, coalesce(n - discovered - viewed - passed, 0)::BIGINT AS other_events,
       coalesce(correct, 0)::BIGINT AS correct, coalesce(wrong, 0)::BIGINT AS wrong, coalesce(new_users, 0)::BIGINT AS new_users
FROM d LEFT JOIN ev USING (day) LEFT JOIN sb USING (day) LEFT JOIN nu USING (day)
"""


def module_dropout_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load(spark, data_dir)
    return course.module_dropout_funnel(t.events, prof.user_profile(t.events, t.submissions), t.course_steps)


MODULE_DROPOUT_FUNNEL_SQL = f"""
WITH r AS (SELECT c.module_no, count(DISTINCT e.user_id) AS reached_users
           FROM {_E} e JOIN course_steps c ON c.step_id = e.step_id GROUP BY c.module_no),
d AS (SELECT c.module_no, sum(leavers) AS leavers FROM ({DROPOUT_STEPS_SQL}) x JOIN course_steps c ON c.step_id = x.step_id GROUP BY c.module_no),
m AS (SELECT DISTINCT module_no FROM course_steps)
SELECT m.module_no, coalesce(reached_users, 0)::BIGINT AS reached_users, coalesce(leavers, 0)::BIGINT AS leavers,
       CASE WHEN coalesce(reached_users, 0) = 0 THEN NULL ELSE coalesce(leavers, 0) / reached_users END AS leaver_share
FROM m LEFT JOIN r USING (module_no) LEFT JOIN d USING (module_no)
"""
