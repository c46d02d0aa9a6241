"""Jobs on how learners study: sessions, status over time, paths through the course, skill, and rolling activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnflow.config import DEFAULT, Config
from learnflow.operators import accounts, paths, rolling, sessions, skills
from learnflow.operators.course import completion_time
from learnflow.plans.course import COMPLETION_TIME_SQL
from learnflow.plans.profiling import training_set
from learnflow.plans.tables import load
from learnflow.session import run_dir

_E = "(SELECT * FROM step_events WHERE user_id IS NOT NULL AND \"timestamp\" IS NOT NULL)"


def learner_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Study sessions by idle time, with their length and amount of work."""
    return sessions.learner_sessions(load(spark, data_dir).events)


LEARNER_SESSIONS_SQL = f"""
WITH g AS (SELECT *, coalesce("timestamp" - lag("timestamp") OVER w > 1800, true) AS begins FROM {_E} WINDOW w AS (PARTITION BY user_id ORDER BY "timestamp")),
s AS (SELECT *, sum(begins::INTEGER) OVER (PARTITION BY user_id ORDER BY "timestamp") AS n FROM g)
SELECT user_id, min("timestamp") AS session_start, max("timestamp") AS session_end, max("timestamp") - min("timestamp") AS seconds,
       count(*)::BIGINT AS actions, count(DISTINCT step_id)::BIGINT AS steps
FROM s GROUP BY user_id, n
"""


def learner_status_history(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """When each learner was active, gone, back again or finished: shows how often learners counted as gone return."""
    events = load(spark, data_dir).events
    now = F.lit(cfg.now) if cfg.now is not None else events.select(F.max("timestamp")).scalar()
    return sessions.status_history(events, completion_time(events, cfg), now, cfg.dropout_seconds)


LEARNER_STATUS_HISTORY_SQL = f"""
WITH nw AS (SELECT max("timestamp") AS now FROM {_E}),
e AS (SELECT user_id, "timestamp" AS t, lead("timestamp") OVER (PARTITION BY user_id ORDER BY "timestamp") AS next FROM {_E}),
c AS ({COMPLETION_TIME_SQL}),
a AS (SELECT user_id, 'active' AS status, t AS a, least(t + 2592000, coalesce(next - 1, (SELECT now FROM nw))) AS b FROM e
      UNION ALL SELECT user_id, 'gone', t + 2592001, coalesce(next - 1, (SELECT now FROM nw)) FROM e),
r AS (SELECT a.user_id, status, a, least(b, coalesce(completed_at - 1, b)) AS b FROM a LEFT JOIN c USING (user_id)),
v AS (SELECT * FROM r WHERE a <= b UNION ALL SELECT user_id, 'finished', completed_at, (SELECT now FROM nw) FROM c),
m AS (SELECT *, coalesce(status <> lag(status) OVER (PARTITION BY user_id ORDER BY a), true) AS begins FROM v),
n AS (SELECT *, sum(begins::INTEGER) OVER (PARTITION BY user_id ORDER BY a) AS n FROM m)
SELECT user_id, any_value(status) AS status, min(a) AS from_timestamp, CASE WHEN max(b) < (SELECT now FROM nw) THEN max(b) END AS to_timestamp
FROM n GROUP BY user_id, n
"""


def dropout_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequences of failed steps that many learners go through before they leave, and how common each is among finishers."""
    return paths.dropout_paths(load(spark, data_dir).submissions, training_set(spark, data_dir))


def path_finish_chance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chance of finishing from each step, given the step before, worked out from how learners move on."""
    return paths.finish_chances(paths.step_moves(load(spark, data_dir).events, training_set(spark, data_dir)))


def skill_and_difficulty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learners' skill and steps' difficulty, rated together, so that a step isn't called hard because weak learners answer it."""
    return skills.skill_and_difficulty(load(spark, data_dir).submissions)


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learners active in the last 7 and 28 days, for every day, from one stored summary per day."""
    store = run_dir(spark, "day-summaries")
    rolling.add_day_summaries(load(spark, data_dir).events, store)
    return rolling.rolling_active_users(spark, store)


def unusual_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts that no single learner could produce, with the reasons, so that they can be kept out of training."""
    t = load(spark, data_dir)
    return accounts.unusual_accounts(t.events, t.submissions)
