"""Jobs that judge the forecast: retention, past rankings, window lengths, drift and feature importance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnflow.config import DEFAULT, Config
from learnflow.operators import features as feat
from learnflow.operators import forecasting, retention, sampling
from learnflow.operators import profile as prof
from learnflow.plans.course import COMPLETION_TIME_SQL
from learnflow.plans.profiling import EARLY_FEATURES_SQL, TRAINING_SET_SQL, USER_PROFILE_SQL, training_set
from learnflow.plans.tables import load
from learnflow.session import materialize, run_dir


def retention_curve(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """Share of learners still on the course by days since their first action; active learners and finishers are censored, not dropped."""
    return retention.retention_curve(retention.stays(load(spark, data_dir).events, cfg))


RETENTION_CURVE_SQL = f"""
WITH p AS ({USER_PROFILE_SQL}),
c AS ({COMPLETION_TIME_SQL}),
s AS (SELECT CAST(floor((coalesce(c.completed_at, p.last_timestamp) - p.min_timestamp) / 86400) AS BIGINT) AS days,
             p.is_gone_user AND NOT p.passed_course AS gone
      FROM p LEFT JOIN c USING (user_id) WHERE p.min_timestamp IS NOT NULL),
d AS (SELECT days, count(*) AS users, count(*) FILTER (WHERE gone) AS leavers FROM s GROUP BY days),
r AS (SELECT *, sum(users) OVER (ORDER BY days DESC) AS at_risk FROM d)
SELECT days, at_risk::BIGINT AS at_risk, leavers::BIGINT AS leavers, (users - leavers)::BIGINT AS censored,
       product(1 - leavers / at_risk) OVER (ORDER BY days) AS retained_share
FROM r
"""


def risk_backtest(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """The risk ranking replayed at every past month start, with only what was known then, and how well it told who would finish."""
    t = load(spark, data_dir)
    return forecasting.backtest(t.events, t.submissions, training_set(spark, data_dir, cfg), cfg)


def window_length_sweep(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """Forecast quality for windows of 1 to 14 days, and the share of leavers that each window would miss."""
    t = load(spark, data_dir)
    sides = sampling.split(training_set(spark, data_dir, cfg), cfg.test_fraction, cfg.seed).select("user_id", "label", "side")
    sides = materialize(sides, run_dir(spark, "sweep-sides"))
    return forecasting.window_lengths(t.events, t.submissions, prof.user_profile(t.events, t.submissions, cfg), sides, cfg=cfg)


def feature_drift(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """Per start month and feature, the mean and the distance from the training set's distribution: large ones call for a new fit."""
    t = load(spark, data_dir)
    now = t.events.select(F.max("timestamp")).scalar()
    features = feat.early_features(t.events, t.submissions, cfg)
    return forecasting.feature_drift(features, feat.starts(t.events), now, training_set(spark, data_dir, cfg), cfg)


_FEATURES = ("days", "steps_tried", "correct", "wrong", "correct_ratio", "viewed")
_LONG = " UNION ALL ".join(f"SELECT {{keep}}'{f}' AS feature, CAST({f} AS DOUBLE) AS x FROM {{rows}}" for f in _FEATURES)
FEATURE_DRIFT_SQL = f"""
WITH p AS ({USER_PROFILE_SQL}),
f AS (SELECT f.*, CAST(date_trunc('month', make_timestamp(p.min_timestamp * 1000000)) AS DATE) AS cohort_month
      FROM ({EARLY_FEATURES_SQL}) f JOIN p USING (user_id) WHERE p.min_timestamp + 259200 < (SELECT max(last_timestamp) FROM p)),
t AS ({TRAINING_SET_SQL}),
a AS ({_LONG.format(keep="cohort_month, ", rows="f")}),
b AS ({_LONG.format(keep="", rows="t")}),
m AS (SELECT cohort_month, feature, count(*) AS users, avg(x) AS mean_value FROM a GROUP BY 1, 2),
xs AS (SELECT DISTINCT feature, x FROM (SELECT feature, x FROM a UNION ALL SELECT feature, x FROM b)),
bs AS (SELECT xs.feature, xs.x, count(*) FILTER (WHERE b.x <= xs.x) / count(*) AS upto FROM xs JOIN b ON b.feature = xs.feature GROUP BY 1, 2),
gaps AS (SELECT a.cohort_month, bs.feature, abs(count(*) FILTER (WHERE a.x <= bs.x) / count(*) - any_value(bs.upto)) AS gap
         FROM bs JOIN a ON a.feature = bs.feature GROUP BY a.cohort_month, bs.feature, bs.x)
SELECT m.cohort_month, m.feature, m.users::BIGINT AS users, m.mean_value, max(gap) AS shift
FROM m LEFT JOIN gaps ON gaps.cohort_month = m.cohort_month AND gaps.feature = m.feature GROUP BY ALL
"""


def dropout_time_forecast(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """After how many days each learner will leave, learned from leavers and from all who stayed longer."""
    t = load(spark, data_dir)
    return retention.forecast_stay(retention.stays(t.events, cfg), feat.early_features(t.events, t.submissions, cfg), cfg.folds, cfg.seed)
