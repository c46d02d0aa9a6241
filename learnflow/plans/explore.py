"""Loading, validation and exploration jobs over the two logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from learnflow.operators import activity, approx, quality, stats
from learnflow.operators.stats import count_where
from learnflow.plans.tables import load
from learnflow.session import run_dir
from learnflow.sources import (
    EVENT_COLUMNS,
    SUBMISSION_COLUMNS,
    ingest,
    read_csv_log,
    write_csv_log,
)

# DuckDB expressions for the UTC day and zone-less date-time of epoch seconds.
_DAY = "(DATE '1970-01-01' + CAST(floor(\"timestamp\" / 86400) AS INTEGER))"
_DATE = "make_timestamp(\"timestamp\" * 1000000)"
_VALID = "user_id IS NOT NULL AND \"timestamp\" IS NOT NULL"


def ingest_step_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, validated action log with ``date`` and ``day``; bad rows go to a quarantine table."""
    return ingest(load(spark, data_dir).raw_events, run_dir(spark, "step_events"))


def ingest_step_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, validated answer log with ``date`` and ``day``; bad rows go to a quarantine table."""
    return ingest(load(spark, data_dir).raw_submissions, run_dir(spark, "step_submissions"))


INGEST_STEP_EVENTS_SQL = f"""
SELECT user_id, step_id, "timestamp", action, {_DATE} AS date, {_DAY} AS day
FROM step_events WHERE {_VALID}
"""

INGEST_STEP_SUBMISSIONS_SQL = f"""
SELECT user_id, step_id, "timestamp", submission_status, {_DATE} AS date, {_DAY} AS day
FROM step_submissions WHERE {_VALID}
"""


def log_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load(spark, data_dir)
    return quality.log_summary({"step_events": t.raw_events, "step_submissions": t.raw_submissions})


LOG_SUMMARY_SQL = f"""
SELECT 'step_events' AS log_name, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE {_VALID})::BIGINT AS valid_rows,
       4 AS column_count, min("timestamp") FILTER (WHERE {_VALID}) AS first_timestamp,
       max("timestamp") FILTER (WHERE {_VALID}) AS last_timestamp,
       count(DISTINCT user_id) FILTER (WHERE {_VALID})::BIGINT AS users
FROM step_events
UNION ALL
SELECT 'step_submissions', count(*)::BIGINT, count(*) FILTER (WHERE {_VALID})::BIGINT, 4,
       min("timestamp") FILTER (WHERE {_VALID}), max("timestamp") FILTER (WHERE {_VALID}),
       count(DISTINCT user_id) FILTER (WHERE {_VALID})::BIGINT
FROM step_submissions
"""


def log_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dirty-row counts of both logs, also written beside the clean logs."""
    t = load(spark, data_dir)
    report = quality.quality_report(
        {"step_events": t.raw_events, "step_submissions": t.raw_submissions}, t.course_steps
    )
    path = run_dir(spark, "log_quality_report")
    report.coalesce(1).write.parquet(path)
    return spark.read.parquet(path)


def _quality_sql(log: str, value: str, known: str) -> str:
    return f"""
SELECT '{log}' AS log_name, issue, rows::BIGINT AS rows FROM (
  SELECT
    count(*) FILTER (WHERE user_id IS NULL) AS null_user_id,
    count(*) FILTER (WHERE "timestamp" IS NULL) AS null_timestamp,
    count(*) FILTER (WHERE step_id IS NULL) AS null_step_id,
    count(*) FILTER (WHERE {value} IS NULL) AS null_value,
    count(*) FILTER (WHERE {value} IS NOT NULL AND {value} NOT IN ({known})) AS unknown_value,
    count(*) FILTER (WHERE step_id IS NOT NULL AND step_id NOT IN (SELECT step_id FROM course_steps)) AS unknown_step,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {log})) AS extra_copy
  FROM {log}
) UNPIVOT (rows FOR issue IN (null_user_id, null_timestamp, null_step_id, null_value, unknown_value, unknown_step, extra_copy))
"""


LOG_QUALITY_REPORT_SQL = (
    _quality_sql("step_events", "action", "'discovered', 'viewed', 'passed'")
    + "UNION ALL"
    + _quality_sql("step_submissions", "submission_status", "'correct', 'wrong'")
)


def action_values(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load(spark, data_dir)
    return quality.value_inventory({"step_events": t.raw_events, "step_submissions": t.raw_submissions})


ACTION_VALUES_SQL = """
SELECT 'step_events' AS log_name, action AS value, count(*)::BIGINT AS rows, length(action)::INTEGER AS value_length,
       action IN ('discovered', 'viewed', 'passed') AS known
FROM step_events WHERE action IS NOT NULL GROUP BY action
UNION ALL
SELECT 'step_submissions', submission_status, count(*)::BIGINT, length(submission_status)::INTEGER,
       submission_status IN ('correct', 'wrong')
FROM step_submissions WHERE submission_status IS NOT NULL GROUP BY submission_status
"""


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.daily_active_users(load(spark, data_dir).events)


DAILY_ACTIVE_USERS_SQL = f"""
SELECT {_DAY} AS day, count(DISTINCT user_id)::BIGINT AS users FROM step_events WHERE {_VALID} GROUP BY 1
"""


def action_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.value_counts_per_user(load(spark, data_dir).events, "action", "events", counted="step_id")


ACTION_PIVOT_SQL = f"""
SELECT user_id, action, count(step_id)::BIGINT AS events FROM step_events
WHERE {_VALID} AND action IS NOT NULL GROUP BY user_id, action
"""


def status_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.value_counts_per_user(
        load(spark, data_dir).submissions, "submission_status", "answers", counted="step_id"
    )


STATUS_PIVOT_SQL = f"""
SELECT user_id, submission_status, count(step_id)::BIGINT AS answers FROM step_submissions
WHERE {_VALID} AND submission_status IS NOT NULL GROUP BY user_id, submission_status
"""


def daily_first_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.daily_first_visits(load(spark, data_dir).events)


DAILY_FIRST_VISITS_SQL = f"""
SELECT user_id, {_DAY} AS day, min("timestamp") AS first_timestamp FROM step_events WHERE {_VALID} GROUP BY 1, 2
"""


def visit_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.visit_arrays(load(spark, data_dir).events)


VISIT_ARRAYS_SQL = f"""
SELECT user_id, list(first_timestamp ORDER BY first_timestamp) AS visits, count(*)::INTEGER AS visit_days
FROM ({DAILY_FIRST_VISITS_SQL}) GROUP BY user_id
"""


def visit_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.visit_gaps(load(spark, data_dir).events)


VISIT_GAPS_SQL = f"""
SELECT user_id, day, gap_days FROM (
  SELECT user_id, day,
         (first_timestamp - lag(first_timestamp) OVER (PARTITION BY user_id ORDER BY day)) / 86400.0 AS gap_days
  FROM ({DAILY_FIRST_VISITS_SQL})
) WHERE gap_days IS NOT NULL
"""


def visit_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time span of the log, number of visit gaps and their 0.90 and 0.95 quantiles in days."""
    events = load(spark, data_dir).events
    span = activity.time_span(events).first()
    # Reused by the count and the three quantile passes.
    gaps = activity.visit_gaps(events).persist()
    n = gaps.count()
    q = stats.exact_quantiles(gaps, "gap_days", [0.9, 0.95])
    gaps.unpersist()
    schema = T.StructType(
        [
            T.StructField("first_timestamp", T.LongType()),
            T.StructField("last_timestamp", T.LongType()),
            T.StructField("gap_count", T.LongType()),
            T.StructField("p90_days", T.DoubleType()),
            T.StructField("p95_days", T.DoubleType()),
        ]
    )
    row = (span["first_timestamp"], span["last_timestamp"], n, q[0.9], q[0.95])
    return spark.createDataFrame([row], schema)


VISIT_GAP_REPORT_SQL = f"""
SELECT (SELECT min("timestamp") FROM step_events WHERE {_VALID}) AS first_timestamp,
       (SELECT max("timestamp") FROM step_events WHERE {_VALID}) AS last_timestamp,
       count(*)::BIGINT AS gap_count,
       quantile_cont(gap_days, 0.9) AS p90_days,
       quantile_cont(gap_days, 0.95) AS p95_days
FROM ({VISIT_GAPS_SQL})
"""


def gap_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    gaps = activity.visit_gaps(load(spark, data_dir).events).where(F.col("gap_days") < 200)
    return stats.histogram(gaps, "gap_days", 10, "gaps")


def _histogram_sql(values_sql: str, count_col: str) -> str:
    return f"""
WITH v AS ({values_sql}),
r AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM v),
g AS (SELECT CAST(b AS INTEGER) AS bin, lo + (b - 1) * (hi - lo) / 10.0 AS lower,
             CASE WHEN b = 10 THEN hi ELSE lo + b * (hi - lo) / 10.0 END AS upper, lo, hi
      FROM r, range(1, 11) t(b) WHERE lo IS NOT NULL),
c AS (SELECT CAST(least(floor((x - lo) / ((hi - lo) / 10.0)) + 1, 10) AS INTEGER) AS bin, count(*) AS n FROM v, r GROUP BY 1)
SELECT g.bin, g.lower, g.upper, coalesce(c.n, 0)::BIGINT AS {count_col} FROM g LEFT JOIN c ON g.bin = c.bin
"""


GAP_HISTOGRAM_SQL = _histogram_sql(f"SELECT gap_days AS x FROM ({VISIT_GAPS_SQL}) WHERE gap_days < 200", "gaps")


def discovered_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    events = load(spark, data_dir).events
    per_user = events.groupBy("user_id").agg(
        count_where((F.col("action") == "discovered") & F.col("step_id").isNotNull()).alias("discovered")
    )
    return stats.histogram(per_user, "discovered", 10, "users")


DISCOVERED_HISTOGRAM_SQL = _histogram_sql(
    f"""SELECT count(*) FILTER (WHERE action = 'discovered' AND step_id IS NOT NULL)::DOUBLE AS x
        FROM step_events WHERE {_VALID} GROUP BY user_id""",
    "users",
)


def gap_threshold_sweep(spark: SparkSession, data_dir: str, max_days: int = 90) -> DataFrame:
    """For timeouts of 1 to ``max_days`` days: share of gaps longer, and learners idle longer.

    Each gap and each learner is reduced to the largest whole-day timeout it
    exceeds, so the per-timeout totals come from a table of ``max_days + 1``
    rows whatever the data size.
    """
    events = load(spark, data_dir).events
    now = activity.latest_time(events)

    def exceeded(x):
        return F.least(F.greatest(F.ceil(x) - 1, F.lit(0)), F.lit(max_days)).cast("int")

    gaps = activity.visit_gaps(events).groupBy(exceeded(F.col("gap_days")).alias("m")).agg(F.count("*").alias("g"))
    idle = (
        events.groupBy("user_id").agg(F.max("timestamp").alias("last"))
        .select(exceeded((now - F.col("last")) / 86400.0).alias("m"))
        .groupBy("m").agg(F.count("*").alias("u"))
    )
    grid = spark.range(0, max_days + 1).select(F.col("id").cast("int").alias("m"))
    # The grid has max_days + 1 rows, so this window runs over a fixed-size table.
    w = Window.orderBy(F.col("m").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    table = (
        grid.join(gaps, "m", "left").join(idle, "m", "left")
        .select("m", F.coalesce("g", F.lit(0)).alias("g"), F.coalesce("u", F.lit(0)).alias("u"))
        .withColumns({"gaps_over": F.sum("g").over(w), "users_over": F.sum("u").over(w)})
    )
    totals = table.agg(F.sum("g").alias("n_gaps"), F.sum("u").alias("n_users"))
    n_gaps = totals.select("n_gaps").scalar()
    n_users = totals.select("n_users").scalar()
    return table.where(F.col("m") >= 1).select(
        F.col("m").alias("threshold_days"),
        F.try_divide(F.col("gaps_over").cast("double"), n_gaps.cast("double")).alias("gap_share"),
        F.col("users_over").cast("bigint").alias("gone_users"),
        F.try_divide(F.col("users_over").cast("double"), n_users.cast("double")).alias("gone_share"),
    )


GAP_THRESHOLD_SWEEP_SQL = f"""
WITH g AS ({VISIT_GAPS_SQL}),
e AS (SELECT * FROM step_events WHERE {_VALID}),
lastt AS (SELECT user_id, max("timestamp") AS last FROM e GROUP BY user_id),
nw AS (SELECT max("timestamp") AS now FROM e)
SELECT CAST(t AS INTEGER) AS threshold_days,
       (SELECT CASE WHEN count(*) = 0 THEN NULL ELSE count(*) FILTER (WHERE gap_days > t) / count(*) END FROM g) AS gap_share,
       (SELECT count(*) FILTER (WHERE now - last > t * 86400) FROM lastt, nw)::BIGINT AS gone_users,
       (SELECT count(*) FILTER (WHERE now - last > t * 86400) / count(*) FROM lastt, nw) AS gone_share
FROM range(1, 91) r(t)
"""

_ORDER = ["timestamp", "user_id", "step_id", "action"]


def log_head(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    return stats.preview(load(spark, data_dir).raw_events, _ORDER, n)


def log_tail(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    return stats.preview(load(spark, data_dir).raw_events, _ORDER, n, last=True)


LOG_HEAD_SQL = """
SELECT user_id, step_id, "timestamp", action FROM step_events
ORDER BY "timestamp" NULLS LAST, user_id NULLS LAST, step_id NULLS LAST, action COLLATE "C" NULLS LAST LIMIT 5
"""

LOG_TAIL_SQL = """
SELECT user_id, step_id, "timestamp", action FROM step_events
ORDER BY "timestamp" DESC NULLS LAST, user_id DESC NULLS LAST, step_id DESC NULLS LAST, action COLLATE "C" DESC NULLS LAST LIMIT 5
"""


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both logs as header CSV folders, read them back by name and return the action log."""
    t = load(spark, data_dir)
    out = run_dir(spark, "csv_export")
    write_csv_log(t.raw_events, f"{out}/step_events")
    write_csv_log(t.raw_submissions, f"{out}/step_submissions")
    read_csv_log(spark, f"{out}/step_submissions", SUBMISSION_COLUMNS)
    return read_csv_log(spark, f"{out}/step_events", EVENT_COLUMNS)


CSV_EXPORT_SQL = 'SELECT user_id, step_id, "timestamp", action FROM step_events'


def approx_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily distinct learners estimated with a fixed-size sketch per day."""
    return approx.daily_active_users(load(spark, data_dir).events)


def approx_step_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct learners per step, estimated with a fixed-size sketch per step."""
    return approx.step_reach(load(spark, data_dir).events)


def approx_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visit-gap quantiles at 0.5, 0.9, 0.95 and 0.99 from one sketch pass over all gaps."""
    gaps = activity.visit_gaps(load(spark, data_dir).events)
    return approx.quantiles(gaps, "gap_days", [0.5, 0.9, 0.95, 0.99], count_col="gap_count")
