"""Loading the action log, the answer log and the course catalogue.

Logs are read by column *name* and cast to declared types, so a file whose
columns come in another order, or carry extra columns, still loads the same
way. Rows without a learner or a time cannot be placed in any per-learner or
per-day result; ``split_valid`` sets them aside for a quarantine table instead
of dropping them silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnflow.functions import epoch_day, epoch_to_ntz

# Declared column types of the two logs and the catalogue, in output order.
EVENT_COLUMNS = {"user_id": "bigint", "step_id": "bigint", "timestamp": "bigint", "action": "string"}
SUBMISSION_COLUMNS = {
    "user_id": "bigint",
    "step_id": "bigint",
    "timestamp": "bigint",
    "submission_status": "string",
}
COURSE_STEP_COLUMNS = {
    "step_id": "bigint",
    "module_no": "int",
    "lesson_no": "int",
    "position": "int",
    "kind": "string",
    "title": "string",
    "published_at": "timestamp_ntz",
}


def _typed(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"log is missing columns {missing}; found {df.columns}")
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in columns.items()])


def read_log(spark: SparkSession, path: str, columns: dict[str, str], fmt: str = "parquet") -> DataFrame:
    """Read a log by column name and cast each column to its declared type."""
    if fmt == "csv":
        from learnflow.sources.csv_io import read_csv_log

        return read_csv_log(spark, path, columns)
    return _typed(spark.read.format(fmt).load(path), columns)


def read_events(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_log(spark, path, EVENT_COLUMNS, fmt)


def read_submissions(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_log(spark, path, SUBMISSION_COLUMNS, fmt)


def read_course_steps(spark: SparkSession, path: str) -> DataFrame:
    return _typed(spark.read.parquet(path), COURSE_STEP_COLUMNS)


def _valid_condition():
    return F.col("user_id").isNotNull() & F.col("timestamp").isNotNull()


def valid_rows(log: DataFrame) -> DataFrame:
    """Rows that name a learner and a time; copies are kept."""
    return log.where(_valid_condition())


def split_valid(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows, quarantined rows); together they are the input as a multiset."""
    ok = _valid_condition()
    return log.where(ok), log.where(~ok)


def with_time(log: DataFrame) -> DataFrame:
    """Add ``date`` (zone-less date-time) and ``day`` (UTC calendar date)."""
    return log.withColumns({"date": epoch_to_ntz("timestamp"), "day": epoch_day("timestamp")})


def ingest(log: DataFrame, out_dir: str) -> DataFrame:
    """Validate a typed log and write it as ``clean`` and ``quarantine`` Parquet tables.

    Returns the clean table, read back from where it was written. The clean
    rows carry the ``date`` and ``day`` columns.
    """
    clean, bad = split_valid(log)
    spark = log.sparkSession
    bad.write.parquet(f"{out_dir}/quarantine")
    with_time(clean).write.parquet(f"{out_dir}/clean")
    return spark.read.parquet(f"{out_dir}/clean")
