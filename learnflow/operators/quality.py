"""Load validation reports: row counts, dirty-row counts and the value inventory."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnflow.operators.joins import small_side
from learnflow.operators.stats import count_where

KNOWN_VALUES = {"action": ("discovered", "viewed", "passed"), "submission_status": ("correct", "wrong")}


def _value_column(log: DataFrame) -> str:
    return "action" if "action" in log.columns else "submission_status"


def log_summary(logs: dict[str, DataFrame]) -> DataFrame:
    """Per raw log: all rows, valid rows, column count, time span and learners of valid rows."""
    parts = []
    for name, log in logs.items():
        valid = F.col("user_id").isNotNull() & F.col("timestamp").isNotNull()
        parts.append(
            log.agg(
                F.count("*").alias("row_count"),
                count_where(valid).alias("valid_rows"),
                F.min(F.when(valid, F.col("timestamp"))).alias("first_timestamp"),
                F.max(F.when(valid, F.col("timestamp"))).alias("last_timestamp"),
                F.count_distinct(F.when(valid, F.col("user_id"))).alias("users"),
            ).select(
                F.lit(name).alias("log_name"),
                "row_count",
                "valid_rows",
                F.lit(len(log.columns)).alias("column_count"),
                "first_timestamp",
                "last_timestamp",
                "users",
            )
        )
    return reduce(DataFrame.unionByName, parts)


ISSUES = ["null_user_id", "null_timestamp", "null_step_id", "null_value", "unknown_value", "unknown_step", "extra_copy"]


def quality_report(logs: dict[str, DataFrame], course_steps: DataFrame) -> DataFrame:
    """Per (log, issue): rows with that issue, zero counts included; one row may have several."""
    catalogue = small_side(course_steps.select("step_id").distinct().withColumn("_known_step", F.lit(True)))
    parts = []
    for name, log in logs.items():
        value = _value_column(log)
        known = KNOWN_VALUES[value]
        flagged = log.join(catalogue, "step_id", "left")
        counts = flagged.agg(
            count_where(F.col("user_id").isNull()).alias("null_user_id"),
            count_where(F.col("timestamp").isNull()).alias("null_timestamp"),
            count_where(F.col("step_id").isNull()).alias("null_step_id"),
            count_where(F.col(value).isNull()).alias("null_value"),
            count_where(F.col(value).isNotNull() & ~F.col(value).isin(*known)).alias("unknown_value"),
            count_where(F.col("step_id").isNotNull() & F.col("_known_step").isNull()).alias("unknown_step"),
        )
        copies = (
            log.groupBy(*log.columns).agg(F.count("*").alias("n"))
            .agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("rows"))
            .select(F.lit("extra_copy").alias("issue"), "rows")
        )
        per_issue = counts.unpivot([], ISSUES[:-1], "issue", "rows").unionByName(copies)
        parts.append(
            per_issue.select(F.lit(name).alias("log_name"), "issue", F.col("rows").cast("bigint").alias("rows"))
        )
    return reduce(DataFrame.unionByName, parts)


def value_inventory(logs: dict[str, DataFrame]) -> DataFrame:
    """Distinct non-NULL action or status values per log, their frequency, length and whether counted."""
    parts = []
    for name, log in logs.items():
        value = _value_column(log)
        parts.append(
            log.where(F.col(value).isNotNull())
            .groupBy(F.col(value).alias("value"))
            .agg(F.count("*").alias("rows"))
            .select(
                F.lit(name).alias("log_name"),
                "value",
                "rows",
                F.char_length("value").alias("value_length"),
                F.col("value").isin(*KNOWN_VALUES[value]).alias("known"),
            )
        )
    return reduce(DataFrame.unionByName, parts)
