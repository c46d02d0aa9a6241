"""Loading the three course tables from a folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from learnflow.sources import read_course_steps, read_events, read_submissions, valid_rows


@dataclass(frozen=True)
class CourseTables:
    raw_events: DataFrame
    raw_submissions: DataFrame
    course_steps: DataFrame

    @property
    def events(self) -> DataFrame:
        """Valid action-log rows (learner and time present); copies kept."""
        return valid_rows(self.raw_events)

    @property
    def submissions(self) -> DataFrame:
        """Valid answer-log rows; copies kept."""
        return valid_rows(self.raw_submissions)


def load(spark: SparkSession, data_dir: str) -> CourseTables:
    d = data_dir.rstrip("/")
    return CourseTables(
        raw_events=read_events(spark, f"{d}/step_events.parquet"),
        raw_submissions=read_submissions(spark, f"{d}/step_submissions.parquet"),
        course_steps=read_course_steps(spark, f"{d}/course_steps.parquet"),
    )
