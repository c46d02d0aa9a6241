"""Readers and writers for the course logs and the course catalogue."""

from learnflow.sources.logs import (
    EVENT_COLUMNS,
    SUBMISSION_COLUMNS,
    ingest,
    read_course_steps,
    read_events,
    read_log,
    read_submissions,
    split_valid,
    valid_rows,
    with_time,
)
from learnflow.sources.csv_io import read_csv_log, write_csv_log

__all__ = [
    "EVENT_COLUMNS",
    "SUBMISSION_COLUMNS",
    "ingest",
    "read_course_steps",
    "read_csv_log",
    "read_events",
    "read_log",
    "read_submissions",
    "split_valid",
    "valid_rows",
    "with_time",
    "write_csv_log",
]
