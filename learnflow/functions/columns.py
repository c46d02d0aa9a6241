"""Scalar column expressions.

All of them are built-in Spark expressions, so they stay inside whole-stage
codegen. Time conversions never go through the session time zone: the logs
store UTC epoch seconds and the results are zone-less.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_to_ntz(seconds: str | Column) -> Column:
    """Epoch seconds as a zone-less date-time (TIMESTAMP_NTZ), the same in every session zone."""
    return F.timestamp_add("SECOND", _col(seconds), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def epoch_day(seconds: str | Column) -> Column:
    """The UTC calendar date of epoch seconds."""
    return F.date_from_unix_date(F.floor(_col(seconds) / SECONDS_PER_DAY).cast("int"))


def ratio_or(num: str | Column, den: str | Column, default: float | None = 0.0) -> Column:
    """``num / den`` as a double, or ``default`` when ``den`` is zero or NULL."""
    q = F.try_divide(_col(num).cast("double"), _col(den).cast("double"))
    return q if default is None else F.coalesce(q, F.lit(float(default)))


def share(flag: str | Column) -> Column:
    """Aggregate: fraction of rows where ``flag`` is true (NULL on no rows)."""
    return F.avg(_col(flag).cast("double"))


def user_time_key(user: str | Column, seconds: str | Column) -> Column:
    """Text key ``"<user>_<seconds>"`` in plain decimal."""
    return F.concat_ws("_", _col(user).cast("string"), _col(seconds).cast("string"))
