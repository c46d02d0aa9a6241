"""CSV export and import of the logs.

Values are written with a header row and every field quoted as needed, and an
empty unquoted field stands for NULL while an empty quoted field is the empty
string, so white space, commas, quotes, line breaks and non-ASCII text survive
the round trip exactly. Reading binds columns by header name, never by
position, then casts to the declared types.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "encoding": "UTF-8",
    "quoteAll": "false",
}


def write_csv_log(df: DataFrame, path: str) -> None:
    """Write ``df`` as a CSV folder with a header row."""
    df.write.options(**_OPTIONS, emptyValue='""').csv(path)


def read_csv_log(spark: SparkSession, path: str, columns: dict[str, str]) -> DataFrame:
    """Read a header CSV folder by column name, with declared types."""
    # Read as "", an empty string would pass for NULL, so it gets a mark that no text can hold by chance.
    empty = uuid.uuid4().hex
    raw = spark.read.options(**_OPTIONS, emptyValue=empty).option("inferSchema", "false").csv(path)
    missing = [c for c in columns if c not in raw.columns]
    if missing:
        raise ValueError(f"CSV at {path} lacks columns {missing}; header is {raw.columns}")
    value = lambda c: F.when(F.col(c) == empty, "").otherwise(F.col(c))
    return raw.select(*[value(c).cast(t).alias(c) for c, t in columns.items()])
