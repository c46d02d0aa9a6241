"""Binary files in any store that Spark reaches, written through its commit protocol.

Spark has a reader for whole binary files but no writer. Its text writer puts
each value's bytes down as they are and ends them with a separator, so a
format whose records may be followed by a fixed mark can be written with it:
tasks that fail or run twice leave no partial files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write(records: DataFrame, path: str, mark: str, per_file: int) -> None:
    """Write the binary column ``record`` with ``mark`` after every record.

    Each partition starts a new file after every ``per_file`` records, so files stay small enough to be read whole.
    """
    out = records.select(F.col("record").cast("string").alias("value"))
    out.write.option("lineSep", mark).option("maxRecordsPerFile", per_file).text(path)


def read(spark: SparkSession, path: str) -> DataFrame:
    """``part`` (the file's place in writing order) and ``content`` of each file below ``path``."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    number = [F.regexp_extract("path", p, 1).cast("long") for p in (r"part-(\d+)", r"-c(\d+)\.[^/]*$")]
    return files.select((number[0] * 1_000_000 + number[1]).alias("part"), "content")
