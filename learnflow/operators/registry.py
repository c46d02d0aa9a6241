"""Stored results of expensive, deterministic steps, keyed by the content of their input.

A grid search over hundreds of fits gives the same ranking for the same
training rows, grid and seed. Its result is written under the shared
checkpoint folder with a key made of a content fingerprint of the input
(computed by Spark: row count and an order-independent sum of row hashes)
and the settings, so later jobs in the same deployment reuse it.
"""

from __future__ import annotations

import hashlib
import json
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnflow.session import checkpoint_root
from learnflow.sources import fs


def fingerprint(df: DataFrame) -> str:
    """Order- and partitioning-independent digest of a DataFrame's rows."""
    cols = sorted(df.columns)
    row = df.select(F.xxhash64(*[F.col(c) for c in cols]).alias("h")).agg(
        F.count("*").alias("n"),
        F.sum(F.col("h").cast("decimal(38,0)")).alias("s"),
        F.sum(F.col("h").bitwiseAND(F.lit(0xFFFF)).cast("decimal(38,0)")).alias("s2"),
    ).first()
    return hashlib.sha1(f"{cols}|{row['n']}|{row['s']}|{row['s2']}".encode()).hexdigest()[:16]


def cached(name: str, source: DataFrame, settings: dict, compute) -> DataFrame:
    """``compute()`` written once per (input content, settings) and read back afterwards.

    Each computation writes a fresh attempt folder; the first complete one is used.
    """
    spark = source.sparkSession
    key = hashlib.sha1(json.dumps(settings, sort_keys=True, default=str).encode()).hexdigest()[:12]
    base = f"{checkpoint_root(spark)}/learnflow/registry/{name}-{fingerprint(source)}-{key}"
    for attempt in fs.child_dirs(spark, base):
        if fs.complete(spark, f"{base}/{attempt}"):
            return spark.read.parquet(f"{base}/{attempt}")
    path = f"{base}/{uuid.uuid4().hex[:12]}"
    compute().write.parquet(path)
    return spark.read.parquet(path)
