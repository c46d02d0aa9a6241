"""A folder of tables that changes one committed version at a time.

Each merge writes every table of the store as a new version folder and then
records a commit naming the version and the batch it merged. Readers only
see committed versions, and a batch that is already recorded is skipped, so
a job that stops between writing and recording, and is run again, counts
nothing twice. Nothing is ever overwritten in place.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnflow.sources import fs


def path_exists(spark: SparkSession, path: str) -> bool:
    return fs.exists(spark, path)


class VersionedStore:
    """Tables under ``root``: ``root/v<version>-<attempt>/<table>`` plus a commit record per version.

    Every write goes to a new attempt folder, so nothing written before is
    ever replaced; the commit record names the attempt that counts.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _commits(self) -> list[tuple[int, str, str]]:
        path = f"{self.root}/_commits"
        if not path_exists(self.spark, path):
            return []
        rows = (
            self.spark.read.schema("version long, batch string, folder string")
            .option("recursiveFileLookup", "true")
            .json(path)
            .collect()
        )
        return sorted((int(r["version"]), r["batch"], r["folder"]) for r in rows)

    def version(self) -> int:
        commits = self._commits()
        return commits[-1][0] if commits else 0

    def batches(self) -> set[str]:
        return {b for _, b, _ in self._commits()}

    def has_batch(self, batch: str) -> bool:
        return str(batch) in self.batches()

    def read(self, table: str) -> DataFrame | None:
        commits = self._commits()
        if not commits:
            return None
        path = f"{self.root}/{commits[-1][2]}/{table}"
        return self.spark.read.parquet(path) if path_exists(self.spark, path) else None

    def commit(self, tables: dict[str, DataFrame], batch: str) -> bool:
        """Write ``tables`` as the next version and record ``batch``; False if it was merged already."""
        commits = self._commits()
        if str(batch) in {b for _, b, _ in commits}:
            return False
        v = (commits[-1][0] if commits else 0) + 1
        folder = f"v{v:08d}-{uuid.uuid4().hex[:12]}"
        for name, df in tables.items():
            df.write.parquet(f"{self.root}/{folder}/{name}")
        record = self.spark.createDataFrame([(v, str(batch), folder)], "version long, batch string, folder string")
        record.coalesce(1).write.json(f"{self.root}/_commits/{v:08d}-{uuid.uuid4().hex[:12]}")
        return True


def append_batch(df: DataFrame, root: str, batch: str) -> None:
    """Write one batch of rows under ``root``, once: a batch already written completely is left as it is."""
    spark = df.sparkSession
    root = root.rstrip("/")
    if any(name.split("-")[0] == f"batch={batch}" and fs.complete(spark, f"{root}/{name}") for name in fs.child_dirs(spark, root)):
        return
    df.write.parquet(f"{root}/batch={batch}-{uuid.uuid4().hex[:12]}")


def read_batches(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """All batches written with ``append_batch``, one complete attempt per batch (empty if none)."""
    root = root.rstrip("/")
    chosen: dict[str, str] = {}
    for name in fs.child_dirs(spark, root):
        key = name.split("-")[0]
        if key not in chosen and fs.complete(spark, f"{root}/{name}"):
            chosen[key] = f"{root}/{name}"
    if not chosen:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*chosen.values())


def read_batch(spark: SparkSession, root: str, batch: str, schema: str) -> DataFrame:
    """The complete attempt of one batch."""
    root = root.rstrip("/")
    for name in fs.child_dirs(spark, root):
        if name.split("-")[0] == f"batch={batch}" and fs.complete(spark, f"{root}/{name}"):
            return spark.read.schema(schema).parquet(f"{root}/{name}")
    return spark.createDataFrame([], schema)
