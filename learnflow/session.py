"""Session helpers: where jobs write their tables, and a local session for tests.

Jobs that persist tables (clean logs, profiles, feature tables, streaming
checkpoints) write below the folder the cluster names in
``spark.checkpoint.dir``. Only a local session without that setting gets a
fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_FALLBACK: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    Reads ``spark.checkpoint.dir`` from the session. A local-mode session
    without it gets one temporary folder per application; a cluster session
    without it is an error, since a machine-local folder would not survive
    the loss of an executor.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    app = sc.applicationId
    if app in _FALLBACK:
        return _FALLBACK[app]
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running learnflow jobs")
    root = tempfile.mkdtemp(prefix="learnflow-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root + "/rdd")
    _FALLBACK[app] = root
    return root


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job``; never reused, so nothing is overwritten."""
    return f"{checkpoint_root(spark)}/learnflow/{job}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and read it back, cutting the lineage.

    A written table survives executor loss, unlike cached blocks.
    """
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def local_session(checkpoint_dir: str | None = None, cores: int = 8, partitions: int = 8) -> SparkSession:
    """A local session configured the way the tests and the bench expect."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("learnflow")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint of ``df`` into the checkpoint folder, computing it once.

    A checkpoint writes its files in a second job after the first; caching
    the rows for that moment keeps the second job from recomputing them.
    """
    checkpoint_root(df.sparkSession)
    cached = df.persist()
    out = cached.checkpoint()
    cached.unpersist()
    return out
