"""Prepare a training corpus: drop toxic texts and duplicates, mix the sources, and encode what is left.

``STAGES`` lists the steps in order. Each takes (spark, docs, data_dir) and
decides over all documents that the step before it kept; its result is
written before the next one starts.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from learnflow.llm import bpe
from learnflow.llm.exact_duplicates import exact_duplicates
from learnflow.llm.near_duplicates import near_duplicates
from learnflow.llm.source_mix import source_mix
from learnflow.llm.toxicity import toxicity
from learnflow.operators.joins import attach, small_side
from learnflow.session import materialize, run_dir

#: Texts whose shingle sets are at least this similar are near copies.
NEAR = 0.8
#: Texts that a Python worker gets at once while a stage runs, and words that the encoder remembers: what one stage leaves in memory is missing in the next.
BATCH_ROWS = 500
REMEMBERED_WORDS = 100_000
#: Marks the column that numbers the rows, whatever its name.
MARK = "numbers_rows"


def _in_small_batches(stage: Callable) -> Callable:
    """``stage`` with small batches for Python workers; the session's own setting is back afterwards."""

    @wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        key = "spark.sql.execution.arrow.maxRecordsPerBatch"
        before = spark.conf.get(key)
        spark.conf.set(key, BATCH_ROWS)
        try:
            return stage(spark, docs, data_dir)
        finally:
            spark.conf.set(key, before)

    return run


def _numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a number of its own for each row, written so that it stays the same, and the name of that column.

    A doc_id may be NULL or stand in several rows, so the stages decide and join by this number.
    """
    for field in docs.schema:
        if field.metadata.get(MARK):
            return docs, field.name
    row = "_row"
    while row in docs.columns:
        row += "_"
    number = F.monotonically_increasing_id().alias(row, metadata={MARK: True})
    return materialize(docs.select("*", number), run_dir(docs.sparkSession, "numbered")), row


def _one_of_each(docs: DataFrame, row: str, groups: DataFrame, best: Column) -> DataFrame:
    """``docs`` with only the ``best`` row of each ``_group``; rows that ``groups`` doesn't name stay."""
    folder = run_dir(docs.sparkSession, "kept")
    members = materialize(groups.join(docs.select(row, "doc_id"), row), f"{folder}/members")
    kept = materialize(members.groupBy("_group").agg(best.alias("_best"), F.count("*").alias("n")).where("n > 1"), f"{folder}/best")
    rest = materialize(attach(members, kept, ["_group"], "n", "inner").where(F.col("_best") != F.col(row)).select(row), f"{folder}/rest")
    return docs.join(small_side(rest), row, "left_anti").select(docs.columns)


@_in_small_batches
def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity chain doesn't reject."""
    docs, row = _numbered(docs)
    found = toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet"), row)
    rejected = materialize(found.where("is_toxic").select(F.col("doc_id").alias(row)), run_dir(spark, "toxic"))
    return docs.join(small_side(rejected), row, "left_anti").select(docs.columns)


@_in_small_batches
def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each text, the one with the largest doc_id."""
    docs, row = _numbered(docs)
    groups = exact_duplicates(docs, doc_id=row).where("group_size > 1").select(F.col("doc_id").alias(row), F.col("keep_id").alias("_group"))
    return _one_of_each(docs, row, groups, F.max_by(row, F.struct("doc_id", row)))


@_in_small_batches
def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest doc_id."""
    docs, row = _numbered(docs)
    groups = near_duplicates(docs, NEAR, doc_id=row).select(F.col("doc_id").alias(row), F.col("component_id").alias("_group"))
    return _one_of_each(docs, row, groups, F.min_by(row, F.struct(F.col("doc_id").isNull(), "doc_id", row)))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document as often as the mix by source weights takes it."""
    docs, row = _numbered(docs)
    times = F.sequence(F.lit(1), (F.col("taken") / F.col("size")).cast("int"))
    taken = source_mix(docs, also=(row,)).where("taken > 0").select(row, F.explode(times).alias("time")).select(row)
    taken = small_side(materialize(taken, run_dir(spark, "mix")))
    return docs.join(taken, row).select([c for c in docs.columns if c != row])


def _ids(ids: np.ndarray, decode: bpe.Decoder) -> tuple[int, np.ndarray, int]:
    return len(ids), ids.astype(np.int32), len(decode(ids))


@_in_small_batches
def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, and the length of the text they decode to."""
    columns = "n_tokens long, ids array<int>, decoded_chars long"
    return materialize(bpe.encode(docs, bpe.tokenizer_file(), columns, _ids, remember=REMEMBERED_WORDS), run_dir(spark, "encoded"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("source mix", mix_sources),
    ("byte-pair encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table below ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = run_dir(spark, "corpus")
    for n, (_, stage) in enumerate(STAGES):
        docs = materialize(stage(spark, docs, data_dir), f"{folder}/{n}")
    return docs
