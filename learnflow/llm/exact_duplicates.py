"""Exact duplicates by composable polynomial fingerprints, confirmed chunk by chunk.

A text in lower case (A to Z only) is cut into chunks of 64 KiB. Each chunk
has a polynomial hash modulo two primes; the hash of two joined parts is
``hash(left) * r ** length(right) + hash(right)``, so chunk hashes are worked
out independently and combined whatever the length of the text. Texts of
equal length and fingerprint are then compared: for each chunk number of a
group the smallest and the largest chunk must be the same bytes. Spark
compares within each task before the shuffle, so a group with a third of all
rows sends one row per task and chunk. Should two different texts ever share
a fingerprint, their group is told apart by SHA-256.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnflow.llm import texts
from learnflow.operators.joins import attach, small_side
from learnflow.session import materialize, run_dir

CHUNK_BYTES = 1 << 16
PRIMES = (2_147_483_647, 2_147_483_629)
BASES = (1_000_003_339, 917_632_711)


def _powers(base: int, prime: int) -> np.ndarray:
    """``base ** (CHUNK_BYTES - 1), ..., base, 1`` modulo ``prime``."""
    out = np.ones(1, np.uint64)
    step = base
    while len(out) < CHUNK_BYTES:
        out = np.concatenate([out * np.uint64(step) % np.uint64(prime), out])
        step = step * step % prime
    return out


_POWERS = [_powers(b, p) for b, p in zip(BASES, PRIMES)]


def chunk_hash(chunk: np.ndarray) -> tuple[int, int]:
    """The hash of up to ``CHUNK_BYTES`` bytes modulo each prime."""
    wide = chunk.astype(np.uint64) + np.uint64(1)
    return tuple(int(np.dot(wide, w[CHUNK_BYTES - len(chunk) :]) % np.uint64(p)) for w, p in zip(_POWERS, PRIMES))


def combine(left: tuple[int, int], right: tuple[int, int], right_length: int) -> tuple[int, int]:
    """The hash of two parts joined, from their hashes and the length of the right one."""
    return tuple((a * pow(r, right_length, p) + b) % p for a, b, r, p in zip(left, right, BASES, PRIMES))


def fingerprint(text: np.ndarray) -> int:
    """The two hashes of a whole text as one 62-bit number."""
    whole = (0, 0)
    for at in range(0, len(text), CHUNK_BYTES):
        part = text[at : at + CHUNK_BYTES]
        whole = combine(whole, chunk_hash(part), len(part)) if at else chunk_hash(part)
    return whole[0] << 31 | whole[1]


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece, data, offsets in texts.pieces(batch):
            low = texts.LOWER[data]
            ends = offsets.tolist()
            own = [low[a:b] for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [
                    piece.column(piece.schema.get_field_index("doc_id")),
                    pa.array(np.diff(offsets)),
                    pa.array([fingerprint(t) for t in own], pa.int64()),
                    pa.array([hashlib.sha256(t).hexdigest() for t in own], pa.string()),
                ],
                names=["doc_id", "length", "print", "text_sha256"],
            )


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece, data, offsets in texts.pieces(batch):
            low, ends = texts.LOWER[data].tobytes(), offsets.tolist()
            groups = piece.column(piece.schema.get_field_index("keep_id")).to_pylist()
            rows = [(g, n, low[at : min(at + CHUNK_BYTES, b)]) for g, a, b in zip(groups, ends[:-1], ends[1:]) for n, at in enumerate(range(a, b, CHUNK_BYTES))]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.int64()), pa.array([r[2] for r in rows], pa.binary())],
                names=["keep_id", "chunk", "bytes"],
            )


def exact_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when they are identical after lower-casing A to Z; NULL
    counts as empty. Of equal texts the largest doc_id is kept. Repeated
    rows of that doc_id all say ``kept``. Extra columns are ignored. An empty
    table gives an empty result.
    """
    folder = run_dir(docs.sparkSession, "exact-duplicates")
    narrow = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    prints = materialize(
        narrow.mapInArrow(_fingerprints, "doc_id long, length long, print long, text_sha256 string"), f"{folder}/fingerprints"
    )
    key = ["length", "print"]
    size = [F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"), F.count("*").alias("rows")]
    groups = materialize(prints.groupBy(*key).agg(*size).where("rows > 1"), f"{folder}/groups")
    if not (mixed := _mixed_groups(narrow, prints, groups, folder)).isEmpty():
        told = prints.join(small_side(mixed.join(groups, "keep_id").select(*key)), key).groupBy(*key, "text_sha256").agg(*size)
        plain = groups.join(mixed, "keep_id", "left_anti").select(*key, F.lit(None).cast("string").alias("sha"), "keep_id", "group_size", "rows")
        apart = told.withColumnRenamed("text_sha256", "sha").select(*plain.columns)
        groups = materialize(plain.union(apart), f"{folder}/groups-apart")
        prints = prints.join(small_side(apart.select(*key).distinct().withColumn("apart", F.lit(True))), key, "left").withColumn(
            "sha", F.when(F.col("apart"), F.col("text_sha256")).otherwise("")
        ).drop("apart")
        groups, key = groups.fillna("", ["sha"]), [*key, "sha"]
    found = attach(prints, groups, key, "rows")
    keep = F.coalesce("keep_id", "doc_id")
    return found.select(
        "doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        keep.eqNullSafe(F.col("doc_id")).alias("kept"), "text_sha256",
    )


def _mixed_groups(narrow: DataFrame, prints: DataFrame, groups: DataFrame, folder: str) -> DataFrame:
    """The ``keep_id`` of each group whose texts are not the same in every chunk."""
    members = attach(prints.select("doc_id", "length", "print"), groups.select("length", "print", "keep_id", "rows"), ["length", "print"], "rows", "inner")
    members = materialize(members.select("doc_id", "keep_id").distinct(), f"{folder}/members")
    chunks = narrow.join(small_side(members), "doc_id").select("keep_id", "text").mapInArrow(_chunks, "keep_id long, chunk long, bytes binary")
    spans = chunks.groupBy("keep_id", "chunk").agg(F.min("bytes").alias("least"), F.max("bytes").alias("most"))
    return materialize(spans.where("least <> most").select("keep_id").distinct(), f"{folder}/mixed")
