"""Token ids in binary files of Simple-8b words.

Each 64-bit word starts with a 4-bit selector that says how many ids it
holds and how wide they are; its other 60 bits hold the ids from the lowest
bits up. Selector 0 is the escape: the next word holds one value of more
than 60 bits as it is. A block holds some consecutive documents::

    words 0-3   "TOKBLOCK", number of documents, of ids and of packed words
    then        each document's doc_id, and each document's number of ids
    then        the place of each 1,024th packed word's first id
    then        the packed words
    last        "ENDBLOCK"

All fields are 8 bytes, little-endian, so a file is an array of 64-bit words
and each block decodes with one array operation per selector.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from learnflow.llm import blobs
from learnflow.llm.bpe import task_tools
from learnflow.operators.joins import small_side
from learnflow.session import materialize, run_dir

#: Ids per word and bits per id, by selector from 1 on.
LAYOUTS = ((60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7), (7, 8), (6, 10), (5, 12), (4, 15), (3, 20), (2, 30), (1, 60))
LIMITS = np.array([1 << bits for _, bits in LAYOUTS], np.uint64)
ESCAPE = 0
OFFSET_WORDS = 1024
#: Stands for a missing doc_id in the files.
NO_ID = -(1 << 63)
#: A block ends after so many documents, or once it has this many ids; a file holds so many blocks.
BLOCK_DOCUMENTS, BLOCK_IDS, FILE_BLOCKS = 256, 1 << 19, 64
START, END = b"TOKBLOCK", b"ENDBLOCK"


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit words of ``ids`` and the place of each word's first id (an escaped value's own word repeats it)."""
    n = len(ids)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    ids = ids.astype(np.uint64)
    # The narrowest layout that each id fits, and from it the narrowest that each run of ids fits, for longer and longer runs.
    own = np.searchsorted(LIMITS, ids, side="right").astype(np.uint8)
    run = own.copy()
    step, choice = np.ones(n, np.uint8), np.full(n, ESCAPE, np.uint8)
    length = 1
    for selector in range(len(LAYOUTS), 0, -1):
        count, _ = LAYOUTS[selector - 1]
        for k in range(length, min(count, n)):
            np.maximum(run[:-k], own[k:], out=run[:-k])
        length = count
        fits = run < selector
        if not fits.any():
            break  # a layout with narrower ids and more of them fits nowhere either
        step[fits], choice[fits] = count, selector
    firsts, at, steps = [], 0, step.tobytes()
    while at < n:
        firsts.append(at)
        at += steps[at]
    firsts = np.array(firsts)
    chosen = choice[firsts]
    out = chosen.astype(np.uint64) << np.uint64(60)
    padded = np.concatenate([ids, np.zeros(60, np.uint64)])
    for selector in np.unique(chosen[chosen != ESCAPE]).tolist():
        count, bits = LAYOUTS[selector - 1]
        own = np.flatnonzero(chosen == selector)
        start, words = firsts[own], out[own]
        for k in range(count):
            words |= padded[start + k] << np.uint64(bits * k)
        out[own] = words
    if escaped := np.flatnonzero(chosen == ESCAPE).tolist():
        out = np.insert(out, np.array(escaped) + 1, ids[firsts[escaped]])
        firsts = np.insert(firsts, np.array(escaped) + 1, firsts[escaped])
    return out, firsts


def unpack(words: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` ids that ``pack`` put into ``words``."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    values = np.zeros(len(words), bool)
    at = 0
    # Only an escape makes the word after it a plain value, so the words between escapes need no look.
    for e in np.flatnonzero(selector == ESCAPE).tolist():
        if e >= at:
            values[e + 1], at = True, e + 2
    counts = np.array([0, *[c for c, _ in LAYOUTS], 0])[selector]
    counts[values] = 1
    firsts = np.cumsum(counts) - counts
    out = np.zeros(int(counts.sum()), np.uint64)
    out[firsts[values]] = words[values]
    for s in np.unique(selector[~values]).tolist():
        if s != ESCAPE:
            count, bits = LAYOUTS[s - 1]
            own = np.flatnonzero((selector == s) & ~values)
            for k in range(count):
                out[firsts[own] + k] = words[own] >> np.uint64(bits * k) & np.uint64((1 << bits) - 1)
    return out[:n]


def to_block(doc_ids: list[int], ids: list[np.ndarray]) -> bytes:
    """The block of some documents, without its end mark."""
    sizes = [len(i) for i in ids]
    words, firsts = pack(np.concatenate(ids))
    head = np.array([len(ids), sum(sizes), len(words), *doc_ids, *sizes], "<i8")
    return START + head.tobytes() + firsts[::OFFSET_WORDS].astype("<i8").tobytes() + words.astype("<u8").tobytes()


def blocks(content: bytes) -> Iterator[tuple[int, np.ndarray]]:
    """Each document's ``doc_id`` and ids, in file order. A damaged file raises ValueError."""
    at = 0
    while at < len(content):
        if content[at : at + 8] != START:
            raise ValueError(f"no block starts at byte {at}")
        docs, n, count = np.frombuffer(content, "<i8", 3, at + 8).tolist()
        doc_ids, sizes = np.frombuffer(content, "<i8", 2 * docs, at + 32).reshape(2, docs)
        body = at + 32 + 16 * docs + 8 * -(-count // OFFSET_WORDS)
        end = body + 8 * count + 8
        if content[end - 8 : end] != END or sizes.sum() != n:
            raise ValueError(f"the block at byte {at} is damaged")
        ids, ends = unpack(np.frombuffer(content, "<u8", count, body), n), np.cumsum(sizes).tolist()
        yield from ((i, ids[e - s : e]) for i, s, e in zip(doc_ids.tolist(), sizes.tolist(), ends))
        at = end


def write_tokens(docs: DataFrame, path: str, definition: str, end_id: int | None = None) -> None:
    """Encode every whole text with the tokenizer ``definition`` and write its ids in ascending doc_id order.

    ``end_id``, if given, follows each document. NULL counts as empty. Rows
    that repeat a doc_id follow each other, each with its own ids, and rows
    without one come first. Extra columns are ignored; an empty table gives
    files without documents. The ids of a block are held together, and a longer text is a block of its own.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, _ = task_tools(shared.value, backtracking=False)
        last = np.array([] if end_id is None else [end_id], "<u4")
        doc_ids, held, size = [], [], 0
        for batch in batches:
            for doc_id, text in zip(*batch.columns):
                doc_ids.append(doc_id.as_py())
                held.append(np.concatenate([words.ids(text.as_py() or ""), last]))
                size += len(held[-1])
                if len(held) == BLOCK_DOCUMENTS or size >= BLOCK_IDS:
                    yield pa.RecordBatch.from_arrays([pa.array([to_block(doc_ids, held)], pa.binary())], names=["record"])
                    doc_ids, held, size = [], [], 0
        if held:
            yield pa.RecordBatch.from_arrays([pa.array([to_block(doc_ids, held)], pa.binary())], names=["record"])

    narrow = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), "text")
    ordered = narrow.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    blobs.write(ordered.mapInArrow(run, "record binary"), path, END.decode(), FILE_BLOCKS)


def read_tokens(spark, path: str) -> DataFrame:
    """Per document of the files: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids_crc32``; a document without doc_id has NULL again."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                start, rows = 0, []
                for doc_id, ids in blocks(content.as_buffer().to_pybytes()):
                    rows.append((part, doc_id, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                    start += len(ids)
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(list(c), pa.int64()) for c in zip(*rows)], names=["part", "doc_id", "inside", "n_tokens", "ids_crc32"])

    schema = "part long, doc_id long, inside long, n_tokens long, ids_crc32 long"
    found = materialize(blobs.read(spark, path).mapInArrow(run, schema), run_dir(spark, "token-index"))
    # One row per file: how many ids the files before it hold.
    earlier = Window.partitionBy().orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = found.groupBy("part").agg(F.sum("n_tokens").alias("n")).select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return found.join(small_side(files), "part").select(F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), (F.col("before") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32")
