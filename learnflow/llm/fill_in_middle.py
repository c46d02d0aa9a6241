"""Fill-in-middle training texts: the middle of a text is moved to its end.

Texts are cut between code points, but stored as UTF-8 bytes. The places
where code points start are kept as a compressed set of numbers in the manner
of Roaring bitmaps: every 65,536 bytes have a container of their own, a list of
runs, a sorted array or a bitmap, whichever is smallest. Containers state how
many members come before them, so the byte offset of the k-th code point is
found by one search for the container and one selection inside it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes whose boundaries share a container.
CONTAINER = 1 << 16
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Texts of a hundred that stay as they are, and of a hundred others that start with their suffix.
PLAIN_PERCENT, SUFFIX_FIRST_PERCENT = 10, 20


class Runs:
    """Members as runs of consecutive numbers; selection searches the members before each run."""

    def __init__(self, starts: np.ndarray, lengths: np.ndarray):
        self.starts, self.before = starts, np.cumsum(lengths) - lengths

    def select(self, k: int) -> int:
        run = int(np.searchsorted(self.before, k, side="right")) - 1
        return int(self.starts[run]) + k - int(self.before[run])


class Sorted:
    """Members as a sorted array."""

    def __init__(self, members: np.ndarray):
        self.members = members.astype(np.uint16)

    def select(self, k: int) -> int:
        return int(self.members[k])


class Bitmap:
    """Members as bits; selection searches the members before each 64 bits and then looks at those."""

    def __init__(self, marks: np.ndarray):
        self.words = np.packbits(np.pad(marks, (0, -len(marks) % 64)).reshape(-1, 64), axis=1)
        held = np.bitwise_count(self.words).sum(axis=1, dtype=np.int64)
        self.before = np.cumsum(held) - held

    def select(self, k: int) -> int:
        word = int(np.searchsorted(self.before, k, side="right")) - 1
        return 64 * word + int(np.flatnonzero(np.unpackbits(self.words[word]))[k - int(self.before[word])])


def container(marks: np.ndarray) -> Runs | Sorted | Bitmap:
    """The smallest container for the places that ``marks`` sets, of which there is at least one."""
    held = int(np.count_nonzero(marks))
    if held == len(marks):
        return Runs(np.zeros(1, np.int64), np.array([held]))
    edges = np.flatnonzero(np.diff(marks, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    if 4 * len(starts) <= min(2 * held, CONTAINER // 8):
        return Runs(starts, ends - starts)
    return Sorted(np.flatnonzero(marks)) if 2 * held <= CONTAINER // 8 else Bitmap(marks)


class Boundaries:
    """Byte offsets at which UTF-8 text can be cut: the start of every code point, and the end of the text."""

    def __init__(self, data: np.ndarray):
        starts = np.append((data & 0xC0) != 0x80, True)
        marks = [starts[at : at + CONTAINER] for at in range(0, len(starts), CONTAINER)]
        held = np.array([np.count_nonzero(m) for m in marks])
        self.containers = [container(m) if n else None for m, n in zip(marks, held)]
        self.before = np.cumsum(held) - held
        self.code_points = int(held.sum()) - 1

    def select(self, k: int) -> int:
        """The byte offset after the first ``k`` code points."""
        c = int(np.searchsorted(self.before, k, side="right")) - 1
        return CONTAINER * c + self.containers[c].select(k - int(self.before[c]))


def draws(doc_id: int | None, seed: int) -> list[int]:
    """Four numbers below 2 ** 32 that depend on the seed and the doc_id only."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[at : at + 4], "big") for at in range(0, 16, 4)]


def rearranged(doc_id: int | None, text: bytes, seed: int) -> tuple[int, str, int | None, int | None, bytes]:
    """Code points, form, code points of prefix and middle, and the new text."""
    cuts = Boundaries(np.frombuffer(text, np.uint8))
    n = cuts.code_points
    first, second, plain, order = draws(doc_id, seed)
    if not text or plain % 100 >= 100 - PLAIN_PERCENT or any(m.encode() in text for m in (PREFIX, SUFFIX, MIDDLE)):
        return n, "plain", None, None, text
    a, b = sorted((first % (n + 1), second % (n + 1)))
    start, end = cuts.select(a), cuts.select(b)
    prefix, middle, suffix = PREFIX.encode() + text[:start], MIDDLE.encode() + text[start:end], SUFFIX.encode() + text[end:]
    if order % 100 < SUFFIX_FIRST_PERCENT:
        return n, "spm", a, b - a, suffix + prefix + middle
    return n, "psm", a, b - a, prefix + suffix + middle


def fill_in_middle(docs: DataFrame, seed: int = 1) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n`` code points, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    Two cuts, drawn from ``seed`` and the doc_id, part a text into prefix,
    middle and suffix; ``output`` holds them in the order prefix, suffix,
    middle (form ``psm``) or suffix, prefix, middle (``spm``), each after its
    mark. A tenth of the texts, empty ones and those that hold a mark
    themselves stay as they are (``plain``, with NULL lengths). NULL texts
    count as empty, and a NULL doc_id draws like an empty one. Extra columns
    are ignored, repeated rows each get the same row, and an empty table
    gives an empty result. Texts are worked on one at a time.
    """
    schema = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"
    names = [c.split()[0] for c in schema.split(", ")]
    kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                ids = batch.column(0).slice(at, 256).to_pylist()
                texts = batch.column(1).slice(at, 256)
                rows = [(i, *rearranged(i, t.as_buffer().to_pybytes() if t.is_valid else b"", seed)) for i, t in zip(ids, texts)]
                columns = [list(c) for c in zip(*rows)]
                arrays = [pa.array(c, k) for c, k in zip(columns[:-1], kinds)]
                yield pa.RecordBatch.from_arrays([*arrays, pa.array(columns[-1], pa.binary()).cast(pa.string())], names=names)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(run, schema)


def restored(output: Column, form: Column) -> Column:
    """The original text, from the rearranged one and its form."""
    mark = len(PREFIX)

    def between(start: Column, end: Column) -> Column:
        return F.substr(output, start, end - start)

    first, middle = F.lit(mark + 1), F.position(F.lit(MIDDLE), output)
    rest = F.substr(output, middle + mark)
    suffix, prefix = F.position(F.lit(SUFFIX), output), F.position(F.lit(PREFIX), output)
    psm = F.concat(between(first, suffix), rest, between(suffix + mark, middle))
    spm = F.concat(between(prefix + mark, middle), rest, between(first, prefix))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)
