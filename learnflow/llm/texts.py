"""Whole texts as flat byte arrays, so that words and shingles are hashed by NumPy without a loop over rows.

A word is a run of characters other than space, tab, line feed, vertical
tab, form feed and carriage return. Only A to Z fold to lower case. NULL
texts count as empty.
"""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

# Rows of a batch are worked on in pieces of about this many text bytes; a longer text is a piece of its own.
PIECE_BYTES = 1 << 20
SHINGLE_WORDS = 5

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_SPACES = np.zeros(256, dtype=bool)
_SPACES[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: A random odd value per byte, the same for a capital letter and its small one; 0 for white space.
_VALUES = np.random.default_rng(20_11).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_VALUES = _VALUES[LOWER]
_VALUES[_SPACES] = 0
_ORDER = np.random.default_rng(7).integers(0, 1 << 63, SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_held: dict = {}


def _powers(base: int) -> np.ndarray:
    """``1, base, base ** 2, ...`` modulo 2 ** 64, one for each byte of a piece."""
    steps = np.full(PIECE_BYTES, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_UP, _DOWN = _powers(_MULTIPLIER), _powers(_INVERSE)


def give_back() -> None:
    """Return freed memory to the system. The C library keeps it otherwise, and worker processes live long."""
    gc.collect()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def held(key, build: Callable):
    """``build()``, kept for later tasks of this Python process until one needs other tables or works on plain texts."""
    if key not in _held:
        let_go()
        _held[key] = build()
        give_back()
    return _held[key]


def let_go() -> None:
    """Drop the tables that ``held`` keeps."""
    if _held:
        _held.clear()
        give_back()


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column in one array, and the offset of each row in it."""
    if column.null_count:
        column = column.fill_null("" if pa.types.is_string(column.type) or pa.types.is_large_string(column.type) else b"")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    size = 8 if wide else 4
    at = np.frombuffer(offsets, np.int64 if wide else np.int32, len(column) + 1, column.offset * size).astype(np.int64)
    body = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return body[at[0] : at[-1]], at - at[0]


def pieces(batch: pa.RecordBatch, text: str = "text", limit: int = PIECE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Consecutive rows of ``batch`` with up to ``limit`` bytes of text, each with its bytes and row offsets."""
    let_go()
    data, offsets = flat(batch.column(batch.schema.get_field_index(text)))
    row = 0
    while row < batch.num_rows:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1)
        yield batch.slice(row, end - row), data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values evenly, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The place of each word's first byte; a word never spans two rows."""
    if not len(data):
        return np.zeros(0, np.int64)
    inside = ~_SPACES[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    first[edges] = inside[edges]
    return np.flatnonzero(first)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word in lower case, and the index of each row's first word (with the total at the end)."""
    starts = word_starts(data, offsets)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    sums = np.zeros(len(starts), np.uint64)
    for at in range(0, len(data), PIECE_BYTES):
        part = _VALUES[data[at : at + PIECE_BYTES]]
        part *= _UP[: len(part)]
        first, end = np.searchsorted(starts, (at, at + len(part)))
        own = starts[first:end] - at
        if first:  # the word before may go on here
            rest = part[: own[0] if len(own) else len(part)].sum(dtype=np.uint64, keepdims=True)
            sums[first - 1 : first] += rest * np.uint64(pow(_MULTIPLIER, at - int(starts[first - 1]), 1 << 64))
        if len(own):
            sums[first:end] = np.add.reduceat(part, own) * _DOWN[own]
    return mixed(sums), np.searchsorted(starts, offsets)


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    """For each row the sorted distinct hashes of its five-word shingles.

    A row of fewer words has one shingle, its whole sequence; a row without words has none.
    """
    words, first = word_hashes(data, offsets)
    n = len(words) - SHINGLE_WORDS + 1
    runs = np.zeros(0, np.uint64)
    if n > 0:
        runs = words[:n] * _ORDER[0]
        for k in range(1, SHINGLE_WORDS):
            runs += words[k : n + k] * _ORDER[k]
        runs = mixed(runs)
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= SHINGLE_WORDS:
            yield np.unique(runs[a : b - SHINGLE_WORDS + 1])
        elif b > a:
            yield mixed(np.array([(words[a:b] * _ORDER[: b - a]).sum() + np.uint64(b - a)], np.uint64))
        else:
            yield np.zeros(0, np.uint64)
