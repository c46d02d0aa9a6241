"""Byte-pair encoding by backtracking over longest token matches, and decoding by an offset table.

Merging pairs in rank order is replaced by a search that gives the same ids
in linear time. An Aho-Corasick automaton finds the longest token at every
place of a word. Tokens are then laid from the left; a token may follow
another only if encoding both together would keep them apart, which the
merge table decides once per pair. Where no token fits, the last one is
taken back and its next shorter prefix is tried.
"""

from __future__ import annotations

import functools
import json
import os
import re
import struct
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnflow.llm import texts

#: Words whose ids a task remembers, unless told otherwise; beyond that it forgets them all and starts anew.
REMEMBERED_WORDS = 300_000

#: How byte-level tokenizers split text into words.
SPLIT = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: Characters outside these ranges may have another class in other Unicode versions: the tokenizer's own splitter decides there.
UNSETTLED = regex.compile(r"[^\x00-՗‐-⁤₠-₼、-〩ぁ-ゖァ-ヺ一-龥가-힣]")


def _latin_split() -> re.Pattern:
    """``SPLIT`` for texts of characters below U+0530, with each class spelled out, which is searched faster."""

    def spelled(kind: str) -> str:
        return "".join(re.escape(chr(c)) for c in range(0x530) if regex.match(kind, chr(c)))

    letter, number, space = spelled(r"\p{L}"), spelled(r"\p{N}"), spelled(r"\s")
    return re.compile(
        f" ?[{letter}]++| ?[{number}]++|'(?:[stmd]|re|ve|ll)| ?[^{space}{letter}{number}]++|[{space}]+(?![^{space}])|[{space}]+"
    )


LATIN_SPLIT = _latin_split()
BEYOND_LATIN = re.compile("[^\x00-\u052f]")

def tokenizer_file(folder: str | None = None) -> str:
    """The definition of a byte-level tokenizer; ``folder`` defaults to the environment's ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class Words(dict):
    """Ids of each word seen, worked out on first sight; also splits texts into words.

    Ids are held as little-endian unsigned 32-bit values, so those of a text are one join of bytes.
    """

    def __init__(self, definition: str, encode=None, remember: int = REMEMBERED_WORDS):
        from tokenizers import Tokenizer

        super().__init__()
        self.remember = remember
        self.library = Tokenizer.from_str(definition)
        self.library.no_truncation()
        self.library.no_padding()
        self.encode = encode or self._by_library
        self.letters = {b: c for c, b in byte_characters().items()}
        self.special = {t["content"]: _packed([t["id"]]) for t in json.loads(definition)["added_tokens"]}
        self.marks = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self.remember:
            self.clear()
        ids = self[word] = _packed(self.encode(word))
        return ids

    def _by_library(self, word: str) -> list[int]:
        return [t.id for t in self.library.model.tokenize(word.encode().decode("latin-1").translate(self.letters))]

    def ids(self, text: str) -> np.ndarray:
        """The ids of a whole text; a special token's own string becomes its id."""
        if self.marks and any(s in text for s in self.special):
            found = b"".join(self.special[p] if p in self.special else self._plain(p) for p in self.marks.split(text))
        else:
            found = self._plain(text)
        return np.frombuffer(found, "<u4")

    def _plain(self, text: str) -> bytes:
        if not BEYOND_LATIN.search(text):
            found = LATIN_SPLIT.findall(text)
        elif UNSETTLED.search(text):
            found = [text[a:b] for _, (a, b) in self.library.pre_tokenizer.pre_tokenize_str(text)]
        else:
            found = SPLIT.findall(text)
        return b"".join(map(self.__getitem__, found))


class Backtracking:
    """Encodes one word at a time from a byte-level BPE definition."""

    def __init__(self, definition: str):
        model = json.loads(definition)
        letters = byte_characters()
        vocabulary, merges = model["model"]["vocab"], [m.split(" ") if isinstance(m, str) else m for m in model["model"]["merges"]]
        as_bytes = lambda s: bytes(letters[c] for c in s)
        # Tokens by rank: single bytes first, then one per merge in the order of the merges.
        self.tokens = [bytes([b]) for b in range(256)]
        rank = {t: r for r, t in enumerate(self.tokens)}
        self.parts = [(r, r) for r in range(256)]
        self.merged: dict[tuple[int, int], int] = {}
        for left, right in merges:
            a, b = rank[as_bytes(left)], rank[as_bytes(right)]
            whole = self.tokens[a] + self.tokens[b]
            if whole not in rank:
                rank[whole] = len(self.tokens)
                self.tokens.append(whole)
                self.parts.append((a, b))
            self.merged[a, b] = rank[whole]
        of = {as_bytes(s): i for s, i in vocabulary.items() if all(c in letters for c in s)}
        self.id_of = [of[t] for t in self.tokens]
        self.shorter = [next((rank[t[:n]] for n in range(len(t) - 1, 0, -1) if t[:n] in rank), -1) for t in self.tokens]
        self.sizes = [len(t) for t in self.tokens]
        self.automaton = ahocorasick.Automaton()
        for r, t in enumerate(self.tokens):
            self.automaton.add_word(t.decode("latin-1"), r)
        self.automaton.make_automaton()
        self.compatible = functools.lru_cache(maxsize=1 << 17)(self._compatible)

    def _compatible(self, a: int, b: int) -> bool:
        """Whether ``a`` and ``b`` stay apart when their bytes are encoded together.

        Undo merges from the latest back: if the two parts at the border could
        merge earlier than the merge undone last, they would have.
        """
        limit = len(self.tokens)
        while True:
            if self.merged.get((a, b), limit) < limit:
                return False
            undo_left = a > b
            if undo_left and a < 256 or not undo_left and b < 256:
                return True
            if undo_left:
                limit, a = a, self.parts[a][1]
            else:
                limit, b = b + 1, self.parts[b][0]

    def __call__(self, word: str) -> list[int]:
        data = word.encode()
        letters = data.decode("latin-1")
        # Most words are done once the longest tokens are laid side by side: any tokens that all stay apart are the answer.
        laid = [r for _, r in self.automaton.iter_long(letters)]
        if sum(map(self.sizes.__getitem__, laid)) == len(data) and all(map(self.compatible, laid, laid[1:])):
            return [self.id_of[r] for r in laid]
        longest = [0] * len(data)
        for end, r in self.automaton.iter(letters):
            longest[end + 1 - self.sizes[r]] = r  # of one start, longer tokens end later
        laid, at, dead, r = [], 0, set(), longest[0]
        while True:
            while r >= 0 and (at + self.sizes[r] in dead or laid and not self.compatible(laid[-1], r)):
                r = self.shorter[r]
            if r >= 0:
                laid.append(r)
                at += self.sizes[r]
                if at == len(data):
                    return [self.id_of[t] for t in laid]
                r = longest[at]
            else:
                dead.add(at)
                r = laid.pop()
                at -= self.sizes[r]


class Decoder:
    """All tokens' bytes in one array, with the place and length of each id's."""

    def __init__(self, definition: str):
        model, letters = json.loads(definition), byte_characters()
        of = {i: bytes(letters[c] for c in s) for s, i in model["model"]["vocab"].items() if all(c in letters for c in s)}
        of |= {t["id"]: t["content"].encode() for t in model["added_tokens"]}
        own = [of.get(i, b"") for i in range(max(of) + 1)]
        self.bytes = np.frombuffer(b"".join(own), np.uint8)
        self.length = np.array([len(b) for b in own])
        self.start = np.cumsum(self.length) - self.length

    def __call__(self, ids: np.ndarray) -> str:
        length = self.length[ids]
        ends = np.cumsum(length)
        places = np.repeat(self.start[ids] - ends + length, length)
        places += np.arange(len(places))
        return self.bytes[places].tobytes().decode("utf-8", "replace")


def task_tools(definition: str, backtracking: bool = True, remember: int = REMEMBERED_WORDS) -> tuple[Words, Decoder]:
    """The encoder and decoder of this Python process: later tasks of a worker find the tables and known words ready."""
    build = lambda: (Words(definition, Backtracking(definition) if backtracking else None, remember), Decoder(definition))
    return texts.held(("bpe", backtracking, remember, definition), build)


def encode(
    docs: DataFrame, definition: str, columns: str, row, text: str = "text", doc_id: str = "doc_id", remember: int = REMEMBERED_WORDS
) -> DataFrame:
    """Encode every whole text and hand its ids to ``row(ids, decoder)``, which returns the values of ``columns``.

    ``definition`` is the JSON of a byte-level BPE tokenizer; it is sent to
    each executor once. The result has ``doc_id`` and ``columns``, one row
    per row of ``docs``. NULL counts as empty and has no ids. Remembering fewer words takes less memory and more time.
    Extra columns are ignored; an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    schema = f"doc_id long, {columns}"
    names = [c.split()[0] for c in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, decoder = task_tools(shared.value, remember=remember)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                rows = [row(words.ids(t.as_py() or ""), decoder) for t in part.column(1)]
                yield pa.RecordBatch.from_arrays([part.column(0), *[pa.array(list(c)) for c in zip(*rows)]], names=names)

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(run, schema)


def token_ids(docs: DataFrame, definition: str) -> DataFrame:
    """``doc_id``, its ``ids`` and the text ``decoded`` from them."""

    def row(ids: np.ndarray, decode: Decoder):
        return ids.astype(np.int64), decode(ids)

    return encode(docs, definition, "ids array<long>, decoded string", row)
