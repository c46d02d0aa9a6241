"""Toxic texts by a chain of linear classifiers.

The categories are predicted one after another: personal insults, contempt,
and last whether the text is toxic at all. Each model sees the words of the
text and the probabilities of the categories before it. While fitting, those
probabilities come from models that have not seen the row (out of fold), so
later models learn how far earlier ones can be trusted.

A text is described by which telling words and word beginnings it holds;
which ones tell is counted over a bounded sample of labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnflow.llm import texts
from learnflow.session import materialize, run_dir

#: Labelled texts of each kind that the models are fitted on, at most; they are picked by hash.
TOXIC_SAMPLE, CLEAN_SAMPLE = 3_000, 5_000
#: Words and word beginnings that describe a text.
TELLING = 400
#: A word beginning of these lengths in bytes counts like a word: endings and punctuation vary.
BEGINNINGS = (4, 5, 6)
#: English words that mark the first two categories among texts labelled toxic.
CATEGORIES = {"insult": ("idiot", "moron", "clown", "loser", "stupid", "scum"), "contempt": ("worthless", "pathetic", "disgusting", "trash")}
#: How much likelier the labels must make a feature's split between the kinds than chance does, as a logarithm.
#: With few labels this leaves out words that only happen to stand in toxic texts.
LEAST_EVIDENCE = 6.0
FOLDS = 4
#: Penalty on the weights: the larger one for few toxic labels, shared among them.
RIDGE, RIDGE_SHARED = 1e-3, 0.05
#: Of the held-out texts over the threshold, at least this share is toxic.
PRECISION = 0.95
STEPS = 150


def word_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every word and word beginning, in lower case."""
    words, first = texts.word_hashes(data, offsets)
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    starts = texts.word_starts(data, offsets)
    out_rows, out = [rows], [words]
    if len(starts):
        room = offsets[1:][rows] - starts
        total, going = np.zeros(len(starts), np.uint64), np.ones(len(starts), bool)
        for k in range(max(BEGINNINGS)):
            going &= room > k
            byte = texts.LOWER[data[np.minimum(starts + k, len(data) - 1)]].astype(np.uint64)
            going &= (byte > 32) | ((byte != 32) & ((byte < 9) | (byte > 13)))
            total = texts.mixed(total * np.uint64(257) + byte + np.uint64(1))
            if k + 1 in BEGINNINGS:
                out_rows.append(rows[going])
                out.append(total[going])
    return np.concatenate(out_rows), np.concatenate(out)


@dataclass
class Chain:
    """The telling features (sorted hashes), and per category weights, bias and weights of earlier categories."""

    hashes: np.ndarray
    weights: list[np.ndarray]
    least: float

    def describe(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """One row per text, one 0/1 column per telling feature."""
        x = np.zeros((len(offsets) - 1, len(self.hashes)), np.float32)
        if len(self.hashes):
            rows, found = word_features(data, offsets)
            place = np.minimum(np.searchsorted(self.hashes, found), len(self.hashes) - 1)
            hit = self.hashes[place] == found
            x[rows[hit], place[hit]] = 1
        return x

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        """One column per category, in order."""
        out = np.zeros((len(x), len(self.weights)), np.float32)
        for k, w in enumerate(self.weights):
            out[:, k] = _sigmoid(np.hstack([x, out[:, :k]]) @ w[:-1] + w[-1])
        return out


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def fit_linear(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression with a small ridge penalty by accelerated gradient steps; the bias comes last."""
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    if not 0 < y.mean() < 1:
        return np.append(np.zeros(x.shape[1] - 1, np.float32), np.float32(30 if y.mean() else -30))
    ridge = max(RIDGE, RIDGE_SHARED / float(y.sum()))
    # The largest curvature bounds the step: found by a few power iterations.
    v = np.ones(x.shape[1], np.float32)
    for _ in range(15):
        v = x.T @ (x @ v)
        v /= np.linalg.norm(v)
    step = 1 / (0.26 * float(np.linalg.norm(x @ v) ** 2) / len(x) + ridge)
    w, ahead = np.zeros(x.shape[1], np.float32), np.zeros(x.shape[1], np.float32)
    for t in range(STEPS):
        new = ahead - step * (x.T @ (_sigmoid(x @ ahead) - y) / len(x) + ridge * ahead)
        ahead = new + t / (t + 3) * (new - w)
        w = new
    return w


def fit_chain(hashes: np.ndarray, x: np.ndarray, y: np.ndarray) -> Chain:
    """Fit the categories (columns of ``y``) in order and set the threshold of the last by out-of-fold results."""
    fold = np.random.default_rng(FOLDS).permutation(len(x)) % FOLDS
    earlier, weights = np.zeros((len(x), 0), np.float32), []
    for k in range(y.shape[1]):
        seen, own = np.hstack([x, earlier]), np.zeros((len(x), 1), np.float32)
        for f in range(FOLDS):
            w = fit_linear(seen[fold != f], y[fold != f, k])
            own[fold == f, 0] = _sigmoid(seen[fold == f] @ w[:-1] + w[-1])
        weights.append(fit_linear(seen, y[:, k]))
        earlier = np.hstack([earlier, own])
    return Chain(hashes, weights, threshold(earlier[:, -1], y[:, -1]))


def threshold(scores: np.ndarray, y: np.ndarray) -> float:
    """The score with the best F1 among those that are precise enough, halfway to the next lower one; above 1 if none is."""
    order = np.argsort(-scores, kind="stable")
    s, hits, n = scores[order], np.cumsum(y[order]), np.arange(1, len(scores) + 1)
    last = np.append(s[1:] != s[:-1], True)
    f1 = np.where(last & (hits >= PRECISION * n), 2 * hits / (n + y.sum()), -1)
    best = int(f1.argmax())
    return float((s[best] + (s[best + 1] if best + 1 < len(s) else 0)) / 2) if f1[best] > 0 else 2.0


def fit(docs: DataFrame, labels: DataFrame) -> Chain | None:
    """Fit the chain on a bounded sample of the labelled documents; None if the labels are not of both kinds."""
    folder = run_dir(docs.sparkSession, "toxicity")
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    part = lambda toxic, n: known.where(F.col("toxic") == toxic).orderBy(F.xxhash64("doc_id"), "doc_id").limit(n)
    chosen = part(1, TOXIC_SAMPLE).union(part(0, CLEAN_SAMPLE))
    own = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    sample = own.join(F.broadcast(chosen), "doc_id")
    marks = [
        F.when((F.col("toxic") == 1) & F.col("text").rlike(r"(?i)\b(" + "|".join(words) + ")"), 1).otherwise(0).alias(c)
        for c, words in CATEGORIES.items()
    ]
    sample = materialize(sample.select("doc_id", *marks, F.col("toxic").cast("int").alias("toxic"), "text"), f"{folder}/sample")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece, data, offsets in texts.pieces(batch):
                rows, found = word_features(data, offsets)
                toxic = piece.column(piece.schema.get_field_index("toxic")).to_numpy(zero_copy_only=False).astype(bool)
                once = _once(rows, found)
                for kind in (True, False):
                    own, n = np.unique(once[1][toxic[once[0]] == kind], return_counts=True)
                    zero = np.zeros(len(n), np.int64)
                    yield pa.RecordBatch.from_arrays([pa.array(own.view(np.int64)), pa.array(n if kind else zero), pa.array(zero if kind else n)], names=["hash", "toxic", "clean"])

    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if not sizes.get(0) or not sizes.get(1):
        return None
    counts = sample.mapInArrow(count, "hash long, toxic long, clean long").groupBy("hash").agg(F.sum("toxic").alias("t"), F.sum("clean").alias("c"))
    # How much more often toxic texts have it, by how many of them do.
    weight = F.col("t") * F.log((F.col("t") + 0.5) / (F.col("c") + 0.5) * (sizes[0] / sizes[1]))
    # A feature in t toxic and c clean texts, against both kinds having it alike.
    both, toxic = F.col("t") + F.col("c"), sizes[1] / (sizes[0] + sizes[1])
    apart = lambda n, share: F.when(n > 0, n * F.log(n / (both * share))).otherwise(0.0)
    evidence = apart(F.col("t"), toxic) + apart(F.col("c"), 1 - toxic)
    told = counts.where((F.col("t") >= 3) & (evidence >= LEAST_EVIDENCE)).orderBy(weight.desc(), "hash").limit(TELLING).select("hash").collect()
    hashes = np.sort(np.array([r.hash for r in told], np.int64).view(np.uint64))
    describe = Chain(hashes, [], 1.0).describe

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece, data, offsets in texts.pieces(batch):
                packed = np.packbits(describe(data, offsets).astype(bool), axis=1)
                yield piece.drop_columns(["text"]).append_column("bits", pa.array([r.tobytes() for r in packed], pa.binary()))

    names = [*CATEGORIES, "toxic"]
    rows = sample.mapInArrow(vectors, f"doc_id long, {', '.join(f'{n} int' for n in names)}, bits binary").orderBy("doc_id").collect()
    x = np.unpackbits(np.array([np.frombuffer(r.bits, np.uint8) for r in rows]), axis=1)[:, : len(hashes)].astype(np.float32)
    return fit_chain(hashes, x, np.array([[r[n] for n in names] for r in rows], np.float32))


def _once(rows: np.ndarray, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each feature of a row once."""
    order = np.lexsort((found, rows))
    rows, found = rows[order], found[order]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (found[1:] != found[:-1])
    return rows[new], found[new]


def toxicity(docs: DataFrame, labels: DataFrame, row: str = "doc_id") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, the probability of each category, and ``is_toxic``.

    ``labels`` (``doc_id``, ``toxic`` 0 or 1) says what is known; several
    labels of a document count as toxic if one of them is. Without labels of both
    kinds nothing is toxic. NULL and empty texts are not toxic. Extra columns
    are ignored; repeated rows each get a row. ``row`` names the column that
    is returned as ``doc_id``; labels always belong to the doc_id itself.
    """
    chain = fit(docs, labels)
    names = [*CATEGORIES, "toxic"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece, data, offsets in texts.pieces(batch):
                p = chain.probabilities(chain.describe(data, offsets)) if chain else np.zeros((piece.num_rows, len(names)), np.float32)
                toxic = (p[:, -1] >= chain.least) & (np.diff(offsets) > 0) if chain else np.zeros(piece.num_rows, bool)
                yield pa.RecordBatch.from_arrays([piece.column(0), *[pa.array(c.astype(np.float64)) for c in p.T], pa.array(toxic)], names=["doc_id", *[f"p_{n}" for n in names], "is_toxic"])

    schema = f"doc_id long, {', '.join(f'p_{n} double' for n in names)}, is_toxic boolean"
    return docs.select(F.col(row).cast("long").alias("doc_id"), "text").mapInArrow(run, schema)
