"""Ranked search for the documents whose words match a text best, pipelined over owners of terms.

Documents are indexed in shards: per shard and term, the documents that hold
it. Terms are dealt to a few owners, rarest terms first. For every shard the
items travel from owner to owner as a bundle of scores so far, one per
document that can still matter; each owner adds what its terms contribute,
and the last one picks the best documents. A score can only grow, and no
further than the terms of the later owners allow: documents that cannot
reach the ``k`` best scores of their shard any more are left out of the
bundle, which never changes a result.

Scores are whole numbers. With ``N`` documents that hold a term at all, ``L``
terms in them, ``n`` in one document and ``df`` documents with a term, the term
weighs ``floor(1000 * ln((2N + 2) / (2df + 1)))``, and ``tf`` occurrences in a
document add ``10**9 * tf // (1000 * tf + 12 * m)`` times that, where
``m = 75 + 25 * n * N // L`` grows with the document's length.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from learnflow.session import materialize, run_dir

#: Documents per shard at most.
SHARD = 4_096
#: Owners that the terms are dealt to; each has about as many index entries.
OWNERS = 3
#: Items that travel together, and how long their texts are in all, on average. More items are searched in turn.
ITEMS_TOGETHER = 1_000
ITEM_BYTES = 4 << 20
#: Long texts are split into terms in pieces of this size.
PIECE = 1 << 20

_FOLD = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b > 127 else 32 for b in range(256))

INDEX = "shard long, term int, ids array<long>, places array<int>, counts array<int>, lengths array<long>"
BUNDLE = "shard long, item int, places array<int>, scores array<long>"


def terms(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a UTF-8 text: runs of letters, digits and all characters beyond ASCII, with A to Z in lower case."""
    folded, at = text.translate(_FOLD), 0
    while at < len(folded):
        end = folded.find(b" ", at + PIECE)
        end = len(folded) if end < 0 else end
        yield folded[at:end].split()
        at = end


def _shard(number: int, docs: list[tuple[int | None, int, Counter]]) -> pa.RecordBatch:
    """Index rows of one shard: one without a term that lists all documents by doc_id, then one per term."""
    docs.sort(key=lambda d: (d[0] is None, d[0] or 0))
    found = np.array([t for _, _, held in docs for t in held], np.int32)
    counts = np.array([c for _, _, held in docs for c in held.values()], np.int32)
    places = np.repeat(np.arange(len(docs), dtype=np.int32), [len(held) for _, _, held in docs])
    lengths = np.array([n for _, n, _ in docs], np.int64)
    order = np.argsort(found, kind="stable")
    own, first = np.unique(found[order], return_index=True)
    # The first row has no postings, and all lengths; each further one has those of its term.
    cuts = np.concatenate([[0], first, [len(found)]]).astype(np.int32)
    lists = lambda values: pa.ListArray.from_arrays(pa.array(cuts), pa.array(values))
    every = pa.ListArray.from_arrays(pa.array(np.where(np.arange(len(cuts)) == 0, 0, cuts + len(docs)).astype(np.int32)), pa.array(np.concatenate([lengths, lengths[places[order]]])))
    ids = pa.array([[d[0] for d in docs], *[None] * len(own)], pa.list_(pa.int64()))
    columns = [pa.array([number] * (len(own) + 1), pa.int64()), pa.array([None, *own.tolist()], pa.int32()), ids, lists(places[order]), lists(counts[order]), every]
    return pa.RecordBatch.from_arrays(columns, names=["shard", "term", "ids", "places", "counts", "lengths"])


def index(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """The index rows of ``docs`` for the terms of ``vocabulary``; documents without any term are in none."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, held, number = shared.value, [], TaskContext.get().partitionId() << 32
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                counts, n = Counter(), 0
                for piece in terms(text.as_py() or b""):
                    counts.update(map(known.get, piece))
                    n += len(piece)
                counts.pop(None, None)
                if n:
                    held.append((doc_id.as_py(), n, counts))
                if len(held) == SHARD:
                    yield _shard(number, held)
                    held, number = [], number + 1
        if held:
            yield _shard(number, held)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text")).mapInArrow(run, INDEX)


def best(scores: np.ndarray, k: int) -> np.ndarray:
    """The places of the ``k`` largest scores above 0, largest first, equal ones by place."""
    held = np.flatnonzero(scores)
    if len(held) > k:
        held = held[scores[held] >= np.partition(scores[held], -k)[-k]]
    return held[np.argsort(-scores[held], kind="stable")[:k]]


def _search(docs: DataFrame, items: list[tuple[int | None, str]], k: int) -> DataFrame:
    spark = docs.sparkSession
    asked = [Counter(t for piece in terms((text or "").encode()) for t in piece) for _, text in items]
    vocabulary = {t: i for i, t in enumerate(sorted(set().union(*asked)))}
    found = materialize(index(docs, vocabulary), run_dir(spark, "lexical-index"))
    N, L = found.where("term is null").select(F.explode("lengths").alias("n")).agg(F.count("n"), F.sum("n")).first()
    spread = found.where("term is not null").groupBy("term").agg(
        F.sum(F.size("places")).alias("df"), F.max(F.array_max("counts")).alias("most"), F.min(F.array_min("lengths")).alias("shortest")
    )
    added = lambda tf, n: 1_000_000_000 * tf // (1000 * tf + 12 * (75 + 25 * n * N // L))
    weight, limit, rows = np.zeros(len(vocabulary), np.int64), np.zeros(len(vocabulary), np.int64), np.zeros(len(vocabulary), np.int64)
    for r in spread.collect():
        weight[r.term] = math.floor(1000 * math.log((2 * N + 2) / (2 * r.df + 1)))
        limit[r.term], rows[r.term] = weight[r.term] * added(r.most, r.shortest), r.df
    # Rarest terms first, and about as many index entries for each owner.
    order = np.lexsort((np.arange(len(rows)), rows))
    owner = np.zeros(len(rows), np.int64)
    owner[order] = np.minimum(OWNERS - 1, np.cumsum(rows[order]) * OWNERS // max(1, int(rows.sum())))
    queries = [[(vocabulary[t], n) for t, n in held.items() if rows[vocabulary[t]]] for held in asked]
    ids = [i for i, _ in items]

    def stage(turn: int):
        """What owner ``turn`` does with the bundles of a shard and its own index rows."""
        own = [[(t, n * int(weight[t])) for t, n in q if owner[t] == turn] for q in queries]
        later = [sum(n * int(limit[t]) for t, n in q if owner[t] > turn) for q in queries]

        def run(bundles: pa.Table, postings: pa.Table) -> pa.Table:
            lists = lambda table, name: [v.values.to_numpy() for v in table.column(name)]
            part, listed, documents = {}, [], 0
            for term, places, counts, lengths, doc_ids in zip(postings.column("term").to_pylist(), *(lists(postings, c) for c in ("places", "counts", "lengths")), postings.column("ids")):
                if term is None:
                    listed, documents = doc_ids.as_py(), len(lengths)
                else:
                    part[term] = places, added(counts.astype(np.int64), lengths)
            before = dict(zip(bundles.column("item").to_pylist(), zip(lists(bundles, "places"), lists(bundles, "scores"))))
            out = []
            for item, mine in enumerate(own):
                scores = np.zeros(documents, np.int64)
                if item in before:
                    scores[before[item][0]] = before[item][1]
                for term, w in mine:
                    if term in part:
                        scores[part[term][0]] += w * part[term][1]
                top = best(scores, k)
                if turn < OWNERS - 1:
                    least = scores[top[-1]] - later[item] if len(top) == k else 1
                    top = np.flatnonzero(scores >= max(1, least))
                if len(top):
                    out.append((item, top, scores[top]))
            shard = (postings if len(postings) else bundles).column("shard")[0].as_py()
            if turn < OWNERS - 1:
                columns = [[shard] * len(out), [o[0] for o in out], [o[1].astype(np.int32) for o in out], [o[2] for o in out]]
                return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.list_(pa.int32()), pa.list_(pa.int64())))], names=["shard", "item", "places", "scores"])
            rows = [(item, ids[item], listed[p], s) for item, top, scores in out for p, s in zip(top.tolist(), scores.tolist())]
            columns = list(zip(*rows)) or [[]] * 4
            return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int64(), pa.int64(), pa.int64()))], names=["item", "item_id", "doc_id", "score"])

        return run

    bundles = spark.createDataFrame([], BUNDLE)
    owners = spark.createDataFrame([(t, int(o)) for t, o in enumerate(owner)], "term int, owner int") if vocabulary else spark.createDataFrame([], "term int, owner int")
    dealt = found.join(F.broadcast(owners), "term", "left")
    for turn in range(OWNERS):
        # Every owner gets the list of the shard's documents, too.
        postings = dealt.where(F.coalesce(F.col("owner") == turn, F.lit(True))).drop("owner")
        schema = BUNDLE if turn < OWNERS - 1 else "item int, item_id long, doc_id long, score long"
        bundles = bundles.groupBy("shard").cogroup(postings.groupBy("shard")).applyInArrow(stage(turn), schema)
    ranked = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return bundles.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def lexical_search(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` best documents for each text of ``items``: ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.

    A term of the item counts as often as it stands there. Only documents
    with a score above 0 are returned; equal scores are ranked by doc_id.
    NULL and empty texts have no terms, so such items have no rows and such
    documents are in no statistics. Repeated rows of a doc_id or an item_id
    count as documents and items of their own, and a NULL doc_id comes last
    among equal scores. Extra columns are ignored; an empty table gives an
    empty result. The items are read by the driver in blocks of bounded size.
    """
    given = items.select(F.col("item_id").cast("long").alias("item_id"), F.col("text"))
    rows, size = given.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    blocks = max(1, -(-rows // ITEMS_TOGETHER), -(-size // ITEM_BYTES))
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    found = []
    for b in range(blocks):
        some = [tuple(r) for r in given.where(part == b).collect()]
        if some:
            found.append(_search(docs, some, k))
    if not found:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    return reduce(DataFrame.union, found)
