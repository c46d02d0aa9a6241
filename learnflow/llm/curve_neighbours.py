"""Nearest neighbours by cosine along shifted Hilbert curves.

Vectors are projected to a few dimensions and put in the order of a Hilbert
curve through them, which keeps most neighbours close together; several
projections, each shifted, make up for neighbours that one curve tears
apart. Spark range-partitions every ordering. Within windows of consecutive
vectors the queries are compared with all vectors, and the results of
windows and curves are merged.

The merged list gives each query a score to beat. The windows of the first
curve are then visited again by the queries that could still find better
there: a vector at angle ``a`` to a query, in a window of angle ``r`` around
its centre, is no closer than ``angle(query, centre) - r``. Results are
therefore exact, however little order the vectors have.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from learnflow.session import materialize, run_dir

CURVES = 2
DIMENSIONS = 6
BITS = 8
#: Vectors per window, and queries that visit a window together.
WINDOW = 2_048
QUERY_BLOCK = 4_096
#: Tasks that share the windows of one block of queries.
PARTS = 16
#: Scores that differ by less are ties, which the smaller id wins.
TIE = 1e-12


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """The place on a Hilbert curve of whole-number points below ``2 ** bits`` in each dimension.

    Going from the highest bit down, each step undoes the reflection and
    exchange of axes that the curve makes in the cell; a Gray code then
    numbers the cells.
    """
    x = points.T.astype(np.int64).copy()
    n = len(x)
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for i in range(n):
            high = (x[i] >> bit & 1).astype(bool)
            swap = np.where(high, 0, (x[0] ^ x[i]) & low)
            x[0] = np.where(high, x[0] ^ low, x[0] ^ swap)
            x[i] ^= swap
    for i in range(1, n):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    x ^= flip
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for i in range(n):
            key = key << 1 | (x[i] >> bit & 1)
    return key


def _unit(vectors: list[np.ndarray]) -> np.ndarray:
    x = np.array(vectors, np.float64)
    x = x / np.abs(x).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _best(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> list[tuple[int, int, float]]:
    """The ``k`` nearest of ``vectors`` (ids ascending) per query, without the query itself."""
    out = []
    for a in range(0, len(queries), 256):
        scores = queries[a : a + 256] @ vectors.T
        scores[query_ids[a : a + 256, None] == ids] = -np.inf
        least = np.partition(scores, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(scores), -np.inf)
        for q, row, low in zip(query_ids[a : a + 256].tolist(), scores, least):
            near = np.flatnonzero((row >= low - TIE) & (row > -np.inf))
            near = near[np.argsort(-np.round(row[near], 11), kind="stable")[:k]]
            out += [(q, i, s) for i, s in zip(ids[near].tolist(), row[near].tolist())]
    return out


FOUND = "query_id long, vec_id long, score double"


def curve_neighbours(vectors: DataFrame, k: int = 5, query_every: int = 50, seed: int = 3) -> DataFrame:
    """The ``k`` nearest vectors of every query: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.

    Queries are the rows whose vec_id is a multiple of ``query_every``;
    every other row is a candidate. Score is the cosine in double precision;
    ties go to the smaller vec_id. With fewer than ``k`` candidates all are
    returned. Vectors that are NULL, empty, zero, of another length than most, or hold
    NULL or non-finite numbers take no part. Repeated rows of a vec_id count
    once. Extra columns are ignored; an empty table gives an empty result.
    """
    spark = vectors.sparkSession
    folder = run_dir(spark, "curve-neighbours")
    plain = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("v")).where("vec_id is not null")
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
    usable = materialize(plain.where(finite).dropDuplicates(["vec_id"]), f"{folder}/vectors")
    usual = usable.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if usual is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    usable = usable.where(F.size("v") == usual.n)
    rng = np.random.default_rng(seed)
    axes = rng.normal(size=(CURVES, usual.n, DIMENSIONS))
    shifts = rng.uniform(0, 0.5, size=(CURVES, DIMENSIONS))

    def keyed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            if len(f):
                x = _unit(f["v"].tolist())
                for c in range(CURVES):
                    # A projection of a unit vector is about normal; three deviations on each side and the shift fill the grid.
                    cell = ((x @ axes[c] + 3) / 6.5 + shifts[c] / 6.5) * (1 << BITS)
                    yield pd.DataFrame({"curve": c, "key": hilbert_keys(np.clip(cell, 0, (1 << BITS) - 1)), "vec_id": f["vec_id"], "v": f["v"]})

    curves = usable.mapInPandas(keyed, "curve int, key long, vec_id long, v array<double>")
    curves = materialize(curves, f"{folder}/keys").repartitionByRange("curve", "key", "vec_id").sortWithinPartitions("curve", "key", "vec_id")

    def windows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for f in frames:
            held = f if held is None else pd.concat([held, f])
            while len(held) >= 2 * WINDOW:
                yield held.iloc[:WINDOW]
                held = held.iloc[WINDOW:]
        if held is not None and len(held):
            yield held

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Compare queries with their window; windows of the first curve are also returned, packed."""
        for w in windows(frames):
            w = w.sort_values("vec_id", kind="stable")
            for c, part in w.groupby("curve"):
                x, ids = _unit(part["v"].tolist()), part["vec_id"].to_numpy()
                asked = ids % query_every == 0
                near = pd.DataFrame(_best(x[asked], ids[asked], x, ids, k), columns=["query_id", "vec_id", "score"])
                yield near.assign(ids=None, packed=None)
                if c == 0:
                    yield pd.DataFrame({"query_id": [None], "vec_id": [int(ids[0])], "score": [None], "ids": [ids.tobytes()], "packed": [x.tobytes()]})

    seen = materialize(curves.mapInPandas(search, f"{FOUND}, ids binary, packed binary"), f"{folder}/windows")
    near = seen.where("query_id is not null").select("query_id", "vec_id", "score").dropDuplicates(["query_id", "vec_id"])
    order = Window.partitionBy("query_id").orderBy(F.round("score", 11).desc(), "vec_id")
    first = materialize(near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k), f"{folder}/first")
    # The query set, in blocks that travel to the windows.
    beat = first.groupBy("query_id").agg(F.min(F.when(F.col("rank") == k, F.col("score"))).alias("beat"))
    asked = usable.where(F.col("vec_id") % query_every == 0).join(beat, usable.vec_id == beat.query_id, "left").select("vec_id", "v", "beat")
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    dealt = asked.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)))
    boxes = seen.where("ids is not null").select("ids", "packed", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"))
    gathered = dealt.groupBy("block").agg(F.collect_list(F.struct("vec_id", "beat", "v")).alias("asked"))
    # The windows that a block of queries visits are dealt to several tasks, each with a copy of the block.
    boxes = boxes.withColumn("part", F.pmod(F.xxhash64("ids"), F.lit(PARTS)))
    gathered = gathered.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(PARTS - 1).cast("long"))))

    def revisit(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            for ids, packed, asked in zip(f["ids"], f["packed"], f["asked"]):
                own = np.frombuffer(ids, np.int64)
                x = np.frombuffer(packed, np.float64).reshape(len(own), -1)
                q, q_ids = _unit([a["v"] for a in asked]), np.array([a["vec_id"] for a in asked])
                low = np.array([-np.inf if a["beat"] is None else a["beat"] for a in asked], np.float64)
                centre = x.mean(axis=0)
                centre /= np.linalg.norm(centre) or 1.0
                reach = np.arccos(np.clip(x @ centre, -1, 1)).max()
                closest = np.cos(np.maximum(0, np.arccos(np.clip(q @ centre, -1, 1)) - reach))
                may = ~(closest < low - 1e-9)
                found = pd.DataFrame(_best(q[may], q_ids[may], x, own, k), columns=["query_id", "vec_id", "score"])
                # Only what reaches the score to beat can change a result.
                yield found[found["score"].to_numpy() >= pd.Series(low, q_ids)[found["query_id"]].to_numpy() - 1e-9]

    more = boxes.join(gathered, ["block", "part"]).select("ids", "packed", "asked").mapInPandas(revisit, FOUND)
    every = first.select("query_id", "vec_id", "score").union(more).groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return every.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
