"""Exact k-nearest-neighbour search and scoring on Spark.

Distances are Euclidean over unscaled feature columns; equal distances are
broken by the smaller reference id, so results are deterministic.

The search compares a query only with references that can be near it:

* Reference rows with the same feature vector are interchangeable except for
  their ids, so each distinct vector keeps only its smallest ids, as many as
  a query may need. A ranking filter of this shape is planned as a group
  limit that map tasks apply before the shuffle, so a vector shared by
  millions of rows costs no more than any other. Queries with the same
  vector are searched for once, too.
* A k-d tree, split at medians of a bounded sample, divides the references
  into leaves of about equal size, however unevenly they are spread. A query
  first visits the smallest branch around it that holds enough references.
  Its k-th distance then bounds the search: only leaves whose box reaches
  into that distance are visited as well.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from learnflow.operators.joins import small_side
from learnflow.session import materialize, run_dir

#: Distinct reference vectors that the tree is built from, at most, and those per leaf, as long as there are no more leaves than given.
SAMPLE = 50_000
LEAF_VECTORS = 1_000
LEAVES = 4_096
#: Queries that visit a leaf in one task.
TOGETHER = 20_000
#: Distances that a task holds at once.
TOGETHER_PAIRS = 500_000
#: Distinct reference vectors of a hash bucket that a query is compared with in the approximate search, about.
BUCKET_VECTORS = 500


@dataclass
class Tree:
    """Nodes in the order of a walk that goes left first: ``dim`` (-1 in leaves), ``cut``, ``right`` child, and the leaves below as a range.

    Vectors below ``cut`` go left, to the next node. ``low`` and ``high``
    bound the references in each node; ``held`` counts them per slot.
    """

    dim: list[int] = field(default_factory=list)
    cut: list[float] = field(default_factory=list)
    right: list[int] = field(default_factory=list)
    leaves: list[tuple[int, int]] = field(default_factory=list)

    def grow(self, points: np.ndarray, most: float, first: int = 0) -> int:
        """Add the node for ``points`` and all below it; returns the number of the leaf after them."""
        node = len(self.dim)
        for column, value in ((self.dim, -1), (self.cut, 0.0), (self.right, 0), (self.leaves, (first, first + 1))):
            column.append(value)
        spread = points.max(axis=0) - points.min(axis=0) if len(points) else np.zeros(1)
        if len(points) <= most or not spread.max() > 0:
            return first + 1
        dim = int(spread.argmax())
        values = np.sort(points[:, dim])
        cut = values[len(values) // 2]
        if cut == values[0]:  # more than half are equal: they stay left
            cut = values[np.searchsorted(values, cut, side="right")]
        below = points[:, dim] < cut
        middle = self.grow(points[below], most, first)
        self.dim[node], self.cut[node], self.right[node] = dim, float(cut), len(self.dim)
        last = self.grow(points[~below], most, middle)
        self.leaves[node] = first, last
        return last

    def fill(self, boxes: list[tuple[int, int, int, list[float], list[float]]], slots: int) -> None:
        """Bound and count each node's references from rows of (leaf, slot, count, low, high)."""
        width = len(boxes[0][3])
        low, high = (np.full((self.leaves[0][1], width), v) for v in (np.inf, -np.inf))
        held = np.zeros((len(low), slots), np.int64)
        for leaf, slot, n, a, b in boxes:
            held[leaf, slot] += n
            low[leaf], high[leaf] = np.minimum(low[leaf], a), np.maximum(high[leaf], b)
        self.low = np.array([low[a:b].min(axis=0) for a, b in self.leaves])
        self.high = np.array([high[a:b].max(axis=0) for a, b in self.leaves])
        self.held = np.array([held[a:b].sum(axis=0) for a, b in self.leaves])

    def leaf(self, x: np.ndarray) -> np.ndarray:
        """The leaf of each vector."""
        out = np.zeros(len(x), np.int64)
        open_nodes = [(0, np.arange(len(x)))]
        while open_nodes:
            node, rows = open_nodes.pop()
            if self.dim[node] < 0:
                out[rows] = self.leaves[node][0]
            elif len(rows):
                below = x[rows, self.dim[node]] < self.cut[node]
                open_nodes += [(node + 1, rows[below]), (self.right[node], rows[~below])]
        return out

    def around(self, x: np.ndarray, slot: np.ndarray, allowed: np.ndarray, keep: int) -> np.ndarray:
        """Per query the leaves (first, end) of the smallest branch around it with ``keep`` references it may have."""
        enough = self.held @ allowed.T >= keep
        out = np.tile(np.array(self.leaves[0]), (len(x), 1))
        open_nodes = [(0, np.arange(len(x)))]
        while open_nodes:
            node, rows = open_nodes.pop()
            rows = rows[enough[node, slot[rows]]]
            out[rows] = self.leaves[node]
            if self.dim[node] >= 0 and len(rows):
                below = x[rows, self.dim[node]] < self.cut[node]
                open_nodes += [(node + 1, rows[below]), (self.right[node], rows[~below])]
        return out

    def within(self, x: np.ndarray, reach: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Each leaf with the queries whose squared distance ``reach`` touches its box."""
        open_nodes = [(0, np.arange(len(x)))]
        while open_nodes:
            node, rows = open_nodes.pop()
            gap = np.maximum(0, np.maximum(self.low[node] - x[rows], x[rows] - self.high[node]))
            rows = rows[squares(gap) <= reach[rows]]
            if len(rows) and self.dim[node] < 0:
                yield self.leaves[node][0], rows
            elif len(rows):
                open_nodes += [(node + 1, rows), (self.right[node], rows)]


def squares(gaps: np.ndarray) -> np.ndarray:
    """The sum of squares over the last axis, added up in the order of the features."""
    total = gaps[..., 0] * gaps[..., 0]
    for f in range(1, gaps.shape[-1]):
        total = total + gaps[..., f] * gaps[..., f]
    return total


def distances(asking: np.ndarray, held: np.ndarray) -> np.ndarray:
    """The squared distance of every query to every reference, added up feature by feature as ``squares`` does."""
    total = np.zeros((len(asking), len(held)))
    for a, b in zip(asking.T, held.T):
        gap = a[:, None] - b[None]
        gap *= gap
        total += gap
    return total


def smallest(far: np.ndarray, keep: int) -> np.ndarray:
    """Per row the columns of its ``keep`` smallest values, smallest first; equal ones in column order."""
    if keep >= far.shape[1]:
        return np.argsort(far, axis=1, kind="stable")
    # Only values up to the last one wanted are put in order, and those that are no numbers, which come last.
    row, column = np.nonzero(~(far > np.partition(far, keep - 1, axis=1)[:, keep - 1 : keep]))
    column = column[np.lexsort((far[row, column], row))]
    first = np.searchsorted(row, np.arange(len(far)))
    return column[first[:, None] + np.arange(keep)]


def _vector(features: list[str]) -> F.Column:
    return F.array(*[F.col(f).cast("double") for f in features])


def _matrix(column: pd.Series) -> np.ndarray:
    return np.array(column.to_list(), np.float64)


def wanted(references: DataFrame, keep: int) -> DataFrame:
    """Of references with equal vectors ``v``, those that may be among the first ``keep`` of a query barred from one slot of their ``_group``.

    ``_n`` numbers them within their ``_slot`` by ``rid``. However many slots there are, at most two times ``keep`` stay of each vector.
    """
    before = Window.partitionBy("_group", "v").orderBy("rid", "_slot", "_n").rowsBetween(Window.unboundedPreceding, -1)
    barred = F.coalesce(F.max("_n").over(before), F.lit(0))
    return references.withColumn("_open", F.count("*").over(before) - barred).where(F.col("_open") < keep).drop("_open")


def nearest(
    queries: DataFrame,
    references: DataFrame,
    k: int,
    features: list[str],
    by: list[str] | None = None,
    query_id: str = "user_id",
    ref_id: str = "user_id",
    exclude_self: bool = False,
    apart: str | None = None,
) -> DataFrame:
    """The ``k`` nearest references of every query row within the same ``by`` group.

    ``queries`` has ``by``, ``query_id`` and the features; ``references`` has
    ``by``, ``ref_id``, ``label`` and the features. With ``exclude_self`` a
    query never gets the reference with its own id. ``apart`` names a column
    of both, such as a fold, in which neighbours must differ from the query;
    it has few values, as have the groups. Returns one row per
    (query, neighbour): ``by``, ``qid``, ``rank`` (1 = nearest), ``rid``,
    ``label`` and ``dist2``. A query gets fewer than ``k`` rows only when
    there are fewer references for it.
    """
    by = by or []
    spark = queries.sparkSession
    folder = run_dir(spark, "nearest")
    keep = k + 1 if exclude_self else k
    keys = [*by, *([apart] if apart else [])]

    # A slot is a group, or a part of a group that looks for neighbours in its other parts.
    slots = [tuple(r) for r in queries.select(*keys).union(references.select(*keys)).distinct().collect()] if keys else [()]
    allowed = np.array([[a[: len(by)] == b[: len(by)] and (not apart or a != b) for b in slots] for a in slots], np.int64).reshape(len(slots), -1)

    def slotted(rows: DataFrame) -> DataFrame:
        if not keys:
            return rows.withColumn("_slot", F.lit(0))
        kinds = dict(rows.dtypes)
        groups = [s[: len(by)] for s in slots]
        named = [(*s, i, groups.index(g)) for i, (s, g) in enumerate(zip(slots, groups))]
        table = spark.createDataFrame(named, ", ".join([*[f"{c} {kinds[c]}" for c in keys], "_slot int", "_group int"]))
        return rows.join(F.broadcast(table), keys)

    refs = slotted(references).select(*(["_group"] if apart else []), "_slot", F.col(ref_id).alias("rid"), "label", _vector(features).alias("v"))
    same = Window.partitionBy("_slot", "v").orderBy("rid")
    refs = refs.withColumn("_n", F.row_number().over(same)).where(F.col("_n") <= keep)
    refs = materialize((wanted(refs, keep) if apart else refs).drop("_n", "_group"), f"{folder}/references")
    rows = slotted(queries).select(*by, "_slot", F.col(query_id).alias("qid"), _vector(features).alias("v"))
    asked = rows.select("_slot", "v").distinct().withColumn("query", F.monotonically_increasing_id())
    asked = materialize(asked, f"{folder}/queries")
    vectors = refs.select("v").distinct()
    n = vectors.count()
    if not n:
        empty = rows.select(*by, "qid", F.lit(None).cast("int").alias("rank"), F.lit(None).cast("long").alias("rid"))
        return empty.withColumns({"label": F.lit(None).cast("int"), "dist2": F.lit(None).cast("double")}).where("false")
    drawn = F.pmod(F.xxhash64("v"), F.lit(1 << 40)) / F.lit(float(1 << 40))
    sample = np.array([r.v for r in vectors.where(drawn * n < SAMPLE).sort("v").collect()]).reshape(-1, len(features))
    tree = Tree()
    tree.grow(sample, len(sample) / min(LEAVES, max(1, n // LEAF_VECTORS)))

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            if len(f):
                yield f.assign(leaf=tree.leaf(_matrix(f["v"])))

    placed = materialize(refs.mapInPandas(place, f"_slot int, rid long, label {dict(refs.dtypes)['label']}, v array<double>, leaf int"), f"{folder}/placed")
    ends = [F.array(*[agg(F.col("v")[i]) for i in range(len(features))]) for agg in (F.min, F.max)]
    tree.fill([tuple(r) for r in placed.groupBy("leaf", "_slot").agg(F.count("*"), *ends).collect()], len(slots))
    shared = spark.sparkContext.broadcast(tree)

    def first(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            if len(f):
                near = shared.value.around(_matrix(f["v"]), f["_slot"].to_numpy(), allowed, keep)
                yield f.assign(leaf=[list(range(a, b)) for a, b in near]).explode("leaf").astype({"leaf": int})

    def further(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            if len(f):
                x = _matrix(f["v"])
                seen = shared.value.around(x, f["_slot"].to_numpy(), allowed, keep)
                for leaf, near in shared.value.within(x, f["reach"].fillna(-1).to_numpy()):
                    near = near[(leaf < seen[near, 0]) | (leaf >= seen[near, 1])]
                    if len(near):
                        yield f.iloc[near].drop(columns="reach").assign(leaf=leaf)

    def search(visitors: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(visitors) and len(held):
            held = held.sort_values("rid", kind="stable")
            x, rid, label, own = _matrix(held["v"]), held["rid"].to_numpy(), held["label"].to_numpy(), held["_slot"].to_numpy()
            for slot, group in visitors.groupby("_slot"):
                may = allowed[slot][own] == 1
                y, ids, marks, asking = x[may], rid[may], label[may], _matrix(group["v"])
                step = max(1, TOGETHER_PAIRS // max(1, len(y)))
                for at in range(0, len(asking) if len(y) else 0, step):
                    # Ids ascend, so a stable order breaks ties by id.
                    far = distances(asking[at : at + step], y)
                    best = smallest(far, keep)
                    names = np.repeat(group["query"].to_numpy()[at : at + step], best.shape[1])
                    out.append(pd.DataFrame({"query": names, "rid": ids[best].ravel(), "label": marks[best].ravel(), "dist2": np.take_along_axis(far, best, 1).ravel()}))
        return pd.concat(out) if out else pd.DataFrame({"query": [], "rid": [], "label": [], "dist2": []}).astype({"query": int, "rid": int, "label": int})

    visit = "_slot int, v array<double>, query long, leaf int"
    found_schema = f"query long, rid long, label {dict(refs.dtypes)['label']}, dist2 double"

    def visited(visits: DataFrame, name: str) -> DataFrame:
        """What queries find in the leaves they visit; a leaf with many visitors is copied to several tasks."""
        visits = materialize(visits, f"{folder}/{name}-visits")
        busy = visits.groupBy("leaf").agg(F.ceil(F.count("*") / TOGETHER).cast("int").alias("_parts"))
        busy = F.broadcast(materialize(busy, f"{folder}/{name}-leaves"))  # one row per leaf
        dealt = visits.join(busy, "leaf").withColumn("part", F.pmod(F.xxhash64("query"), F.col("_parts"))).drop("_parts")
        copied = placed.join(busy, "leaf").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_parts") - 1))).drop("_parts")
        # Dealt by number of groups: their rows are few, but each takes long to search.
        groups = busy.agg(F.sum("_parts")).first()[0] or 1
        tasks = min(groups, max(4 * spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions"))))
        sides = [side.repartition(tasks, "leaf", "part").groupBy("leaf", "part") for side in (dealt, copied)]
        pairs = sides[0].cogroup(sides[1]).applyInPandas(search, found_schema)
        best = Window.partitionBy("query").orderBy("dist2", "rid")
        return materialize(pairs.withColumn("_r", F.row_number().over(best)).where(F.col("_r") <= keep), f"{folder}/{name}-found")

    near = visited(asked.mapInPandas(first, visit), "first")
    # Queries with fewer neighbours than wanted have seen every reference they may have.
    reach = near.where(F.col("_r") == keep).select("query", F.col("dist2").alias("reach"))
    more = visited(asked.join(reach, "query").select("_slot", "v", "query", "reach").mapInPandas(further, visit), "further")
    top = near.union(more).drop("_r").join(asked, "query").select("_slot", "v", "rid", "label", "dist2")
    top = top.withColumn("_r", F.row_number().over(Window.partitionBy("_slot", "v").orderBy("dist2", "rid"))).where(F.col("_r") <= keep).drop("_r")
    per_query = rows.join(small_side(materialize(top, f"{folder}/top")), ["_slot", "v"])
    if exclude_self:
        per_query = per_query.where(F.col("rid") != F.col("qid"))
    ranked = per_query.withColumn("rank", F.row_number().over(Window.partitionBy(*by, "qid").orderBy("dist2", "rid")))
    return ranked.where(F.col("rank") <= k).select(*by, "qid", "rank", "rid", "label", "dist2")


def scores_by_k(neighbours: DataFrame, by: list[str] | None = None, upto: int = 1) -> DataFrame:
    """Running vote share by rank: for each query and each k up to its neighbour count, the score with k neighbours.

    For a larger k, up to ``upto``, all its neighbours vote.
    """
    by = by or []
    w = Window.partitionBy(*by, "qid").orderBy("rank").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    following = F.lead("rank").over(Window.partitionBy(*by, "qid").orderBy("rank"))
    shares = neighbours.select(
        *by, "qid", F.col("rank").alias("k"), (F.sum("label").over(w) / F.col("rank")).alias("score"), following.isNull().alias("last")
    )
    ks = F.sequence(F.col("k"), F.when(F.col("last"), F.greatest("k", F.lit(upto))).otherwise(F.col("k")))
    return shares.select(*by, "qid", F.explode(ks).alias("k"), "score")


def vote(neighbours: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Score per query: the share of label 1 among all its neighbours."""
    by = by or []
    return neighbours.groupBy(*by, "qid").agg(F.avg(F.col("label").cast("double")).alias("score"))


def approx_nearest(
    queries: DataFrame,
    references: DataFrame,
    k: int,
    features: list[str],
    query_id: str = "user_id",
    ref_id: str = "user_id",
    exclude_self: bool = False,
    bucket_length: float = 4.0,
    tables: int = 4,
    seed: int = 42,
) -> DataFrame:
    """Approximate neighbours: candidates are references sharing a random-projection hash bucket.

    Both sides are deduplicated by vector first (each reference vector keeps
    its smallest ids), so only distinct vectors meet, and only within a
    shared bucket of one of ``tables`` hash tables. A bucket with more than
    ``BUCKET_VECTORS`` references is cut across a second random direction
    into cells of about that many, so the work grows with the vectors however
    dense they lie. Same output as ``nearest``; a query may get fewer than
    ``k`` neighbours, or none, when its buckets are sparse.
    """
    from pyspark.ml.feature import BucketedRandomProjectionLSH
    from pyspark.ml.functions import array_to_vector, vector_to_array

    keep = k + 1 if exclude_self else k
    refs = references.select(F.col(ref_id).alias("rid"), "label", _vector(features).alias("v"))
    refs = refs.withColumn("n", F.row_number().over(Window.partitionBy("v").orderBy("rid"))).where(F.col("n") <= keep)
    kinds = dict(refs.dtypes)
    held = refs.groupBy("v").agg(F.collect_list(F.struct("rid", "label", "n")).alias("ids"))
    q_rows = queries.select(F.col(query_id).alias("qid"), _vector(features).alias("v"))
    both = held.unionByName(q_rows.select("v").distinct(), allowMissingColumns=True).withColumn("vec", array_to_vector("v"))
    both = materialize(both, run_dir(queries.sparkSession, "hashed-vectors"))
    lsh = BucketedRandomProjectionLSH(inputCol="vec", outputCol="h", bucketLength=bucket_length, numHashTables=tables, seed=seed)
    hashed = lsh.fit(both).transform(both).select("v", "ids", F.posexplode("h").alias("t", "hv")).withColumn("b", vector_to_array("hv")[0]).drop("hv")
    across = [sum(F.col("v")[i] * float(d) for i, d in enumerate(way)) for way in np.random.default_rng(seed).normal(size=(tables, len(features)))]
    bucket = Window.partitionBy("t", "b")
    # Equal vectors have equal places, so a query is in the cell of the references it equals.
    sized = hashed.withColumn("across", F.array(*across)[F.col("t")]).withColumns(
        {"size": F.count("ids").over(bucket), "place": F.count("ids").over(bucket.orderBy("across"))}
    )
    cells = sized.withColumn("cell", F.floor(F.col("place") * F.ceil(F.col("size") / BUCKET_VECTORS) / (F.col("size") + 1)))

    def search(cell: pd.DataFrame) -> pd.DataFrame:
        asks = cell["ids"].isna()
        given = [(v, i["rid"], i["label"], i["n"]) for v, ids in zip(cell["v"][~asks], cell["ids"][~asks]) for i in ids]
        out = [pd.DataFrame({"v": [], "rid": [], "label": [], "n": [], "dist2": []})]
        if given and asks.any():
            y, rid, label, n = (np.array(x) for x in zip(*sorted(given, key=lambda g: g[1])))
            asking, step = cell["v"][asks].to_numpy(), max(1, TOGETHER_PAIRS // len(y))
            for at in range(0, len(asking), step):
                some = asking[at : at + step]
                far = distances(np.stack(some), y)
                best = smallest(far, keep)
                near = {name: x[best].ravel() for name, x in (("rid", rid), ("label", label), ("n", n))}
                out.append(pd.DataFrame({"v": np.repeat(some, best.shape[1]), **near, "dist2": np.take_along_axis(far, best, 1).ravel()}))
        return pd.concat(out[1:] or out)

    found = cells.select("t", "b", "cell", "v", "ids").groupBy("t", "b", "cell").applyInPandas(
        search, f"v array<double>, rid {kinds['rid']}, label {kinds['label']}, n int, dist2 double"
    )
    w_vec = Window.partitionBy("v").orderBy("dist2", "rid")
    top = found.distinct().withColumn("_r", F.row_number().over(w_vec)).where(F.col("_r") <= keep).drop("_r", "n")
    per_query = q_rows.join(top, "v")
    if exclude_self:
        per_query = per_query.where(F.col("rid") != F.col("qid"))
    w_q = Window.partitionBy("qid").orderBy("dist2", "rid")
    return (
        per_query.withColumn("rank", F.row_number().over(w_q))
        .where(F.col("rank") <= k)
        .select("qid", "rank", "rid", "label", "dist2")
    )
