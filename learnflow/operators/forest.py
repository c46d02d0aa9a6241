"""Random forests for many learners: trees grow side by side, each in one task, from counts of equal learners.

Features are cut into at most ``MAX_BINS`` ranges. Learners in the same
ranges are alike to a forest, so the training rows fold into one row per
``code`` (the ranges of all features) with its number of rows of each label.
A bootstrap sample draws a Poisson count for each of them, which is the same
as drawing one for every learner. Fits and scores therefore cost as much as
there are different learners, and no row is left out.

Nodes keep the share of label 1 at every depth, so one tree also serves as
each shallower one, and the first trees of a forest are the smaller forests.
Trees are stored as a table and meet the rows to score in tasks; neither
passes through the driver.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnflow.operators.features import FEATURES
from learnflow.session import materialize, run_dir

MAX_BINS = 64
#: Features tried per split, and the deepest level of a tree without a depth limit.
TRIED = 2
MAX_DEPTH = 30
#: Trees that one task grows, and different learners that one task scores.
TREES_TOGETHER = 5
SCORED_TOGETHER = 500_000
#: Nodes of a level whose splits are searched for at once.
NODES_TOGETHER = 20_000
#: Votes are added up as whole numbers of this share, so that their order doesn't matter.
VOTE = 1 << 40


@dataclass
class Tree:
    """Nodes from the top down: rows whose bin of ``feature`` is above ``cut`` go to ``child + 1``, others to ``child`` (-1 in leaves)."""

    feature: np.ndarray
    cut: np.ndarray
    child: np.ndarray
    share: np.ndarray

    def shares(self, bins: np.ndarray, depths: list[int]) -> list[np.ndarray]:
        """Per depth the share of label 1 that the tree, cut off there, gives each row; ``depths`` ascend."""
        node, rows, out = np.zeros(len(bins), np.int64), np.arange(len(bins)), []
        for level in range(depths[-1] + 1):
            if level in depths:
                out.append(self.share[node])
            rows = rows[self.child[node[rows]] >= 0]
            at = node[rows]
            node[rows] = self.child[at] + (bins[rows, self.feature[at]] > self.cut[at])
        return out


def _splits(bins: np.ndarray, node: np.ndarray, weight: np.ndarray, tried: np.ndarray, min_leaf: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per node the best feature and cut by Gini impurity, and whether it parts the labels at all."""
    nodes = len(tried)
    gain, feature, cut = np.full(nodes, 1e-9), np.zeros(nodes, np.int8), np.zeros(nodes, np.int8)
    for column in tried.T:
        place = node * MAX_BINS + bins[np.arange(len(node)), column[node]]
        left0, left1 = (np.bincount(place, w, nodes * MAX_BINS).reshape(nodes, MAX_BINS).cumsum(axis=1) for w in weight.T)
        left, right0, right1 = left0 + left1, left0[:, -1:] - left0, left1[:, -1:] - left1
        right = right0 + right1
        parted = (left1 * right0 - left0 * right1) ** 2 / np.maximum(left * right, 1)
        parted[(left < min_leaf) | (right < min_leaf)] = 0
        best = parted.argmax(axis=1)
        most = parted[np.arange(nodes), best]
        better = most > gain
        gain[better], feature[better], cut[better] = most[better], column[better], best[better]
    return feature, cut, gain > 1e-9


def grow(bins: np.ndarray, counts: np.ndarray, depth: int, min_leaf: int, rng: np.random.Generator) -> Tree:
    """One tree on a bootstrap sample of the rows; ``counts`` holds how many there are of each label."""
    drawn = rng.poisson(counts).astype(float)
    kept = drawn.sum(axis=1) > 0
    bins, weight = bins[kept], drawn[kept]
    node, nodes, total, levels = np.zeros(len(bins), np.int64), 1, 1, []
    for level in range(depth + 1):
        label0, label1 = (np.bincount(node, w, nodes) for w in weight.T)
        feature, cut, split = np.zeros(nodes, np.int8), np.zeros(nodes, np.int8), np.zeros(nodes, bool)
        tried = rng.random((nodes, bins.shape[1])).argsort(axis=1)[:, :TRIED]
        for a in range(0, nodes if level < depth and len(node) else 0, NODES_TOGETHER):
            b = min(nodes, a + NODES_TOGETHER)
            own = slice(None) if nodes <= NODES_TOGETHER else (node >= a) & (node < b)
            feature[a:b], cut[a:b], split[a:b] = _splits(bins[own], node[own] - a, weight[own], tried[a:b], min_leaf)
        place = np.cumsum(split) - 1
        share = label1 / np.maximum(label0 + label1, 1)
        levels.append((feature, cut, np.where(split, total + 2 * place, -1).astype(np.int32), share))
        if not split.any():
            break
        going = split[node]
        bins, weight, node = bins[going], weight[going], node[going]
        node = 2 * place[node] + (bins[np.arange(len(node)), feature[node]] > cut[node])
        nodes = 2 * int(split.sum())
        total += nodes
    return Tree(*[np.concatenate(parts) for parts in zip(*levels)])


def cut_points(rows: DataFrame) -> list[np.ndarray]:
    """Per feature where its ranges start: at every value but the smallest, or at quantiles if there are too many."""
    each = F.posexplode(F.array(*[F.col(f).cast("double") for f in FEATURES])).alias("feature", "value")
    values = rows.select(each).groupBy("feature", "value").agg(F.count("*").alias("n"))
    quantiles = F.percentile("value", [i / MAX_BINS for i in range(1, MAX_BINS)], F.col("n"))
    starts = F.when(F.count("*") <= MAX_BINS, F.array_sort(F.collect_set("value"))).otherwise(quantiles)
    found = {r["feature"]: r["starts"] for r in values.groupBy("feature").agg(starts.alias("starts"), F.min("value").alias("least")).select(
        "feature", F.filter("starts", lambda s: s > F.col("least")).alias("starts")).collect()}
    return [np.unique(np.array(found.get(i, []), float)) for i in range(len(FEATURES))]


def coded(rows: DataFrame, cuts: list[np.ndarray], keep: tuple[str, ...]) -> DataFrame:
    """``keep`` columns plus ``code``, the ranges of all features in one number."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            code = np.zeros(len(f), np.int64)
            for i, c in enumerate(cuts):
                code = code * MAX_BINS + np.searchsorted(c, f[f"_{i}"].to_numpy(float), side="right")
            yield f[list(keep)].assign(code=code)

    given = rows.select(*keep, *[F.col(f).cast("double").alias(f"_{i}") for i, f in enumerate(FEATURES)])
    kinds = dict(given.dtypes)
    return given.mapInPandas(run, ", ".join([*[f"{k} {kinds[k]}" for k in keep], "code long"]))


def bins_of(code: np.ndarray) -> np.ndarray:
    """One column of ranges per feature."""
    return np.stack([code // MAX_BINS**i % MAX_BINS for i in reversed(range(len(FEATURES)))], axis=1).astype(np.int8)


def folded(rows: DataFrame, cuts: list[np.ndarray], *by: str) -> DataFrame:
    """Labelled rows as one row per ``by`` and ``code``, with the number of rows of label 0 and 1 as ``n0`` and ``n1``."""
    counts = [F.count(F.when(F.col("label") == y, 1)).alias(f"n{y}") for y in (0, 1)]
    return coded(rows, cuts, (*by, "label")).groupBy(*by, "code").agg(*counts)


def for_each(rows: DataFrame, tasks: int) -> DataFrame:
    """All ``rows`` once for each ``task`` from 0, dealt so that every task has a partition of its own."""
    return rows.withColumn("task", F.explode(F.sequence(F.lit(0), F.lit(tasks - 1)))).repartitionById(tasks, F.col("task"))


@dataclass
class Forest:
    """A fitted forest: its trees as a table with one row per ``task`` that grew some of them."""

    trees: DataFrame
    cuts: list[np.ndarray]
    size: int
    depth: int

    def score(self, rows: DataFrame, keep: tuple[str, ...] = ("user_id", "label")) -> DataFrame:
        """``keep`` columns plus ``score`` (probability of label 1) and ``prediction``."""
        folder, depth = run_dir(rows.sparkSession, "forest-scores"), self.depth
        given = materialize(coded(rows, self.cuts, keep), f"{folder}/rows")
        codes = materialize(given.select("code").distinct(), f"{folder}/codes")
        parts = max(1, -(-codes.count() // SCORED_TOGETHER))
        tasks = -(-self.size // TREES_TOGETHER)

        def vote(grown: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
            if not len(asking):
                return pd.DataFrame({"code": [], "votes": []}, dtype=np.int64)
            bins = bins_of(asking["code"].to_numpy())
            shares = sum(tree.shares(bins, [depth])[0] for trees in grown["trees"] for tree in pickle.loads(trees))
            return pd.DataFrame({"code": asking["code"], "votes": np.rint(shares * VOTE).astype(np.int64)})

        asking = codes.withColumn("part", F.pmod(F.xxhash64("code"), F.lit(parts))).withColumn("task", F.explode(F.sequence(F.lit(0), F.lit(tasks - 1))))
        grown = self.trees.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))
        votes = grown.groupBy("task", "part").cogroup(asking.groupBy("task", "part")).applyInPandas(vote, "code long, votes long")
        scores = votes.groupBy("code").agg((F.sum("votes") / F.lit(float(VOTE * self.size))).alias("score"))
        return given.join(scores, "code").select(*keep, "score", (F.col("score") > 0.5).cast("int").alias("prediction"))


def fit(train: DataFrame, num_trees: int = 200, max_depth: int = MAX_DEPTH, min_leaf: int = 1, seed: int = 42) -> Forest:
    """A random forest on the labelled rows ``train``: Gini impurity, bootstrap samples, 2 of the features tried per split."""
    folder, cuts = run_dir(train.sparkSession, "forest"), cut_points(train)
    rows = materialize(folded(train, cuts), f"{folder}/rows")
    tasks = -(-num_trees // TREES_TOGETHER)

    def work(key: tuple, given: pd.DataFrame) -> pd.DataFrame:
        given = given.sort_values("code")
        bins, counts = bins_of(given["code"].to_numpy()), given[["n0", "n1"]].to_numpy()
        own = range(key[0] * TREES_TOGETHER, min(num_trees, (key[0] + 1) * TREES_TOGETHER))
        trees = [grow(bins, counts, max_depth, min_leaf, np.random.default_rng([seed, t])) for t in own]
        return pd.DataFrame({"task": [key[0]], "trees": [pickle.dumps(trees)]})

    grown = for_each(rows, tasks).groupBy("task").applyInPandas(work, "task int, trees binary")
    return Forest(materialize(grown, f"{folder}/trees"), cuts, num_trees, max_depth)
