"""Tree classifiers on the six early features: MLlib random forests and gradient-boosted trees.

Every fit is a distributed MLlib job. Scores are the predicted probability of
class 1 (finishing the course); predictions are ``score > 0.5``.

The first m trees of a fitted forest are an m-tree forest, so one fit and
one pass over the rows give the scores of all smaller tree counts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnflow.operators.features import FEATURES

# MLlib's deepest allowed tree: the untuned forest grows trees as deep as it can.
MAX_DEPTH = 30
MAX_BINS = 64


def assemble(df: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """Add the ``features`` vector column MLlib expects (the inputs must be non-NULL)."""
    return VectorAssembler(inputCols=features, outputCol="features").transform(
        df.withColumns({f: F.col(f).cast("double") for f in features})
    )


def forest(num_trees: int = 200, max_depth: int = MAX_DEPTH, min_leaf: int = 1, seed: int = 42) -> RandomForestClassifier:
    """A random forest: Gini impurity, bootstrap samples, 2 of the 6 features tried per split."""
    return RandomForestClassifier(
        numTrees=num_trees,
        maxDepth=max_depth,
        minInstancesPerNode=min_leaf,
        cacheNodeIds=max_depth > 12,
        maxMemoryInMB=1024,
        featureSubsetStrategy="2",
        maxBins=MAX_BINS,
        seed=seed,
        labelCol="label",
    )


def boosted(rounds: int = 100, max_depth: int = 6, rate: float = 0.3, seed: int = 42) -> GBTClassifier:
    """Gradient-boosted trees with logistic loss, trained on ``distinct_weighted`` rows."""
    return GBTClassifier(
        weightCol="weight",
        lossType="logistic",
        maxIter=rounds,
        maxDepth=max_depth,
        stepSize=rate,
        maxBins=MAX_BINS,
        seed=seed,
        labelCol="label",
    )


def distinct_weighted(df: DataFrame, features: list[str] = FEATURES, by: tuple[str, ...] = ()) -> DataFrame:
    """Training rows folded into one row per distinct (features, label), weighted by their count.

    Boosted trees have no row sampling, so a weighted fit on these rows is
    the same model as a fit on the unfolded rows; the table it trains on is
    bounded by the distinct feature vectors instead of the number of learners.
    """
    return assemble(df.groupBy(*by, *features, "label").agg(F.count("*").cast("double").alias("weight")), features)


def score(model, df: DataFrame, keep: tuple[str, ...] = ("user_id", "label")) -> DataFrame:
    """``keep`` columns plus ``score`` (probability of class 1) and ``prediction``."""
    out = model.transform(assemble(df) if "features" not in df.columns else df)
    return out.select(
        *keep,
        vector_to_array("probability")[1].alias("score"),
    ).withColumn("prediction", (F.col("score") > 0.5).cast("int"))


def leaf_shares(model, path: str) -> np.ndarray:
    """Per tree (row) of a fitted forest, the class-1 share of the training weight in each leaf, read from the model's saved nodes.

    Leaves are numbered from left to right within each tree, the numbering of MLlib's leaf column.
    """
    model.write().save(path)
    nodes = SparkSession.active().read.parquet(f"{path}/data").where(F.col("nodeData.leftChild") < 0)
    leaves = nodes.select(F.col("treeID").alias("tree"), F.col("nodeData.impurityStats").alias("stats")).orderBy("treeID", "nodeData.id").collect()
    per_tree = [[x.stats[1] / sum(x.stats) if sum(x.stats) else 0.0 for x in leaves if x.tree == t] for t in range(len(model.trees))]
    out = np.zeros((len(per_tree), max(map(len, per_tree))))
    for t, shares in enumerate(per_tree):
        out[t, : len(shares)] = shares
    return out


def prefix_scores(model, df: DataFrame, counts: list[int], path: str) -> DataFrame:
    """Scores of the forests made of the first m trees, for each m in ``counts``: ``user_id``, ``label``, ``count``, ``score``.

    One pass of the model gives every row's leaf in each tree; a forest of m
    trees averages the class-1 shares of those leaves. ``path`` is a new folder for the model's nodes.
    """
    shares = leaf_shares(model, path)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            if len(f):
                leaves = np.array(f["leaf"].to_list()).astype(int)
                upto = np.cumsum(shares[np.arange(len(shares)), leaves], axis=1)
                for m in counts:
                    yield f[["user_id", "label"]].assign(count=m, score=upto[:, m - 1] / m)

    placed = model.copy().setLeafCol("_leaf").transform(df.select("user_id", "label", "features"))
    given = placed.select("user_id", "label", vector_to_array("_leaf").alias("leaf"))
    kinds = dict(given.dtypes)
    return given.mapInPandas(run, f"user_id {kinds['user_id']}, label {kinds['label']}, count int, score double")


def parallel(fn, items: list, workers: int = 8) -> list:
    """Run independent fits from a thread pool; each one submits its own Spark jobs."""
    if len(items) <= 1:
        return [fn(x) for x in items]
    with ThreadPoolExecutor(max_workers=min(workers, len(items))) as pool:
        return list(pool.map(fn, items))


def training_partitions(rows: int, per_partition: int = 1_000, most: int = 4_096) -> int:
    """Partitions for a fit, from the row count alone: one for small tables, so the many small
    per-level jobs are not scheduling-bound, more as the table grows."""
    return min(most, max(1, math.ceil(rows / per_partition)))


def prepared(df: DataFrame, order: list[str], per_partition: int = 1_000) -> DataFrame:
    """Rows laid out for a fit: hash-partitioned and sorted by ``order``, with a partition count
    that depends only on the data.

    MLlib draws bootstrap samples per partition and row position, so this
    layout makes a seeded fit repeatable whatever the input's partitioning
    or the cluster's size.
    """
    n = df.count()
    return df.repartition(training_partitions(n, per_partition), *order).sortWithinPartitions(*order)
