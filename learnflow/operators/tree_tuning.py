"""Cross-validated grid search for the random forest.

Folds are label-stratified. For each leaf size and fold, one task grows the
largest forest on the other folds, to the largest depth, and scores the
held-out fold. Smaller forests are its first trees and shallower ones are its
trees cut off at their depth, so they need no fits of their own. Only the
fold accuracies (a few numbers per fit) reach the driver.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnflow.operators import forest
from learnflow.session import materialize, run_dir

FOREST_GRID = {"max_depth": [1, 3, 5, 7, 9, 11], "min_leaf": [1, 2, 3, 4], "num_trees": [10, 20, 30, 40]}


def grid_search(rows: DataFrame, grid: dict[str, list] = FOREST_GRID, folds: int = 10, seed: int = 42) -> DataFrame:
    """Mean fold accuracy of every grid candidate, ranked (1 = best; ties to the earlier candidate).

    ``rows`` carries ``user_id``, ``label``, the features and ``fold``.
    Candidate order, used for ties, is by depth, leaf size and tree count as ``grid`` lists them.
    """
    spark: SparkSession = rows.sparkSession
    depths, counts = sorted(grid["max_depth"]), sorted(grid["num_trees"])
    fits = list(product(grid["min_leaf"], range(folds)))
    data = materialize(forest.folded(rows, forest.cut_points(rows), "fold"), run_dir(spark, "forest-search"))

    def work(key: tuple, given: pd.DataFrame) -> pd.DataFrame:
        leaf, fold = fits[key[0]]
        held = given[given["fold"] == fold]
        known = given[given["fold"] != fold].groupby("code", as_index=False)[["n0", "n1"]].sum()
        if not len(held) or not len(known):
            return pd.DataFrame({"max_depth": [], "min_leaf": [], "num_trees": [], "accuracy": []})
        bins, known_counts = forest.bins_of(known["code"].to_numpy()), known[["n0", "n1"]].to_numpy()
        asking, truth = forest.bins_of(held["code"].to_numpy()), held[["n0", "n1"]].to_numpy()
        total, out = np.zeros((len(depths), len(held))), []
        for t in range(counts[-1]):
            tree = forest.grow(bins, known_counts, depths[-1], leaf, np.random.default_rng([seed, t]))
            total += tree.shares(asking, depths)
            if t + 1 in counts:
                hits = np.where(total / (t + 1) > 0.5, truth[:, 1], truth[:, 0]).sum(axis=1) / truth.sum()
                out += [(d, leaf, t + 1, hit) for d, hit in zip(depths, hits)]
        return pd.DataFrame(out, columns=["max_depth", "min_leaf", "num_trees", "accuracy"])

    tried = forest.for_each(data, len(fits)).groupBy("task").applyInPandas(work, "max_depth int, min_leaf int, num_trees int, accuracy double")
    found: dict[tuple, list[float]] = {}
    for r in sorted(tried.collect()):
        found.setdefault(tuple(r)[:3], []).append(r["accuracy"])
    table = [(*c, sum(found[c]) / len(found[c]) if c in found else None) for c in product(grid["max_depth"], grid["min_leaf"], grid["num_trees"])]
    order = sorted(range(len(table)), key=lambda i: (table[i][3] is None, -round(table[i][3] or 0.0, 12), i))
    ranked = [(*table[i], n + 1) for n, i in enumerate(order)]
    return spark.createDataFrame(ranked, "max_depth int, min_leaf int, num_trees int, mean_accuracy double, rank int")


def best_setting(grid_result: DataFrame) -> dict:
    row = grid_result.where(F.col("rank") == 1).first()
    return {k: row[k] for k in grid_result.columns if k not in ("rank", "mean_accuracy", "mean_auc")}
