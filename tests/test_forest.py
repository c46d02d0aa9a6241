"""Forests grown from folded rows: the model itself, and that its cost doesn't grow with the settings."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from learnflow.operators import forest, metrics, sampling, tree_tuning


@pytest.fixture(scope="module")
def learners(spark):
    """Made-up learners who finish if they answer well, with some noise."""
    i, h = F.col("id"), F.pmod(F.xxhash64("id"), F.lit(1000))
    rows = spark.range(3_000).select(
        i.alias("user_id"), (1 + h % 4).alias("days"), (1 + h % 11).alias("steps_tried"), (h % 170).alias("correct"), (h % 7).alias("wrong"),
        (h % 5).alias("viewed"), ((h % 170 + i % 40) > 100).cast("int").alias("label"),
    )
    return rows.withColumn("correct_ratio", F.col("correct") / (F.col("correct") + F.col("wrong") + 1))


def _jobs(spark) -> set[int]:
    return set(spark.sparkContext.statusTracker().getJobIdsForGroup(None))


def test_a_deep_forest_takes_few_jobs_and_repeats(spark, learners):
    train, test = (sampling.split(learners).where(F.col("side") == s) for s in ("train", "test"))
    before = _jobs(spark)
    scored = forest.fit(train).score(test)
    got = {r["user_id"]: r["score"] for r in scored.collect()}
    assert len(_jobs(spark) - before) < 40
    assert metrics.roc_auc(scored).first()["roc_auc"] > 0.85 and len(got) == 600
    again = forest.fit(train.repartition(13, "correct")).score(test.repartition(5))
    assert {r["user_id"]: r["score"] for r in again.collect()} == got


def test_a_tree_cut_off_is_the_shallower_tree():
    rng = np.random.default_rng(3)
    bins, counts = rng.integers(0, 9, (500, 6)).astype(np.int8), rng.integers(0, 4, (500, 2))
    deep, flat = (forest.grow(bins, counts, depth, 2, np.random.default_rng(1)) for depth in (7, 3))
    shares = deep.shares(bins, [0, 3, 7])
    assert (shares[1] == flat.shares(bins, [3])[0]).all() and (shares[2] != shares[1]).any() and len(set(shares[0])) == 1


def test_leaves_part_the_sample_at_the_best_cut():
    bins = np.repeat(np.arange(10, dtype=np.int8)[:, None], 6, axis=1)
    counts = np.where(np.arange(10)[:, None] < 4, [100, 0], [0, 100])
    tree = forest.grow(bins, counts, 30, 1, np.random.default_rng(0))
    assert tree.cut[0] == 3 and tree.shares(bins, [30])[0].tolist() == [0.0] * 4 + [1.0] * 6


def test_the_search_takes_as_many_jobs_for_a_large_grid(spark, learners):
    folds = sampling.stratified_folds(learners, 5)
    before = _jobs(spark)
    found = tree_tuning.grid_search(folds, folds=5).collect()
    assert len(_jobs(spark) - before) < 40
    assert len(found) == 96 and sorted(r["rank"] for r in found) == list(range(1, 97))
    best = min(found, key=lambda r: r["rank"])
    assert best["mean_accuracy"] == max(r["mean_accuracy"] for r in found) > 0.8 and best["max_depth"] > 1
