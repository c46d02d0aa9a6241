"""Classifiers on a training set with planted signal."""

import pytest
from pyspark.sql import functions as F

from learnflow.operators import knn, metrics, models, sampling, tuning
from learnflow.operators.features import FEATURES


@pytest.fixture(scope="module")
def planted(spark):
    i = F.col("id")
    df = spark.range(400).select(
        i.alias("user_id"),
        (1 + i % 4).alias("days"),
        (1 + i % 11).alias("steps_tried"),
        (i % 17).alias("correct"),
        (i % 7).alias("wrong"),
        (i % 5).alias("viewed"),
        ((i % 17 + i % 3) > 9).cast("int").alias("label"),
    )
    df = df.withColumn(
        "correct_ratio", F.coalesce(F.try_divide(F.col("correct").cast("double"), (F.col("correct") + F.col("wrong")).cast("double")), F.lit(0.0))
    )
    sides = sampling.split(df, 0.2, 42).cache()
    return sides.where("side = 'train'"), sides.where("side = 'test'")


def _auc(scored):
    return metrics.roc_auc(scored).first()["roc_auc"]


def test_forest(planted):
    train, test = planted
    model = models.forest(num_trees=200).fit(models.assemble(train))
    scored = models.score(model, test)
    assert _auc(scored) > 0.85
    assert scored.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0


def test_boosted(planted):
    train, test = planted
    model = models.boosted(rounds=10, max_depth=3, rate=0.3).fit(models.distinct_weighted(train))
    assert _auc(models.score(model, test)) > 0.85


def test_first_trees_are_a_smaller_forest(planted, tmp_path):
    train, test = planted
    held = models.assemble(test)
    model = models.forest(num_trees=6, max_depth=4).fit(models.assemble(train))
    got = {(r["count"], r["user_id"]): r["score"] for r in models.prefix_scores(model, held, [2, 6], str(tmp_path / "m")).collect()}
    votes = [{r["user_id"]: r["score"] for r in models.score(tree, held).collect()} for tree in model.trees]
    for (m, user), score in got.items():
        assert score == pytest.approx(sum(v[user] for v in votes[:m]) / m)
    assert {user for _, user in got} == set(votes[0])


def test_knn(planted):
    train, test = planted
    nb = knn.nearest(test, train, 5, FEATURES)
    scores = knn.vote(nb).withColumnRenamed("qid", "user_id").join(test.select("user_id", "label"), "user_id")
    assert _auc(scores) > 0.85
    ranked = tuning.knn_fold_accuracy(sampling.stratified_folds(train, 10), ks=[1, 3, 5])
    assert sorted(r["rank"] for r in ranked.collect()) == [1, 2, 3]
