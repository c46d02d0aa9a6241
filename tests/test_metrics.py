"""Metrics on a small scored table with hand-derived answers."""

import pytest
from pyspark.sql import functions as F

from learnflow.operators import metrics

ROWS = [(0, 0.1), (0, 0.4), (1, 0.4), (0, 0.5), (0, 0.6), (0, 0.8), (1, 0.8), (1, 0.9)]


@pytest.fixture(scope="module")
def scored(spark):
    df = spark.createDataFrame([(i, l, s) for i, (l, s) in enumerate(ROWS)], "user_id bigint, label int, score double")
    return metrics.predict_from_score(df)


def test_confusion_and_accuracy(scored):
    cells = {(r["label"], r["prediction"]): r["rows"] for r in metrics.confusion(scored).collect()}
    assert cells == {(0, 0): 3, (0, 1): 2, (1, 0): 1, (1, 1): 2}
    assert metrics.accuracy(scored).first()["accuracy"] == pytest.approx(5 / 8)


def test_report(scored):
    r = {x["name"]: x for x in metrics.report(scored).collect()}
    assert (r["0"]["precision"], r["0"]["recall"], r["0"]["f1"], r["0"]["support"]) == pytest.approx((3 / 4, 3 / 5, 2 / 3, 5))
    assert (r["1"]["precision"], r["1"]["recall"], r["1"]["f1"], r["1"]["support"]) == pytest.approx((1 / 2, 2 / 3, 4 / 7, 3))
    assert r["macro avg"]["f1"] == pytest.approx((2 / 3 + 4 / 7) / 2)
    assert r["weighted avg"]["recall"] == pytest.approx(5 / 8)


def test_roc(scored):
    pts = [v for r in metrics.roc_points(scored).orderBy("seq").collect() for v in (r["fpr"], r["tpr"])]
    assert pts == pytest.approx([0, 0, 0, 1 / 3, 0.2, 2 / 3, 0.6, 2 / 3, 0.8, 1, 1, 1])
    assert metrics.roc_auc(scored).first()["roc_auc"] == pytest.approx(11 / 15)
    assert metrics.curve_area(metrics.roc_points(scored)).first()["area"] == pytest.approx(11 / 15)


def test_grouped_metrics_match_per_group(scored):
    both = scored.withColumn("m", F.lit("a")).unionByName(scored.withColumn("m", F.lit("b")))
    aucs = {r["m"]: r["roc_auc"] for r in metrics.roc_auc(both, ["m"]).collect()}
    assert aucs == pytest.approx({"a": 11 / 15, "b": 11 / 15})


def test_auc_is_null_without_a_class(spark):
    one = spark.createDataFrame([(1, 1, 0.3), (2, 1, 0.7)], "user_id bigint, label int, score double")
    assert metrics.roc_auc(one).first()["roc_auc"] is None
