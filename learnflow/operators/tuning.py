"""Cross-validated tuning of the nearest-neighbour classifier, plain and nested.

The references of a fold are the rows of the other folds. Instead of one job
per fold and per k, one neighbour search at the largest k serves all folds:
each row's neighbours must be of another fold. A running vote over the
neighbour ranks scores every smaller k at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from learnflow.operators import knn
from learnflow.operators.features import FEATURES
from learnflow.operators.metrics import roc_auc
from learnflow.operators.sampling import stratified_folds

KS = list(range(1, 30))


def _other_folds(fold_col: str, k: int) -> F.Column:
    return F.array_remove(F.sequence(F.lit(0), F.lit(k - 1)), F.col(fold_col))


def knn_fold_accuracy(
    rows: DataFrame, ks: list[int] = KS, by: list[str] | None = None, features: list[str] = FEATURES
) -> DataFrame:
    """Mean held-out accuracy per k over the folds that the column ``fold`` names, ranked.

    Returns ``by``, ``k``, ``mean_accuracy`` and ``rank`` (1 = best, ties to
    smaller k). When a fold has fewer than k references, all of them vote;
    with ``by``, a k above the number of rows in the group is skipped.
    """
    by = by or []
    nb = knn.nearest(rows, rows, max(ks), features, by=by, apart="fold")
    truth = rows.select(*by, "fold", F.col("user_id").alias("qid"), "label")
    per_k = (
        knn.scores_by_k(nb, by, max(ks))
        .where(F.col("k").isin(ks))
        .join(truth, [*by, "qid"])
        .withColumn("hit", ((F.col("score") > 0.5).cast("int") == F.col("label")).cast("double"))
    )
    fold_acc = per_k.groupBy(*by, "fold", "k").agg(F.avg("hit").alias("acc"))
    mean = fold_acc.groupBy(*by, "k").agg(F.avg("acc").alias("mean_accuracy"))
    if by:
        mean = mean.join(rows.groupBy(*by).agg(F.count("*").alias("_max_k")), by).where(F.col("k") <= F.col("_max_k"))
    w = Window.partitionBy(*by).orderBy(F.round("mean_accuracy", 12).desc(), "k")
    return mean.select(*by, F.col("k").cast("int").alias("k"), "mean_accuracy").withColumn(
        "rank", F.row_number().over(w).cast("int")
    )


def knn_predict(
    queries: DataFrame, references: DataFrame, k_of: DataFrame | int, by: list[str] | None = None,
    features: list[str] = FEATURES, max_k: int = max(KS),
) -> DataFrame:
    """Scores of query rows from their k nearest references; ``k_of`` is a number or a table of k per group."""
    by = by or []
    if isinstance(k_of, int):
        nb = knn.nearest(queries, references, k_of, features, by=by)
        chosen = nb
    else:
        nb = knn.nearest(queries, references, max_k, features, by=by)
        chosen = nb.join(F.broadcast(k_of.select(*by, F.col("k").alias("_k"))), by).where(F.col("rank") <= F.col("_k"))
    return knn.vote(chosen, by)


def nested_knn_auc(rows: DataFrame, outer: int = 7, inner: int = 10, ks: list[int] = KS, features: list[str] = FEATURES) -> DataFrame:
    """Nested cross-validation of the tuned nearest-neighbour classifier: one ROC AUC per outer fold."""
    outer_rows = stratified_folds(rows, outer).withColumnRenamed("fold", "outer_fold")
    inner_rows = outer_rows.select("*", F.explode(_other_folds("outer_fold", outer)).alias("_o")).drop("outer_fold")
    inner_rows = stratified_folds(inner_rows, inner, by=["_o"])
    tuned = knn_fold_accuracy(inner_rows, ks, by=["_o"], features=features).where(F.col("rank") == 1).select("_o", "k")
    held_out = outer_rows.withColumn("_o", F.col("outer_fold"))
    scores = knn_predict(held_out, inner_rows, tuned, by=["_o"], features=features, max_k=max(ks))
    truth = held_out.select("_o", F.col("user_id").alias("qid"), "label")
    auc = roc_auc(scores.join(truth, ["_o", "qid"]), ["_o"])
    return tuned.join(auc, "_o").select(
        F.col("_o").cast("int").alias("outer_fold"), F.col("k").alias("best_k"), "roc_auc"
    )
