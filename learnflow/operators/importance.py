"""Permutation importance: how much worse a fitted model ranks learners once one feature's values are shuffled among them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from learnflow.operators import metrics
from learnflow.operators.features import FEATURES
from learnflow.operators.joins import small_side
from learnflow.operators.ranking import running_totals


def shuffled(rows: DataFrame, repeats: int, seed: int) -> DataFrame:
    """``rows`` once per feature and repetition, with that feature's values dealt anew: ``user_id``, ``label``, the features, ``feature``, ``turn``.

    In each turn the learners are put in a new random order, and each takes
    the value of the one whose place it has in the first order. Places come from range buckets, so no task orders the whole table.
    ``user_id`` is a new number for each row.
    """
    given = rows.select("user_id", "label", *FEATURES)
    own = running_totals(given, [], "user_id", {}, position="place")
    turns = given.select("user_id", *[F.col(f).alias(f"_{f}") for f in FEATURES], F.explode(F.sequence(F.lit(1), F.lit(repeats))).alias("turn"))
    drawn = turns.withColumn("_drawn", F.xxhash64(F.lit(seed), "turn", "user_id"))
    dealt = running_totals(drawn, ["turn"], "_drawn", {}, position="place").drop("user_id", "_drawn")
    versions = [
        F.struct(F.lit(f).alias("feature"), *[F.col(f"_{g}" if g == f else g).alias(g) for g in FEATURES]) for f in FEATURES
    ]
    each = own.drop("user_id").join(dealt, "place").select("label", "turn", F.explode(F.array(*versions)).alias("v"))
    return each.select(F.monotonically_increasing_id().alias("user_id"), "label", "v.*", "turn")


def drops(scored: DataFrame, shuffled_scores: DataFrame, versions: DataFrame) -> DataFrame:
    """Per ``model`` and ``feature``: ``roc_auc`` as it is, ``auc_drop``, the mean loss over all turns, and ``rank`` by it.

    ``scored`` and ``shuffled_scores`` hold the scores of the plain rows and of those of ``versions``.
    """
    plain = metrics.roc_auc(scored, ["model"]).select("model", "roc_auc")
    placed = shuffled_scores.join(versions.select("user_id", "feature", "turn"), "user_id")
    each = metrics.roc_auc(placed, ["model", "feature", "turn"]).groupBy("model", "feature").agg(F.avg("roc_auc").alias("mean_auc"))
    # Rounded, so that a feature whose values are all equal loses nothing at all.
    lost = each.join(small_side(plain), "model").withColumn("auc_drop", F.round(F.col("roc_auc") - F.col("mean_auc"), 12))
    place = F.array_position(F.array(*[F.lit(f) for f in FEATURES]), F.col("feature"))
    order = Window.partitionBy("model").orderBy(F.desc_nulls_last("auc_drop"), place)
    return lost.select("model", "feature", "roc_auc", "auc_drop", F.row_number().over(order).alias("rank"))
