"""Sampling, nearest-neighbour, tree-model and comparison jobs over the training set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnflow.config import DEFAULT, Config
from learnflow.operators import knn, metrics, sampling, tuning
from learnflow.operators.features import FEATURES
from learnflow.plans.profiling import EARLY_FEATURES_SQL, TRAINING_SET_SQL, USER_PROFILE_SQL, training_set
from learnflow.session import materialize, run_dir


def train_test_split(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    ts = training_set(spark, data_dir, cfg)
    return sampling.split(ts, cfg.test_fraction, cfg.seed).select("user_id", "label", "side")


def stratified_folds(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    ts = training_set(spark, data_dir, cfg)
    return sampling.stratified_folds(ts, cfg.folds).select("user_id", "label", "fold")


STRATIFIED_FOLDS_SQL = """
SELECT user_id, label, CAST((row_number() OVER (PARTITION BY label ORDER BY user_id) - 1) % 10 AS INTEGER) AS fold
FROM ({training_set})
""".replace("{training_set}", TRAINING_SET_SQL)


def knn_scores(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Leave-one-out neighbour scores of every training-set learner."""
    ts = training_set(spark, data_dir)
    nb = knn.nearest(ts, ts, k, FEATURES, exclude_self=True)
    scores = knn.vote(nb).withColumnRenamed("qid", "user_id")
    return metrics.predict_from_score(ts.select("user_id", "label").join(scores, "user_id")).select(
        "user_id", "label", "score", "prediction"
    )


_DIST = " + ".join(f"(a.{f} - b.{f}) * (a.{f} - b.{f})" for f in FEATURES)

KNN_SCORES_SQL = f"""
WITH t AS ({{training_set}}),
nb AS (SELECT a.user_id, a.label AS own, b.label,
              row_number() OVER (PARTITION BY a.user_id ORDER BY {_DIST}, b.user_id) AS r
       FROM t a JOIN t b ON a.user_id <> b.user_id)
SELECT user_id, own AS label, avg(label) AS score, CAST(avg(label) > 0.5 AS INTEGER) AS prediction
FROM nb WHERE r <= 5 GROUP BY user_id, own
""".replace("{training_set}", TRAINING_SET_SQL)


def knn_grid_search(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """Mean 10-fold accuracy per k, ranked; written as a table whose rank 1 row is the chosen model."""
    ts = sampling.stratified_folds(training_set(spark, data_dir, cfg), cfg.folds)
    return materialize(tuning.knn_fold_accuracy(ts), run_dir(spark, "knn_grid_search"))


KNN_GRID_SEARCH_SQL = f"""
WITH t AS (SELECT *, (row_number() OVER (PARTITION BY label ORDER BY user_id) - 1) % 10 AS fold FROM ({{training_set}})),
nb AS (SELECT a.user_id, a.fold, a.label AS own, b.label,
              row_number() OVER (PARTITION BY a.user_id ORDER BY {_DIST}, b.user_id) AS r
       FROM t a JOIN t b ON a.fold <> b.fold),
run AS (SELECT user_id, fold, own, r AS k, avg(label) OVER (PARTITION BY user_id ORDER BY r) AS score FROM nb WHERE r <= 29),
acc AS (SELECT fold, k, avg(CASE WHEN CAST(score > 0.5 AS INTEGER) = own THEN 1.0 ELSE 0.0 END) AS a FROM run GROUP BY fold, k),
m AS (SELECT k, avg(a) AS mean_accuracy FROM acc GROUP BY k)
SELECT CAST(k AS INTEGER) AS k, mean_accuracy,
       CAST(row_number() OVER (ORDER BY round(mean_accuracy, 12) DESC, k) AS INTEGER) AS rank FROM m
""".replace("{training_set}", TRAINING_SET_SQL)


def knn_nested_cv(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    return tuning.nested_knn_auc(training_set(spark, data_dir, cfg), outer=7, inner=cfg.folds)


def knn_test_scores(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """Test-side scores of the neighbour classifier whose k was tuned on the train side."""
    sides = sampling.split(training_set(spark, data_dir, cfg), cfg.test_fraction, cfg.seed)
    train = sides.where(F.col("side") == "train")
    test = sides.where(F.col("side") == "test")
    best_k = tuning.knn_fold_accuracy(sampling.stratified_folds(train, cfg.folds)).where(
        F.col("rank") == 1
    ).select("k").first()["k"]
    scores = tuning.knn_predict(test, train, int(best_k)).withColumnRenamed("qid", "user_id")
    return metrics.predict_from_score(test.select("user_id", "label").join(scores, "user_id")).select(
        "user_id", "label", "score", "prediction", F.lit(int(best_k)).alias("k")
    )


def approx_knn_scores(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Leave-one-out neighbour scores from hash-bucket candidates instead of an exact search.

    Learners whose buckets hold no other learner get the training set's label
    share as their score.
    """
    ts = training_set(spark, data_dir)
    nb = knn.approx_nearest(ts, ts, k, FEATURES, exclude_self=True)
    prior = ts.select(F.avg(F.col("label").cast("double"))).scalar()
    scores = knn.vote(nb).withColumnRenamed("qid", "user_id")
    joined = ts.select("user_id", "label").join(scores, "user_id", "left")
    return metrics.predict_from_score(joined.withColumn("score", F.coalesce("score", prior))).select(
        "user_id", "label", "score", "prediction"
    )


def knn_risk_ranking(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT, n: int = 100) -> DataFrame:
    """Still-active learners who have not finished, ranked by risk from the tuned neighbour classifier.

    k is tuned by 10-fold accuracy on the whole training set; each candidate's
    risk is the share of label 0 among its k nearest training learners.
    """
    from learnflow.operators import features as feat
    from learnflow.operators import profile as prof
    from learnflow.plans.tables import load

    t = load(spark, data_dir)
    ts = training_set(spark, data_dir, cfg)
    ranked = tuning.knn_fold_accuracy(sampling.stratified_folds(ts, cfg.folds))
    best_k = int(ranked.where(F.col("rank") == 1).first()["k"])
    profile = prof.user_profile(t.events, t.submissions, cfg)
    open_users = profile.where(
        F.col("min_timestamp").isNotNull() & ~F.col("is_gone_user") & ~F.col("passed_course")
    ).select("user_id")
    candidates = feat.early_features(t.events, t.submissions, cfg).join(open_users, "user_id")
    scores = tuning.knn_predict(candidates, ts, best_k).withColumnRenamed("qid", "user_id")
    return metrics.at_risk(scores, n).select("user_id", "risk", F.col("rank").cast("int").alias("rank"))


KNN_RISK_RANKING_SQL = f"""
WITH t AS ({{training_set}}),
g AS ({{grid}}),
bk AS (SELECT k FROM g WHERE rank = 1),
p AS ({{user_profile}}),
f AS ({{early_features}}),
c AS (SELECT f.* FROM f JOIN p USING (user_id) WHERE p.min_timestamp IS NOT NULL AND NOT p.is_gone_user AND NOT p.passed_course),
nb AS (SELECT a.user_id, b.label, row_number() OVER (PARTITION BY a.user_id ORDER BY {_DIST}, b.user_id) AS r FROM c a, t b),
s AS (SELECT user_id, 1 - avg(label) AS risk FROM nb WHERE r <= (SELECT k FROM bk) GROUP BY user_id)
SELECT user_id, risk, CAST(row_number() OVER (ORDER BY risk DESC, user_id) AS INTEGER) AS rank
FROM s ORDER BY risk DESC, user_id LIMIT 100
"""
KNN_RISK_RANKING_SQL = (
    KNN_RISK_RANKING_SQL.replace("{grid}", KNN_GRID_SEARCH_SQL)
    .replace("{training_set}", TRAINING_SET_SQL)
    .replace("{user_profile}", USER_PROFILE_SQL)
    .replace("{early_features}", EARLY_FEATURES_SQL)
)
