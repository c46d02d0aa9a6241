"""Tree-model jobs: the untuned forest, grid searches, refits, comparison and risk ranking."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnflow.config import DEFAULT, Config
from learnflow.operators import boosted_tuning, boosting, explanations, forest, importance, metrics, registry, sampling, tree_tuning, tuning
from learnflow.operators import profile as prof
from learnflow.operators import features as feat
from learnflow.operators.features import FEATURES
from learnflow.plans.profiling import training_set
from learnflow.plans.tables import load
from learnflow.session import materialize, run_dir


def _labelled(spark: SparkSession, data_dir: str, cfg: Config) -> DataFrame:
    """The training set, written once for all that a job does with it."""
    return materialize(training_set(spark, data_dir, cfg), run_dir(spark, "training-set"))


def _sides(labelled: DataFrame, cfg: Config) -> tuple[DataFrame, DataFrame]:
    sides = materialize(sampling.split(labelled, cfg.test_fraction, cfg.seed), run_dir(labelled.sparkSession, "sides"))
    return sides.where(F.col("side") == "train").drop("side"), sides.where(F.col("side") == "test").drop("side")


def _write_reports(scored: DataFrame, out: str) -> None:
    """Test accuracy, confusion matrix and per-class report beside the scores."""
    metrics.accuracy(scored).write.parquet(f"{out}/accuracy")
    metrics.confusion(scored).write.parquet(f"{out}/confusion_matrix")
    metrics.report(scored).write.parquet(f"{out}/classification_report")


def forest_baseline(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """Untuned 200-tree forest fitted on the train side; test-side scores, with reports written beside them."""
    train, test = _sides(_labelled(spark, data_dir, cfg), cfg)
    model = forest.fit(train, num_trees=200, seed=cfg.seed)
    out = run_dir(spark, "forest_baseline")
    scored = materialize(model.score(test), f"{out}/scores")
    _write_reports(scored, out)
    return scored


def _grid(kind: str, train: DataFrame, cfg: Config) -> DataFrame:
    folds = sampling.stratified_folds(train, cfg.folds)
    if kind == "boosted":
        settings = {"grid": boosted_tuning.GRID, "folds": cfg.folds, "seed": cfg.seed, "rows": cfg.fit_rows}
        settings |= {"bins": boosting.MAX_BINS, "l2": boosting.L2, "child": boosting.MIN_CHILD_WEIGHT}
        return registry.cached("boosted_grid", train, settings, lambda: boosted_tuning.grid_search(folds, cfg, boosted_tuning.GRID))
    grid = tree_tuning.FOREST_GRID
    settings = {"kind": kind, "grid": grid, "metric": "accuracy", "folds": cfg.folds, "seed": cfg.seed, "bins": forest.MAX_BINS, "tried": forest.TRIED}
    return registry.cached("forest_grid", train, settings, lambda: tree_tuning.grid_search(folds, grid, cfg.folds, cfg.seed))


def _tuned_trees(train: DataFrame, cfg: Config, rows: DataFrame) -> boosting.BoostedTrees:
    """Boosted trees fitted on ``rows`` with the settings found best on ``train``."""
    best = tree_tuning.best_setting(_grid("boosted", train, cfg))
    return boosted_tuning.fit(rows, cfg, best["num_rounds"], best["max_depth"], best["learning_rate"])


def _tuned(kind: str, train: DataFrame, cfg: Config, rows: DataFrame | None = None) -> Callable[[DataFrame], DataFrame]:
    """The best candidate of the search on ``train``, fitted on ``rows`` (by default ``train`` again), as a function that scores rows."""
    rows = train if rows is None else rows
    if kind == "boosted":
        trees = _tuned_trees(train, cfg, rows)
        return lambda given: boosted_tuning.score(trees, given)
    best = tree_tuning.best_setting(_grid(kind, train, cfg))
    return forest.fit(rows, best["num_trees"], best["max_depth"], best["min_leaf"], cfg.seed).score


def _tuned_knn(train: DataFrame, cfg: Config) -> Callable[[DataFrame], DataFrame]:
    ranked = tuning.knn_fold_accuracy(sampling.stratified_folds(train, cfg.folds))
    best_k = int(ranked.where(F.col("rank") == 1).first()["k"])

    def score(given: DataFrame) -> DataFrame:
        scores = tuning.knn_predict(given, train, best_k).withColumnRenamed("qid", "user_id")
        return metrics.predict_from_score(given.select("user_id", "label").join(scores, "user_id"))

    return score


def _tuned_models(train: DataFrame, cfg: Config) -> dict[str, Callable[[DataFrame], DataFrame]]:
    """The three tuned models by name; each turns rows into ``user_id``, ``label``, ``score`` and ``prediction``."""
    return {"random_forest": _tuned("forest", train, cfg), "knn": _tuned_knn(train, cfg), "boosted_trees": _tuned("boosted", train, cfg)}


def forest_grid_search(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """The search over the forest's settings; the best candidate's test-side scores are written beside it."""
    train, test = _sides(_labelled(spark, data_dir, cfg), cfg)
    materialize(_tuned("forest", train, cfg)(test), run_dir(spark, "forest_tuned"))
    return _grid("forest", train, cfg).select("max_depth", "min_leaf", "num_trees", "mean_accuracy", "rank")


def forest_scores(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    train, test = _sides(_labelled(spark, data_dir, cfg), cfg)
    return materialize(_tuned("forest", train, cfg)(test), run_dir(spark, "forest_tuned"))


def boosted_grid_search(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """The search over the boosted trees' settings; the best candidate's test-side scores are written beside it."""
    train, test = _sides(_labelled(spark, data_dir, cfg), cfg)
    materialize(_tuned("boosted", train, cfg)(test), run_dir(spark, "boosted_tuned"))
    return _grid("boosted", train, cfg).select("learning_rate", "max_depth", "num_rounds", "mean_auc", "rank")


def boosted_scores(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """Boosted trees with default settings: 100 rounds, depth 6, learning rate 0.3."""
    train, test = _sides(_labelled(spark, data_dir, cfg), cfg)
    return materialize(boosted_tuning.score(boosted_tuning.fit(train, cfg), test), run_dir(spark, "boosted_scores"))


def _scores(scorers: dict[str, Callable[[DataFrame], DataFrame]], rows: DataFrame) -> DataFrame:
    """Scores of the same rows by several models, one table with ``model``, written and read back."""
    columns = ["user_id", "label", "score", "prediction"]
    scored = [score(rows).select(*columns, F.lit(name).alias("model")) for name, score in scorers.items()]
    out = run_dir(rows.sparkSession, "model_scores")
    reduce(DataFrame.unionByName, scored).write.partitionBy("model").parquet(out)
    return rows.sparkSession.read.parquet(out)


def _all_test_scores(spark: SparkSession, data_dir: str, cfg: Config) -> DataFrame:
    """Test-side scores of the three tuned models."""
    train, test = _sides(_labelled(spark, data_dir, cfg), cfg)
    return _scores(_tuned_models(train, cfg), test)


def model_comparison(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    return metrics.compare(_all_test_scores(spark, data_dir, cfg)).select("model", "accuracy", "roc_auc")


def model_roc_curves(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    scored = _all_test_scores(spark, data_dir, cfg)
    points = metrics.roc_points(scored, ["model"])
    area = metrics.curve_area(points, ["model"])
    return points.join(area, "model").select("model", "threshold", "fpr", "tpr", F.col("area").alias("auc"))


def model_calibration(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """Whether predicted probabilities can be taken at their word: per model and score decile, predicted and observed shares."""
    return metrics.calibration(_all_test_scores(spark, data_dir, cfg), ["model"])


def feature_importance(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT, repeats: int = 10) -> DataFrame:
    """Which early behaviours each tuned model relies on: the ROC AUC lost when one feature is shuffled among the test learners."""
    train, test = _sides(_labelled(spark, data_dir, cfg), cfg)
    scorers = _tuned_models(train, cfg)
    shuffled = materialize(importance.shuffled(test, repeats, cfg.seed), run_dir(spark, "shuffled"))
    return importance.drops(_scores(scorers, test), _scores(scorers, shuffled), shuffled)


def _open_learners(spark: SparkSession, data_dir: str, cfg: Config) -> DataFrame:
    """Early features of the learners who are still active and have not finished."""
    t = load(spark, data_dir)
    profile = prof.user_profile(t.events, t.submissions, cfg)
    still = profile.where(F.col("min_timestamp").isNotNull() & ~F.col("is_gone_user") & ~F.col("passed_course"))
    return feat.early_features(t.events, t.submissions, cfg).join(still.select("user_id"), "user_id")


def at_risk_users(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT, n: int = 100) -> DataFrame:
    """Still-active learners who have not finished, ranked by predicted risk of not finishing.

    Boosted trees with the settings chosen by the boosted grid search are fitted on the whole
    training set and score the early features of the censored learners.
    """
    ts = _labelled(spark, data_dir, cfg)
    scored = boosted_tuning.score(_tuned_trees(_sides(ts, cfg)[0], cfg, ts), _open_learners(spark, data_dir, cfg), ("user_id",))
    return metrics.at_risk(scored, n).select("user_id", "risk", F.col("rank").cast("int").alias("rank"))


def risk_explanations(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """For each learner of the risk ranking, which early behaviours raise or lower the predicted risk, so that the right help can be offered."""
    ts = _labelled(spark, data_dir, cfg)
    return explanations.explain(_tuned_trees(_sides(ts, cfg)[0], cfg, ts), _open_learners(spark, data_dir, cfg), ts)
