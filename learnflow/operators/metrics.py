"""Classification metrics as grouped DataFrames.

Every function takes scored rows with ``label`` (0/1), ``score`` (the
probability of class 1) and, where needed, ``prediction``, plus optional
``by`` columns, so one job evaluates many models or folds at once. Running
class counts come from ``running_totals``, never from a window over the whole
table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnflow.operators.joins import small_side
from learnflow.operators.ranking import running_totals
from learnflow.operators.stats import count_where


def predict_from_score(scored: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``prediction`` = 1 when ``score`` is above the threshold (a score of exactly 0.5 gives 0)."""
    return scored.withColumn("prediction", (F.col("score") > threshold).cast("int"))


def accuracy(scored: DataFrame, by: list[str] | None = None) -> DataFrame:
    by = by or []
    return scored.groupBy(*by).agg(
        F.count("*").alias("rows"), F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("accuracy")
    )


def _cells() -> F.Column:
    return F.explode(
        F.array(*[F.struct(F.lit(a).alias("label"), F.lit(p).alias("prediction")) for a in (0, 1) for p in (0, 1)])
    )


def confusion(scored: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Rows per (label, prediction) cell, all four cells present in each group."""
    by = by or []
    counts = scored.groupBy(*by, "label", "prediction").agg(F.count("*").alias("rows"))
    if by:
        grid = scored.select(*by).distinct().select(*by, _cells().alias("c"))
    else:
        grid = scored.sparkSession.range(1).select(_cells().alias("c"))
    grid = grid.select(*by, "c.label", "c.prediction")
    return grid.join(counts, [*by, "label", "prediction"], "left").select(
        *by, "label", "prediction", F.coalesce("rows", F.lit(0).cast("bigint")).alias("rows")
    )


def _z(num, den):
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def report(scored: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Precision, recall, F1 and support per class, then accuracy, macro and weighted averages; 0/0 is 0."""
    by = by or []
    lab, pred = F.col("label"), F.col("prediction")
    t = scored.groupBy(*by).agg(
        *[count_where((lab == c) & (pred == c)).alias(f"tp{c}") for c in (0, 1)],
        *[count_where(pred == c).alias(f"pp{c}") for c in (0, 1)],
        *[count_where(lab == c).alias(f"ap{c}") for c in (0, 1)],
        F.count("*").alias("n"),
    )
    for c in (0, 1):
        t = t.withColumns({f"p{c}": _z(F.col(f"tp{c}"), F.col(f"pp{c}")), f"r{c}": _z(F.col(f"tp{c}"), F.col(f"ap{c}"))})
        t = t.withColumn(f"f{c}", _z(2 * F.col(f"p{c}") * F.col(f"r{c}"), F.col(f"p{c}") + F.col(f"r{c}")))
    acc = _z(F.col("tp0") + F.col("tp1"), F.col("n"))

    def w(m):
        return _z(F.col(f"{m}0") * F.col("ap0") + F.col(f"{m}1") * F.col("ap1"), F.col("n"))

    rows = F.array(
        *[F.struct(F.lit(str(c)).alias("name"), F.col(f"p{c}").alias("precision"), F.col(f"r{c}").alias("recall"),
                   F.col(f"f{c}").alias("f1"), F.col(f"ap{c}").alias("support")) for c in (0, 1)],
        F.struct(F.lit("accuracy").alias("name"), acc.alias("precision"), acc.alias("recall"), acc.alias("f1"),
                 F.col("n").alias("support")),
        F.struct(F.lit("macro avg").alias("name"), ((F.col("p0") + F.col("p1")) / 2).alias("precision"),
                 ((F.col("r0") + F.col("r1")) / 2).alias("recall"), ((F.col("f0") + F.col("f1")) / 2).alias("f1"),
                 F.col("n").alias("support")),
        F.struct(F.lit("weighted avg").alias("name"), w("p").alias("precision"), w("r").alias("recall"),
                 w("f").alias("f1"), F.col("n").alias("support")),
    )
    return t.select(*by, F.explode(rows).alias("r")).select(*by, "r.name", "r.precision", "r.recall", "r.f1", "r.support")


def _per_score(scored: DataFrame, by: list[str]) -> DataFrame:
    return scored.groupBy(*by, "score").agg(
        count_where(F.col("label") == 1).alias("pos"), count_where(F.col("label") == 0).alias("neg")
    )


def roc_auc(scored: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Positives, negatives and the area under the ROC curve, ties counting one half; NULL without both classes."""
    by = by or []
    per = running_totals(_per_score(scored, by), by, "score", {"neg_upto": "neg"})
    part = per.groupBy(*by).agg(
        F.sum("pos").alias("positives"),
        F.sum("neg").alias("negatives"),
        F.sum(F.col("pos") * (F.col("neg_upto") - F.col("neg") + F.col("neg") / 2.0)).alias("wins"),
    )
    return part.select(
        *by,
        F.col("positives").cast("bigint").alias("positives"),
        F.col("negatives").cast("bigint").alias("negatives"),
        F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
               F.col("wins") / (F.col("positives") * F.col("negatives")).cast("double")).alias("roc_auc"),
    )


def calibration(scored: DataFrame, by: list[str]) -> DataFrame:
    """Per ``by`` group and score decile: ``users``, their ``mean_score``, and ``finish_share``, those with label 1.

    A row's decile comes from the share of rows with a strictly lower score,
    so equal scores share one, and a decile may be empty.
    """
    per = scored.groupBy(*by, "score").agg(F.count("*").alias("n"), F.sum("label").alias("pos"))
    ranked = running_totals(per, by, "score", {"upto": "n"})
    totals = scored.groupBy(*by).agg(F.count("*").alias("total"))
    decile = (1 + F.floor(10 * (F.col("upto") - F.col("n")) / F.col("total"))).cast("int")
    users = F.sum("n")
    return ranked.join(small_side(totals), by).groupBy(*by, decile.alias("decile")).agg(
        users.alias("users"), (F.sum(F.col("score") * F.col("n")) / users).alias("mean_score"), (F.sum("pos") / users).alias("finish_share")
    )


def _rate(a: str, b: str) -> F.Column:
    return F.try_divide(F.col(a).cast("double"), F.col(b).cast("double"))


def roc_points(scored: DataFrame, by: list[str] | None = None) -> DataFrame:
    """ROC points from the origin, one per distinct score by falling score, collinear middle points dropped.

    A point is dropped when its incoming and outgoing steps rise equally in
    both class counts; the first and last score points always stay. ``seq``
    numbers the kept points from 0 at the origin.
    """
    keys = by or ["_all"]
    src = scored if by else scored.withColumn("_all", F.lit(0))
    per = _per_score(src, keys)
    totals = per.groupBy(*keys).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    ran = running_totals(per, keys, "score", {"tp": "pos", "fp": "neg"}, descending=True, position="i")
    prev = ran.select(*keys, (F.col("i") + 1).alias("i"), F.col("tp").alias("tp_prev"), F.col("fp").alias("fp_prev"))
    nxt = ran.select(*keys, (F.col("i") - 1).alias("i"), F.col("tp").alias("tp_next"), F.col("fp").alias("fp_next"))
    j = ran.join(prev, [*keys, "i"], "left").join(nxt, [*keys, "i"], "left")
    same_step = ((F.col("tp") - F.col("tp_prev")) == (F.col("tp_next") - F.col("tp"))) & (
        (F.col("fp") - F.col("fp_prev")) == (F.col("fp_next") - F.col("fp"))
    )
    kept = j.where(F.col("tp_prev").isNull() | F.col("tp_next").isNull() | ~same_step)
    seq = running_totals(kept.select(*keys, "score", "tp", "fp"), keys, "score", {}, descending=True, position="seq")
    pts = seq.join(totals, keys).select(
        *keys, F.col("seq").cast("int").alias("seq"), F.col("score").alias("threshold"),
        _rate("fp", "N").alias("fpr"), _rate("tp", "P").alias("tpr"),
    )
    origin = totals.select(
        *keys, F.lit(0).alias("seq"), F.lit(None).cast("double").alias("threshold"),
        F.try_divide(F.lit(0.0), F.col("N").cast("double")).alias("fpr"),
        F.try_divide(F.lit(0.0), F.col("P").cast("double")).alias("tpr"),
    )
    out = origin.unionByName(pts)
    return out if by else out.drop("_all")


def curve_area(points: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Number of points and trapezoid area over consecutive ``seq``; NULL if any rate is NULL."""
    by = by or []
    prev = points.select(*by, (F.col("seq") + 1).alias("seq"), F.col("fpr").alias("fpr0"), F.col("tpr").alias("tpr0"))
    j = points.join(prev, [*by, "seq"], "left")
    return j.groupBy(*by).agg(
        F.count("*").alias("points"),
        F.when(count_where(F.col("fpr").isNull() | F.col("tpr").isNull()) > 0, F.lit(None).cast("double"))
        .otherwise(F.coalesce(F.sum((F.col("fpr") - F.col("fpr0")) * (F.col("tpr") + F.col("tpr0")) / 2.0), F.lit(0.0)))
        .alias("area"),
    )


def compare(scored: DataFrame, by: str = "model") -> DataFrame:
    """Accuracy and ROC AUC per model from the union of the models' scored rows."""
    acc = accuracy(scored, [by]).select(by, "accuracy")
    auc = roc_auc(scored, [by]).select(by, "roc_auc")
    return acc.join(auc, by)


def at_risk(scored: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` candidates most at risk of not finishing: ``risk`` = 1 - score, ties to smaller user_id.

    A distributed top-n first; the ranking window then sees at most ``n`` rows.
    """
    from pyspark.sql import Window

    order = [F.col("risk").desc(), F.col("user_id")]
    top = scored.select("user_id", (1.0 - F.col("score")).alias("risk")).orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
