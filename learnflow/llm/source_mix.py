"""Mix sources to target weights by fitting each source's word budget to its documents' lengths.

The documents of a source are counted by exact length. Its target is met by
whole passes over the source plus a part of one more pass. That part takes
the same share of the documents of every length, rounded down; the budget
left over is then fitted by a bounded knapsack over the lengths that still
have documents, and each length's documents are chosen in a seeded order.
"""

from __future__ import annotations


import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from learnflow.operators.joins import attach, small_side
from learnflow.session import materialize, run_dir

#: Parts that the documents of one source and length are dealt into, so that none of them is ordered in one task.
PARTS = 64
#: Words that the knapsack fits exactly; a larger rest is first filled with the longest documents that fit.
KNAPSACK_WORDS = 1 << 16


def word_count(text: Column) -> Column:
    """Runs of characters other than the six white-space characters; NULL has none."""
    # Every other character goes, then each word is one mark: runs are counted without building them.
    trimmed = F.regexp_replace(F.coalesce(text, F.lit("")), r"[^\x20\x09-\x0D]+", "\u0001")
    return (F.length(trimmed) - F.length(F.translate(trimmed, "\u0001", ""))).cast("long")


def targets(sizes: DataFrame, weights: tuple[int, ...], repeats: int) -> DataFrame:
    """Add ``target`` to one row per ``source`` with its ``source_size``.

    Sources by code point, NULL last, weigh ``weights`` in turn and share all
    words; a target stops at ``repeats`` times its source's size, and what is
    cut off is shared again by weight among the others. That is the level
    ``t`` at which the sum of ``min(cap, weight * t)`` is the total: sources
    are ordered by the level that fills them; the first ones are full, and
    all after them are at the level of the first that is not. From there on
    the levels worked out below only fall, so it is the largest of them.
    The table has one row per source.
    """
    order = Window.partitionBy().orderBy(F.col("source").asc_nulls_last())
    choice = F.array(*[F.lit(float(w)) for w in weights])
    weighed = sizes.withColumn("_w", F.element_at(choice, (F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1).cast("int")))
    capped = weighed.withColumn("_cap", (F.col("source_size") * repeats).cast("double"))
    by_level = Window.partitionBy().orderBy(F.col("_cap") / F.col("_w"), F.col("source").asc_nulls_last())
    before, after = by_level.rowsBetween(Window.unboundedPreceding, -1), by_level.rowsBetween(0, Window.unboundedFollowing)
    level = (F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum("_cap").over(before), F.lit(0.0))) / F.sum("_w").over(after)
    levelled = capped.withColumn("_level", level).withColumn("_full", F.col("_level") * F.col("_w") >= F.col("_cap"))
    shared = F.max(F.when(~F.col("_full"), F.col("_level"))).over(Window.partitionBy())
    return levelled.withColumn("target", F.when(F.col("_full"), F.col("_cap")).otherwise(shared * F.col("_w"))).drop("_w", "_cap", "_level", "_full")


def knapsack(budget: int, items: list[tuple[int, int]]) -> dict[int, int]:
    """How many documents of each length to take so that their words come closest to ``budget``.

    ``items`` holds (length, documents). Sums up to twice the budget that can be reached are the set
    bits of one number per step; copies of a length are added in powers of two.
    """
    steps, reach, mask = [], 1, (1 << (2 * budget + 1)) - 1
    for length, count in items:
        count, part = min(count, 2 * budget // length), 1
        while count > 0:
            part = min(part, count)
            steps.append((length, part, reach))
            reach |= (reach << (length * part)) & mask
            count, part = count - part, part * 2
        if reach >> budget & 1:
            break
    below = (reach & ((1 << (budget + 1)) - 1)).bit_length() - 1
    above = reach >> budget
    over = (above & -above).bit_length() - 1 if above else budget + 1
    at, taken = (below if budget - below <= over else budget + over), {}
    for length, part, earlier in reversed(steps):
        if not earlier >> at & 1:
            taken[length] = taken.get(length, 0) + part
            at -= length * part
    return taken


def fit(lengths: pd.DataFrame) -> pd.DataFrame:
    """Per length of one source: ``passes`` over all its documents and ``extra`` documents once more."""
    words, count = lengths["size"].to_numpy(), lengths["n"].to_numpy()
    total, target = int((words * count).sum()), round(float(lengths["target"].iloc[0]))
    passes, rest = divmod(target, total) if total else (0, 0)
    extra = [int(n) * rest // total if total else 0 for n in count.tolist()]
    rest -= sum(e * int(w) for e, w in zip(extra, words))
    left = sorted(((int(w), int(n) - e, i) for i, (w, n, e) in enumerate(zip(words, count, extra)) if w and n > e), reverse=True)
    free = {}
    for w, n, i in left:
        more = min(n, max(0, rest - KNAPSACK_WORDS) // w)
        extra[i] += more
        rest -= more * w
        free[w] = (n - more, i)
    for w, more in knapsack(min(rest, KNAPSACK_WORDS), [(w, n) for w, (n, _) in free.items() if n and w <= 2 * rest]).items():
        extra[free[w][1]] += more
    return lengths.assign(passes=passes, extra=extra)[["source_key", "size", "passes", "extra"]]


def source_mix(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), repeats: int = 3, seed: int = 42, also: tuple[str, ...] = ()) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``size``, ``source_size``, ``target`` and ``taken`` (words, repeats counted).

    ``source`` may be NULL, which is a source of its own, the last. Texts
    without words have size 0 and are never taken. The choice depends on
    ``seed`` and the doc_id only, so reruns agree; repeated rows of a doc_id
    are ordered by the columns ``also``, which are returned too, or else
    arbitrarily among themselves. A document is taken ``repeats``
    times at most. Extra columns are ignored; an empty table gives an empty
    result.
    """
    folder = run_dir(docs.sparkSession, "source-mix")
    # NULL gets a key of its own, which no source name can have: names start with "=".
    key = F.coalesce(F.concat(F.lit("="), "source"), F.lit("-"))
    part = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(PARTS)).cast("int")
    sized = materialize(
        docs.select("doc_id", *also, key.alias("source_key"), word_count(F.col("text")).alias("size"), part.alias("part")), f"{folder}/sizes"
    )
    counts = materialize(sized.groupBy("source_key", "size", "part").agg(F.count("*").alias("n")), f"{folder}/counts")
    name = F.when(F.col("source_key") != "-", F.expr("substring(source_key, 2)"))
    goal = materialize(
        targets(counts.groupBy("source_key").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"), F.sum("n").alias("rows")).withColumn("source", name), weights, repeats).drop("source"),
        f"{folder}/targets",
    )
    lengths = counts.groupBy("source_key", "size").agg(F.sum("n").alias("n")).join(small_side(goal.select("source_key", "target")), "source_key")
    plan = materialize(
        lengths.groupBy("source_key").applyInPandas(fit, "source_key string, size long, passes long, extra long"), f"{folder}/plan"
    )
    # The extra documents of a length come from its parts in turn: earlier parts give all they have.
    before = Window.partitionBy("source_key", "size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    quota = counts.withColumn("_before", F.coalesce(F.sum("n").over(before), F.lit(0))).join(plan, ["source_key", "size"])
    quota = materialize(
        quota.select("source_key", "size", "part", "passes", "n", F.greatest(F.lit(0), F.least("n", F.col("extra") - F.col("_before"))).alias("quota")),
        f"{folder}/quota",
    )
    # Only a part that gives some but not all of its documents has to be ordered: one part per length at most.
    some = (F.col("quota") > 0) & (F.col("quota") < F.col("n"))
    planned = attach(sized, quota.select("source_key", "size", "part", "passes", "quota", some.alias("some"), "n"), ["source_key", "size", "part"], "n")
    planned = materialize(planned, f"{folder}/planned")
    seeded = Window.partitionBy("source_key", "size", "part").orderBy(F.xxhash64("doc_id", F.lit(seed + 1)), "doc_id", *also)
    ordered = planned.where("some").withColumn("more", (F.row_number().over(seeded) <= F.col("quota")).cast("long"))
    whole = planned.where("not some").withColumn("more", (F.col("quota") > 0).cast("long"))
    chosen = whole.unionByName(ordered)
    out = attach(chosen, goal, ["source_key"], "rows")
    return out.select("doc_id", *also, "size", "source_size", "target", ((F.col("passes") + F.col("more")) * F.col("size")).alias("taken"))
