"""Nearest neighbours: tie rule, and agreement with brute force on random data."""

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F

from learnflow.operators import knn


def test_ties_break_by_smaller_id(spark):
    train = spark.createDataFrame([(1, 0.0, 0), (2, 2.0, 1), (3, 2.0, 0), (4, 5.0, 1)], "user_id bigint, x double, label int")
    queries = spark.createDataFrame([(100, 1.0), (101, 4.0)], "user_id bigint, x double")
    nb = knn.nearest(queries, train, 4, ["x"])
    order = {}
    for r in nb.orderBy("qid", "rank").collect():
        order.setdefault(r["qid"], []).append(r["rid"])
    assert order == {100: [1, 2, 3, 4], 101: [4, 2, 3, 1]}
    scores = {(r["qid"], r["k"]): r["score"] for r in knn.scores_by_k(nb).collect()}
    assert scores[(100, 1)] == 0 and scores[(100, 2)] == 0.5 and abs(scores[(100, 3)] - 1 / 3) < 1e-12
    assert scores[(101, 1)] == 1 and scores[(101, 2)] == 1 and abs(scores[(101, 3)] - 2 / 3) < 1e-12


def test_matches_brute_force(spark):
    rng = np.random.default_rng(7)
    n = 300
    # Made-up points: small integer features with many repeats, plus one outlier far from the rest.
    pts = rng.integers(0, 6, size=(n, 3)).astype(float)
    pts[0] = [100.0, 100.0, 100.0]
    labels = rng.integers(0, 2, size=n)
    rows = [(i, *map(float, pts[i]), int(labels[i])) for i in range(n)]
    df = spark.createDataFrame(rows, "user_id bigint, a double, b double, c double, label int")
    k = 7
    nb = knn.nearest(df, df, k, ["a", "b", "c"], exclude_self=True)
    got = {}
    for r in nb.collect():
        got.setdefault(r["qid"], []).append((r["rank"], r["rid"]))
    for i in range(n):
        d = ((pts - pts[i]) ** 2).sum(axis=1)
        order = sorted((d[j], j) for j in range(n) if j != i)[:k]
        assert [rid for _, rid in sorted(got[i])] == [j for _, j in order]


def test_groups_are_searched_separately(spark):
    df = spark.createDataFrame(
        [(1, 0, 0.0, 0), (2, 0, 1.0, 1), (3, 1, 0.0, 1), (4, 1, 9.0, 0)], "user_id bigint, g int, x double, label int"
    )
    nb = knn.nearest(df, df, 1, ["x"], by=["g"], exclude_self=True)
    assert sorted((r["qid"], r["rid"]) for r in nb.collect()) == [(1, 2), (2, 1), (3, 4), (4, 3)]
    assert nb.where(F.col("rank") > 1).count() == 0


def test_an_outlier_does_not_make_all_pairs(spark):
    rng = np.random.default_rng(1)
    # Made-up points: small counts as learners have them, and one row far away from all others.
    pts = np.unique(np.vstack([rng.poisson(6, (20_000, 6)).astype(float), np.full((1, 6), 1e9)]), axis=0)
    tree = knn.Tree()
    tree.grow(pts, 100)
    leaf = tree.leaf(pts)
    sizes = np.bincount(leaf)
    assert sizes.max() <= 100
    tree.fill([(int(n), 0, int(sizes[n]), pts[leaf == n].min(axis=0).tolist(), pts[leaf == n].max(axis=0).tolist()) for n in np.unique(leaf)], 1)
    asked = pts[::200]
    far = knn.squares(asked[:, None] - pts[None])
    reach = np.partition(far, 5, axis=1)[:, 5]
    visits = list(tree.within(asked, reach))
    seen = np.zeros((len(asked), len(sizes)), bool)
    for n, rows in visits:
        seen[rows, n] = True
    assert all(seen[i, leaf[far[i] <= reach[i]]].all() for i in range(len(asked)))
    assert (seen @ sizes).sum() < 0.3 * far.size
    around = tree.around(asked, np.zeros(len(asked), int), np.ones((1, 1), int), 6)
    assert all(sizes[a:b].sum() >= 6 for a, b in around) and np.mean([b - a for a, b in around]) < 3


def test_neighbours_of_other_folds(spark, monkeypatch):
    monkeypatch.setattr(knn, "LEAF_VECTORS", 10)
    monkeypatch.setattr(knn, "TOGETHER", 15)
    rng = np.random.default_rng(2)
    rows = [(i, int(rng.integers(3)), int(rng.integers(4)), *map(float, rng.integers(0, 9, 2)), i % 2) for i in range(400)]
    rows.append((900, 7, 0, 1.0, 1.0, 1))  # alone in its group
    df = spark.createDataFrame(rows, "user_id long, g int, fold int, a double, b double, label int")
    got = {}
    for r in knn.nearest(df, df, 4, ["a", "b"], by=["g"], apart="fold").collect():
        got.setdefault((r["g"], r["qid"]), []).append((r["rank"], r["rid"]))
    want = {}
    for i, g, fold, a, b, _ in rows:
        near = sorted(((a - o[3]) ** 2 + (b - o[4]) ** 2, o[0]) for o in rows if o[1] == g and o[2] != fold)[:4]
        if near:
            want[g, i] = [(n + 1, o) for n, (_, o) in enumerate(near)]
    assert {k: sorted(v) for k, v in got.items()} == want


def test_search_is_dealt_over_many_tasks(spark, tmp_path, monkeypatch):
    folder, distances = str(tmp_path), knn.distances

    def noted(asking, held):
        from pyspark import TaskContext

        open(f"{folder}/{TaskContext.get().partitionId()}", "w").close()
        return distances(asking, held)

    monkeypatch.setattr(knn, "distances", noted)
    monkeypatch.setattr(knn, "LEAF_VECTORS", 20)
    rows = spark.range(2000).select(F.col("id").alias("user_id"), F.col("id").cast("double").alias("x"), F.lit(1).alias("label"))
    assert knn.nearest(rows, rows, 3, ["x"]).count() == 6000
    assert len(list(tmp_path.iterdir())) >= 8


def test_smallest_keeps_the_order_of_a_stable_sort():
    far = np.random.default_rng(1).integers(0, 9, (50, 200)).astype(float)
    far[3, 5:] = np.nan
    for keep in (1, 7, 199, 200, 300):
        assert np.array_equal(knn.smallest(far, keep), np.argsort(far, axis=1, kind="stable")[:, :keep])


def test_equal_references_in_many_parts_keep_few_ids(spark):
    # Made-up learners: 400 with the same vector in 20 parts, the first 60 of them all in part 0.
    parts = [0 if i < 60 else i % 20 for i in range(400)]
    rows = spark.createDataFrame([(0, p, i, [1.0]) for i, p in enumerate(parts)], "_group int, _slot int, rid long, v array<double>")
    numbered = rows.withColumn("_n", F.row_number().over(Window.partitionBy("_slot", "v").orderBy("rid"))).where(F.col("_n") <= 5)
    kept = sorted(r["rid"] for r in knn.wanted(numbered, 5).collect())
    assert len(kept) <= 10
    for barred in range(20):
        assert [i for i in kept if parts[i] != barred][:5] == [i for i in range(400) if parts[i] != barred][:5]
