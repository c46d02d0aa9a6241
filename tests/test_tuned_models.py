"""Searches, refits and comparisons end to end, with small grids, and nested validation against a brute-force version."""

import numpy as np
import pytest

from learnflow.config import DEFAULT
from learnflow.operators import tuning
from learnflow.operators.profile import user_profile
from learnflow.plans import trees
from learnflow.plans.tables import load

CFG = DEFAULT.with_(folds=3)


def _folds(rows, k):
    """Rows of each label in the order of their ids are dealt to the folds in turn."""
    return {u: n % k for label in (0, 1) for n, (u, _, _) in enumerate(sorted(r for r in rows if r[2] == label))}


def _share(query, refs, k):
    near = sorted(((x - query[1]) ** 2, u, y) for u, x, y in refs)[:k]
    return sum(y for *_, y in near) / len(near)


def test_nested_validation_equals_brute_force(spark):
    rng = np.random.default_rng(8)
    rows = [(i, float(rng.integers(0, 12)), int(rng.random() < 0.5)) for i in range(60)]
    ks = [1, 3, 5, 100]
    df = spark.createDataFrame(rows, "user_id long, x double, label int")
    ranked = tuning.nested_knn_auc(df, outer=3, inner=4, ks=ks, features=["x"])
    outer, want = _folds(rows, 3), {}
    for o in range(3):
        inner = [r for r in rows if outer[r[0]] != o]
        fold, accuracy = _folds(inner, 4), {}
        for k in (k for k in ks if k <= len(inner)):
            hits = [[(_share(r, [s for s in inner if fold[s[0]] != f], k) > 0.5) == r[2] for r in inner if fold[r[0]] == f] for f in range(4)]
            accuracy[k] = np.mean([np.mean(h) for h in hits])
        best = min(accuracy, key=lambda k: (-round(accuracy[k], 12), k))
        scored = [(_share(r, inner, best), r[2]) for r in rows if outer[r[0]] == o]
        want[o] = best, np.mean([(a > b) + (a == b) / 2 for a, y in scored if y for b, z in scored if not z])
    got = {r["outer_fold"]: (r["best_k"], r["roc_auc"]) for r in ranked.collect()}
    assert {o: g[0] for o, g in got.items()} == {o: w[0] for o, w in want.items()}
    assert [got[o][1] for o in range(3)] == pytest.approx([want[o][1] for o in range(3)])
