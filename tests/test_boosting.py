"""Boosted trees against a direct version of the same algorithm, and their grid search."""

import numpy as np
from learnflow.operators import boosting, metrics

FEATS = ["a", "b"]


def _reference(x, y, xs, rate, depth, rounds):
    cuts = [np.unique(x[:, j])[1:] for j in range(x.shape[1])]

    def bins(a):
        return np.stack([np.searchsorted(cuts[j], a[:, j], side="right") for j in range(a.shape[1])], 1)

    bt, bs = bins(x), bins(xs)
    ft, fs = np.zeros(len(y)), np.zeros(len(xs))
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-ft))
        g, h = p - y, p * (1 - p)
        nt, ns = np.zeros(len(y), int), np.zeros(len(xs), int)
        open_t, open_s = np.ones(len(y), bool), np.ones(len(xs), bool)
        for _ in range(depth):
            new_t, new_s = nt.copy(), ns.copy()
            next_t, next_s = np.zeros_like(open_t), np.zeros_like(open_s)
            for node in np.unique(nt[open_t]):
                idx = open_t & (nt == node)
                gsum, hsum = g[idx].sum(), h[idx].sum()
                best = None
                for j in range(bt.shape[1]):
                    for b in np.unique(bt[idx, j]):
                        left = idx & (bt[:, j] <= b)
                        gl, hl = g[left].sum(), h[left].sum()
                        if hl >= 1 and hsum - hl >= 1:
                            gain = gl * gl / (hl + 1) + (gsum - gl) ** 2 / (hsum - hl + 1) - gsum * gsum / (hsum + 1)
                            if gain > 1e-9 and (best is None or gain > best[0]):
                                best = (gain, j, b)
                if best is not None:
                    _, j, b = best
                    new_t[idx] = 2 * node + 1 + (bt[idx, j] > b)
                    next_t[idx] = True
                    sidx = open_s & (ns == node)
                    new_s[sidx] = 2 * node + 1 + (bs[sidx, j] > b)
                    next_s[sidx] = True
            nt, ns, open_t, open_s = new_t, new_s, next_t, next_s
        for node in np.unique(nt):
            v = -g[nt == node].sum() / (h[nt == node].sum() + 1) * rate
            ft[nt == node] += v
            fs[ns == node] += v
    return 1 / (1 + np.exp(-fs))


def test_fit_matches_direct_version():
    i = np.arange(120)
    x, y = np.stack([i % 7, i % 5], 1).astype(float), ((i % 7 + i % 3) > 5).astype(float)
    held = i % 4 == 0
    for rows, rate, depth in ((~held, 0.3, 2), (i >= 0, 0.1, 3)):
        trees = boosting.fit(x[rows], y[rows], np.ones(rows.sum()), 8, depth, rate)
        margins = trees.margins(x[held], [3, 8])
        for k, rounds in enumerate((3, 8)):
            # The first trees of a larger model are the smaller model.
            assert np.allclose(boosting.probability(margins[:, k]), _reference(x[rows], y[rows], x[held], rate, depth, rounds), atol=1e-12)


def test_weights_stand_for_repeated_rows():
    x, y = np.array([[0.0], [1], [1], [1], [2], [2], [3], [3]] * 3), np.array([0.0, 0, 0, 1, 1, 1, 1, 0] * 3)
    rows, counts = np.unique(np.column_stack([x, y]), axis=0, return_counts=True)
    one, two = boosting.fit(x, y, np.ones(len(x)), 5, 2, 0.3), boosting.fit(rows[:, :1], rows[:, 1], counts.astype(float), 5, 2, 0.3)
    assert np.allclose(one.margins(x), two.margins(x))


def test_calibration_deciles(spark):
    rows = [("m", 0.1, 0)] * 5 + [("m", 0.5, 1)] * 4 + [("m", 0.9, 1)]
    got = metrics.calibration(spark.createDataFrame(rows, "model string, score double, label int"), ["model"]).orderBy("decile").collect()
    assert [(r["decile"], r["users"], r["finish_share"]) for r in got] == [(1, 5, 0.0), (6, 4, 1.0), (10, 1, 1.0)]
