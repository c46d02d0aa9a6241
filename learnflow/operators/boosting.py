"""Gradient-boosted trees for bounded training sets, fitted in one process with NumPy.

A search needs hundreds of small models. Each fits in one task, so Spark runs
them side by side (``boosted_tuning``), and one fit costs no Spark jobs at all.

The learner is the second-order variant of boosting with logistic loss: per
row the gradient ``g = w (p - y)`` and hessian ``h = w p (1 - p)``; a split
gains ``GL^2/(HL+l) + GR^2/(HR+l) - G^2/(H+l)`` with the leaf penalty ``l``;
each side needs a hessian sum of at least 1; a leaf is worth ``-G / (H + l)``
times the learning rate; the first margin is 0. Split candidates are the
distinct values of a feature, or its quantiles beyond ``MAX_BINS`` of them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

L2 = 1.0
MIN_CHILD_WEIGHT = 1.0
MAX_BINS = 64
MIN_GAIN = 1e-9


@dataclass
class BoostedTrees:
    """Trees as arrays (tree, node): node ``i`` sends values below ``cut`` to ``2i + 1``, others to ``2i + 2``."""

    feature: np.ndarray
    cut: np.ndarray
    leaf: np.ndarray

    def margins(self, x: np.ndarray, rounds: list[int] | None = None) -> np.ndarray:
        """The log-odds of label 1 per row after all trees, or one column per count in ``rounds``."""
        wanted = rounds or [len(self.leaf)]
        total, out = np.zeros(len(x)), np.zeros((len(x), len(wanted)))
        rows, inner = np.arange(len(x)), self.feature.shape[1]
        for t in range(max(wanted)):
            node = np.zeros(len(x), np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (x[rows, self.feature[t, node]] >= self.cut[t, node])
            total += self.leaf[t, node - inner]
            for k, r in enumerate(wanted):
                if r == t + 1:
                    out[:, k] = total
        return out if rounds else out[:, 0]


def probability(margin: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(margin, -500, 500)))


def candidates(column: np.ndarray, max_bins: int = MAX_BINS) -> np.ndarray:
    """Split candidates of one feature: every distinct value but the smallest, or as many quantiles as allowed."""
    values = np.unique(column)
    return values[1:] if len(values) <= max_bins else np.unique(np.quantile(column, np.arange(1, max_bins) / max_bins))


def fit(x: np.ndarray, y: np.ndarray, weight: np.ndarray, rounds: int, depth: int, rate: float) -> BoostedTrees:
    """Grow ``rounds`` trees of ``depth`` levels on rows ``x`` with labels ``y`` (0 or 1)."""
    cuts = [candidates(c) for c in x.T]
    n, features, bins = len(x), x.shape[1], max(map(len, cuts)) + 1
    # One run of memory per feature, as a level counts them one by one.
    binned = np.stack([np.searchsorted(c, v, side="right") for c, v in zip(cuts, x.T)])
    inner = 2**depth - 1
    out = BoostedTrees(np.zeros((rounds, inner), np.int64), np.full((rounds, inner), np.inf), np.zeros((rounds, inner + 1)))
    margin, rows, flat = np.zeros(n), np.arange(n), binned.ravel()
    for t in range(rounds):
        p = probability(margin)
        g, h = weight * (p - y), weight * p * (1 - p)
        node = np.zeros(n, np.int64)
        for level in range(depth):
            # Only nodes that hold rows, of which there are no more than rows.
            held = np.flatnonzero(np.bincount(node))
            width = len(held)
            order = np.zeros(2 * inner + 1, np.int64)
            order[held] = np.arange(width)
            own = order[node]
            first, sums = own * bins, np.empty((2, width, features, bins))
            for k, column in enumerate(binned):
                place = first + column
                for total, v in zip(sums, (g, h)):
                    total[:, k] = np.bincount(place, v, width * bins).reshape(width, bins)
            sums = sums.cumsum(axis=3)
            left_g, left_h = (s[:, :, :-1] for s in sums)
            all_g, all_h = (s[:, :1, -1:] for s in sums)
            right_g, right_h = all_g - left_g, all_h - left_h
            gain = left_g**2 / (left_h + L2) + right_g**2 / (right_h + L2) - all_g**2 / (all_h + L2)
            gain[(left_h < MIN_CHILD_WEIGHT) | (right_h < MIN_CHILD_WEIGHT)] = 0
            gain = gain.reshape(width, -1)
            best = gain.argmax(axis=1) if gain.shape[1] else np.zeros(width, np.int64)
            splits = gain[np.arange(width), best] > MIN_GAIN if gain.shape[1] else np.zeros(width, bool)
            f, b = np.divmod(best, max(1, bins - 1))
            for k in np.flatnonzero(splits).tolist():
                out.feature[t, held[k]], out.cut[t, held[k]] = f[k], cuts[f[k]][b[k]]
            # A node without a split sends all its rows left.
            node = 2 * node + 1 + (splits[own] & (flat[f[own] * n + rows] > b[own]))
        own = node - inner
        out.leaf[t] = -rate * np.bincount(own, g, inner + 1) / (np.bincount(own, h, inner + 1) + L2)
        margin += out.leaf[t, own]
    return out
