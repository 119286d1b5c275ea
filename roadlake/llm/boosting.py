"""Gradient-boosted trees on feature histograms, kept as flat arrays."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

BINS = 64


class Trees(NamedTuple):
    """Complete binary trees of one depth, node ``i`` having the children ``2i + 1`` and ``2i + 2``.

    ``feature`` and ``threshold`` have a row for each tree and a column for
    each inner node; ``leaf`` has the values of the last level.
    """

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    start: float

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Probability of class 1; all rows go down each tree together, a level at a time."""
        total = np.full(len(rows), self.start)
        every = np.arange(len(rows))
        inner = self.feature.shape[1]
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(rows), dtype=np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (rows[every, feature[node]] > threshold[node])
            total += leaf[node - inner]
        return 1 / (1 + np.exp(-total))


def _best_splits(binned: np.ndarray, at: np.ndarray, nodes: int, slope: np.ndarray, curve: np.ndarray,
                 penalty: float) -> tuple[np.ndarray, np.ndarray]:
    """For each node of a level, the feature and bin whose split lowers the loss most."""
    gain = np.zeros((nodes, binned.shape[1], BINS))
    for f in range(binned.shape[1]):
        place = at * BINS + binned[:, f]
        g = np.bincount(place, slope, nodes * BINS).reshape(nodes, BINS).cumsum(axis=1)
        h = np.bincount(place, curve, nodes * BINS).reshape(nodes, BINS).cumsum(axis=1)
        all_g, all_h = g[:, -1:], h[:, -1:]
        gain[:, f] = g**2 / (h + penalty) + (all_g - g)**2 / (all_h - h + penalty) - all_g**2 / (all_h + penalty)
    best = gain.reshape(nodes, -1).argmax(axis=1)
    return best // BINS, best % BINS


def fit_trees(rows: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.2,
              penalty: float = 5.0) -> Trees:
    """Fit a classifier of 0/1 labels with the logistic loss."""
    cuts = np.quantile(rows, np.linspace(0, 1, BINS + 1)[1:-1], axis=0, method="higher")
    binned = np.stack([np.searchsorted(cuts[:, f], rows[:, f], side="left") for f in range(rows.shape[1])], axis=1)
    cuts = np.vstack([cuts, np.full(rows.shape[1], np.inf)])
    share = np.clip(labels.mean(), 0.001, 0.999)
    start = float(np.log(share / (1 - share)))
    total, inner = np.full(len(rows), start), 2**depth - 1
    every = np.arange(len(rows))
    features, thresholds, leaves = [], [], []
    for _ in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, curve = labels - chance, chance * (1 - chance)
        feature, threshold, node = np.zeros(inner, dtype=np.int64), np.zeros(inner), np.zeros(len(rows), dtype=np.int64)
        for level in range(depth):
            first = 2**level - 1
            chosen, cut = _best_splits(binned, node - first, 2**level, slope, curve, penalty)
            feature[first:2 * first + 1], threshold[first:2 * first + 1] = chosen, cuts[cut, chosen]
            right = binned[every, chosen[node - first]] > cut[node - first]
            node = 2 * node + 1 + right
        g = np.bincount(node - inner, slope, inner + 1)
        leaf = rate * g / (np.bincount(node - inner, curve, inner + 1) + penalty)
        total += leaf[node - inner]
        features.append(feature), thresholds.append(threshold), leaves.append(leaf)
    return Trees(np.array(features), np.array(thresholds), np.array(leaves), start)
