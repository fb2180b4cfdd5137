"""Gradient-boosted decision trees for a yes-or-no target.

Equal rows are given once, with a weight, so a table is as long as there are different rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class BoostedTrees:
    """Trees of equal depth. Inner node k has the children 2k+1 and 2k+2; a row goes right above the threshold."""

    feature: np.ndarray  # tree, inner node
    threshold: np.ndarray
    value: np.ndarray  # tree, leaf
    bias: float

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Probability of a yes for each row."""
        total = np.full(len(rows), self.bias)
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            total += value[_leaf(rows, feature, threshold)]
        return 1 / (1 + np.exp(-total))


def _leaf(rows: np.ndarray, feature: np.ndarray, threshold: np.ndarray) -> np.ndarray:
    node = np.zeros(len(rows), np.int64)
    while len(rows) and node[0] < len(feature):
        node = 2 * node + 1 + (rows[np.arange(len(rows)), feature[node]] > threshold[node])
    return node - len(feature)


def fit_trees(
    rows: np.ndarray, wanted: np.ndarray, weight: np.ndarray, trees: int = 40, depth: int = 3, rate: float = 0.3, least: float = 1.0
) -> BoostedTrees:
    """Fits the trees by second-order boosting of the logistic loss.

    ``least`` is added to the curvature of each leaf, which keeps leaves with
    few rows small. Without rows, every row scores one half. A row counts ``weight`` times.
    """
    inner, yes = (1 << depth) - 1, wanted.astype(float)
    bias = float(np.log((weight @ yes + 0.5) / (weight @ (1 - yes) + 0.5)))
    model = BoostedTrees(np.zeros((0, inner), np.int64), np.zeros((0, inner)), np.zeros((0, inner + 1)), bias)
    cuts = [np.unique(column)[:-1] for column in rows.T]
    total = np.full(len(rows), bias)
    for _ in range(trees if 0 < yes.sum() < len(yes) else 0):
        chance = 1 / (1 + np.exp(-total))
        slope, bend = weight * (yes - chance), weight * chance * (1 - chance)
        feature, threshold = np.zeros(inner, np.int64), np.full(inner, np.inf)
        node = np.zeros(len(rows), np.int64)
        for k in range(inner):
            here = np.flatnonzero(node == k)
            feature[k], threshold[k] = _best_split(rows[here], slope[here], bend[here], cuts, least)
            node[here] = 2 * k + 1 + (rows[here, feature[k]] > threshold[k])
        leaf = node - inner
        value = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, bend, inner + 1) + least)
        total += value[leaf]
        model.feature = np.vstack([model.feature, feature])
        model.threshold = np.vstack([model.threshold, threshold])
        model.value = np.vstack([model.value, value])
    return model


def _best_split(rows: np.ndarray, slope: np.ndarray, bend: np.ndarray, cuts: list, least: float) -> tuple[int, float]:
    best, split = slope.sum() ** 2 / (bend.sum() + least) + 1e-9, (0, np.inf)
    for f, at in enumerate(cuts):
        if not len(rows) or not len(at):
            continue
        place = np.searchsorted(at, rows[:, f])  # number of thresholds below the value
        g, h = (np.cumsum(np.bincount(place, x, len(at) + 1)) for x in (slope, bend))
        gain = g[:-1] ** 2 / (h[:-1] + least) + (g[-1] - g[:-1]) ** 2 / (h[-1] - h[:-1] + least)
        if (k := int(np.argmax(gain))) >= 0 and gain[k] > best:
            best, split = gain[k], (f, float(at[k]))
    return split
