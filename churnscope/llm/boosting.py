"""Gradient-boosted trees for yes/no labels, kept as plain numpy node arrays.

Trees are complete: node k has the children 2k+1 and 2k+2, so a whole forest is
three arrays and scoring is a few array lookups per level.  A feature can be
made monotone: the score then never falls (+1) or never rises (-1) as it grows.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Forest(NamedTuple):
    start: float
    feature: np.ndarray  # (trees, inner nodes)
    threshold: np.ndarray  # (trees, inner nodes); larger values go right
    value: np.ndarray  # (trees, leaves)

    def probability(self, x: np.ndarray) -> np.ndarray:
        """Probability of a yes for every row."""
        score, row = np.full(len(x), self.start), np.arange(len(x))
        inner = self.feature.shape[1]
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(x), np.int64)
            for _ in range((inner + 1).bit_length() - 1):
                node = 2 * node + 1 + (x[row, feature[node]] > threshold[node])
            score += value[node - inner]
        return 1 / (1 + np.exp(-score))


def fit(x: np.ndarray, y: np.ndarray, monotone: np.ndarray, trees: int = 60, depth: int = 3, rate: float = 0.2, bins: int = 64, smooth: float = 5.0) -> Forest:
    """Fit to rows `x` with labels `y` (0 or 1); `monotone` has +1, -1 or 0 for each feature.

    With a single class, or no rows, the forest gives every row that class's
    smoothed share.
    """
    n, width = x.shape
    inner = 2**depth - 1
    share = (y.sum() + 0.5) / (n + 1)
    start = float(np.log(share / (1 - share)))
    feature, threshold = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf)
    value = np.zeros((trees, inner + 1))
    if n == 0 or y.min() == y.max():
        return Forest(start, feature, threshold, value)
    cuts = [np.unique(np.quantile(x[:, j], np.linspace(0, 1, bins + 1)[1:-1])) for j in range(width)]
    binned = np.stack([np.searchsorted(c, x[:, j], side="left") for j, c in enumerate(cuts)], 1)
    score = np.full(n, start)
    for t in range(trees):
        p = 1 / (1 + np.exp(-score))
        slope, curve = y - p, p * (1 - p)
        node = np.zeros(n, np.int64)
        bounds = {0: (-np.inf, np.inf)}
        for k in range(inner):
            low, high = bounds[k]
            mine = np.flatnonzero(node == k)
            split = _best_split(binned[mine], slope[mine], curve[mine], [len(c) for c in cuts], monotone, low, high, smooth) if len(mine) else None
            bounds[2 * k + 1] = bounds[2 * k + 2] = (low, high)
            node[mine] = 2 * k + 1
            if split:
                j, cut, left, right = split
                feature[t, k], threshold[t, k] = j, cuts[j][cut]
                node[mine[binned[mine, j] > cut]] += 1
                if monotone[j]:  # leaves on either side stay on their side of the middle
                    middle = (left + right) / 2
                    below, above = (low, middle), (middle, high)
                    bounds[2 * k + 1], bounds[2 * k + 2] = (below, above) if monotone[j] > 0 else (above, below)
        for leaf in range(inner + 1):
            mine = node == leaf + inner
            step = slope[mine].sum() / (curve[mine].sum() + smooth)
            value[t, leaf] = rate * np.clip(step, *bounds[leaf + inner])
        score += value[t][node - inner]
    return Forest(start, feature, threshold, value)


def _best_split(binned: np.ndarray, slope: np.ndarray, curve: np.ndarray, n_cuts: list[int], monotone: np.ndarray, low: float, high: float, smooth: float) -> tuple[int, int, float, float] | None:
    """Feature, cut and both sides' steps of the split that gains most, if any gains."""

    def gain(g: np.ndarray, h: np.ndarray, step: np.ndarray) -> np.ndarray:
        return g * step - (h + smooth) * step**2 / 2

    total_g, total_h = slope.sum(), curve.sum()
    best, found = gain(total_g, total_h, np.clip(total_g / (total_h + smooth), low, high)) + 1e-6, None
    for j, cuts in enumerate(n_cuts):
        g = np.cumsum(np.bincount(binned[:, j], slope, cuts + 1))[:-1]
        h = np.cumsum(np.bincount(binned[:, j], curve, cuts + 1))[:-1]
        left = np.clip(g / (h + smooth), low, high)
        right = np.clip((total_g - g) / (total_h - h + smooth), low, high)
        gains = gain(g, h, left) + gain(total_g - g, total_h - h, right)
        gains[(right - left) * monotone[j] < 0] = -np.inf
        if len(gains) and gains.max() > best:
            cut = int(gains.argmax())
            best, found = gains[cut], (j, cut, float(left[cut]), float(right[cut]))
    return found
