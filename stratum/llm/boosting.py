"""Gradient-boosted trees in numpy, with monotonic constraints, for small labelled samples."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

BINS = 64


class Trees(NamedTuple):
    """All trees' nodes in flat arrays; a leaf is its own child, so every row takes ``depth`` steps."""

    roots: np.ndarray
    depth: int
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    prior: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of ``x``."""
        total, rows = np.full(len(x), self.prior), np.arange(len(x))
        for root in self.roots:
            node = np.full(len(x), root)
            for _ in range(self.depth):
                node = np.where(x[rows, self.feature[node]] <= self.threshold[node], self.left[node], self.right[node])
            total += self.value[node]
        return 1 / (1 + np.exp(-total))

    def with_odds(self, y: np.ndarray, counts: tuple[int, int]) -> Trees:
        """Correct the scores for a sample ``y`` that holds the labels in other shares than
        the ``counts`` (of label 0, of label 1) of all labelled rows."""
        if not (0 < y.sum() < len(y)) or not min(counts):
            return self
        shift = np.log(counts[1] / counts[0]) - np.log(y.sum() / (len(y) - y.sum()))
        return self._replace(prior=self.prior + float(shift))


def _leaf(gradient: float, weight: float, low: float, high: float) -> float:
    return min(max(gradient / (weight + 1.0), low), high)


def fit_trees(x: np.ndarray, y: np.ndarray, monotonic: Sequence[int], n_trees: int = 60, depth: int = 3,
              rate: float = 0.2, least: float = 5.0) -> Trees:
    """Fit log-odds of ``y`` (0 or 1). ``monotonic`` has for each feature 1 if the score may
    only rise with it, -1 if it may only fall, else 0. Without both labels the score is constant."""
    share = (y.sum() + 1) / (len(y) + 2)
    prior = float(np.log(share / (1 - share)))
    feature, threshold, left, right, value = ([0], [0.0], [0], [0], [0.0])
    roots: list[int] = []
    if 0 < y.sum() < len(y):
        edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS)[1:-1])) for column in x.T]
        binned = [np.searchsorted(e, column) for e, column in zip(edges, x.T)]  # bin k: value <= edges[k]
        total = np.full(len(y), prior)

        def grow(rows: np.ndarray, level: int, low: float, high: float) -> int:
            node = len(feature)
            g, h = gradient[rows].sum(), weight[rows].sum()
            for array, item in ((feature, 0), (threshold, 0.0), (left, node), (right, node), (value, rate * _leaf(g, h, low, high))):
                array.append(item)
            best = (1e-3, None)
            for f, (e, b) in enumerate(zip(edges, binned)):
                if level == depth or not len(e):
                    continue
                gl = np.cumsum(np.bincount(b[rows], gradient[rows], len(e) + 1))[:-1]
                hl = np.cumsum(np.bincount(b[rows], weight[rows], len(e) + 1))[:-1]
                vl, vr = (np.clip(a / (c + 1), low, high) for a, c in ((gl, hl), (g - gl, h - hl)))
                gain = gl**2 / (hl + 1) + (g - gl)**2 / (h - hl + 1) - g**2 / (h + 1)
                gain[(monotonic[f] * (vr - vl) < 0) | (np.minimum(hl, h - hl) < least / 4)] = 0
                if gain.max() > best[0]:
                    k = int(gain.argmax())
                    best = (gain[k], (f, k, (vl[k] + vr[k]) / 2))
            if best[1]:
                f, k, middle = best[1]
                down = binned[f][rows] <= k
                # What lies below a constrained split stays on its side of the middle.
                lo, hi = ((low, middle), (middle, high)) if monotonic[f] > 0 else ((middle, high), (low, middle))
                if not monotonic[f]:
                    lo = hi = (low, high)
                # Halfway between the values on either side, for rows that fall between them.
                feature[node], threshold[node] = f, float(x[rows[down], f].max() + x[rows[~down], f].min()) / 2
                left[node] = grow(rows[down], level + 1, *lo)
                right[node] = grow(rows[~down], level + 1, *hi)
            else:
                total[rows] += value[node]
            return node

        for _ in range(n_trees):
            p = 1 / (1 + np.exp(-total))
            gradient, weight = y - p, p * (1 - p)
            roots.append(grow(np.arange(len(y)), 0, -4.0, 4.0))
    return Trees(np.array(roots, np.int64), depth, *map(np.array, (feature, threshold, left, right, value)), prior)
