"""Gradient-boosted trees for small feature tables, with calibrated probabilities.

Made for classifiers fitted once on a bounded sample and applied inside tasks:
the fitted model is a short list of arrays. Trees have depth two; each leaf is
a Newton step on the logistic loss. The scores of held-out rows are turned into
probabilities by isotonic regression, so a threshold means a precision.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

LEAST_ROWS = 5  # rows a leaf must hold


@dataclass(frozen=True)
class BoostedTrees:
    base: float
    trees: list[tuple]
    scores: np.ndarray  # calibration: scores in ascending order ...
    chances: np.ndarray  # ... and the probability from each one up to the next

    def score(self, x: np.ndarray) -> np.ndarray:
        return self.base + sum((_apply(t, x) for t in self.trees), np.zeros(len(x)))

    def probability(self, x: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.scores, self.score(x), side="right") - 1
        return np.where(at < 0, 0.0, self.chances[np.maximum(at, 0)])


def _leaf(g: np.ndarray, h: np.ndarray) -> float:
    return float(g.sum() / (h.sum() + 1.0))


def _best_cut(x: np.ndarray, g: np.ndarray, h: np.ndarray) -> tuple[int, float] | None:
    """The feature and value that split the rows with the greatest gain."""
    best, cut = 1e-9, None
    whole = g.sum() ** 2 / (h.sum() + 1.0)
    for feature in range(x.shape[1]):
        for value in np.unique(np.quantile(x[:, feature], np.linspace(0, 1, 17)[1:-1], method="lower")):
            left = x[:, feature] <= value
            if LEAST_ROWS <= left.sum() <= len(left) - LEAST_ROWS:
                a, b = g[left].sum(), h[left].sum()
                gain = a**2 / (b + 1) + (g.sum() - a) ** 2 / (h.sum() - b + 1) - whole
                if gain > best:
                    best, cut = gain, (feature, float(value))
    return cut


def _grow(x: np.ndarray, g: np.ndarray, h: np.ndarray, depth: int) -> tuple:
    cut = _best_cut(x, g, h) if depth else None
    if cut is None:
        return (_leaf(g, h),)
    left = x[:, cut[0]] <= cut[1]
    return (*cut, _grow(x[left], g[left], h[left], depth - 1), _grow(x[~left], g[~left], h[~left], depth - 1))


def _apply(tree: tuple, x: np.ndarray) -> np.ndarray:
    if len(tree) == 1:
        return np.full(len(x), tree[0])
    feature, value, low, high = tree
    return np.where(x[:, feature] <= value, _apply(low, x), _apply(high, x))


def _isotonic(scores: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The best non-decreasing step function from scores to the share of ones."""
    blocks: list[list[float]] = []  # first score, ones, rows
    for value in np.unique(scores):
        same = scores == value
        blocks.append([float(value), float(y[same].sum()), float(same.sum())])
        while len(blocks) > 1 and blocks[-2][1] / blocks[-2][2] >= blocks[-1][1] / blocks[-1][2]:
            _, ones, rows = blocks.pop()
            blocks[-1][1] += ones
            blocks[-1][2] += rows
    return np.array([b[0] for b in blocks]), np.array([b[1] / (b[2] + 1) for b in blocks])


def fit(x: np.ndarray, y: np.ndarray, trees: int = 30, rate: float = 0.3) -> BoostedTrees | None:
    """Boosted trees for labels 0 and 1, or None when fewer than 20 rows of either label are given.

    Every third row is held out of the trees and calibrates their scores.
    """
    if min(y.sum(), len(y) - y.sum()) < 20:
        return None
    held = np.arange(len(y)) % 3 == 0
    own_x, own_y = x[~held], y[~held]
    share = min(max(own_y.mean(), 1e-3), 1 - 1e-3)
    base = float(np.log(share / (1 - share)))
    score, grown = np.full(len(own_y), base), []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-score))
        tree = _grow(own_x, rate * (own_y - p), p * (1 - p), 2)
        grown.append(tree)
        score = score + _apply(tree, own_x)
    model = BoostedTrees(base, grown, np.empty(0), np.empty(0))
    return BoostedTrees(base, grown, *_isotonic(model.score(x[held]), y[held]))
