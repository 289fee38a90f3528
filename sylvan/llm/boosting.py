"""Gradient-boosted trees for two classes, on a table of numeric features."""

from __future__ import annotations

import numpy as np


class BoostedTrees:
    """Trees of a fixed depth, each fitted to the logistic loss that the ones before it leave.

    A tree is a full binary tree in two arrays: the feature and threshold of each inner node, and
    the value of each leaf.
    """

    def __init__(self, trees: int = 30, depth: int = 4, rate: float = 0.3, bins: int = 32, least: float = 1.0) -> None:
        self.trees, self.depth, self.rate, self.bins, self.least = trees, depth, rate, bins, least
        self.fitted: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        cuts = [np.unique(np.quantile(c, np.linspace(0, 1, self.bins + 1)[1:-1], method="lower")) for c in x.T]
        binned = np.stack([np.searchsorted(q, c, side="left") for q, c in zip(cuts, x.T)], axis=1)
        score = np.zeros(len(x))
        for _ in range(self.trees):
            chance = 1 / (1 + np.exp(-score))
            slope, curve = y - chance, chance * (1 - chance)
            inner = 2**self.depth - 1
            feature, threshold, node = np.zeros(inner, dtype=np.int64), np.full(inner, np.inf), np.zeros(len(x), dtype=np.int64)
            for level in range(self.depth):
                for at in range(2**level - 1, 2 ** (level + 1) - 1):
                    rows = np.flatnonzero(node == at)
                    best = 1e-9
                    for f, q in enumerate(cuts if len(rows) else []):
                        g, h = (np.cumsum(np.bincount(binned[rows, f], v[rows], len(q) + 1)) for v in (slope, curve))
                        worth = lambda a, b: a**2 / (b + self.least)
                        gain = worth(g, h) + worth(g[-1] - g, h[-1] - h) - worth(g[-1], h[-1])
                        if len(q) and gain[:-1].max() > best:
                            best, feature[at], threshold[at] = gain[:-1].max(), f, q[gain[:-1].argmax()]
                node = 2 * node + 1 + (x[np.arange(len(x)), feature[node]] > threshold[node])
            leaf = node - inner
            g, h = (np.bincount(leaf, v, inner + 1) for v in (slope, curve))
            value = self.rate * g / (h + self.least)
            self.fitted.append((feature, threshold, value))
            score += value[leaf]
        return self

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Log-odds of class 1 for each row."""
        out, row = np.zeros(len(x)), np.arange(len(x))
        for feature, threshold, value in self.fitted:
            node = np.zeros(len(x), dtype=np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (x[row, feature[node]] > threshold[node])
            out += value[node - len(feature)]
        return out
