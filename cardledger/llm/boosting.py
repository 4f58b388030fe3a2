"""Gradient-boosted trees for yes-or-no labels over a small table of numbers."""

from __future__ import annotations

import numpy as np


class BoostedTrees:
    """Trees of fixed depth on quantile bins, each fitted to the gradient of the logistic loss."""

    def __init__(self, rounds: int = 40, depth: int = 3, rate: float = 0.3, bins: int = 32, ridge: float = 1.0):
        self.rounds, self.depth, self.rate, self.bins, self.ridge = rounds, depth, rate, bins, ridge
        self.trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []  # feature and bin per split, value per leaf
        self.edges: list[np.ndarray] = []
        self.base = 0.0

    def _binned(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, c, "left") for e, c in zip(self.edges, x.T)], 1)

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        """Learn from rows ``x`` with labels ``y`` (0 or 1)."""
        self.edges = [np.unique(np.quantile(c, np.linspace(0, 1, self.bins)[1:-1], method="lower")) for c in x.T]
        share = np.clip(y.mean(), 1e-4, 1 - 1e-4)
        self.base = float(np.log(share / (1 - share)))
        table, total = self._binned(x), np.full(len(y), self.base)
        for _ in range(self.rounds):
            p = 1 / (1 + np.exp(-total))
            tree = self._tree(table, y - p, p * (1 - p))
            self.trees.append(tree)
            total += tree[2][self._leaf(table, tree)]
        return self

    def _tree(self, table: np.ndarray, pull: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        node, inner = np.zeros(len(table), np.int64), 2**self.depth - 1
        feature, cut = np.zeros(inner, np.int64), np.full(inner, self.bins)  # an unused split sends all rows left
        for level in range(self.depth):
            first, count = 2**level - 1, 2**level
            best = np.full(count, 1e-6)
            for f in range(table.shape[1]):
                at = (node - first) * self.bins + table[:, f]
                g, h = (np.cumsum(np.bincount(at, v, count * self.bins).reshape(count, -1), 1) for v in (pull, weight))
                gain = (g**2 / (h + self.ridge) + (g[:, -1:] - g)**2 / (h[:, -1:] - h + self.ridge)
                        - g[:, -1:]**2 / (h[:, -1:] + self.ridge))
                top = gain.argmax(1)
                better = np.flatnonzero(gain[np.arange(count), top] > best)
                best[better] = gain[better, top[better]]
                feature[first + better], cut[first + better] = f, top[better]
            node = 2 * node + 1 + (table[np.arange(len(table)), feature[node]] > cut[node])
        leaf = node - inner
        g, h = (np.bincount(leaf, v, 2**self.depth) for v in (pull, weight))
        return feature, cut, self.rate * g / (h + self.ridge)

    def _leaf(self, table: np.ndarray, tree: tuple[np.ndarray, np.ndarray, np.ndarray]) -> np.ndarray:
        node = np.zeros(len(table), np.int64)
        for _ in range(self.depth):
            node = 2 * node + 1 + (table[np.arange(len(table)), tree[0][node]] > tree[1][node])
        return node - len(tree[0])

    def predict(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 per row."""
        table, total = self._binned(x), np.full(len(x), self.base)
        for tree in self.trees:
            total += tree[2][self._leaf(table, tree)]
        return 1 / (1 + np.exp(-total))
