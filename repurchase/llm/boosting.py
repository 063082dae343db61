"""Gradient-boosted regression trees for the few features of text candidates."""

from __future__ import annotations

import numpy as np


class BoostedTrees:
    """A sum of small trees whose logistic value is the chance of label 1."""

    def __init__(self, trees: int = 60, depth: int = 3, rate: float = 0.2, least: int = 10):
        self.trees, self.depth, self.rate, self.least = trees, depth, rate, least

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        """Each tree is fitted to what the trees before leave unexplained."""
        share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
        self.base, self.nodes = float(np.log(share / (1 - share))), []
        total = np.full(len(x), self.base)
        for _ in range(self.trees):
            chance = 1 / (1 + np.exp(-total))
            tree = self._grow(x, y - chance, chance * (1 - chance), self.depth)
            self.nodes.append(tree)
            total += self._values(tree, x)
        return self

    def _grow(self, x: np.ndarray, rest: np.ndarray, bend: np.ndarray, depth: int):
        """A leaf's value, or (feature, limit, tree up to the limit, tree above)."""
        leaf = self.rate * rest.sum() / (bend.sum() + 1)
        best = (1e-6, 0, 0.0)
        for feature in range(x.shape[1]) if depth and len(x) >= 2 * self.least else ():
            order = np.argsort(x[:, feature], kind="stable")
            values, r, b = x[order, feature], rest[order].cumsum(), bend[order].cumsum()
            gain = r**2 / (b + 1) + (r[-1] - r) ** 2 / (b[-1] - b + 1) - r[-1] ** 2 / (b[-1] + 1)
            splits = np.flatnonzero(values[:-1] < values[1:])
            splits = splits[(splits >= self.least - 1) & (splits < len(x) - self.least)]
            if len(splits) and gain[at := splits[gain[splits].argmax()]] > best[0]:
                best = (gain[at], feature, (values[at] + values[at + 1]) / 2)
        if best[0] <= 1e-6:
            return float(leaf)
        low = x[:, best[1]] <= best[2]
        return best[1], best[2], *(self._grow(x[part], rest[part], bend[part], depth - 1) for part in (low, ~low))

    def _values(self, tree, x: np.ndarray) -> np.ndarray:
        if isinstance(tree, float):
            return np.full(len(x), tree)
        feature, limit, below, above = tree
        return np.where(x[:, feature] <= limit, self._values(below, x), self._values(above, x))

    def chances(self, x: np.ndarray) -> np.ndarray:
        """The chance of label 1 for each row."""
        return 1 / (1 + np.exp(-(self.base + sum(self._values(tree, x) for tree in self.nodes))))
