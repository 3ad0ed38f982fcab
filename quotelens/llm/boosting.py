"""Small gradient-boosted trees for binary labels on a bounded sample."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 32


@dataclass
class BoostedTrees:
    """Complete trees of equal depth: split features and thresholds level by level, then leaves."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    start: float

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, trees: int = 40, depth: int = 3, rate: float = 0.3, ridge: float = 1.0) -> BoostedTrees:
        cuts = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in x.T]
        binned = np.column_stack([np.searchsorted(c, column, side="left") for c, column in zip(cuts, x.T)])
        share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
        score = np.full(len(y), np.log(share / (1 - share)))
        inner = 2**depth - 1
        features, thresholds, leaves = np.zeros((trees, inner), int), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1))
        for t in range(trees):
            p = 1 / (1 + np.exp(-score))
            slope, weight = y - p, p * (1 - p)
            node = np.zeros(len(y), int)
            for level in range(depth):
                first, width = 2**level - 1, 2**level
                best = np.zeros(width)
                for f in range(x.shape[1]):
                    cell = (node - first) * BINS + binned[:, f]
                    g, h = (np.bincount(cell, v, width * BINS).reshape(width, BINS).cumsum(axis=1) for v in (slope, weight))
                    rest_g, rest_h = g[:, -1:] - g, h[:, -1:] - h
                    gain = g**2 / (h + ridge) + rest_g**2 / (rest_h + ridge) - g[:, -1:] ** 2 / (h[:, -1:] + ridge)
                    gain = gain[:, : len(cuts[f])]
                    if not gain.shape[1]:
                        continue
                    at = gain.argmax(axis=1)
                    for n in np.flatnonzero(gain[np.arange(width), at] > best + 1e-9):
                        best[n] = gain[n, at[n]]
                        features[t, first + n], thresholds[t, first + n] = f, cuts[f][at[n]]
                node = cls._below(x, node, features[t], thresholds[t])
            g, h = (np.bincount(node - inner, v, inner + 1) for v in (slope, weight))
            leaves[t] = rate * g / (h + ridge)
            score += leaves[t][node - inner]
        return cls(features, thresholds, leaves, float(np.log(share / (1 - share))))

    @staticmethod
    def _below(x: np.ndarray, node: np.ndarray, features: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        return 2 * node + 1 + (x[np.arange(len(x)), features[node]] > thresholds[node])

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1."""
        score, inner = np.full(len(x), self.start), self.features.shape[1]
        for features, thresholds, leaves in zip(self.features, self.thresholds, self.leaves):
            node = np.zeros(len(x), int)
            while len(x) and node[0] < inner:
                node = self._below(x, node, features, thresholds)
            score += leaves[node - inner] if len(x) else 0
        return 1 / (1 + np.exp(-score))
