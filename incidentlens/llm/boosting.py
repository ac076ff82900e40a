"""Gradient-boosted decision trees for a few classes, trained in numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 32


@dataclass
class Trees:
    """One tree for each round and class, complete to ``depth``: node k has the children 2k + 1 and 2k + 2."""

    edges: list[np.ndarray]  # limits of the bins of each feature
    feature: np.ndarray  # rounds x classes x inner nodes
    limit: np.ndarray  # rows whose bin is higher go to the second child
    value: np.ndarray  # rounds x classes x leaves
    depth: int

    def bins(self, rows: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, rows[:, i]) for i, e in enumerate(self.edges)], axis=1).astype(np.uint8)

    def log_probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Rows x classes."""
        bins = self.bins(rows).reshape(-1)
        base = np.arange(len(rows)) * len(self.edges)
        scores = np.zeros((len(rows), self.value.shape[1]))
        for feature, limit, value in zip(self.feature, self.limit, self.value, strict=True):
            for k in range(len(value)):
                at = np.zeros(len(rows), np.int64)
                for _ in range(self.depth):
                    at = 2 * at + 1 + (bins[base + feature[k][at]] > limit[k][at])
                scores[:, k] += value[k][at - len(feature[k])]
        return scores - np.logaddexp.reduce(scores, axis=1, keepdims=True)


def fit(rows: np.ndarray, classes: np.ndarray, count: int, rounds: int = 40, depth: int = 5, rate: float = 0.25, ridge: float = 1.0) -> Trees:
    """Boost trees on the softmax loss with second-order leaf values; splits are searched over ``BINS`` bins of each feature."""
    edges = [np.unique(np.quantile(rows[:, i], np.linspace(0, 1, BINS + 1)[1:-1])) for i in range(rows.shape[1])]
    inner, leaves, width = 2**depth - 1, 2**depth, rows.shape[1]
    trees = Trees(edges, np.zeros((rounds, count, inner), np.int64), np.full((rounds, count, inner), BINS, np.int64), np.zeros((rounds, count, leaves)), depth)
    bins = trees.bins(rows).astype(np.int64)
    place = bins + np.arange(width) * BINS
    scores = np.zeros((len(rows), count))
    for t in range(rounds):
        shares = np.exp(scores - np.logaddexp.reduce(scores, axis=1, keepdims=True))
        for k in range(count):
            slope = shares[:, k] - (classes == k)
            bend = np.maximum(shares[:, k] * (1 - shares[:, k]), 1e-6)
            at = np.zeros(len(rows), np.int64)
            for level in range(depth):
                first, nodes = 2**level - 1, 2**level
                key = ((at - first)[:, None] * (width * BINS) + place).ravel()
                sums = [np.bincount(key, np.repeat(v, width), nodes * width * BINS).reshape(nodes, width, BINS).cumsum(2) for v in (slope, bend)]
                (left, low), (total, all_low) = sums, (s[:, :, -1:] for s in sums)
                gain = left**2 / (low + ridge) + (total - left) ** 2 / (all_low - low + ridge) - total**2 / (all_low + ridge)
                best = gain.reshape(nodes, -1).argmax(1)
                useful = gain.reshape(nodes, -1)[np.arange(nodes), best] > 1e-6
                trees.feature[t, k, first: first + nodes] = best // BINS
                trees.limit[t, k, first: first + nodes] = np.where(useful, best % BINS, BINS)
                at = 2 * at + 1 + (bins[np.arange(len(rows)), trees.feature[t, k][at]] > trees.limit[t, k][at])
            at -= inner
            trees.value[t, k] = -rate * np.bincount(at, slope, leaves) / (np.bincount(at, bend, leaves) + ridge)
            scores[:, k] += trees.value[t, k][at]
    return trees
