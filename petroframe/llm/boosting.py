"""Small boosted models on binned features, fitted on a bounded sample.

`Trees` are gradient-boosted trees of a fixed depth. `Additive` is a generalised
additive model with pairwise interactions: shallow trees on one feature, or on one
pair, are boosted in turn and summed into lookup tables. Both score arrays of rows
with a few vectorised steps and are small enough to travel with a task.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def bin_edges(x: np.ndarray, bins: int) -> list[np.ndarray]:
    """Inner bin borders at each feature's quantiles."""
    at = np.linspace(0, 1, bins + 1)[1:-1]
    return [np.unique(np.quantile(column, at)) for column in x.T]


def binned(x: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    out = np.empty(x.shape, np.int64)
    for k, inner in enumerate(edges):
        out[:, k] = np.searchsorted(inner, x[:, k], "right")
    return out


def _start(y: np.ndarray) -> float:
    share = (y.sum() + 0.5) / (len(y) + 1)
    return float(np.log(share / (1 - share)))


@dataclass
class Trees:
    """Boosted trees for a 0/1 label. Each tree is a full binary tree of splits and leaf values."""

    bins: int = 32
    depth: int = 3
    rounds: int = 60
    rate: float = 0.15
    ridge: float = 2.0
    edges: list = field(default_factory=list)
    start: float = 0.0
    trees: list = field(default_factory=list)

    def fit(self, x: np.ndarray, y: np.ndarray) -> Trees:
        self.edges, self.start = bin_edges(x, self.bins), _start(y)
        codes, margin = binned(x, self.edges), np.full(len(y), _start(y))
        for _ in range(self.rounds):
            p = sigmoid(margin)
            tree = self._grow(codes, y - p, np.maximum(p * (1 - p), 1e-6))
            self.trees.append(tree)
            margin += self._leaf_values(codes, tree)
        return self

    def _grow(self, codes: np.ndarray, slope: np.ndarray, weight: np.ndarray):
        n_features, node = codes.shape[1], np.zeros(len(codes), np.int64)
        splits = []
        for level in range(self.depth):
            size = (1 << level) * self.bins
            gains = np.full((n_features, 1 << level, self.bins), -np.inf)
            for k in range(n_features):
                cell = node * self.bins + codes[:, k]
                g = np.bincount(cell, slope, size).reshape(-1, self.bins).cumsum(1)
                h = np.bincount(cell, weight, size).reshape(-1, self.bins).cumsum(1)
                rest_g, rest_h = g[:, -1:] - g, h[:, -1:] - h
                gains[k] = g**2 / (h + self.ridge) + rest_g**2 / (rest_h + self.ridge)
            best = gains.transpose(1, 0, 2).reshape(1 << level, -1).argmax(1)
            feature, border = best // self.bins, best % self.bins
            splits.append((feature, border))
            node = 2 * node + (codes[np.arange(len(codes)), feature[node]] > border[node])
        g, h = (np.bincount(node, v, 1 << self.depth) for v in (slope, weight))
        return splits, self.rate * g / (h + self.ridge)

    def _leaf_values(self, codes: np.ndarray, tree) -> np.ndarray:
        splits, leaves = tree
        node, row = np.zeros(len(codes), np.int64), np.arange(len(codes))
        for feature, border in splits:
            node = 2 * node + (codes[row, feature[node]] > border[node])
        return leaves[node]

    def margin(self, x: np.ndarray) -> np.ndarray:
        codes = binned(x, self.edges)
        return self.start + sum((self._leaf_values(codes, tree) for tree in self.trees), np.zeros(len(x)))


def _steps(g: np.ndarray, h: np.ndarray, ridge: float, splits: int) -> np.ndarray:
    """Leaf value per bin of a shallow tree on one feature, grown from gradient sums per bin."""
    out, parts = np.zeros(len(g)), [(0, len(g))]
    for _ in range(splits):
        best = (1e-12, None, 0)
        for k, (a, b) in enumerate(parts):
            if b - a > 1:
                left_g, left_h = g[a : b - 1].cumsum(), h[a : b - 1].cumsum()
                all_g, all_h = g[a:b].sum(), h[a:b].sum()
                gain = (left_g**2 / (left_h + ridge) + (all_g - left_g) ** 2 / (all_h - left_h + ridge)
                        - all_g**2 / (all_h + ridge))
                best = max(best, (float(gain.max()), k, a + 1 + int(gain.argmax())), key=lambda t: t[0])
        if best[1] is None:
            break
        a, b = parts.pop(best[1])
        parts += [(a, best[2]), (best[2], b)]
    for a, b in parts:
        out[a:b] = g[a:b].sum() / (h[a:b].sum() + ridge)
    return out


@dataclass
class Additive:
    """Lookup tables per feature and per chosen pair of features, summed to a log-odds score."""

    bins: int = 32
    pair_bins: int = 6
    pairs: int = 8
    rounds: int = 150
    rate: float = 0.1
    ridge: float = 2.0
    edges: list = field(default_factory=list)
    start: float = 0.0
    shapes: np.ndarray | None = None
    surfaces: dict = field(default_factory=dict)

    def fit(self, x: np.ndarray, y: np.ndarray) -> Additive:
        self.edges, self.start = bin_edges(x, self.bins), _start(y)
        codes, n = binned(x, self.edges), x.shape[1]
        self.shapes, margin = np.zeros((n, self.bins)), np.full(len(y), self.start)
        for _ in range(self.rounds):
            for k in range(n):
                p = sigmoid(margin)
                g = np.bincount(codes[:, k], y - p, self.bins)
                h = np.bincount(codes[:, k], np.maximum(p * (1 - p), 1e-6), self.bins)
                step = self.rate * _steps(g, h, self.ridge, splits=2)
                self.shapes[k] += step
                margin += step[codes[:, k]]
        coarse = codes * self.pair_bins // self.bins
        slope = y - sigmoid(margin)
        gains = {}
        for a in range(n):
            for b in range(a + 1, n):
                cell = coarse[:, a] * self.pair_bins + coarse[:, b]
                g, h = np.bincount(cell, slope), np.bincount(cell)
                gains[a, b] = (g**2 / (h + 4 * self.ridge)).sum()
        for pair in sorted(gains, key=gains.get, reverse=True)[: self.pairs]:
            self.surfaces[pair] = np.zeros((self.pair_bins, self.pair_bins))
        for _ in range(self.rounds // 3):
            for (a, b), surface in self.surfaces.items():
                p = sigmoid(margin)
                cell = coarse[:, a] * self.pair_bins + coarse[:, b]
                g, h = (np.bincount(cell, v, self.pair_bins**2).reshape(surface.shape)
                        for v in (y - p, np.maximum(p * (1 - p), 1e-6)))
                step = self.rate * self._quadrants(g, h)
                surface += step
                margin += step[coarse[:, a], coarse[:, b]]
        return self

    def _quadrants(self, g: np.ndarray, h: np.ndarray) -> np.ndarray:
        """A tree that splits on the first feature, then on the second inside each half."""
        cut = np.flatnonzero(np.diff(_steps(g.sum(1), h.sum(1), self.ridge, splits=1)))
        border = int(cut[0]) + 1 if len(cut) else len(g)
        out = np.empty_like(g)
        for rows in (slice(0, border), slice(border, len(g))):
            out[rows] = _steps(g[rows].sum(0), h[rows].sum(0), self.ridge, splits=1)
        return out

    def score(self, x: np.ndarray) -> np.ndarray:
        codes = binned(x, self.edges)
        coarse = codes * self.pair_bins // self.bins
        total = np.full(len(x), self.start)
        for k, shape in enumerate(self.shapes):
            total += shape[codes[:, k]]
        for (a, b), surface in self.surfaces.items():
            total += surface[coarse[:, a], coarse[:, b]]
        return sigmoid(total)


@dataclass
class Isotonic:
    """Non-decreasing calibration of a score to the share of positive labels."""

    at: np.ndarray
    value: np.ndarray

    @classmethod
    def fit(cls, score: np.ndarray, y: np.ndarray) -> Isotonic:
        order = np.argsort(score, kind="stable")
        blocks: list[list[float]] = []  # label sum, rows, lowest and highest score
        for s, label in zip(score[order].tolist(), y[order].tolist(), strict=True):
            blocks.append([label, 1, s, s])
            while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
                total, rows, _, high = blocks.pop()
                blocks[-1] = [blocks[-1][0] + total, blocks[-1][1] + rows, blocks[-1][2], high]
        share = [total / rows for total, rows, _, _ in blocks for _ in (0, 1)]
        return cls(np.array([s for b in blocks for s in b[2:]]), np.array(share))

    def __call__(self, score: np.ndarray) -> np.ndarray:
        return np.interp(score, self.at, self.value)
