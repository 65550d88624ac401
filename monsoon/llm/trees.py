"""Gradient-boosted trees for a yes/no label, with monotonic features, as flat numpy arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Trees:
    """All nodes of all trees in one set of arrays.

    A row starts at each root and goes ``left`` when its feature is at most the threshold. A leaf
    points to itself, so every row takes ``depth`` steps and all rows move at once.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    base: float

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        total = np.full(len(rows), self.base)
        each = np.arange(len(rows))
        for root in self.roots:
            node = np.full(len(rows), root)
            for _ in range(self.depth):
                goes_left = rows[each, self.feature[node]] <= self.threshold[node]
                node = np.where(goes_left, self.left[node], self.right[node])
            total += self.value[node]
        return 1 / (1 + np.exp(-total))


def fit(rows: np.ndarray, labels: np.ndarray, monotone: np.ndarray, rounds: int = 60, depth: int = 3,
        rate: float = 0.2, bins: int = 32, least_weight: float = 2.0, penalty: float = 1.0) -> Trees:
    """Fits trees by second-order boosting of the logistic loss over binned features.

    ``monotone`` has +1 for a feature whose rise must not lower the probability, -1 for one whose
    rise must not lift it, and 0 otherwise. A constrained split gives its two children value ranges
    that meet at the middle, so no later split can break the order.
    """
    n, width = rows.shape
    mean = (labels.sum() + 1) / (n + 2)
    base = float(np.log(mean / (1 - mean)))
    cuts = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, bins + 1)[1:-1])) if n else np.zeros(0) for f in range(width)]
    binned = np.stack([np.searchsorted(cuts[f], rows[:, f], "left") for f in range(width)], 1) if n else np.zeros((0, width), int)
    nodes: list[list[float]] = []
    roots: list[int] = []
    score = np.full(n, base)

    def add_leaf(gradient: float, weight: float, low: float, high: float) -> int:
        nodes.append([0, np.inf, len(nodes), len(nodes), rate * float(np.clip(-gradient / (weight + penalty), low, high))])
        return len(nodes) - 1

    def grow(members: np.ndarray, gradients: np.ndarray, weights: np.ndarray, level: int, low: float, high: float) -> int:
        g, h = gradients[members].sum(), weights[members].sum()
        node = add_leaf(g, h, low, high)
        best, chosen = 1e-6, None
        for f in range(width if level else 0):
            if not len(cuts[f]):
                continue
            size = len(cuts[f]) + 1
            gl = np.bincount(binned[members, f], gradients[members], size).cumsum()[:-1]
            hl = np.bincount(binned[members, f], weights[members], size).cumsum()[:-1]
            vl = np.clip(-gl / (hl + penalty), low, high)
            vr = np.clip(-(g - gl) / (h - hl + penalty), low, high)
            gain = g * g / (h + penalty) * -1 - (2 * gl * vl + (hl + penalty) * vl * vl + 2 * (g - gl) * vr + (h - hl + penalty) * vr * vr)
            gain[(hl < least_weight) | (h - hl < least_weight) | (monotone[f] * (vr - vl) < 0)] = 0
            at = int(gain.argmax())
            if gain[at] > best:
                best, chosen = gain[at], (f, at, vl[at], vr[at])
        if chosen:
            f, at, vl, vr = chosen
            middle, goes_left = (vl + vr) / 2, binned[members, f] <= at
            ranges = {0: ((low, high), (low, high)), 1: ((low, middle), (middle, high)), -1: ((middle, high), (low, middle))}[int(monotone[f])]
            left = grow(members[goes_left], gradients, weights, level - 1, *ranges[0])
            right = grow(members[~goes_left], gradients, weights, level - 1, *ranges[1])
            nodes[node] = [f, cuts[f][at], left, right, 0.0]
        return node

    def arrays() -> Trees:
        table = np.array(nodes, float).reshape(-1, 5)
        whole = [table[:, k].astype(np.int64) for k in (0, 2, 3)]
        return Trees(whole[0], table[:, 1], whole[1], whole[2], table[:, 4], np.array(roots, np.int64), depth, base)

    for _ in range(rounds if 0 < labels.sum() < n else 0):
        p = 1 / (1 + np.exp(-score))
        roots.append(grow(np.arange(n), p - labels, p * (1 - p), depth, -np.inf, np.inf))
        latest = arrays()
        latest.roots, latest.base = latest.roots[-1:], 0.0
        share = latest.probabilities(rows)
        score += np.log(share / (1 - share))
    return arrays()
