"""Gradient-boosted regression trees for the small training set of one series.

This runs inside a Spark task, once per group (see ``grouped_model``); each
group is one ticker's history, at most one row per trading day. It follows
MLlib's GBT regressor with squared loss and no subsampling:

* the first tree is fit to the labels and weighted 1, every later tree is fit
  to the negative gradient of ``(y - F)^2``, i.e. ``2 * (y - F)``, and
  weighted by the step size;
* continuous features are cut at midpoints between distinct values when there
  are few of them, else near equal-count quantiles, into at most ``max_bins``
  bins; a row goes left when its value is at most the threshold;
* a node splits on the largest variance reduction (first feature and first
  threshold on ties), with at least one row per child, until ``max_depth``.

Quantile cut points are chosen by a vectorised rule rather than MLlib's
sequential walk, so split points can differ slightly from MLlib's; errors are
comparable, predictions are not bit-identical.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np


def candidate_splits(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Sorted split thresholds of one feature."""
    n = len(values)
    num_splits = min(max_bins, n) - 1
    vals, counts = np.unique(values, return_counts=True)
    if num_splits <= 0 or len(vals) <= 1:
        return np.empty(0)
    if len(vals) - 1 <= num_splits:
        return (vals[:-1] + vals[1:]) / 2.0
    stride = n / (num_splits + 1)
    cum = np.cumsum(counts).astype(float)
    targets = stride * np.arange(1, num_splits + 1)
    hi = np.clip(np.searchsorted(cum, targets), 0, len(vals) - 2)
    lo = np.clip(hi - 1, 0, len(vals) - 2)
    pick = np.where(np.abs(cum[lo] - targets) <= np.abs(cum[hi] - targets), lo, hi)
    pick = np.unique(pick)
    return (vals[pick] + vals[pick + 1]) / 2.0


@dataclass
class Tree:
    feature: list = field(default_factory=list)
    bin: list = field(default_factory=list)
    left: list = field(default_factory=list)
    right: list = field(default_factory=list)
    value: list = field(default_factory=list)

    def add(self, value: float) -> int:
        self.feature.append(-1)
        self.bin.append(0)
        self.left.append(-1)
        self.right.append(-1)
        self.value.append(value)
        return len(self.value) - 1

    def freeze(self):
        self.feature = np.asarray(self.feature, dtype=np.int64)
        self.bin = np.asarray(self.bin, dtype=np.int64)
        self.left = np.asarray(self.left, dtype=np.int64)
        self.right = np.asarray(self.right, dtype=np.int64)
        self.value = np.asarray(self.value, dtype=float)
        return self

    def predict_binned(self, bins: np.ndarray, max_depth: int) -> np.ndarray:
        node = np.zeros(len(bins), dtype=np.int64)
        rows = np.arange(len(bins))
        for _ in range(max_depth):
            feat = self.feature[node]
            inner = feat >= 0
            if not inner.any():
                break
            f = np.where(inner, feat, 0)
            go_left = bins[rows, f] <= self.bin[node]
            child = np.where(go_left, self.left[node], self.right[node])
            node = np.where(inner, child, node)
        return self.value[node]


def grow_tree(bins: np.ndarray, y: np.ndarray, n_bins: int, max_depth: int) -> Tree:
    """Grow one regression tree level by level on binned features."""
    n, n_feat = bins.shape
    tree = Tree()
    tree.add(float(y.mean()))
    flat = bins + (np.arange(n_feat) * n_bins)[None, :]
    row_node = np.zeros(n, dtype=np.int64)
    active = [0]
    cells = n_feat * n_bins
    for _depth in range(max_depth):
        if not active:
            break
        local_of = {node: i for i, node in enumerate(active)}
        local = np.full(len(tree.value), -1, dtype=np.int64)
        for node, i in local_of.items():
            local[node] = i
        row_local = local[row_node]
        live = row_local >= 0
        if not live.any():
            break
        m = len(active)
        idx = (row_local[live][:, None] * cells + flat[live]).ravel()
        y_live = y[live]
        cnt = np.bincount(idx, minlength=m * cells).reshape(m, n_feat, n_bins)
        sm = np.bincount(idx, weights=np.repeat(y_live, n_feat), minlength=m * cells).reshape(m, n_feat, n_bins)
        node_n = np.bincount(row_local[live], minlength=m).astype(float)
        node_s = np.bincount(row_local[live], weights=y_live, minlength=m)
        node_ss = np.bincount(row_local[live], weights=y_live * y_live, minlength=m)
        c_left = np.cumsum(cnt, axis=2).astype(float)
        s_left = np.cumsum(sm, axis=2)
        c_right = node_n[:, None, None] - c_left
        s_right = node_s[:, None, None] - s_left
        ok = (c_left >= 1) & (c_right >= 1)
        with np.errstate(divide="ignore", invalid="ignore"):
            score = np.where(
                ok,
                s_left ** 2 / c_left + s_right ** 2 / c_right - (node_s ** 2 / node_n)[:, None, None],
                -np.inf,
            )
        flat_score = score.reshape(m, cells)
        best = np.argmax(flat_score, axis=1)
        best_score = flat_score[np.arange(m), best]
        spread = node_ss - node_s ** 2 / np.maximum(node_n, 1.0)
        next_active = []
        for i, node in enumerate(active):
            tol = 1e-12 * max(abs(node_ss[i]), 1e-300)
            if not np.isfinite(best_score[i]) or best_score[i] <= tol or spread[i] <= tol:
                continue
            f, b = divmod(int(best[i]), n_bins)
            in_node = row_node == node
            goes_left = in_node & (bins[:, f] <= b)
            goes_right = in_node & ~goes_left
            left = tree.add(float(y[goes_left].mean()))
            right = tree.add(float(y[goes_right].mean()))
            tree.feature[node], tree.bin[node] = f, b
            tree.left[node], tree.right[node] = left, right
            row_node[goes_left] = left
            row_node[goes_right] = right
            next_active.extend([left, right])
        active = next_active
    return tree.freeze()


class BoostedTrees:
    """Squared-loss gradient boosting of shallow regression trees."""

    def __init__(self, n_trees: int = 10, max_depth: int = 5, max_bins: int = 64, step_size: float = 0.25):
        self.n_trees = n_trees
        self.max_depth = max_depth
        self.max_bins = max_bins
        self.step_size = step_size
        self.thresholds: list[np.ndarray] = []
        self.trees: list[Tree] = []
        self.weights: list[float] = []

    def _bin(self, X: np.ndarray) -> np.ndarray:
        out = np.empty(X.shape, dtype=np.int64)
        for j, thr in enumerate(self.thresholds):
            out[:, j] = np.searchsorted(thr, X[:, j], side="left")
        return out

    def fit(self, X: np.ndarray, y: np.ndarray) -> "BoostedTrees":
        X = np.asarray(X, dtype=float)
        y = np.asarray(y, dtype=float)
        self.thresholds = [candidate_splits(X[:, j], self.max_bins) for j in range(X.shape[1])]
        n_bins = max([len(t) for t in self.thresholds] + [0]) + 1
        bins = self._bin(X)
        pred = np.zeros(len(y))
        self.trees, self.weights = [], []
        for m in range(self.n_trees):
            target = y if m == 0 else 2.0 * (y - pred)
            weight = 1.0 if m == 0 else self.step_size
            tree = grow_tree(bins, target, n_bins, self.max_depth)
            pred = pred + weight * tree.predict_binned(bins, self.max_depth)
            self.trees.append(tree)
            self.weights.append(weight)
        return self

    def predict(self, X: np.ndarray) -> np.ndarray:
        bins = self._bin(np.asarray(X, dtype=float))
        out = np.zeros(len(bins))
        for tree, weight in zip(self.trees, self.weights):
            out += weight * tree.predict_binned(bins, self.max_depth)
        return out
