"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

import math
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingOptions:
    n_trees: int = 80
    depth: int = 4
    n_bins: int = 64
    learning_rate: float = 0.15
    min_rows_per_leaf: int = 3
    l2_penalty: float = 1.0
    # Fraction of features sampled per tree, so the ensemble does not rely on just one of several strong features.
    feature_share: float = 0.5
    seed: int = 0


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


@dataclass(frozen=True)
class Forest:
    """Complete binary trees, one per row of each array. The children of node ``i`` are ``2i + 1`` and ``2i + 2``.

    A sample goes to the right child when its value for the node's feature exceeds the node's threshold.
    Nodes without a useful split have an infinite threshold, so every sample is traversed to the same depth.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    bias: float

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 per sample. Traversal is level by level, vectorized over all trees."""
        n_trees, n_internal = self.features.shape
        trees = np.arange(n_trees)
        node = np.zeros((len(samples), n_trees), np.intp)
        for _ in range(n_internal.bit_length()):
            values = np.take_along_axis(samples, self.features[trees, node], axis=1)
            node = 2 * node + 1 + (values > self.thresholds[trees, node])
        return _sigmoid(self.bias + self.leaves[trees, node - n_internal].sum(axis=1))


def _bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return ``n_bins`` upper bin edges, padded with infinity.

    Edges are midpoints between consecutive distinct values, placed at quantiles and in the widest gaps.
    """
    edges = np.full(n_bins, np.inf)
    distinct = np.unique(values)
    if len(distinct) > 1:
        widest = np.argsort(np.diff(distinct), kind="stable")[::-1][: n_bins // 4]
        quantiles = np.quantile(
            values,
            np.linspace(0, 1, n_bins - len(widest) - 1, endpoint=False),
            method="lower",
        )
        gaps = np.union1d(
            widest, np.searchsorted(distinct[:-1], quantiles, side="right") - 1
        )
        edges[: len(gaps)] = (distinct[gaps] + distinct[gaps + 1]) / 2
    return edges


def _find_best_splits(
    bins: np.ndarray,
    node: np.ndarray,
    n_nodes: int,
    grads: np.ndarray,
    hessians: np.ndarray,
    options: BoostingOptions,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the split feature (a row index into ``bins``) and the last left-child bin for each node in a level."""
    flat_bins = bins + node * options.n_bins
    size = n_nodes * options.n_bins
    histograms = [
        [np.bincount(row, weights, size) for row in flat_bins]
        for weights in (grads, hessians, None)
    ]
    left = (
        np.array(histograms, float)
        .reshape(3, len(bins), n_nodes, options.n_bins)
        .cumsum(axis=3)
    )
    total = left[..., -1:]

    def score(sums: np.ndarray) -> np.ndarray:
        return sums[0] ** 2 / (sums[1] + options.l2_penalty)

    is_valid = np.minimum(left[2], total[2] - left[2]) >= options.min_rows_per_leaf
    gains = (
        np.where(is_valid, score(left) + score(total - left) - score(total), 0)
        .transpose(1, 0, 2)
        .reshape(n_nodes, -1)
    )
    feature, split_bin = np.divmod(gains.argmax(axis=1), options.n_bins)
    return feature, np.where(gains.max(axis=1) > 1e-9, split_bin, options.n_bins - 1)


def fit_forest(
    samples: np.ndarray,
    labels: np.ndarray,
    options: BoostingOptions = BoostingOptions(),
) -> Forest:
    """Fit the ensemble by minimising logistic loss with Newton steps. With no samples, it always predicts 0.5."""
    n_internal = 2**options.depth - 1
    n_features = samples.shape[1]
    n_trees = options.n_trees if len(samples) else 0
    forest = Forest(
        features=np.zeros((n_trees, n_internal), np.intp),
        thresholds=np.zeros((n_trees, n_internal)),
        leaves=np.zeros((n_trees, n_internal + 1)),
        bias=math.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)),
    )
    edges = np.stack([_bin_edges(column, options.n_bins) for column in samples.T])
    bins = np.stack(
        [
            np.searchsorted(col_edges, column)
            for col_edges, column in zip(edges, samples.T, strict=True)
        ]
    )
    rng = np.random.default_rng(options.seed)
    margins = np.full(len(samples), forest.bias)
    for tree in range(n_trees):
        predicted = _sigmoid(margins)
        grads, hessians = predicted - labels, predicted * (1 - predicted)
        feature_subset = rng.permutation(n_features)[
            : math.ceil(options.feature_share * n_features)
        ]
        node = np.zeros(len(samples), np.intp)
        for n_nodes in (2**level for level in range(options.depth)):
            subset_index, split_bin = _find_best_splits(
                bins[feature_subset], node, n_nodes, grads, hessians, options
            )
            feature = feature_subset[subset_index]
            level_nodes = slice(n_nodes - 1, 2 * n_nodes - 1)
            forest.features[tree, level_nodes] = feature
            forest.thresholds[tree, level_nodes] = edges[feature, split_bin]
            node = 2 * node + (
                bins[feature[node], np.arange(len(samples))] > split_bin[node]
            )
        grad_sums, hessian_sums = (
            np.bincount(node, values, n_internal + 1) for values in (grads, hessians)
        )
        forest.leaves[tree] = (
            -options.learning_rate * grad_sums / (hessian_sums + options.l2_penalty)
        )
        margins += forest.leaves[tree, node]
    return forest
