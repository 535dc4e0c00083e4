"""Gradient-boosted oblivious trees for binary classification.

All nodes on one level of an oblivious tree share the same split, so evaluating a tree takes a few vectorised
comparisons and one table lookup, which suits NumPy. Feature matrices have shape ``(n_features, n_samples)``.
"""

from typing import NamedTuple

import numpy as np

from quayside.llm.learning import sigmoid

_NUM_BINS = 32
_L2_REGULARIZATION = 2.0


class BoostedTrees(NamedTuple):
    """A fitted ensemble: split features and thresholds per tree and level, and leaf values per tree."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def logits(self, matrix: np.ndarray) -> np.ndarray:
        """Return the log-odds of the positive class for each column of ``matrix``."""
        return sum(
            leaves.take(_leaf_indices(matrix, features, thresholds))
            for features, thresholds, leaves in zip(*self)
        )


def fit_boosted_trees(
    matrix: np.ndarray,
    labels: np.ndarray,
    num_trees: int = 120,
    depth: int = 6,
    learning_rate: float = 0.25,
    batch_size: int = 4000,
) -> BoostedTrees:
    """Fit trees to the logistic loss by Newton steps.

    Each tree chooses its splits on about ``batch_size`` examples, importance-sampled by gradient magnitude,
    and then computes its leaf values from all examples.
    """
    rng = np.random.default_rng(0)
    edges = [_bin_edges(values) for values in matrix]
    bins = np.array(
        [
            np.searchsorted(feature_edges, values)
            for feature_edges, values in zip(edges, matrix)
        ],
        np.uint8,
    )
    logits, trees = np.zeros(len(labels)), []
    for _ in range(num_trees):
        probs = sigmoid(logits)
        gradient, hessian = labels - probs, probs * (1 - probs)
        sample_probs = np.minimum(
            batch_size * (np.abs(gradient) + 1e-9) / (np.abs(gradient) + 1e-9).sum(), 1
        )
        sampled = np.flatnonzero(rng.random(len(labels)) < sample_probs)
        splits = _grow_tree(
            bins[:, sampled],
            (gradient / sample_probs)[sampled],
            (hessian / sample_probs)[sampled],
            depth,
        )
        features = [feature for feature, _ in splits]
        thresholds = [
            np.append(edges[feature], np.full(_NUM_BINS, np.inf, np.float32))[split_bin]
            for feature, split_bin in splits
        ]
        leaf = _leaf_indices(matrix, features, thresholds)
        grad_sums, hess_sums = (
            np.bincount(leaf, terms, 1 << depth) for terms in (gradient, hessian)
        )
        leaf_values = learning_rate * grad_sums / (hess_sums + _L2_REGULARIZATION)
        logits += leaf_values[leaf]
        trees.append((features, thresholds, leaf_values))
    return BoostedTrees(*map(np.array, zip(*trees)))


def _bin_edges(values: np.ndarray) -> np.ndarray:
    """Return the midpoints between distinct values, or between quantiles if there are more values than bins."""
    points = np.unique(values)
    if len(points) > _NUM_BINS:
        points = np.unique(
            np.quantile(values, np.linspace(0, 1, _NUM_BINS), method="nearest")
        )
    return (points[:-1] + points[1:]) / 2


def _grow_tree(
    bins: np.ndarray, gradient: np.ndarray, hessian: np.ndarray, depth: int
) -> list[tuple[int, int]]:
    """Return, for each level, the ``(feature, bin)`` split with the highest total gain across all leaves."""
    leaf = np.zeros(len(gradient), np.int64)
    splits = []
    for level in range(depth):
        hist_indices, shape = leaf * _NUM_BINS + bins, (
            len(bins),
            1 << level,
            _NUM_BINS,
        )
        grad_sums, hess_sums = (
            np.reshape(
                [np.bincount(row, values, _NUM_BINS << level) for row in hist_indices],
                shape,
            ).cumsum(axis=2)
            for values in (gradient, hessian)
        )
        gains = grad_sums**2 / (hess_sums + _L2_REGULARIZATION)
        gains += (grad_sums[..., -1:] - grad_sums) ** 2 / (
            hess_sums[..., -1:] - hess_sums + _L2_REGULARIZATION
        )
        feature, split_bin = divmod(int(gains.sum(axis=1).argmax()), _NUM_BINS)
        leaf = 2 * leaf + (bins[feature] > split_bin)
        splits.append((feature, split_bin))
    return splits


def _leaf_indices(matrix: np.ndarray, features, thresholds) -> np.ndarray:
    leaf = np.zeros(matrix.shape[1], np.uint16)
    for feature, threshold in zip(features, thresholds):
        leaf += leaf + (matrix[feature] > threshold)
    return leaf
