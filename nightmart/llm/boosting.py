"""Gradient-boosted trees for binary classification, fitted on a bounded sample.

The trees are oblivious: all nodes at one level share the same split. Finding a row's leaf then
takes a few vectorized comparisons, so a task can score millions of rows without a per-row loop.
"""

from typing import NamedTuple

import numpy as np

from nightmart.session import register_pickle_by_value

register_pickle_by_value(__name__)

_NUM_BINS = 32


class BoostedTrees(NamedTuple):
    """Tree ensemble storing each tree's split feature and threshold per level, and leaf values."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def log_odds(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Score each example. `feature_matrix` has shape (n_features, n_examples)."""
        scores = np.zeros(feature_matrix.shape[1])
        for features, thresholds, leaf_values in zip(*self):
            scores += leaf_values.take(
                _compute_leaf_indices(feature_matrix, features, thresholds)
            )
        return scores


def fit_trees(
    feature_matrix: np.ndarray,
    labels: np.ndarray,
    trees: int = 250,
    depth: int = 6,
    learning_rate: float = 0.2,
    l2_reg: float = 3.0,
    rows_per_tree: int = 4_000,
) -> BoostedTrees:
    """Fit trees by Newton boosting on the logistic loss. Deterministic for a given input order.

    Each tree's splits are chosen from a random half of the features, using about `rows_per_tree`
    examples sampled by gradient magnitude. Its leaf values are fitted on all examples.
    """
    quantiles = np.linspace(0, 1, _NUM_BINS)[:-1]
    bin_edges = np.quantile(feature_matrix, quantiles, axis=1, method="lower").T
    bins = np.array(
        [
            np.searchsorted(*pair).astype(np.uint8)
            for pair in zip(bin_edges, feature_matrix)
        ]
    )
    rng = np.random.default_rng(0)
    scores, fitted_trees = np.zeros(len(labels)), []
    for _ in range(trees):
        probability = (1 + np.tanh(scores / 2)) / 2
        gradient, hessian = probability - labels, probability * (1 - probability)
        abs_gradient = np.abs(gradient) + 1e-9
        sample_prob = np.minimum(abs_gradient * rows_per_tree / abs_gradient.sum(), 1)
        sample_idx = np.flatnonzero(rng.random(len(labels)) < sample_prob)
        feature_subset = rng.permutation(len(feature_matrix))[
            : -(-len(feature_matrix) // 2)
        ]
        weighted_stats = (
            gradient[sample_idx] / sample_prob[sample_idx],
            hessian[sample_idx] / sample_prob[sample_idx],
        )
        split_features, split_bins = _choose_splits(
            bins[np.ix_(feature_subset, sample_idx)], *weighted_stats, depth, l2_reg
        )

        features = feature_subset[split_features]
        thresholds = bin_edges[feature_subset[split_features], split_bins]
        leaf_idx = _compute_leaf_indices(feature_matrix, features, thresholds)
        grad_sum, hess_sum = (
            np.bincount(leaf_idx, values, 1 << depth) for values in (gradient, hessian)
        )
        leaf_values = -learning_rate * grad_sum / (hess_sum + l2_reg)
        scores += leaf_values.take(leaf_idx)
        fitted_trees.append((features, thresholds, leaf_values))
    return BoostedTrees(*map(np.array, zip(*fitted_trees)))


def _choose_splits(
    bins: np.ndarray,
    gradient: np.ndarray,
    hessian: np.ndarray,
    depth: int,
    l2_reg: float,
) -> np.ndarray:
    """Greedily choose each level's feature and bin to maximize the gain summed over all leaves."""
    leaf_idx = np.zeros(bins.shape[1], np.int64)
    splits = []
    weights = [np.tile(values, len(bins)) for values in (gradient, hessian)]
    for level in range(depth):
        shape = len(bins), 1 << level, _NUM_BINS
        histogram_idx = (
            (np.arange(len(bins))[:, None] << level | leaf_idx) * _NUM_BINS + bins
        ).ravel()
        cum_grad, cum_hess = (
            np.bincount(histogram_idx, values, np.prod(shape))
            .reshape(shape)
            .cumsum(axis=2)
            for values in weights
        )
        right_gain = (cum_grad[..., -1:] - cum_grad) ** 2 / (
            cum_hess[..., -1:] - cum_hess + l2_reg
        )
        gain = (cum_grad**2 / (cum_hess + l2_reg) + right_gain).sum(axis=1)
        feature, split_bin = np.unravel_index(gain.argmax(), gain.shape)
        leaf_idx = 2 * leaf_idx + (bins[feature] > split_bin)
        splits.append((feature, split_bin))
    return np.array(splits).T


def _compute_leaf_indices(
    feature_matrix: np.ndarray, features: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    leaf_idx = np.zeros(feature_matrix.shape[1], np.uint16)
    for feature, threshold in zip(features, thresholds):
        leaf_idx += leaf_idx
        leaf_idx += feature_matrix[feature] > threshold
    return leaf_idx
