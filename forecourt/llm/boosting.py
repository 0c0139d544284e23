"""Gradient-boosted trees for binary classification, with monotonic constraints.

Trees are grown level by level on histograms of the logistic loss's derivatives (Friedman, "Greedy
Function Approximation", 2001). Each is a complete binary tree in flat arrays, where node ``i`` has
children ``2i + 1`` and ``2i + 2``, so traversal is vectorised across all rows and trees.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

NUM_TREES = 60
MAX_DEPTH = 4
LEARNING_RATE = 0.25
NUM_BINS = 64

# L2 regularisation that shrinks the values of leaves with little supporting data.
LEAF_L2_PENALTY = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """Ensemble with one array row per tree. Samples go right when a feature exceeds the threshold."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    base: float

    @classmethod
    def fit(
        cls,
        samples: np.ndarray,
        labels: np.ndarray,
        monotone_constraints: Sequence[int],
        num_trees: int = NUM_TREES,
        max_depth: int = MAX_DEPTH,
    ) -> "BoostedTrees":
        """Train a model of the positive-class probability. Requires at least one sample.

        The probability is non-decreasing in features with constraint 1 and non-increasing in
        features with constraint -1. A constraint of 0 leaves the feature unconstrained.
        """
        bin_edges = np.array([_bin_edges(column) for column in samples.T])
        bins = np.array(
            [
                np.searchsorted(edges, column)
                for edges, column in zip(bin_edges, samples.T)
            ]
        )
        base_margin = float(
            np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
        )
        margins = np.full(len(labels), base_margin)
        trees = []
        for _ in range(num_trees):
            probabilities = _sigmoid(margins)
            derivatives = labels - probabilities, probabilities * (1 - probabilities)
            features, split_bins, leaf_values, leaf_ids = _grow_tree(
                bins, *derivatives, np.array(monotone_constraints), max_depth
            )
            margins += LEARNING_RATE * leaf_values[leaf_ids]
            trees.append(
                (features, bin_edges[features, split_bins], LEARNING_RATE * leaf_values)
            )
        return cls(*map(np.array, zip(*trees)), base_margin)

    def chances(self, samples: np.ndarray) -> np.ndarray:
        """Return the predicted positive-class probability for each sample."""
        num_trees, num_internal_nodes = self.features.shape
        tree_ids = np.arange(num_trees)
        sample_ids = np.arange(len(samples))[:, None]
        nodes = np.zeros((len(samples), num_trees), np.int64)
        for _ in range(num_internal_nodes.bit_length()):
            goes_right = (
                samples[sample_ids, self.features[tree_ids, nodes]]
                > self.thresholds[tree_ids, nodes]
            )
            nodes = 2 * nodes + 1 + goes_right
        return _sigmoid(
            self.base + self.leaves[tree_ids, nodes - num_internal_nodes].sum(axis=1)
        )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _bin_edges(values: np.ndarray) -> np.ndarray:
    """Return upper bin edges: half at quantiles, half evenly spaced so gaps can be split midway."""
    quantile_levels = np.linspace(0, 1, NUM_BINS // 2 + 1)[:-1]
    uniform_edges = values.min() + quantile_levels[1:] * np.ptp(values)
    return np.sort(
        np.concatenate([np.quantile(values, quantile_levels), uniform_edges, [np.inf]])
    )


def _grow_tree(
    bins: np.ndarray,
    neg_gradients: np.ndarray,
    hessians: np.ndarray,
    constraints: np.ndarray,
    max_depth: int,
) -> tuple[np.ndarray, ...]:
    """Grow one tree and return its split features, split bins, leaf values and each sample's leaf.

    A split on a constrained feature must keep its child values in monotonic order, and their
    midpoint then bounds all values in both subtrees. A node with no gain sends every sample left.
    """
    sample_nodes = np.zeros(bins.shape[1], np.int64)
    lower_bounds = np.array([-np.inf])
    upper_bounds = np.array([np.inf])
    features, split_bins = [], []
    for level in range(max_depth):
        nodes = np.arange(2**level)
        grad_sums, hess_sums = (
            _split_weight_sums(bins, sample_nodes, len(nodes), weights)
            for weights in (neg_gradients, hessians)
        )
        hess_sums += LEAF_L2_PENALTY
        values = np.clip(
            grad_sums / hess_sums,
            lower_bounds[:, None, None],
            upper_bounds[:, None, None],
        )
        gains = (2 * grad_sums * values - hess_sums * values**2).sum(axis=0)
        gains[..., :-1][
            ((values[1] - values[0]) * constraints[:, None] < 0)[..., :-1]
        ] = -np.inf

        best_feature = gains.max(axis=2).argmax(axis=1)
        best_bin = np.array(
            [_middle_best_split(gain) for gain in gains[nodes, best_feature]]
        )
        child_values = values[:, nodes, best_feature, best_bin].T
        midpoints = child_values.mean(axis=1, keepdims=True)
        child_order = (constraints[best_feature] * (best_bin < NUM_BINS - 1))[
            :, None
        ] * np.array([-1, 1])
        lower_bounds = np.where(
            child_order > 0, midpoints, lower_bounds[:, None]
        ).ravel()
        upper_bounds = np.where(
            child_order < 0, midpoints, upper_bounds[:, None]
        ).ravel()
        sample_nodes = 2 * sample_nodes + (
            bins[best_feature[sample_nodes], np.arange(len(sample_nodes))]
            > best_bin[sample_nodes]
        )
        features.append(best_feature)
        split_bins.append(best_bin)
    return (
        np.concatenate(features),
        np.concatenate(split_bins),
        child_values.ravel(),
        sample_nodes,
    )


def _split_weight_sums(
    bins: np.ndarray, sample_nodes: np.ndarray, num_nodes: int, weights: np.ndarray
) -> np.ndarray:
    """Sum the weights left and right of each candidate split, indexed by side, node, feature, bin."""
    histograms = [
        np.bincount(sample_nodes * NUM_BINS + column, weights, num_nodes * NUM_BINS)
        for column in bins
    ]
    left_sums = (
        np.reshape(histograms, (len(bins), num_nodes, NUM_BINS))
        .swapaxes(0, 1)
        .cumsum(axis=2)
    )
    return np.array([left_sums, left_sums[..., -1:] - left_sums])


def _middle_best_split(gains: np.ndarray) -> int:
    """Return the middle of the tied best splits, which generalises best, unless not splitting ties."""
    best_bins = np.flatnonzero(gains == gains.max())
    return (
        best_bins[-1]
        if best_bins[-1] == NUM_BINS - 1
        else best_bins[len(best_bins) // 2]
    )
