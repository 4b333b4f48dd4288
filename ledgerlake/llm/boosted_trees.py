"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from dataclasses import dataclass

import numpy as np

BINS = 256
GAP_EDGES = 16
L2_PENALTY = 1.0
MIN_GAIN = 1e-3


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


@dataclass(frozen=True)
class Forest:
    """An ensemble of complete binary trees of equal depth, one per array row. Node n has children 2n + 1 and 2n + 2.

    A sample goes right if its feature value exceeds the threshold, which is infinite for nodes that don't split.
    """

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict positive-class probabilities with a level-by-level traversal vectorised over samples and trees."""
        n_trees, n_internal = self.features.shape
        trees = np.arange(n_trees)
        nodes = np.zeros((len(samples), n_trees), np.int64)
        for _ in range(n_internal.bit_length()):
            values = np.take_along_axis(samples, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return sigmoid(self.base + self.leaves[trees, nodes - n_internal].sum(axis=1))


def fit_forest(
    samples: np.ndarray,
    labels: np.ndarray,
    n_trees: int,
    depth: int,
    learning_rate: float,
) -> Forest:
    """Fit trees by minimising logistic loss with Newton steps. Each samples half the features, using a fixed seed."""
    n_internal = 2**depth - 1
    forest = Forest(
        float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))),
        np.zeros((n_trees, n_internal), np.int64),
        np.full((n_trees, n_internal), np.inf),
        np.zeros((n_trees, n_internal + 1)),
    )
    if not len(samples):
        return forest
    edges = np.stack([_compute_bin_edges(column) for column in samples.T])
    bins = np.stack(
        [
            np.searchsorted(cuts, column)
            for cuts, column in zip(edges, samples.T, strict=True)
        ]
    )
    margins = np.full(len(samples), forest.base)
    rng = np.random.default_rng(0)
    for tree in range(n_trees):
        predictions = sigmoid(margins)
        gradients, hessians = labels - predictions, predictions * (1 - predictions)
        sampled_features = rng.permutation(len(bins))[: (len(bins) + 1) // 2]
        nodes = np.zeros(len(samples), np.int64)
        for n_nodes in 2 ** np.arange(depth):
            best_indices, split_bins = _find_best_splits(
                bins[sampled_features], nodes, n_nodes, gradients, hessians
            )
            features = sampled_features[best_indices]
            level = slice(n_nodes - 1, 2 * n_nodes - 1)
            forest.features[tree, level], forest.thresholds[tree, level] = (
                features,
                edges[features, split_bins],
            )
            nodes = 2 * nodes + (
                bins[features[nodes], np.arange(len(samples))] > split_bins[nodes]
            )
        grad_sum, hess_sum = (
            np.bincount(nodes, values, n_internal + 1)
            for values in (gradients, hessians)
        )
        forest.leaves[tree] = learning_rate * grad_sum / (hess_sum + L2_PENALTY)
        margins += forest.leaves[tree, nodes]
    return forest


def _compute_bin_edges(column: np.ndarray) -> np.ndarray:
    """Return the upper edge of each bin, midway between two observed values. Unused edges are infinite.

    Most edges are placed at quantiles. The rest are placed in the widest gaps, which often separate the classes.
    """
    values, counts = np.unique(column, return_counts=True)
    quantile_idx = np.searchsorted(
        np.cumsum(counts),
        np.linspace(0, len(column), BINS - 1 - GAP_EDGES, endpoint=False),
    )
    edge_idx = np.union1d(
        quantile_idx[quantile_idx < len(values) - 1],
        np.argsort(np.diff(values))[-GAP_EDGES:],
    )
    return np.pad(
        (values[edge_idx] + values[edge_idx + 1]) / 2,
        (0, BINS - len(edge_idx)),
        constant_values=np.inf,
    )


def _find_best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the left child's last bin for each node in a tree level."""
    flat_bins = bins + nodes * BINS

    def cumulative_histograms(values: np.ndarray) -> np.ndarray:
        histograms = [
            np.bincount(indices, values, n_nodes * BINS).reshape(n_nodes, BINS)
            for indices in flat_bins
        ]
        return np.stack(histograms, axis=1).cumsum(axis=2)

    grad_sum = cumulative_histograms(gradients)
    hess_sum = cumulative_histograms(hessians)
    scores = grad_sum**2 / (hess_sum + L2_PENALTY) + (
        grad_sum[..., -1:] - grad_sum
    ) ** 2 / (hess_sum[..., -1:] - hess_sum + L2_PENALTY)
    gains = (scores - scores[..., -1:]).reshape(n_nodes, -1)
    features, split_bins = np.divmod(gains.argmax(axis=1), BINS)
    return features, np.where(gains.max(axis=1) > MIN_GAIN, split_bins, BINS - 1)
