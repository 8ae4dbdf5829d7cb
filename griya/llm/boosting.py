"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from dataclasses import dataclass

import numpy as np


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees of equal depth, stored as one array row per tree.

    Node i has children 2i + 1 and 2i + 2. A sample goes to the right child if its feature value exceeds the
    threshold. A node that does not split has an infinite threshold.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    base: float

    def predict(self, samples: np.ndarray) -> np.ndarray:
        """Return each sample's probability of label 1. Traversal is vectorised over samples and trees, level by level."""
        num_trees, num_internal_nodes = self.features.shape
        row_idx = np.arange(len(samples))[:, None]
        tree_idx = np.arange(num_trees)
        nodes = np.zeros((len(samples), num_trees), np.int64)
        for _ in range(num_internal_nodes.bit_length()):
            nodes = (
                2 * nodes
                + 1
                + (
                    samples[row_idx, self.features[tree_idx, nodes]]
                    > self.thresholds[tree_idx, nodes]
                )
            )
        return sigmoid(
            self.base + self.leaves[tree_idx, nodes - num_internal_nodes].sum(axis=1)
        )


@dataclass(frozen=True)
class BoostingTrainer:
    """Trains boosted trees with Newton steps on the log loss, selecting splits from per-node histograms."""

    trees: int = 60
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.2
    l2: float = 1.0
    min_child_weight: float = 0.1

    def fit(self, samples: np.ndarray, labels: np.ndarray) -> BoostedTrees:
        """Fit on finite `samples`, one row per label. With empty input, the model always predicts 0.5."""
        edges = np.array([self._bin_edges(feature) for feature in samples.T])
        binned = np.array(
            [
                np.searchsorted(feature_edges, feature)
                for feature_edges, feature in zip(edges, samples.T)
            ]
        )
        num_internal_nodes = 2**self.depth - 1
        features, split_bins = np.zeros((2, self.trees, num_internal_nodes), np.int64)
        leaves = np.zeros((self.trees, num_internal_nodes + 1))
        base_margin = float(
            np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))
        )
        margins = np.full(len(labels), base_margin)
        row_idx = np.arange(len(labels))
        for tree_idx in range(self.trees):
            probabilities = sigmoid(margins)
            gradients, hessians = probabilities - labels, probabilities * (
                1 - probabilities
            )
            nodes = np.zeros(len(labels), np.int64)
            for level_width in 2 ** np.arange(self.depth):
                level = slice(level_width - 1, 2 * level_width - 1)
                best_features, best_bins = self._best_splits(
                    binned, nodes, level_width, gradients, hessians
                )
                features[tree_idx, level], split_bins[tree_idx, level] = (
                    best_features,
                    best_bins,
                )
                nodes = 2 * nodes + (
                    binned[best_features[nodes], row_idx] > best_bins[nodes]
                )
            gradient_sums, hessian_sums = (
                np.bincount(nodes, weights, num_internal_nodes + 1)
                for weights in (gradients, hessians)
            )
            leaves[tree_idx] = (
                -self.learning_rate * gradient_sums / (hessian_sums + self.l2)
            )
            margins += leaves[tree_idx, nodes]
        return BoostedTrees(features, edges[features, split_bins], leaves, base_margin)

    def _bin_edges(self, feature: np.ndarray) -> np.ndarray:
        """Compute bin edges: half at quantiles and half evenly spaced, so that sparse tails can also be split."""
        edges = np.full(self.bins, np.inf)
        distinct = np.unique(feature)
        if len(distinct) > 1:
            fractions = np.linspace(0, 1, self.bins // 2 + 1)[1:-1]
            candidates = np.concatenate(
                (
                    np.quantile(feature, fractions),
                    distinct[0] + fractions * np.ptp(distinct),
                )
            )
            upper_idx = np.unique(
                np.searchsorted(distinct, candidates, "right").clip(
                    1, len(distinct) - 1
                )
            )
            edges[: len(upper_idx)] = (
                distinct[upper_idx - 1] + distinct[upper_idx]
            ) / 2
        return edges

    def _best_splits(
        self,
        binned: np.ndarray,
        nodes: np.ndarray,
        level_width: int,
        gradients: np.ndarray,
        hessians: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the best feature and highest left-child bin for each node in a level. The last bin means no split."""
        histograms = np.zeros((2, level_width, len(binned), self.bins))
        offsets = nodes * self.bins
        for feature_idx, feature_bins in enumerate(binned):
            flat_idx = offsets + feature_bins
            for stat_idx, weights in enumerate((gradients, hessians)):
                histograms[stat_idx, :, feature_idx] = np.bincount(
                    flat_idx, weights, level_width * self.bins
                ).reshape(level_width, -1)
        left = histograms.cumsum(axis=-1)
        parent = left[..., -1:]
        right = parent - left
        left_score, right_score, parent_score = (
            sums[0] ** 2 / (sums[1] + self.l2) for sums in (left, right, parent)
        )
        is_valid_split = np.minimum(left[1], right[1]) >= self.min_child_weight
        gains = np.where(
            is_valid_split, left_score + right_score - parent_score, 0
        ).reshape(level_width, -1)
        return np.divmod(
            np.where(gains.max(axis=1) > 1e-9, gains.argmax(axis=1), self.bins - 1),
            self.bins,
        )
