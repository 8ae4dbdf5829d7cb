"""Cumulative-link (proportional odds) regression on sparse features."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from griya.llm.boosting import sigmoid


class SparseMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product with `weights`."""
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def column_sums(self, weights: np.ndarray) -> np.ndarray:
        """Return the weighted sum of each column, given one weight per row."""
        return np.bincount(
            self.columns, self.values * weights[self.rows], self.shape[1]
        )


@dataclass(frozen=True)
class OrdinalModel:
    """P(grade > grades[k]) = sigmoid(row . weights - thresholds[k]), with shared weights and increasing thresholds."""

    weights: np.ndarray
    thresholds: np.ndarray
    grades: np.ndarray

    def chances(self, matrix: SparseMatrix) -> np.ndarray:
        """Return each row's predicted probability for each of `grades`."""
        prob_above = sigmoid(matrix.times(self.weights)[:, None] - self.thresholds)
        return -np.diff(prob_above, axis=1, prepend=1.0, append=0.0)

    @classmethod
    def fit(
        cls,
        matrix: SparseMatrix,
        labels: np.ndarray,
        l1: float = 0.1,
        l2: float = 0.02,
        steps: int = 400,
    ) -> "OrdinalModel":
        """Maximise the likelihood with an elastic-net penalty, using full-batch proximal Adam.

        The grades are the distinct values in `labels`, or just 0 if `labels` is empty.
        """
        grades, ranks, counts = np.unique(
            labels, return_inverse=True, return_counts=True
        )
        num_features = matrix.shape[1]
        if len(grades) < 2:
            return cls(
                np.zeros(num_features),
                np.zeros(0),
                grades if len(grades) else np.zeros(1, int),
            )

        # Parameterize the thresholds as the first value plus the log of each gap, which keeps them ordered.
        cumulative_probs = np.cumsum(counts)[:-1] / len(labels)
        init_thresholds = np.log(cumulative_probs / (1 - cumulative_probs))
        params = np.concatenate(
            (
                np.zeros(num_features),
                init_thresholds[:1],
                np.log(np.diff(init_thresholds)),
            )
        )
        first_moment, second_moment = np.zeros((2, len(params)))
        for step in range(1, steps + 1):
            gradient = _compute_gradient(
                matrix, ranks, params[:num_features], params[num_features:]
            )
            gradient[:num_features] += l2 * params[:num_features]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.05 * (gradient**2 - second_moment)
            lr = (
                0.3
                * (1 - (step - 1) / steps)
                / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-6)
            )
            params -= lr * first_moment / (1 - 0.9**step)
            params[:num_features] -= np.clip(
                params[:num_features], -l1 * lr[:num_features], l1 * lr[:num_features]
            )
        return cls(
            params[:num_features], _decode_thresholds(params[num_features:]), grades
        )


def _decode_thresholds(threshold_params: np.ndarray) -> np.ndarray:
    return np.cumsum(
        np.concatenate((threshold_params[:1], np.exp(threshold_params[1:])))
    )


def _compute_gradient(
    matrix: SparseMatrix,
    ranks: np.ndarray,
    weights: np.ndarray,
    threshold_params: np.ndarray,
) -> np.ndarray:
    """Return the negative log-likelihood gradient with respect to the weights and unconstrained threshold parameters."""
    cutpoints = np.concatenate(
        ([-np.inf], _decode_thresholds(threshold_params), [np.inf])
    )
    margins = matrix.times(weights)
    prob_above = sigmoid(margins - cutpoints[ranks + 1])
    prob_below = sigmoid(cutpoints[ranks] - margins)
    gap_term = (1 / np.expm1(np.minimum(np.diff(cutpoints), 500)))[ranks]
    upper_grad = np.bincount(ranks, -prob_above - gap_term, len(cutpoints) - 1)
    lower_grad = np.bincount(ranks, prob_below + gap_term, len(cutpoints) - 1)
    suffix_sums = np.cumsum((upper_grad[:-1] + lower_grad[1:])[::-1])[::-1]
    return np.concatenate(
        (
            matrix.column_sums(prob_above - prob_below),
            suffix_sums * np.exp([0, *threshold_params[1:]]),
        )
    )
