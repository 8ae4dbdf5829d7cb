"""Exact inner-product search within one block of integer vectors, using pivot-based pruning.

See Micó, Oncina and Vidal, "A new version of the nearest-neighbour approximating and eliminating search algorithm"
(Pattern Recognition Letters, 1994). For any pivot p, |d(q, p) - d(x, p)| is at most d(q, x), and the score is
(|q|² + |x|² - d(q, x)²) / 2. The largest lower bound on the distance thus gives an upper bound on the score.
"""

from typing import NamedTuple

import numpy as np

# Distances are stored as float32. Bounds are relaxed by this fraction of the largest vector norm, which far exceeds
# the rounding error, so that rounding never prunes a true neighbour.
_BOUND_TOLERANCE = 1e-5


class PivotTable(NamedTuple):
    """The `vectors` sorted by id, the `pivots`, and the `distances` from every vector to each pivot."""

    vectors: np.ndarray
    pivots: np.ndarray
    distances: np.ndarray

    def search(
        self, queries: np.ndarray, excluded_ranges: list[slice], k: int
    ) -> list[tuple[np.ndarray, np.ndarray, int]]:
        """Return the indices and scores of each query's top `k` vectors, and the number of vectors scored.

        Vectors in the query's excluded range are skipped. Ties are broken by the lower index.
        """
        sq_norms = _squared_norms(self.vectors)
        query_sq_norms = _squared_norms(queries)
        max_sq_norm = max(
            values.max(initial=1)
            for values in (sq_norms, query_sq_norms, _squared_norms(self.pivots))
        )
        # No partial sum of a score exceeds `max_sq_norm`, so use the cheapest dtype that is exact up to that value.
        exact_dtype = (
            np.float32
            if max_sq_norm < 2**24
            else np.float64 if max_sq_norm < 2**52 else np.int64
        )
        vectors = self.vectors.astype(exact_dtype)
        distance_diffs = np.empty_like(self.distances)
        results = []
        for query, query_sq_norm, pivot_distances, excluded in zip(
            queries, query_sq_norms, distances(queries, self.pivots).T, excluded_ranges
        ):
            np.abs(
                np.subtract(
                    self.distances, pivot_distances[:, None], out=distance_diffs
                ),
                out=distance_diffs,
            )
            lower_bounds = np.maximum(
                distance_diffs.max(axis=0, initial=0).astype(float)
                - _BOUND_TOLERANCE * max_sq_norm**0.5,
                0,
            )
            upper_bounds = (
                query_sq_norm + sq_norms - lower_bounds**2
            ) / 2 + _BOUND_TOLERANCE * max_sq_norm
            order = np.argsort(-upper_bounds)
            order = order[(order < excluded.start) | (order >= excluded.stop)]
            results.append(
                _scan_top_k(vectors, query.astype(exact_dtype), order, upper_bounds, k)
            )
        return results


def _scan_top_k(
    vectors: np.ndarray,
    query: np.ndarray,
    order: np.ndarray,
    upper_bounds: np.ndarray,
    k: int,
):
    """Score candidates in growing batches, highest upper bound first, until none can reach the k-th best score."""
    indices = order[:0]
    scores = np.zeros(0, np.int64)
    num_scored = 0
    negated_bounds = -upper_bounds[order]
    num_candidates = len(order)
    while num_scored < num_candidates:
        batch_indices = order[num_scored : min(num_candidates, 4 * num_scored + 8 * k)]
        num_scored += len(batch_indices)
        indices = np.concatenate((indices, batch_indices))
        scores = np.concatenate(
            (scores, (vectors.take(batch_indices, axis=0) @ query).astype(np.int64))
        )
        if len(scores) >= k:
            kth_score = np.partition(scores, -k)[-k]
            indices = indices[scores >= kth_score]
            scores = scores[scores >= kth_score]
            num_candidates = np.searchsorted(negated_bounds, -kth_score, "right")
    top_k = np.lexsort((indices, -scores))[:k]
    return indices[top_k], scores[top_k], num_scored


def distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance matrix, with one row per pivot and one column per vector."""
    dot_products = pivots.astype(float) @ vectors.astype(float).T
    sq_distances = (
        _squared_norms(pivots)[:, None] + _squared_norms(vectors) - 2 * dot_products
    )
    return np.sqrt(np.maximum(sq_distances, 0)).astype(np.float32)


def choose_pivots(sample: np.ndarray, max_pivots: int) -> np.ndarray:
    """Select up to `max_pivots` rows of `sample` by farthest-first traversal."""
    pivot_indices = []
    min_distances = np.full(len(sample), np.inf)
    while len(pivot_indices) < max_pivots and min_distances.max(initial=0) > 0:
        pivot_indices.append(min_distances.argmax())
        min_distances = np.minimum(
            min_distances, distances(sample, sample[pivot_indices[-1:]])[0]
        )
    return sample[pivot_indices]


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.square(vectors, dtype=float).sum(axis=1)
