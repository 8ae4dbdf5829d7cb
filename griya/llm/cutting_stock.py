"""Column generation solver for the cutting-stock problem over a histogram of item widths.

See Gilmore and Gomory, "A Linear Programming Approach to the Cutting-Stock Problem" (1961). Entry i of a demand or
pattern vector counts items of width i + 1, and the bin capacity is the vector's length. Runtime therefore
depends only on the capacity, not on the number of items.
"""

from collections.abc import Iterator

import numpy as np

_TOLERANCE = 1e-9


def find_best_patterns(dual_prices: np.ndarray) -> np.ndarray:
    """Solve the unbounded knapsack by dynamic programming. Row i is the highest-value pattern containing width i + 1."""
    capacity = len(dual_prices)
    values = np.zeros(capacity)
    patterns = np.zeros((capacity, capacity))
    for sub_capacity in range(1, capacity):
        candidate_values = values[sub_capacity - 1 :: -1] + np.maximum(
            dual_prices[:sub_capacity], 0
        )
        best_item = sub_capacity - 1 - candidate_values[::-1].argmax()
        values[sub_capacity], patterns[sub_capacity] = (
            candidate_values[best_item],
            patterns[sub_capacity - best_item - 1],
        )
        patterns[sub_capacity, best_item] += dual_prices[best_item] > 0
    return patterns[::-1] + np.eye(capacity)


def solve_relaxation(
    demand: np.ndarray, gap: float = 1e-4, max_pricing_rounds: int = 2000
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the LP relaxation, returning patterns (one per row) and fractional bin counts that minimise total bins.

    Runs the revised simplex method on columns generated by the knapsack subproblem at the current dual prices, until
    the total is within a relative `gap` of a lower bound. The solution meets the demand even if it stops early.
    """
    capacity = len(demand)
    active_items = np.flatnonzero(demand)
    items_per_bin = capacity // (active_items + 1)
    basis = np.diag(items_per_bin).astype(float)
    basis_inverse = np.diag(1 / items_per_bin)
    # Perturb the demand slightly to prevent cycling on degenerate pivots.
    perturbed_demand = demand[active_items] * (
        1 + 1e-7 * np.random.RandomState(0).rand(len(active_items))
    )
    bin_counts = perturbed_demand / items_per_bin
    lower_bound = perturbed_demand @ (active_items + 1) / capacity
    for _ in range(max_pricing_rounds):
        dual_prices = np.zeros(capacity)
        dual_prices[active_items] = basis_inverse.sum(axis=0)
        candidates = find_best_patterns(dual_prices)[np.ix_(active_items, active_items)]
        lower_bound = max(
            lower_bound,
            bin_counts.sum() / (candidates @ dual_prices[active_items]).max(initial=1),
        )
        if bin_counts.sum() <= (1 + gap) * lower_bound:
            break
        for _ in active_items:
            candidate_values = candidates @ basis_inverse.sum(axis=0)
            if candidate_values.max() <= 1 + _TOLERANCE:
                break
            entering = candidates[candidate_values.argmax()]
            direction = basis_inverse @ entering
            ratios = np.divide(
                bin_counts,
                direction,
                out=np.full(len(bin_counts), np.inf),
                where=direction > 1e-7,
            )
            leaving = ratios.argmin()
            pivot_row = basis_inverse[leaving] / direction[leaving]
            basis_inverse -= np.outer(direction, pivot_row)
            bin_counts = np.maximum(bin_counts - ratios[leaving] * direction, 0)
            basis[leaving], basis_inverse[leaving], bin_counts[leaving] = (
                entering,
                pivot_row,
                ratios[leaving],
            )
    patterns = np.zeros((len(active_items), capacity), np.int64)
    patterns[:, active_items] = basis
    return patterns, bin_counts


def generate_integer_patterns(
    demand: np.ndarray, min_fill: float = 0.0, max_passes: int = 3
) -> Iterator[tuple[np.ndarray, int]]:
    """Yield patterns with integer bin counts that together never exceed the demand.

    Each pass rounds the LP solution down, then up where items remain; the next pass solves for the residual demand.
    Patterns that fill less than `min_fill` of a bin are skipped. The caller must pack any remaining items.
    """
    remaining = demand.copy()
    widths = np.arange(1, len(demand) + 1)
    for _ in range(max_passes):
        previous_total = remaining.sum()
        patterns, bin_counts = solve_relaxation(remaining)
        eligible_indices = [
            index
            for index in np.argsort(-(bin_counts % 1))
            if patterns[index] @ widths >= min_fill * len(demand)
        ]
        for index, target_count in [
            *((index, int(bin_counts[index])) for index in eligible_indices),
            *((index, 1) for index in eligible_indices),
        ]:
            pattern = patterns[index]
            nonzero_mask = patterns[index] > 0
            if count := int(
                (remaining[nonzero_mask] // pattern[nonzero_mask]).min(
                    initial=target_count
                )
            ):
                remaining -= count * pattern
                yield pattern, count
        if remaining.sum() in (0, previous_total):
            return
