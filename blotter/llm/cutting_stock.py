"""Cutting-stock solver that packs a histogram of lengths into few bins by column generation.

Implements the method of Gilmore and Gomory (1961). Runtime depends on the capacity and the number
of sizes, not on the number of items. A pattern gives the number of items of each size in one bin.
"""

import numpy as np

_TOLERANCE = 1e-9
_MIN_PIVOT = 1e-6
_RELATIVE_GAP = 5e-4
_PIVOTS_PER_REWEIGHT = 32

# Every basis is feasible, so hitting this limit on pricing rounds can only result in extra padding.
_MAX_ROUNDS = 60


def build_size_classes(
    lengths: np.ndarray, counts: np.ndarray, max_classes: int
) -> tuple[np.ndarray, ...]:
    """Return at most ``max_classes`` ascending sizes and the number of items rounded up to each.

    Repeatedly merges the class that adds the least padding into the next larger one.
    """
    sizes, demand = lengths.copy(), counts.copy()
    while len(sizes) > max_classes:
        merge_index = np.argmin(demand[:-1] * np.diff(sizes))
        demand[merge_index + 1] += demand[merge_index]
        sizes = np.delete(sizes, merge_index)
        demand = np.delete(demand, merge_index)
    return sizes, demand


def plan_bins(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> list[tuple[np.ndarray, int]]:
    """Return ``(pattern, bin count)`` pairs that together satisfy ``demand`` exactly.

    The LP solution is rounded down, then rounded up in descending order of fractional part while
    enough items remain. The few leftover items are packed largest first.
    """
    patterns, solution = solve_relaxation(sizes, demand, capacity)
    bin_counts = np.zeros(len(solution), np.int64)
    remaining = demand.copy()
    rounding_order = np.argsort(np.floor(solution) - solution, kind="stable")
    for targets in (np.floor(solution), np.ceil(solution - _TOLERANCE)):
        for index in rounding_order:
            extra_bins = min(
                int(targets[index]) - bin_counts[index],
                _max_bins(patterns[index], remaining),
            )
            bin_counts[index] += extra_bins
            remaining -= extra_bins * patterns[index]

    plan = [
        (pattern, int(count))
        for pattern, count in zip(patterns, bin_counts, strict=True)
        if count
    ]
    return plan + _pack_largest_first(sizes, remaining, capacity)


def solve_relaxation(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a near-optimal LP solution: patterns, one per row, and their fractional bin counts.

    Uses the revised simplex method. Greedy packing seeds the candidate patterns, and knapsack
    subproblems at the dual prices generate more. Stops when the bin count is close to a lower
    bound derived from those prices or from the total item size.
    """
    basis = new_patterns = np.diag(capacity // sizes)
    greedy_patterns = [
        pattern for pattern, _ in _pack_largest_first(sizes, demand, capacity)
    ]
    lower_bound = sizes @ demand.astype(float) / capacity
    for _ in range(_MAX_ROUNDS if len(sizes) else 0):
        inverse = np.linalg.inv(basis.T)
        solution = np.maximum(inverse @ demand, 0)
        prices = inverse.sum(axis=0)
        prev_patterns = new_patterns
        new_patterns = _generate_patterns(sizes, prices, capacity)
        lower_bound = max(lower_bound, solution.sum() / (new_patterns @ prices).max())
        if solution.sum() - lower_bound <= max(_RELATIVE_GAP * lower_bound, 0.25):
            break
        _pivot_into_basis(
            np.vstack(
                [new_patterns, prev_patterns, basis, greedy_patterns], dtype=float
            ),
            basis,
            inverse,
            solution,
        )
    return basis, np.maximum(np.linalg.solve(basis.T, demand), 0)


def _pivot_into_basis(candidates, basis, inverse, solution) -> None:
    """Pivot patterns with negative reduced cost into the basis in place, steepest edge first."""
    for pivot in range(len(basis)):
        if pivot % _PIVOTS_PER_REWEIGHT == 0:
            edge_norms = np.sqrt(1 + np.square(candidates @ inverse.T).sum(axis=1))
        gains = (candidates @ inverse.sum(axis=0) - 1) / edge_norms
        if gains.max() <= _TOLERANCE:
            return
        entering = candidates[gains.argmax()]
        direction = inverse @ entering
        eligible = np.flatnonzero(direction > _MIN_PIVOT * direction.max())
        # Perturb the ratio test to break ties in favour of a large pivot, for numerical stability.
        leaving = eligible[
            np.argmin((solution[eligible] + _MIN_PIVOT) / direction[eligible])
        ]
        step = solution[leaving] / direction[leaving]
        pivot_row = inverse[leaving] / direction[leaving]
        np.maximum(solution - step * direction, 0, out=solution)
        inverse -= np.outer(direction, pivot_row)
        basis[leaving], solution[leaving], inverse[leaving] = entering, step, pivot_row


def _generate_patterns(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the highest-value pattern containing each size, using one unbounded knapsack table."""
    best_values = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    for index in reversed(range(len(sizes))):
        size, price = sizes[index], prices[index]
        while price > 0 and size <= capacity:
            candidate_values = best_values[:-size] + price
            is_better = candidate_values > best_values[size:] + _TOLERANCE
            np.copyto(best_values[size:], candidate_values, where=is_better)
            np.copyto(last_item[size:], index, where=is_better)
            size, price = 2 * size, 2 * price

    patterns = np.eye(len(sizes), dtype=np.int64)
    free_space = capacity - sizes
    while len(unfinished := np.flatnonzero(last_item[free_space] >= 0)):
        items = last_item[free_space[unfinished]]
        patterns[unfinished, items] += 1
        free_space[unfinished] -= sizes[items]
    return patterns


def _pack_largest_first(
    sizes: np.ndarray, remaining: np.ndarray, capacity: int
) -> list:
    plan = []
    while remaining.any():
        pattern = np.zeros_like(remaining)
        free_space = capacity
        while len(
            eligible := np.flatnonzero((sizes <= free_space) & (remaining > pattern))
        ):
            largest = eligible[-1]
            pattern[largest] = min(remaining[largest], free_space // sizes[largest])
            free_space -= pattern[largest] * sizes[largest]
        plan.append((pattern, _max_bins(pattern, remaining)))
        remaining = remaining - plan[-1][1] * pattern
    return plan


def _max_bins(pattern: np.ndarray, item_counts: np.ndarray) -> int:
    return int((item_counts[pattern > 0] // pattern[pattern > 0]).min())
