"""Solve the cutting-stock problem on a histogram by column generation (Gilmore and Gomory, 1961).

A pattern gives the number of items of each size in one bin. The linear program minimises the
number of bins while meeting the demand for every size. Its dual values are the item prices in a
knapsack subproblem that generates improving patterns. The cost depends only on the number of
sizes and the capacity, not on the number of items.
"""

import numpy as np

TOLERANCE = 1e-9
POOL_PATTERNS_PER_SIZE = 6


def plan_bins(
    sizes: np.ndarray, demand: np.ndarray, capacity: int, gap: float = 1e-3
) -> tuple[np.ndarray, np.ndarray]:
    """Return patterns (one per row) and their bin counts, which meet the demand exactly.

    The fractional solution is rounded down. The remaining items, less than one bin's worth for
    each size, are packed with first-fit decreasing.
    """
    patterns, amounts = solve_relaxation(sizes, demand, capacity, gap)
    remaining = demand.copy()
    counts = np.zeros(len(patterns), np.int64)
    for row, pattern in enumerate(patterns):
        counts[row] = min(
            int(amounts[row] + 1e-6), _max_pattern_repeats(pattern, remaining)
        )
        remaining -= counts[row] * pattern
    extra_patterns, extra_counts = _first_fit_decreasing(sizes, remaining, capacity)
    used = counts > 0
    return np.vstack([patterns[used], extra_patterns]), np.concatenate(
        [counts[used], extra_counts]
    )


def solve_relaxation(
    sizes: np.ndarray, demand: np.ndarray, capacity: int, gap: float = 0.0
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the LP relaxation to within the relative optimality ``gap``.

    Returns the patterns and their fractional bin counts. Uses the revised simplex method, with
    initial columns from a greedy packing.
    """
    basis = np.eye(len(sizes), dtype=np.int64)
    pool, _ = _first_fit_decreasing(sizes, demand, capacity)
    lower_bound = sizes @ demand / capacity
    while True:
        amounts, prices = _optimise_basis(basis, demand, pool)
        columns = find_best_patterns(sizes, prices, capacity)
        values = columns @ prices
        # Prices divided by the maximum pattern value are dual feasible (Farley, 1990).
        lower_bound = max(lower_bound, amounts.sum() / max(values.max(), 1))
        if amounts.sum() <= lower_bound * (1 + gap + 1e-7):
            return basis, amounts
        pool = np.vstack([columns[values > 1], basis, pool])[
            : POOL_PATTERNS_PER_SIZE * len(sizes)
        ]


def find_best_patterns(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the highest-value pattern containing each size, from one unbounded knapsack table."""
    values = np.zeros(capacity + 1)
    patterns = np.zeros((capacity + 1, len(sizes)), np.int64)
    for cap in range(1, capacity + 1):
        values[cap], patterns[cap] = values[cap - 1], patterns[cap - 1]
        candidate_values = np.where(
            sizes <= cap, prices + values[np.maximum(cap - sizes, 0)], 0
        )
        item = candidate_values.argmax()
        if candidate_values[item] > values[cap] + TOLERANCE:
            values[cap], patterns[cap] = (
                candidate_values[item],
                patterns[cap - sizes[item]],
            )
            patterns[cap, item] += 1
    return patterns[capacity - sizes] + np.eye(len(sizes), dtype=np.int64)


def _optimise_basis(
    basis: np.ndarray, demand: np.ndarray, pool: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pivot patterns from the pool into the basis in place, and return its amounts and dual prices.

    Each call recomputes the inverse and runs a limited number of pivots, so rounding errors stay
    small.
    """
    inverse = _invert_basis(basis)
    columns = pool.astype(float)
    amounts = np.maximum(inverse @ demand, 0)
    prices = inverse.sum(axis=0)
    # Weight each pattern's saving by the number of bins it can fill given the demand.
    max_repeats = 1 / (columns / demand).max(axis=1)
    for _ in range(2 * len(demand)):
        savings = columns @ prices - 1
        entering = np.where(savings > TOLERANCE, savings * max_repeats, 0).argmax()
        if savings[entering] <= TOLERANCE:
            break
        direction = inverse @ columns[entering]
        rows = np.flatnonzero(direction > 1e-7)
        # Adding the tolerance breaks ratio-test ties in favour of the largest, most stable pivot.
        leaving = rows[((amounts[rows] + TOLERANCE) / direction[rows]).argmin()]
        step = amounts[leaving] / direction[leaving]
        _pivot(inverse, direction, leaving)
        amounts = np.maximum(amounts - step * direction, 0)
        basis[leaving], amounts[leaving] = pool[entering], step
        prices -= savings[entering] * inverse[leaving]
    return amounts, prices


def _pivot(inverse: np.ndarray, direction: np.ndarray, row: int) -> None:
    pivot_row = inverse[row] / direction[row]
    nonzero = np.flatnonzero(np.abs(direction) > 1e-13)
    inverse[nonzero] -= np.outer(direction[nonzero], pivot_row)
    inverse[row] = pivot_row


def _invert_basis(basis: np.ndarray) -> np.ndarray:
    """Invert the matrix whose columns are the basis patterns by pivoting them in one at a time.

    Avoids ``numpy.linalg.inv``, whose threads can deadlock in a process that has forked, which
    includes any process that has started Spark.
    """
    inverse, pivot_rows = np.eye(len(basis)), []
    for pattern in basis:
        nonzero = np.flatnonzero(pattern)
        direction = inverse[:, nonzero] @ pattern[nonzero]
        magnitudes = np.abs(direction)
        magnitudes[pivot_rows] = 0
        pivot_rows.append(magnitudes.argmax())
        _pivot(inverse, direction, pivot_rows[-1])
    return inverse[pivot_rows]


def _first_fit_decreasing(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack bins with the largest items that fit, repeating each pattern while the demand allows."""
    patterns = []
    counts = []
    remaining = demand.copy()
    while remaining.any():
        pattern = np.zeros_like(remaining)
        free_space = capacity
        while (
            eligible := np.where(
                (sizes <= free_space) & (pattern < remaining), sizes, 0
            )
        ).any():
            item = eligible.argmax()
            pattern[item] = min(remaining[item], free_space // sizes[item])
            free_space -= pattern[item] * sizes[item]
        patterns.append(pattern)
        counts.append(_max_pattern_repeats(pattern, remaining))
        remaining -= counts[-1] * pattern
    return np.array(patterns, np.int64).reshape(-1, len(sizes)), np.array(
        counts, np.int64
    )


def _max_pattern_repeats(pattern: np.ndarray, demand: np.ndarray) -> int:
    return (demand[pattern > 0] // pattern[pattern > 0]).min()
