"""Cutting-stock solver for a size histogram, using column generation (Gilmore and Gomory, 1961).

``demand[size]`` is the number of items of each size, from 0 (no items) up to the bin capacity. A
*pattern* lists the item sizes packed into one bin. Runtime depends only on the capacity.
"""

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np

Pattern = tuple[int, ...]

_EPSILON = 1e-9
_TOLERANCE = 1e-6
_PENDING_UPDATES = 32


def _greedy_pattern(available: np.ndarray) -> Pattern:
    """Fill one bin by repeatedly taking the largest available item that fits."""
    sizes: list[int] = []
    free_space = max_size = len(available) - 1
    while (candidates := np.flatnonzero(available[: max_size + 1])).size:
        size = int(candidates[-1])
        copies = int(min(available[size], free_space // size))
        sizes += [size] * copies
        free_space -= size * copies
        max_size = min(free_space, size - 1)
    return tuple(sizes)


def _solve_knapsack(prices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the best unbounded knapsack value and one chosen size (0 if none) per capacity."""
    best = np.zeros(len(prices))
    choice = np.zeros(len(prices), int)
    for capacity in range(1, len(prices)):
        values = prices[: capacity + 1] + best[capacity::-1]
        choice[capacity] = capacity - values[::-1].argmax()
        best[capacity] = values[choice[capacity]]
    return best, choice


def _reconstruct_pattern(size: int, choice: np.ndarray) -> Pattern:
    """Return the highest-value pattern that contains an item of ``size``."""
    sizes, free_space = [], len(choice) - 1
    while size:
        sizes.append(int(size))
        free_space -= size
        size = choice[free_space]
    return tuple(sorted(sizes, reverse=True))


class _InverseMatrix:
    """An inverse matrix whose rank-one updates are buffered and applied as one matrix product."""

    def __init__(self, inverse: np.ndarray) -> None:
        self._settled = inverse
        self._left, self._right = np.zeros((2, _PENDING_UPDATES, len(inverse)))
        self._pending = 0

    def row(self, index: int) -> np.ndarray:
        return self._settled[index] - self._left[:, index] @ self._right

    def column_sum(self, indices: np.ndarray) -> np.ndarray:
        weights = self._right[:, indices].sum(axis=1)
        return self._settled[:, indices].sum(axis=1) - weights @ self._left

    def subtract(self, column: np.ndarray, row: np.ndarray) -> None:
        self._left[self._pending], self._right[self._pending] = column, row
        self._pending = (self._pending + 1) % _PENDING_UPDATES
        if not self._pending:
            self._settled -= self._left.T @ self._right
            self._left[:] = 0


class _Basis:
    """A simplex basis: one pattern per item size, and the number of bins using each pattern."""

    def __init__(self, demand: np.ndarray) -> None:
        self.sizes = np.flatnonzero(demand)
        self._row_of = np.cumsum(demand > 0) - 1
        self.patterns: list[Pattern] = []
        # Apply each greedy pattern until one size is exhausted. The residual of each size is linear
        # in the demand, so tracking its coefficients builds the inverse row by row.
        residual = np.eye(len(self.sizes))
        inverse = np.zeros((len(self.sizes), len(self.sizes)))
        required = demand[self.sizes].astype(float)
        available = demand > 0
        for bins_per_item in inverse:
            self.patterns.append(_greedy_pattern(available * len(demand)))
            rows, copies = np.unique(
                self._row_of[list(self.patterns[-1])], return_counts=True
            )
            bottleneck = (residual[rows] @ required / copies).argmin()
            bins_per_item[:] = residual[rows[bottleneck]] / copies[bottleneck]
            residual[rows] -= np.outer(copies, bins_per_item)
            available[self.sizes[rows[bottleneck]]] = False
        self.bins = np.maximum(inverse @ required, 0)
        self.prices = np.zeros(len(demand))
        self.prices[self.sizes] = inverse.sum(axis=0)
        self._inverse = _InverseMatrix(inverse)

    def offer(self, pattern: Pattern) -> bool:
        """Pivot the pattern in and return True if its total dual price exceeds its one-bin cost."""
        gain = self.prices[list(pattern)].sum() - 1
        if gain <= _EPSILON:
            return False
        direction = self._inverse.column_sum(self._row_of[list(pattern)])
        candidates = np.flatnonzero(direction > _TOLERANCE)
        leaving = candidates[
            ((self.bins[candidates] + _EPSILON) / direction[candidates]).argmin()
        ]
        step = self.bins[leaving] / direction[leaving]
        row = self._inverse.row(leaving) / direction[leaving]
        direction[leaving] -= 1
        self._inverse.subtract(direction, row)
        self.bins = np.maximum(self.bins - step * direction, 0)
        self.patterns[leaving] = pattern
        self.prices[self.sizes] -= gain * row
        return True


def fractional_plan(
    demand: np.ndarray, max_pivots: int
) -> Iterator[tuple[Pattern, float]]:
    """Optimize the LP relaxation on a pivot budget, returning patterns and fractional bin counts.

    The dual prices, divided by the highest pattern value, give a lower bound on the optimum. The
    search stops early once this bound proves that no whole bin can be saved. Every intermediate
    solution satisfies the demand.
    """
    basis, capacity = _Basis(demand), len(demand) - 1
    lower_bound = demand @ np.arange(len(demand)) / capacity
    while max_pivots > 0:
        best, choice = _solve_knapsack(
            np.where(basis.prices > 0, basis.prices, -np.arange(len(demand)))
        )
        lower_bound = max(
            lower_bound, demand @ np.maximum(basis.prices, 0) / max(best[-1], 1)
        )
        if basis.bins.sum() <= np.ceil(lower_bound - _TOLERANCE) + _TOLERANCE:
            break
        values = basis.prices[basis.sizes] + best[capacity - basis.sizes]
        pivots = sum(
            basis.offer(_reconstruct_pattern(size, choice))
            for size in basis.sizes[np.argsort(-values)]
        )
        if not pivots:
            break
        max_pivots -= pivots
    return zip(basis.patterns, basis.bins)


def _round_plan(
    demand: np.ndarray, fractions: Iterable[tuple[Pattern, float]]
) -> Counter[Pattern]:
    """Round a fractional plan down, then up where items remain, and pack the rest greedily."""
    plan: Counter[Pattern] = Counter()
    remaining = demand.copy()

    def allocate_bins(pattern: Pattern, max_bins: float) -> None:
        sizes, copies = np.unique(pattern, return_counts=True)
        if bins := int(min(max_bins, (remaining[sizes] // copies).min())):
            plan[pattern] += bins
            remaining[sizes] -= bins * copies

    fractions = sorted(fractions, key=lambda entry: -(entry[1] % 1))
    for pattern, bins in fractions:
        allocate_bins(pattern, bins)
    for pattern, bins in fractions:
        allocate_bins(pattern, bins % 1 > _TOLERANCE)
    while remaining.any():
        allocate_bins(_greedy_pattern(remaining), np.inf)
    return plan


def cutting_plan(demand: np.ndarray, max_pivots: int) -> Counter[Pattern]:
    """Return integer bin counts per pattern that satisfy the demand exactly."""
    return _round_plan(demand, fractional_plan(demand, max_pivots))


def demand_after_splits(demand: np.ndarray, split_points: np.ndarray) -> np.ndarray:
    """Return the histogram after recursively splitting each item at ``split_points[size]``."""
    demand = demand.copy()
    for size in np.flatnonzero(split_points)[::-1]:
        np.add.at(demand, [split_points[size], size - split_points[size]], demand[size])
        demand[size] = 0
    return demand


def find_split_points(demand: np.ndarray, max_waste: float) -> np.ndarray:
    """Return a split point per size (0 if none) that limits waste to ``max_waste`` or one bin.

    ``max_waste`` is a fraction of the total item size. Some items, such as those just over half a
    bin, pack poorly in any plan. The largest size in each of the emptiest patterns is split at the
    next smaller unit fraction of a bin, until a greedy plan is within the limit.
    """
    capacity = len(demand) - 1
    split_points = np.zeros(len(demand), int)
    total_size = demand @ np.arange(len(demand))
    while True:
        plan = _round_plan(demand_after_splits(demand, split_points), fractions=())
        excess = (
            plan.total() * capacity - total_size - max(max_waste * total_size, capacity)
        )
        if excess <= 0:
            return split_points
        for pattern in sorted(plan, key=sum):
            if excess > 0 and pattern[0] > 1:
                split_points[pattern[0]] = capacity // (capacity // pattern[0] + 1)
                excess -= plan[pattern] * (capacity - sum(pattern))
