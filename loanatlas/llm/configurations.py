"""The configuration linear program (LP) for bin packing, over a histogram of item lengths.

A configuration is a multiset of lengths that fits in one sequence. The LP minimizes the total
number of configurations used to cover the histogram. Its size depends only on the capacity, not on
the number of items.

Each length has a weight, its estimated dual price. Each iteration covers the histogram with
maximum-weight configurations, found by solving a knapsack problem. At the optimum, every
configuration in use has weight exactly 1, so each weight then gets an exponential update based on
the reduced costs of its configurations.

See Gilmore and Gomory, "A linear programming approach to the cutting-stock problem", 1961.
"""

import bisect
import logging
from collections import Counter
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import as_strided

Configuration = tuple[int, ...]

_LEARNING_RATE = 0.3
# Slightly convex initial weights reserve short items for the gaps that only they can fill.
_INITIAL_EXPONENT = 1.1
_EPSILON = 1e-6

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Relaxation:
    """Fractional `amounts` that cover the histogram, and a lower `bound` on the sequence count."""

    amounts: dict[Configuration, float]
    bound: float


def plan_sequences(histogram: np.ndarray) -> Counter[Configuration]:
    """Return sequence counts per configuration that pack exactly `histogram[n]` items of length n.

    The capacity is the histogram's last index. The LP relaxation is rounded down, and the remaining
    items (less than one sequence per configuration) are packed with best-fit decreasing.
    """
    plan = Counter()
    remaining = histogram.copy()
    relaxation = solve_relaxation(histogram)
    for configuration, amount in relaxation.amounts.items():
        lengths, counts = np.unique(configuration, return_counts=True)
        plan[configuration] = int(min(amount + _EPSILON, *remaining[lengths] // counts))
        remaining[lengths] -= plan[configuration] * counts
    plan += Counter(_best_fit_decreasing(remaining))
    logger.info(
        "Planned %d sequences; %.1f is a lower bound.", plan.total(), relaxation.bound
    )
    return plan


def solve_relaxation(
    histogram: np.ndarray, gap: float = 2e-4, patience: int = 4
) -> Relaxation:
    """Approximately solve the LP relaxation and return the best cover found.

    Stops when the cover is within a relative `gap` of the dual bound, or when `patience`
    consecutive iterations have each improved it by less than `gap`.
    """
    capacity = len(histogram) - 1
    lengths = np.arange(capacity + 1)
    weights = (lengths / capacity) ** _INITIAL_EXPONENT * (histogram > 0)
    best = None
    bound = _volume_bound(histogram)
    stalled_iterations = 0
    while stalled_iterations < patience:
        amounts = _greedy_cover(histogram, weights)
        has_improved = best is None or amounts.total() < best.total() * (1 - gap)
        stalled_iterations = 0 if has_improved else stalled_iterations + 1
        if best is None or amounts.total() < best.total():
            best = amounts
        if best.total() <= max(bound * (1 + gap), np.ceil(bound - _EPSILON)):
            break
        reduced_costs = np.zeros(capacity + 1)
        for configuration, amount in amounts.items():
            item_lengths = list(configuration)
            np.add.at(
                reduced_costs, item_lengths, amount * (1 - weights[item_lengths].sum())
            )
        weights = weights * np.exp(
            _LEARNING_RATE * reduced_costs / np.maximum(histogram, 1)
        )
        bound = max(bound, histogram @ weights / Knapsack(weights).values[-1])
    return Relaxation(best, bound)


class Knapsack:
    """An unbounded knapsack solver for every capacity up to the last index of `weights`.

    A solution is either a single item or splits into two sides, each a single item or at most two
    thirds of the capacity. Each vectorized step can therefore grow the table by half.
    """

    def __init__(self, weights: np.ndarray):
        self.weights = weights
        self.values = np.maximum.accumulate(weights)
        self._splits = np.zeros(len(weights), np.int64)
        start, stride = 2, self.values.itemsize
        while start < len(weights):
            end = min(start + start // 2, len(weights))
            width = (end + 1) // 2
            complements = as_strided(
                self.values[start:], (end - start, width), (stride, -stride)
            )
            candidates = complements + self.values[:width]
            self._splits[start:end] = splits = candidates.argmax(axis=1)
            self.values[start:end] = candidates[np.arange(end - start), splits]
            start = end

    def fill(self, capacity: int) -> list[int]:
        """Return the item lengths of the maximum-weight solution for `capacity`."""
        lengths, stack = [], [capacity]
        while stack:
            capacity = stack.pop()
            if split := self._splits[capacity]:
                stack += [split, capacity - split]
            elif self.values[capacity] > 0:
                lengths.append(int(self.weights[: capacity + 1].argmax()))
        return lengths


def _greedy_cover(histogram: np.ndarray, weights: np.ndarray) -> Counter[Configuration]:
    """Greedily build a fractional cover of the histogram.

    Each step combines the longest uncovered length with the maximum-weight fill of the remaining
    capacity, and uses that configuration until one of its lengths is fully covered.
    """
    capacity = len(histogram) - 1
    amounts, demand = Counter(), histogram.astype(float)
    while (has_demand := demand > _EPSILON).any():
        longest = int(np.flatnonzero(has_demand)[-1])
        free_space = capacity - longest
        fill_lengths = Knapsack((weights * has_demand)[: free_space + 1]).fill(
            free_space
        )
        configuration = (longest, *sorted(fill_lengths, reverse=True))
        counts = np.bincount(configuration, minlength=capacity + 1)
        bottleneck = min(
            set(configuration), key=lambda length: demand[length] / counts[length]
        )
        amounts[configuration] = demand[bottleneck] / counts[bottleneck]
        demand -= amounts[configuration] * counts
        demand[bottleneck] = 0
    return amounts


def _volume_bound(histogram: np.ndarray) -> float:
    """Return a lower bound from the total volume plus the unfillable space beside long items."""
    capacity = len(histogram) - 1
    short = np.arange((capacity + 1) // 2)
    waste = np.cumsum(short * (histogram[capacity - short] - histogram[short])).max()
    return (histogram @ np.arange(capacity + 1) + waste) / capacity


def _best_fit_decreasing(histogram: np.ndarray) -> list[Configuration]:
    """Pack items longest first, each into the sequence where it leaves the least free space."""
    capacity = len(histogram) - 1
    sequences: list[tuple[int, Configuration]] = []
    for length in np.repeat(np.arange(capacity + 1), histogram)[::-1].tolist():
        best_fit = bisect.bisect_left(sequences, (length,))
        free_space, items = (
            sequences.pop(best_fit) if best_fit < len(sequences) else (capacity, ())
        )
        bisect.insort(sequences, (free_space - length, (*items, length)))
    return [items for _, items in sequences]
