"""Plan sequence packing from a length histogram using Gilmore-Gomory column generation.

A pattern specifies how many items of each length share a sequence. A linear program chooses how
often to use each pattern, and its dual prices feed a knapsack subproblem that generates better
patterns. Runtime depends only on the sequence length, not on the number of documents.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

# Lengths are rounded up into at most this many buckets, with one LP constraint per bucket.
LENGTH_CLASSES = 256
# The solver stops once the sequence count is provably within this relative gap of the optimum.
OPTIMALITY_GAP = 0.001

_MAX_PRICINGS = 1000
_PIVOTS_PER_PRICING = 64
_DAMPING = 0.95
_EPSILON = 1e-7


class Run(NamedTuple):
    """``count`` items of equal length, where item i starts at token ``position + i * stride``.

    Positions are global offsets across all sequences, including padding.
    """

    length: int
    count: int
    position: int
    stride: int


def plan_runs(
    histogram: Mapping[int, int], capacity: int, max_padding: float
) -> list[Run]:
    """Assign every item in the histogram a position in sequences of ``capacity`` tokens.

    Items left over after rounding, or whose sequence would exceed the ``max_padding`` fraction, are
    concatenated at the end. Only these items can cross sequence boundaries.
    """
    bucket_width = math.ceil(capacity / LENGTH_CLASSES)
    scaled_capacity = capacity // bucket_width
    buckets = defaultdict(list)
    for length in sorted(histogram):
        buckets[min(math.ceil(length / bucket_width), scaled_capacity)].append(length)
    sizes = np.array(list(buckets), int)
    demand = np.array(
        [sum(map(histogram.get, lengths)) for lengths in buckets.values()]
    )

    available = dict(histogram)
    unplaced = dict(histogram)
    runs, position = [], 0
    for pattern, repeats in _round_pattern_counts(
        *solve_patterns(sizes, demand, scaled_capacity), demand
    ):
        slots = [buckets[size] for size in np.repeat(sizes, pattern)[::-1]]
        for lengths, count in _fill_pattern(slots, repeats, available):
            if sum(lengths) < (1 - max_padding) * capacity:
                continue
            offset = 0
            for length in lengths:
                runs.append(Run(length, count, position + offset, capacity))
                unplaced[length] -= count
                offset += length
            position += count * capacity
    for length, count in sorted(unplaced.items(), reverse=True):
        if count:
            runs.append(Run(length, count, position, length))
            position += count * length
    return runs


def solve_patterns(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return patterns (one per row) and fractional counts that meet demand in the fewest sequences.

    ``sizes`` must be sorted ascending. Uses steepest-edge simplex with an initial basis of one
    pattern per size. Candidates are generated from both the current dual prices and prices smoothed
    towards the best found so far, which reduces oscillation.
    """
    patterns = np.diag(capacity // sizes)
    basis_inverse = np.diag(1 / (capacity // sizes))
    counts = basis_inverse @ demand
    best_prices = sizes / capacity
    for _ in range(_MAX_PRICINGS):
        # Dual-feasible prices (no pattern valued above 1) give a lower bound on the sequence count.
        if counts.sum() <= best_prices @ demand * (1 + OPTIMALITY_GAP):
            break
        prices = basis_inverse.sum(axis=0)
        candidates = []
        for trial_prices in (prices, _DAMPING * best_prices + (1 - _DAMPING) * prices):
            candidates.append(_price_patterns(sizes, trial_prices, capacity))
            feasible_prices = trial_prices / (candidates[-1] @ trial_prices).max()
            best_prices = max(
                best_prices, feasible_prices, key=lambda duals: duals @ demand
            )
        candidates = np.vstack(candidates)

        directions = candidates @ basis_inverse.T
        for _ in range(_PIVOTS_PER_PRICING):
            gains = directions.sum(axis=1) - 1
            entering = np.argmax(
                gains / np.sqrt(1 + np.einsum("ij,ij->i", directions, directions))
            )
            if gains[entering] <= _EPSILON:
                break
            direction = directions[entering]
            blocking = np.flatnonzero(direction > _EPSILON)
            leaving = blocking[np.argmin(counts[blocking] / direction[blocking])]
            pivot_update = (direction - (np.arange(len(sizes)) == leaving)) / direction[
                leaving
            ]
            counts = np.maximum(counts - pivot_update * counts[leaving], 0)
            basis_inverse -= np.outer(pivot_update, basis_inverse[leaving])
            directions -= np.outer(directions[:, leaving], pivot_update)
            patterns[leaving] = candidates[entering]
    return patterns, counts


def _price_patterns(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Find the highest-value pattern containing each size by solving an unbounded knapsack."""
    best_values = np.zeros(capacity)
    best_patterns = np.zeros((capacity, len(sizes)))
    for space in range(sizes[0], capacity):
        num_feasible = np.searchsorted(sizes, space, side="right")
        values = prices[:num_feasible] + best_values[space - sizes[:num_feasible]]
        item = values.argmax()
        if values[item] > 0:
            best_values[space], best_patterns[space] = (
                values[item],
                best_patterns[space - sizes[item]],
            )
            best_patterns[space, item] += 1
    return best_patterns[capacity - sizes] + np.eye(len(sizes))


def _round_pattern_counts(
    patterns: np.ndarray, fractional_counts: np.ndarray, demand: np.ndarray
) -> list[tuple[np.ndarray, int]]:
    """Round all counts down, then round up while items remain, largest fractional part first."""
    remaining = demand.copy()
    counts = np.zeros(len(fractional_counts), int)
    for targets in (np.floor(fractional_counts), np.ceil(fractional_counts)):
        for i in np.argsort(-(fractional_counts % 1), kind="stable"):
            in_pattern = patterns[i] > 0
            max_increment = (remaining[in_pattern] // patterns[i][in_pattern]).min()
            increment = min(int(targets[i]) - counts[i], max_increment)
            counts[i] += increment
            remaining -= increment * patterns[i]
    return [(pattern, int(count)) for pattern, count in zip(patterns, counts) if count]


def _fill_pattern(
    slots: list[list[int]], repeats: int, available: dict[int, int]
) -> Iterator[tuple[list[int], int]]:
    """Fill a pattern ``repeats`` times, decrementing ``available`` in place.

    Yields each combination of actual lengths with its count.
    """
    while repeats:
        lengths, required = [], defaultdict(int)
        for choices in slots:
            lengths.append(
                next(
                    length for length in choices if available[length] > required[length]
                )
            )
            required[lengths[-1]] += 1
        count = min(
            repeats, *(available[length] // required[length] for length in lengths)
        )
        for length in lengths:
            available[length] -= count
        repeats -= count
        yield lengths, count
