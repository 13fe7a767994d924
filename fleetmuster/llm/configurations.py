"""Bin packing over a length histogram, using the Gilmore-Gomory configuration linear program (LP).

A configuration is a list of lengths that fit in one sequence. The LP chooses how often to use each configuration to
cover every length with the fewest sequences. It is solved by multiplicative weights (Plotkin, Shmoys and Tardos, 1995):
each length has a price, a knapsack table finds the highest-value configurations, and prices fall for lengths that are
covered faster than the rest. Running time depends only on the capacity, not on the number of items.
"""

from __future__ import annotations

from collections import Counter
from math import exp, inf

import numpy as np

Configuration = tuple[int, ...]

# Number of equal steps per LP solve. The knapsack table is recomputed at each step.
STEPS = 16
# Change in a length's log price when its coverage is one step ahead or behind.
PRICE_RATE = 0.02
# Total number of solve-and-round passes. Each pass solves for the demand remaining after rounding down.
ROUNDING_PASSES = 3
_EPSILON = 1e-6


def plan_sequences(histogram: np.ndarray) -> Counter[Configuration]:
    """Return the number of sequences per configuration needed to pack exactly `histogram[n]` items of length n.

    The capacity is the histogram's last index. Fractional counts are rounded down, and the few remaining items are
    packed by best-fit decreasing. Partially filled sequences are repacked along with them if that reduces the total
    number of sequences.
    """
    remaining = histogram.astype(np.int64)
    plan = Counter()
    for _ in range(ROUNDING_PASSES):
        solution = solve_lp_relaxation(remaining)
        for configuration in sorted(
            solution, key=lambda lengths: (-sum(lengths), -solution[lengths])
        ):
            lengths, copies = np.unique(configuration, return_counts=True)
            count = int(
                min(
                    solution[configuration] + _EPSILON,
                    (remaining[lengths] // copies).min(),
                )
            )
            remaining[lengths] -= count * copies
            plan[configuration] += count
    return min(
        _pack_best_fit(+plan, remaining),
        _pack_best_fit(*_keep_full_sequences(+plan, remaining)),
        key=Counter.total,
    )


def solve_lp_relaxation(demand: np.ndarray) -> Counter[Configuration]:
    """Return fractional configuration counts that cover `demand` with a near-minimal number of sequences."""
    capacity = len(demand) - 1
    lengths = np.flatnonzero(demand)
    # Lengths with no remaining demand are priced at negative infinity.
    prices = np.where(demand > 0, np.arange(capacity + 1) / capacity, -inf)
    demand_counts = demand.tolist()
    coverage = [0.0] * (capacity + 1)
    solution = Counter()
    for step in range(1, STEPS + 1):
        best_values = solve_knapsack(np.maximum(prices, 0))
        for length in lengths[::-1].tolist():
            while coverage[length] < step - _EPSILON:
                configuration = _best_configuration_with(length, prices, best_values)
                gains = {
                    size: STEPS * count / demand_counts[size]
                    for size, count in Counter(configuration).items()
                }
                increment = min(
                    min(1, STEPS - coverage[size]) / gain
                    for size, gain in gains.items()
                )
                solution[configuration] += increment
                for size, gain in gains.items():
                    coverage[size] += increment * gain
                    has_demand = coverage[size] < STEPS - _EPSILON
                    prices[size] = (
                        prices[size] * exp(-PRICE_RATE * increment * gain)
                        if has_demand
                        else -inf
                    )
    return solution


def solve_knapsack(prices: np.ndarray) -> np.ndarray:
    """Solve the unbounded knapsack problem, returning the maximum total price for each capacity."""
    best_values = np.zeros(len(prices))
    for capacity in range(1, len(prices)):
        best_values[capacity] = (
            prices[1 : capacity + 1] + best_values[capacity - 1 :: -1]
        ).max()
    return best_values


def _best_configuration_with(
    length: int, prices: np.ndarray, best_values: np.ndarray
) -> Configuration:
    lengths = [length]
    free_space = len(prices) - 1 - length
    while free_space:
        best_length = (
            int(
                (
                    prices[1 : free_space + 1] + best_values[free_space - 1 :: -1]
                ).argmax()
            )
            + 1
        )
        if prices[best_length] == -inf:
            break
        lengths.append(best_length)
        free_space -= best_length
    return tuple(sorted(lengths, reverse=True))


def _keep_full_sequences(
    plan: Counter[Configuration], remaining: np.ndarray
) -> tuple[Counter[Configuration], np.ndarray]:
    """Return the full sequences in `plan`, and a copy of `remaining` with the items of all other sequences added."""
    full_sequences = Counter(
        {
            lengths: count
            for lengths, count in plan.items()
            if sum(lengths) == len(remaining) - 1
        }
    )
    remaining = remaining.copy()
    for lengths, count in (plan - full_sequences).items():
        np.add.at(remaining, list(lengths), count)
    return full_sequences, remaining


def _pack_best_fit(
    plan: Counter[Configuration], remaining: np.ndarray
) -> Counter[Configuration]:
    """Return `plan` with the `remaining` items packed by best-fit decreasing, adding sequences as needed."""
    capacity = len(remaining) - 1
    by_free_space: list[list[tuple[Configuration, int]]] = [
        [] for _ in range(capacity + 1)
    ]
    for configuration, count in plan.items():
        by_free_space[capacity - sum(configuration)].append((configuration, count))
    for length in np.flatnonzero(remaining)[::-1].tolist():
        n_items = int(remaining[length])
        while n_items:
            free_space = next(
                (space for space in range(length, capacity) if by_free_space[space]),
                capacity,
            )
            configuration, count = (
                by_free_space[free_space].pop()
                if free_space < capacity
                else ((), n_items)
            )
            copies = min(free_space // length, n_items)
            n_filled = min(count, n_items // copies)
            by_free_space[free_space - copies * length].append(
                (configuration + (length,) * copies, n_filled)
            )
            if configuration and n_filled < count:
                by_free_space[free_space].append((configuration, count - n_filled))
            n_items -= n_filled * copies
    packed_plan = Counter()
    for configuration, count in (
        entry for entries in by_free_space for entry in entries
    ):
        packed_plan[configuration] += count
    return packed_plan
