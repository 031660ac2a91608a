"""Plans which piece lengths are packed into the same sequence, using only a histogram of lengths.

A configuration is a multiset of lengths that fits in one sequence. The cutting-stock linear program of
Gilmore and Gomory (1961) chooses how often to use each configuration so that all pieces are covered by the
fewest sequences. Its size depends on the sequence length rather than on the corpus size.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Mapping
from itertools import chain

import numpy as np

Configuration = tuple[int, ...]

_ROUNDING_PASSES = 2
_PRICING_PASSES = 8
_UPDATES_PER_PASS = 100
_MOMENTUM = 0.95

# Each constraint's weight is multiplied by its violation ratio raised to this power.
_SOFTMAX_SHARPNESS = 20
_MIN_WEIGHT = 1e-9

# Pricing breaks ties within this tolerance at random, so that a single pass yields diverse configurations.
_TIE_TOLERANCE = 1e-4

# The fraction of total usage that new configurations start with, and the fraction of mean usage at which one is pruned.
_ENTRY_SHARE, _EXIT_SHARE = 0.01, 0.001


def plan_sequences(
    histogram: Mapping[int, int], capacity: int
) -> Counter[Configuration]:
    """Return the number of sequences per configuration needed to pack exactly the pieces in the length ``histogram``.

    The LP relaxation is solved and rounded, then solved and rounded again for the leftover pieces. Any
    that still remain are packed by best-fit decreasing.
    """
    if any(not 1 <= length <= capacity for length in histogram):
        raise ValueError(f"piece lengths must be from 1 to {capacity}")
    remaining = +Counter(histogram)
    plan: Counter[Configuration] = Counter()
    for _ in range(_ROUNDING_PASSES):
        if remaining:
            rounded, remaining = round_solution(
                solve_relaxation(remaining, capacity), remaining, capacity
            )
            plan += rounded
    return add_by_best_fit(plan, remaining, capacity)


def solve_relaxation(
    histogram: Mapping[int, int], capacity: int, gap: float = 1e-4
) -> dict[Configuration, float]:
    """Solve the LP relaxation by multiplicative weights and return the fractional usage of each configuration.

    A slot can also hold any shorter piece, so the constraint for each length requires at least as many
    slots as pieces of that length or longer. Each constraint has a weight, which increases while it is
    violated and decreases while it has slack. A slot's price is the sum of the weights of the constraints
    it contributes to, and a configuration's usage is multiplied by its value at those prices. Knapsack
    pricing generates the highest-value configurations, along with a lower bound that stops the search
    once the relative optimality gap is within ``gap``.
    """
    lengths = np.array(sorted(histogram))
    counts = np.array([histogram[length] for length in lengths], float)
    demand = _reverse_cumsum(counts)
    weights = np.diff(lengths, prepend=0) / capacity
    lower_bound = demand @ weights
    rng = np.random.default_rng(0)
    solution: dict[Configuration, float] = {}
    for _ in range(_PRICING_PASSES):
        new_configurations, best_value = price_configurations(
            lengths, weights.cumsum(), capacity, counts, rng
        )
        lower_bound = max(lower_bound, demand @ weights / best_value)
        for configuration, initial_amount in zip(
            new_configurations, (_ENTRY_SHARE * counts * lengths / capacity).tolist()
        ):
            solution[configuration] = solution.get(configuration, 0) + initial_amount

        amounts = np.fromiter(solution.values(), float)
        columns = np.repeat(
            np.arange(len(solution)), [len(configuration) for configuration in solution]
        )
        rows = np.searchsorted(lengths, np.fromiter(chain.from_iterable(solution), int))
        amounts, weights = _update_weights(amounts, weights, rows, columns, demand)

        unmet_demand = max(
            (demand - _reverse_cumsum(np.bincount(rows, amounts[columns]))).max(), 0
        )
        prune_threshold = _EXIT_SHARE * amounts.mean()
        solution = {
            configuration: amount
            for configuration, amount in zip(solution, amounts.tolist())
            if amount > prune_threshold
        }
        if amounts.sum() + unmet_demand <= max(
            lower_bound * (1 + gap), lower_bound + 1
        ):
            break
    return solution


def _update_weights(
    amounts: np.ndarray,
    weights: np.ndarray,
    rows: np.ndarray,
    columns: np.ndarray,
    demand: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Run multiplicative updates on a fixed set of configurations, where slot ``i`` has length index ``rows[i]``.

    A step is accepted only if it lowers the potential, a soft maximum of the number of sequences each
    constraint requires. Otherwise the step size is halved and the momentum is reset.
    """

    def evaluate(trial_amounts: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        supply = _reverse_cumsum(np.bincount(rows, trial_amounts[columns]))
        required = trial_amounts.sum() * demand / supply
        softmax_weights = (
            weights * demand * (required / required.max()) ** _SOFTMAX_SHARPNESS
        )
        potential = required.max() * (
            softmax_weights.sum() / (weights * demand).sum()
        ) ** (1 / _SOFTMAX_SHARPNESS)
        values = np.bincount(columns, (softmax_weights / supply).cumsum()[rows]) * (
            trial_amounts.sum() / softmax_weights.sum()
        )
        return potential, np.log(values.clip(0.5, 2)), required / potential

    potential, direction, violation = evaluate(amounts)
    velocity, step_size = np.zeros(len(amounts)), 1.0
    for _ in range(_UPDATES_PER_PASS):
        velocity = _MOMENTUM * velocity + step_size * direction
        trial_amounts = amounts * np.exp(velocity.clip(-1, 1))
        if (evaluation := evaluate(trial_amounts))[0] < potential:
            amounts, (potential, direction, violation), step_size = (
                trial_amounts,
                evaluation,
                step_size * 1.03,
            )
        else:
            velocity = np.zeros(len(amounts))
            step_size = step_size / 2
    weights = np.maximum(weights * violation**_SOFTMAX_SHARPNESS, _MIN_WEIGHT)
    return amounts * (potential / amounts.sum()), weights * (
        potential / (weights * demand).sum()
    )


def _reverse_cumsum(values: np.ndarray) -> np.ndarray:
    return values[::-1].cumsum()[::-1]


def price_configurations(
    lengths: np.ndarray,
    prices: np.ndarray,
    capacity: int,
    demand: np.ndarray,
    rng: np.random.Generator,
) -> tuple[list[Configuration], float]:
    """Return the highest-value configuration containing each length, and the best value overall.

    A single unbounded knapsack table serves all lengths: each is combined with the best packing of the
    remaining capacity. Near ties are broken at random, weighted by each length's share of all tokens.
    """
    best_values = np.zeros(capacity + 1)
    best_packings = [()] * (capacity + 1)
    n_fitting = np.searchsorted(lengths, np.arange(capacity + 1), side="right")
    token_counts = demand * lengths
    draws = rng.random(capacity + 1)
    for space in range(lengths[0], capacity + 1):
        values = (
            prices[: n_fitting[space]]
            + best_values[space - lengths[: n_fitting[space]]]
        )
        best_values[space] = values.max()
        near_ties = np.flatnonzero(values >= best_values[space] - _TIE_TOLERANCE)
        cum_weights = token_counts[near_ties].cumsum()
        length = int(
            lengths[near_ties[cum_weights.searchsorted(draws[space] * cum_weights[-1])]]
        )
        best_packings[space] = (length, *best_packings[space - length])
    configurations = [
        tuple(sorted((length, *best_packings[capacity - length]), reverse=True))
        for length in lengths.tolist()
    ]
    return configurations, best_values[capacity]


def round_solution(
    solution: Mapping[Configuration, float], histogram: Mapping[int, int], capacity: int
) -> tuple[Counter[Configuration], Counter[int]]:
    """Round a fractional solution to whole sequences, and return the plan and the leftover pieces.

    Each fractional remainder is carried over to the next, similar configuration. A sequence is created
    only if the remaining pieces fill it at least as much as planned.
    """
    plan: Counter[Configuration] = Counter()
    remaining = np.zeros(capacity + 1, np.int64)
    carry = 0.5
    remaining[list(histogram)] = list(histogram.values())
    for slots, amount in sorted(solution.items(), reverse=True):
        target_count, carry = divmod(carry + amount, 1)
        while target_count and sum(
            lengths := _fill_slots(slots, remaining, capacity)
        ) >= sum(slots):
            count = int(
                min(
                    target_count,
                    *(
                        remaining[length] // per_sequence
                        for length, per_sequence in Counter(lengths).items()
                    ),
                )
            )
            np.subtract.at(remaining, lengths, count)
            plan[tuple(sorted(lengths, reverse=True))] += count
            target_count -= count
    return plan, +Counter(dict(enumerate(remaining.tolist())))


def _fill_slots(
    slots: Configuration, remaining: np.ndarray, capacity: int
) -> list[int]:
    """Fill each slot with the longest remaining piece that fits, carrying unused space over to the next slot.

    If this leaves a gap, the last two pieces are swapped for the most similar pair that closes it.
    """
    remaining = remaining.copy()
    selected = []
    free_space = 0
    for slot in (*slots[:-1], slots[-1] + capacity - sum(slots)):
        free_space += slot
        length = free_space - int((remaining[free_space::-1] > 0).argmax())
        if remaining[length]:
            selected.append(length)
            remaining[length] -= 1
            free_space -= length
    if free_space > capacity - sum(slots) and len(selected) >= 2:
        np.add.at(remaining, selected[-2:], 1)
        free_space += sum(selected[-2:])
        pairs = np.flatnonzero(
            (remaining[: free_space + 1] > 0) & (remaining[free_space::-1] > 0)
        )
        if len(pairs := pairs[(2 * pairs != free_space) | (remaining[pairs] > 1)]):
            length = int(pairs[np.abs(pairs - selected[-2]).argmin()])
            selected[-2:] = length, free_space - length
    return selected


def add_by_best_fit(
    plan: Counter[Configuration], remaining: Mapping[int, int], capacity: int
) -> Counter[Configuration]:
    """Add the remaining pieces to the plan by best-fit decreasing. Identical sequences are updated in bulk."""
    bins_by_space: dict[int, list[tuple[Configuration, int]]] = defaultdict(list)
    sorted_spaces: list[int] = []

    def add_bins(configuration: Configuration, count: int, free_space: int) -> None:
        if count:
            if not bins_by_space[free_space]:
                insort(sorted_spaces, free_space)
            bins_by_space[free_space].append((configuration, count))

    for configuration, count in plan.items():
        add_bins(configuration, count, capacity - sum(configuration))
    add_bins((), sum(remaining.values()), capacity)
    for length, n_pieces in sorted(remaining.items(), reverse=True):
        while n_pieces:
            free_space = sorted_spaces[bisect_left(sorted_spaces, length)]
            configuration, count = bins_by_space[free_space].pop()
            if not bins_by_space[free_space]:
                sorted_spaces.remove(free_space)
            per_sequence = min(free_space // length, n_pieces)
            n_filled = min(count, n_pieces // per_sequence)
            add_bins(configuration, count - n_filled, free_space)
            add_bins(
                configuration + (length,) * per_sequence,
                n_filled,
                free_space - per_sequence * length,
            )
            n_pieces -= n_filled * per_sequence

    result: Counter[Configuration] = Counter()
    for configuration, count in chain.from_iterable(bins_by_space.values()):
        if configuration:
            result[configuration] += count
    return result
