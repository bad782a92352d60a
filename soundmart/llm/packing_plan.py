"""Plan sequence packing with non-negative least squares on the chunk length histogram (Krell et al., 2021).

Sizes are integers from 1 to the sequence capacity. Runtime depends on that capacity, not on the number of chunks.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from soundmart.llm.arrays import concat_ranges

# The solver stops once no combination would reduce the error by this fraction of the largest count.
_TOLERANCE = 1e-7
_MAX_STEPS_PER_SIZE = 10


class PackingPattern(NamedTuple):
    """A layout shared by `repeats` sequences. `sizes` maps each chunk size to its count per sequence."""

    sizes: Counter[int]
    repeats: int


def plan_sequences(histogram: np.ndarray, max_depth: int) -> list[PackingPattern]:
    """Return packing patterns that hold exactly `histogram[size]` chunks of each size. The last size is the capacity.

    Repeat counts for all combinations of up to `max_depth` sizes that fill a sequence are fitted to the histogram,
    rounded, and capped by the available chunks. The remaining chunks are packed greedily.
    """
    combinations = enumerate_exact_fits(len(histogram) - 1, max_depth)
    available = np.concatenate([[True], histogram[1:] > 0])
    combinations = combinations[available[combinations].all(axis=1)]
    selected, repeats = non_negative_least_squares(combinations, histogram)
    remaining = histogram.copy()
    fitted = [
        _allocate_chunks(remaining, combinations[selected[i]], round(repeats[i]))
        for i in np.argsort(-repeats)
    ]
    return [
        pattern for pattern in (*fitted, *_pack_best_fit(remaining)) if pattern.repeats
    ]


def enumerate_exact_fits(capacity: int, max_depth: int) -> np.ndarray:
    """Return every non-decreasing row of `max_depth` sizes that sums to `capacity`, where 0 marks an empty slot."""
    rows = np.zeros((1, 0), np.int64)
    for remaining_slots in range(max_depth, 1, -1):
        min_size = rows.max(axis=1, initial=0)
        num_choices = (capacity - rows.sum(axis=1)) // remaining_slots - min_size + 1
        rows = np.column_stack(
            [
                np.repeat(rows, num_choices, axis=0),
                np.repeat(min_size, num_choices) + concat_ranges(num_choices),
            ]
        )
    return np.column_stack([rows, capacity - rows.sum(axis=1)])


def non_negative_least_squares(
    combinations: np.ndarray, histogram: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and positive repeat counts of the combinations that best fit the histogram.

    Uses the Lawson-Hanson active-set method, which selects no more combinations than there are sizes.
    """
    target = histogram[1:].astype(float)
    sizes_by_slot = np.ascontiguousarray(combinations.T)
    selected = np.zeros(0, np.int64)
    repeats = np.zeros(0)
    matrix = np.zeros((len(target), 0))
    for _ in range(_MAX_STEPS_PER_SIZE * len(target)):
        gains = (
            np.concatenate([[0], target - matrix @ repeats])
            .take(sizes_by_slot)
            .sum(axis=0)
        )
        if gains.max(initial=0) <= _TOLERANCE * target.max():
            break
        selected = np.append(selected, gains.argmax())
        repeats = np.append(repeats, 0)
        matrix = np.column_stack(
            [
                matrix,
                np.bincount(combinations[selected[-1]], minlength=len(histogram))[1:],
            ]
        )
        while (
            (solution := np.linalg.solve(matrix.T @ matrix, matrix.T @ target)) < 0
        ).any():
            # Step towards the unconstrained solution until a repeat count reaches 0, then drop that combination.
            step_sizes = np.divide(
                repeats,
                repeats - solution,
                out=np.full(len(solution), np.inf),
                where=solution < 0,
            )
            keep_mask = np.arange(len(solution)) != step_sizes.argmin()
            selected = selected[keep_mask]
            matrix = matrix[:, keep_mask]
            repeats = np.maximum(repeats + step_sizes.min() * (solution - repeats), 0)[
                keep_mask
            ]
        repeats = solution
    return selected, repeats


def _pack_best_fit(remaining: np.ndarray) -> Iterator[PackingPattern]:
    """Pack all remaining chunks greedily, taking the largest that fit and repeating each pattern as much as possible."""
    while remaining.any():
        sizes = []
        free_capacity = len(remaining) - 1
        unused = remaining.copy()
        while len(candidate_sizes := np.flatnonzero(unused[: free_capacity + 1])):
            sizes.append(candidate_sizes[-1])
            unused[candidate_sizes[-1]] -= 1
            free_capacity -= candidate_sizes[-1]
        yield _allocate_chunks(remaining, np.array(sizes), int(remaining.max()))


def _allocate_chunks(
    remaining: np.ndarray, combination: np.ndarray, repeats: int
) -> PackingPattern:
    """Allocate chunks for up to `repeats` sequences, decrementing `remaining` in place."""
    sizes = Counter(combination[combination > 0].tolist())
    repeats = min(
        repeats, *(int(remaining[size]) // copies for size, copies in sizes.items())
    )
    for size, copies in sizes.items():
        remaining[size] -= copies * repeats
    return PackingPattern(sizes, repeats)
