"""NumPy utilities for vectorised processing of text batches."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows, stored as a flat `values` array and per-row `lengths`."""

    values: np.ndarray
    lengths: np.ndarray

    def __len__(self) -> int:
        return len(self.lengths)

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets().tolist())
        )

    def offsets(self) -> np.ndarray:
        """Return the start offset of each row, followed by the end offset of the last row."""
        return np.concatenate([[0], np.cumsum(self.lengths, dtype=np.int64)])

    def rows(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def reduce(self, operation: np.ufunc, fill_value: float = 0) -> np.ndarray:
        """Reduce each row with `operation`, using `fill_value` for empty rows."""
        non_empty = self.lengths > 0
        reduced = operation.reduceat(self.values, self.offsets()[:-1][non_empty])
        result = np.full(len(self), fill_value, reduced.dtype)
        result[non_empty] = reduced
        return result

    def sorted(self) -> RaggedArray:
        """Return a copy with each row sorted in ascending order."""
        result = RaggedArray(self.values.copy(), self.lengths)
        for row in result:
            row.sort()
        return result

    def runs(self) -> tuple[RaggedArray, np.ndarray]:
        """Run-length encode each row, returning the run values per row and a flat array of run lengths."""
        offsets = self.offsets()
        is_run_start = run_start_mask(self.values)
        is_run_start[offsets[:-1][self.lengths > 0]] = True
        starts = np.flatnonzero(is_run_start)
        return RaggedArray(
            self.values[starts], np.diff(starts.searchsorted(offsets))
        ), np.diff(starts, append=len(is_run_start))

    def to_arrow(self) -> pa.ListArray:
        """Convert to an Arrow list array for Spark. Unsigned 64-bit hashes are reinterpreted as signed longs."""
        values = (
            self.values.view(np.int64)
            if self.values.dtype == np.uint64
            else self.values
        )
        return pa.ListArray.from_arrays(pa.array(self.offsets(), pa.int32()), values)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def concat_ranges(lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(n)` for each `n` in `lengths`."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def logistic(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities, using the tanh form of the sigmoid to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def splitmix64(seeds: np.ndarray, index: int | np.ndarray = 0) -> np.ndarray:
    """Return the pseudorandom 64-bit value at `index` in the SplitMix64 stream of each unsigned seed."""
    state = seeds + (np.atleast_1d(index) + 1).astype(np.uint64) * _INCREMENT
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        state ^= state >> np.uint64(shift)
        state *= multiplier
    return state ^ (state >> np.uint64(31))
