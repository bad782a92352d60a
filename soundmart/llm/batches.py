"""Run vectorised Python over a text column, with memory bounded by text size in bytes rather than by row count."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit

from soundmart.llm.arrays import run_start_mask

# At this size, operations that store several values per character fit in the CPU cache.
SMALL_SLICE_BYTES = 2**19

# Operations that run once per distinct word benefit from larger slices.
LARGE_SLICE_BYTES = 2**22

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# Per-row overhead added to the text size, so that slices of empty texts are also bounded.
_ROW_BYTES = 256


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to `LARGE_SLICE_BYTES` unless the session already sets a size. Spark's default is far larger."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, LARGE_SLICE_BYTES)


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SMALL_SLICE_BYTES
) -> Iterator[slice]:
    """Split a batch into balanced row slices of about `slice_bytes` bytes. A slice may exceed that by its last text."""
    row_sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_BYTES
    starts = np.flatnonzero(
        run_start_mask(
            (np.cumsum(row_sizes) - row_sizes)
            * round(row_sizes.sum() / slice_bytes)
            // row_sizes.sum()
        )
    )
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    )


def slice_batches(
    batches: Iterator[pa.RecordBatch], slice_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split a task's record batches by the size of their `text` column, using `iter_text_slices`."""
    return (
        batch[rows]
        for batch in batches
        for rows in iter_text_slices(batch["text"], slice_bytes)
    )


def iter_single_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split a task's record batches into single-row batches."""
    return (batch.slice(index, 1) for batch in batches for index in range(len(batch)))


def map_texts(
    text: Column | str,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SMALL_SLICE_BYTES,
) -> Column:
    """Apply `func` to slices of a text column as an Arrow UDF of `return_type`. Nulls are passed as empty strings."""

    @arrow_udf(return_type)
    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for rows in iter_text_slices(batch, slice_bytes):
                yield func(batch[rows].cast(pa.string()))

    return apply_to_slices(coalesce(text, lit("")))


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Combine named arrays into an Arrow struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


class WordCache:
    """Computes a value once per distinct word and caches up to `capacity` words across calls.

    Entries are never evicted: a full cache keeps the earliest words, since frequent words tend to appear early.
    """

    def __init__(
        self, compute: Callable[[list[str]], pa.Array], capacity: int = 400_000
    ):
        self._compute = compute
        self._capacity = capacity
        self._words = pa.array([], pa.string())
        self._values = compute([])

    def __call__(self, words: pa.Array) -> pa.Array:
        num_cached = len(self._words)
        encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        new_words = encoded.dictionary[num_cached:]
        values = pa.concat_arrays(
            [
                self._values,
                *(
                    self._compute(new_words[rows].to_pylist())
                    for rows in iter_text_slices(new_words, LARGE_SLICE_BYTES)
                ),
            ]
        )
        self._words, self._values = (
            encoded.dictionary[: self._capacity],
            values[: self._capacity],
        )
        result = values.take(encoded.indices[num_cached:])
        # Release the hash table's memory. Otherwise Arrow's allocator retains it and NumPy cannot reuse it.
        pa.default_memory_pool().release_unused()
        return result
