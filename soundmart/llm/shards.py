"""Packing of numeric arrays into a few binary rows for shuffling, as Spark's per-row overhead dwarfs small values."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from soundmart.llm.arrays import RaggedArray


def assign_shards(hashes: np.ndarray, num_shards: int) -> np.ndarray:
    """Map unsigned 64-bit hashes to shard ids by partitioning the hash space into equal, ascending ranges."""
    return (hashes >> np.uint64(32)).view(np.int64) * num_shards >> 32


def pack_by_shard(
    shard_ids: np.ndarray, columns: Mapping[str, np.ndarray]
) -> pa.RecordBatch:
    """Build one row per shard, encoding each column with `pack_rows`. Input must be sorted by ascending shard id."""
    shards, sizes = np.unique(shard_ids, return_counts=True)
    return pa.record_batch(
        {
            "shard": shards,
            **{name: pack_rows(RaggedArray(columns[name], sizes)) for name in columns},
        }
    )


def pack_rows(rows: RaggedArray) -> pa.Array:
    """Encode each row as byte planes (all first bytes, then all second bytes, etc.) to improve shuffle compression."""
    itemsize = rows.values.itemsize
    planes = rows.values.view(np.uint8).reshape(-1, itemsize).T
    buffer = np.empty(rows.values.nbytes, np.uint8)
    for indices, plane in zip(_byte_plane_indices(rows.lengths, itemsize), planes):
        buffer[indices] = plane
    offsets = (rows.offsets() * itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(buffer)]
    )


def unpack_rows(
    column: pa.Array | pa.ChunkedArray, dtype: type[np.number]
) -> RaggedArray:
    """Decode a binary column produced by `pack_rows`."""
    itemsize = np.dtype(dtype).itemsize
    buffer = np.frombuffer(b"".join(column.to_pylist()), np.uint8)
    lengths = pc.binary_length(column).to_numpy().astype(np.int64) // itemsize
    planes = [
        buffer.take(indices) for indices in _byte_plane_indices(lengths, itemsize)
    ]
    return RaggedArray(np.column_stack(planes).ravel().view(dtype), lengths)


def _byte_plane_indices(lengths: np.ndarray, itemsize: int) -> Iterator[np.ndarray]:
    """For each byte plane, yield the index of every value's byte in the packed buffer."""
    stride = np.repeat(lengths, lengths)
    indices = np.arange(len(stride)) + np.repeat(
        (np.cumsum(lengths) - lengths) * (itemsize - 1), lengths
    )
    for _ in range(itemsize):
        yield indices
        indices += stride
