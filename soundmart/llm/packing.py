"""Pack documents into fixed-length training sequences with little padding and no unnecessary splits.

`chunk_documents` tokenizes and splits the documents, `assign_chunks_to_sequences` gives each chunk a sequence and an
offset, and `assemble_sequences` concatenates the token ids. Only the chunk length histogram is collected to the driver.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    ceil,
    col,
    collect_list,
    concat,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    rpad,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    when,
    xxhash64,
)

from soundmart.llm.arrays import RaggedArray, concat_ranges
from soundmart.llm.batches import LARGE_SLICE_BYTES, slice_batches
from soundmart.llm.corpus import select_texts
from soundmart.llm.packing_plan import PackingPattern, plan_sequences
from soundmart.llm.tokenizing import Encoder, TokenizerConfig
from soundmart.schema import BIGINT, Table
from soundmart.scratch import materialize
from soundmart.session import shuffle_partitions

SEQUENCE_LENGTH = 2048

# Token ids are stored in binary columns as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

_BLOCKS_PER_PARTITION = 4
_CHUNK_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_SLOTS = Table(
    "slots",
    dict.fromkeys(("size", "first_rank", "ranks", "first_sequence", "copies"), BIGINT),
)


def chunk_documents(
    documents: DataFrame,
    tokenizer_config: TokenizerConfig,
    sequence_length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenize documents and split those longer than `sequence_length` into full-length chunks and a remainder.

    Each chunk has its `doc_id`, its `start` and `length` within the document's `doc_tokens`, and its token `ids`. An
    empty text yields one chunk containing the EOS token id, and duplicate rows yield duplicate chunks.
    """

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_config)
        for batch in slice_batches(batches, LARGE_SLICE_BYTES // 2):
            yield _build_chunk_batch(
                batch["doc_id"].to_numpy(),
                encoder.encode(batch["text"]),
                sequence_length,
            )

    return select_texts(documents).mapInArrow(chunk_batches, _CHUNK_SCHEMA)


def assign_chunks_to_sequences(
    chunks: DataFrame,
    sequence_length: int = SEQUENCE_LENGTH,
    num_bins: int = 256,
    max_depth: int = 4,
) -> DataFrame:
    """Add each chunk's `sequence_id` and its `offset` in that sequence. Both start at 0 and leave no gaps.

    For planning, lengths are rounded up into `num_bins` equal-width bins, which by default wastes 3.5 tokens per chunk,
    and fitted combinations have at most `max_depth` chunks. Chunks of the same size are assigned in hash order, so the
    result does not depend on partitioning. Payload columns, such as `ids`, are shuffled only once.
    """
    materialized = materialize(
        chunks.drop("sequence_id", "offset").withColumn(
            "_piece", monotonically_increasing_id()
        )
    )
    size = ceil(col("length") * num_bins / sequence_length).alias("size")
    binned = materialized.select(
        "_piece", "length", size, xxhash64("doc_id", "start").alias("order")
    )

    histogram = np.zeros(num_bins + 1, np.int64)
    for size, count in binned.groupBy("size").count().collect():
        histogram[size] = count
    # Safe to broadcast: there are at most a few patterns per size, regardless of the number of chunks.
    slots = broadcast(
        _SLOTS.of(
            chunks.sparkSession,
            list(_iter_slot_rows(plan_sequences(histogram, max_depth))),
        )
    )

    with_slots = (
        _rank_within_size(binned, histogram)
        .join(slots, "size")
        .filter("rank >= first_rank AND rank < first_rank + ranks")
    )
    assigned = with_slots.withColumn(
        "sequence_id", expr("first_sequence + (rank - first_rank) div copies")
    )
    offset = expr(
        "sum(length) OVER (PARTITION BY sequence_id ORDER BY size DESC, rank) - length"
    )
    return materialized.join(
        assigned.select("_piece", "sequence_id", offset.alias("offset")), "_piece"
    ).drop("_piece")


def pack_documents(
    documents: DataFrame,
    tokenizer_config: TokenizerConfig,
    sequence_length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Split documents with `chunk_documents`, then pack the chunks with `assign_chunks_to_sequences`."""
    return assign_chunks_to_sequences(
        chunk_documents(documents, tokenizer_config, sequence_length), sequence_length
    )


def assemble_sequences(
    assigned_chunks: DataFrame, sequence_length: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Return each `sequence_id` with its ordered `doc_ids` and `lengths`, unpadded count of `tokens` and padded `ids`.

    A sequence is padded to `sequence_length` unless its own length is a power of two.
    """
    parts = sort_array(collect_list(struct("offset", "doc_id", "length", "ids"))).alias(
        "parts"
    )
    sequences = assigned_chunks.groupBy("sequence_id").agg(
        parts, F.sum("length").alias("tokens")
    )
    ids = aggregate(
        "parts.ids", lit(b""), lambda acc, token_ids: concat(acc, token_ids)
    )
    padding = np.array(pad_id, ID_TYPE).tobytes()
    padded = rpad(
        ids,
        (padded_length(col("tokens"), sequence_length) * len(padding)).cast("int"),
        lit(padding),
    )
    metadata_cols = (
        col("parts.doc_id").alias("doc_ids"),
        col("parts.length").alias("lengths"),
    )
    return sequences.select(
        "sequence_id", *metadata_cols, "tokens", padded.alias("ids")
    )


def padded_length(
    token_count: Column, sequence_length: int = SEQUENCE_LENGTH
) -> Column:
    """Return a sequence's training length: `token_count` if it is a power of two, otherwise `sequence_length`."""
    return when(bit_count(token_count) == 1, token_count).otherwise(sequence_length)


def _build_chunk_batch(
    doc_ids: np.ndarray, tokens: RaggedArray, sequence_length: int
) -> pa.RecordBatch:
    counts = (tokens.lengths - 1) // sequence_length + 1
    start = concat_ranges(counts) * sequence_length
    doc_tokens = np.repeat(tokens.lengths, counts).astype(np.int64)
    chunks = RaggedArray(
        tokens.values.astype(ID_TYPE, copy=False),
        np.minimum(doc_tokens - start, sequence_length),
    )
    columns = {
        "doc_id": np.repeat(doc_ids, counts),
        "start": start,
        "length": chunks.lengths,
        "doc_tokens": doc_tokens,
    }
    return pa.record_batch({**columns, "ids": [chunk.tobytes() for chunk in chunks]})


def _rank_within_size(binned: DataFrame, histogram: np.ndarray) -> DataFrame:
    """Add each chunk's zero-based `rank` within its `size`, sorted by `order`.

    Each size's hash range is split into blocks, more for more frequent sizes, and each block is ranked independently.
    """
    rows_per_block = (
        histogram.sum()
        // (_BLOCKS_PER_PARTITION * shuffle_partitions(binned.sparkSession))
        + 1
    )
    num_blocks = get(lit(histogram // rows_per_block + 1), col("size").cast("int"))
    blocked = binned.withColumn(
        "block", shiftright(shiftrightunsigned("order", 32) * num_blocks, 32)
    )
    rank_offset = expr(
        "sum(count) OVER (PARTITION BY size ORDER BY block) - count"
    ).alias("before")
    block_offsets = (
        blocked.groupBy("size", "block").count().select("size", "block", rank_offset)
    )
    rank = expr(
        "before + row_number() OVER (PARTITION BY size, block ORDER BY `order`) - 1"
    )
    return blocked.join(block_offsets, ["size", "block"]).withColumn("rank", rank)


def _iter_slot_rows(patterns: list[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield `_SLOTS` rows that map rank ranges within each chunk size to the sequences of a packing pattern."""
    next_rank, next_sequence_id = Counter(), 0
    for pattern in patterns:
        for size, copies in pattern.sizes.items():
            yield size, next_rank[
                size
            ], copies * pattern.repeats, next_sequence_id, copies
            next_rank[size] += copies * pattern.repeats
        next_sequence_id += pattern.repeats
