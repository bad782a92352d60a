"""Encode a corpus as blocks of token ids, using a sharded vocabulary that grows with the corpus.

No single machine holds the whole vocabulary. Each block of documents sends its distinct words to the shards that own
their hashes and gets their ids back, so a frequent word costs one entry per block, however often it occurs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    inline,
    monotonically_increasing_id,
    zeroifnull,
)

from soundmart.llm.arrays import RaggedArray
from soundmart.llm.batches import LARGE_SLICE_BYTES, iter_single_rows, slice_batches
from soundmart.llm.shards import pack_by_shard, assign_shards, pack_rows, unpack_rows
from soundmart.llm.words import hash_words
from soundmart.scratch import materialize, staged
from soundmart.session import shuffle_partitions

# Reserved ids for the end-of-document token (whose id is also its hash) and for out-of-vocabulary words.
_BOUNDARY, _UNKNOWN = 0, 1
_FIRST_WORD = 2

_TOKENS_PER_SHARD = 1_000_000
_BLOCK_BYTES = LARGE_SLICE_BYTES

_CONTENTS = (
    "doc_id array<long>, in_target array<boolean>, length array<long>, tokens binary"
)
_REQUESTS = "shard long, words binary, target_uses binary, block long"
_REPLIES = "block long, shard long, ids binary, known long"


@dataclass(frozen=True)
class TokenBlock:
    """A block of documents encoded as token ids, each terminated by the boundary token."""

    doc_ids: np.ndarray
    in_target: np.ndarray
    tokens: RaggedArray

    @classmethod
    def from_arrow(cls, row: pa.Table | pa.RecordBatch) -> TokenBlock:
        """Deserialize a block from a row produced by `to_arrow`."""
        doc_ids, in_target, lengths = (
            np.array(row[name][0].as_py()) for name in ("doc_id", "in_target", "length")
        )
        byte_planes = np.frombuffer(
            pa.decompress(row["tokens"][0].as_buffer(), 8 * lengths.sum(), "zstd"),
            np.uint8,
        )
        return cls(
            doc_ids,
            in_target,
            RaggedArray(byte_planes.reshape(8, -1).T.ravel().view(np.int64), lengths),
        )

    def to_arrow(self, **extra_columns: pa.Array) -> pa.RecordBatch:
        """Serialize the block to one row. Ids are byte-shuffled (grouped by byte position) to compress better."""
        byte_planes = self.tokens.values.view(np.uint8).reshape(-1, 8).T.tobytes()
        columns = {
            "doc_id": [self.doc_ids],
            "in_target": [self.in_target],
            "length": [self.tokens.lengths],
        }
        return pa.record_batch(
            {
                **columns,
                "tokens": [pa.compress(byte_planes, "zstd", asbytes=True)],
                **extra_columns,
            }
        )

    def of_target(self) -> np.ndarray:
        """Return a boolean mask of the tokens that belong to target documents."""
        return np.repeat(self.in_target, self.tokens.lengths)


@dataclass(frozen=True)
class CorpusStats:
    """Size statistics of an encoded corpus: total `tokens`, the `target_tokens` among them, and the number of `shards`.

    The vocabulary size is `distinct_ids`. The ids are not contiguous, and are all below `id_limit`.
    """

    tokens: int
    target_tokens: int
    shards: int
    distinct_ids: int
    id_limit: int


def encode_corpus(texts: DataFrame, min_count: int) -> tuple[DataFrame, CorpusStats]:
    """Encode rows of `doc_id`, `in_target` and `text` as one row per `TokenBlock`, with its id in `block`.

    The vocabulary contains every word that occurs at least `min_count` times in the target. The input is scanned once.
    """
    local_blocks = texts.mapInArrow(
        _encode_local_blocks, f"{_CONTENTS}, words binary, target_uses binary"
    )
    # Staging keeps the blocks and their ids stable across task retries.
    with staged(
        local_blocks.withColumn("block", monotonically_increasing_id())
    ) as local_blocks:
        documents = local_blocks.select(inline(arrays_zip("in_target", "length")))
        token_counts = dict(documents.groupBy("in_target").sum("length").collect())
        shards = max(
            shuffle_partitions(texts.sparkSession),
            sum(token_counts.values()) // _TOKENS_PER_SHARD,
        )

        requests = local_blocks.select("block", "words", "target_uses").mapInArrow(
            partial(_build_id_requests, shards), _REQUESTS
        )
        replies = requests.groupBy("shard").applyInArrow(
            lambda group: _assign_global_ids(group, shards, min_count), _REPLIES
        )
        with staged(replies) as replies:
            shard_sizes = replies.groupBy("shard").agg(F.max("known").alias("known"))
            num_words, max_shard_size = shard_sizes.agg(
                zeroifnull(F.sum("known")), zeroifnull(F.max("known"))
            ).first()
            cogrouped = (
                local_blocks.drop("words", "target_uses")
                .groupBy("block")
                .cogroup(replies.groupBy("block"))
            )
            blocks = materialize(
                cogrouped.applyInArrow(_remap_token_ids, f"{_CONTENTS}, block long")
            )
    distinct_ids = _FIRST_WORD + num_words
    id_limit = _FIRST_WORD + max_shard_size * shards
    return blocks, CorpusStats(
        sum(token_counts.values()),
        token_counts.get(True, 0),
        shards,
        distinct_ids,
        id_limit,
    )


def _encode_local_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield blocks whose tokens index a sorted local vocabulary, `words`, with target word counts in `target_uses`."""
    for batch in slice_batches(batches, _BLOCK_BYTES):
        hashes = hash_words(batch["text"], with_punctuation=True)
        local_ids, words = pd.factorize(
            np.insert(hashes.values, hashes.offsets()[1:], _BOUNDARY), sort=True
        )
        in_target = batch["in_target"].to_numpy(zero_copy_only=False)
        block = TokenBlock(
            batch["doc_id"].to_numpy(),
            in_target,
            RaggedArray(local_ids, hashes.lengths + 1),
        )
        counts = np.bincount(local_ids, block.of_target()).astype(np.int32)
        size = np.array([len(words)])
        yield block.to_arrow(
            words=pack_rows(RaggedArray(words, size)),
            target_uses=pack_rows(RaggedArray(counts, size)),
        )


def _build_id_requests(
    shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for row in iter_single_rows(batches):
        words = unpack_rows(row["words"], np.uint64).values
        counts = unpack_rows(row["target_uses"], np.int32).values
        requests = pack_by_shard(
            assign_shards(words, shards), {"words": words, "target_uses": counts}
        )
        yield requests.append_column("block", pa.repeat(row["block"][0], len(requests)))


def _assign_global_ids(requests: pa.Table, shards: int, min_count: int) -> pa.Table:
    """Return a shard's `ids` for each request and its vocabulary size, `known`. Ids are interleaved across shards."""
    requested = unpack_rows(requests["words"], np.uint64)
    codes, words = pd.factorize(requested.values, sort=True)
    counts = np.bincount(codes, unpack_rows(requests["target_uses"], np.int32).values)
    known = np.flatnonzero((counts >= min_count) & (words != _BOUNDARY))
    ids = np.where(words == _BOUNDARY, _BOUNDARY, _UNKNOWN)
    ids[known] = (
        _FIRST_WORD + np.arange(len(known)) * shards + requests["shard"][0].as_py()
    )
    columns = {
        "ids": pack_rows(RaggedArray(ids[codes], requested.lengths)),
        "known": np.full(len(requests), len(known)),
    }
    return pa.table({"block": requests["block"], "shard": requests["shard"], **columns})


def _remap_token_ids(row: pa.Table, replies: pa.Table) -> pa.Table:
    local_block = TokenBlock.from_arrow(row)
    global_ids = unpack_rows(replies.sort_by("shard")["ids"], np.int64).values
    block = replace(
        local_block,
        tokens=RaggedArray(
            global_ids[local_block.tokens.values], local_block.tokens.lengths
        ),
    )
    return pa.table(block.to_arrow(block=row["block"].combine_chunks()))
