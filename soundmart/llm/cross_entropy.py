"""Score documents by the cross-entropy difference between a target and a background language model.

Based on Moore and Lewis (2010). Both are bigram models with the same vocabulary and smoothing. Their counts are exact
and grow with the corpus, so they are sharded by key: each block of documents sends its distinct n-grams to their shards
and receives the global counts. This pre-aggregation limits each n-gram to one entry per block, however frequent it is.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from soundmart.llm.arrays import RaggedArray
from soundmart.llm.batches import iter_single_rows
from soundmart.llm.corpus import flag_ids, select_texts
from soundmart.llm.shards import pack_by_shard, pack_rows, unpack_rows
from soundmart.llm.vocabulary import TokenBlock, CorpusStats, encode_corpus

_MODELS = ("target", "background")

# Multiplying by an odd number permutes the n-gram keys, spreading a frequent word's bigrams across shards to avoid skew.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15

# Keys are collision-free for up to two billion token ids. Beyond that, they act as hashes of this many bits.
_MAX_KEY_BITS = 62

_REQUEST_SCHEMA = (
    "shard long, ngram binary, target binary, background binary, block long"
)
_RESPONSE_SCHEMA = "block long, shard long, target binary, background binary"
_SCORE_SCHEMA = "doc_id long, n_tokens long, target_loss double, background_loss double"


def cross_entropy_difference(
    documents: DataFrame,
    target_ids: DataFrame,
    min_count: int = 2,
    prior_weight: float = 200.0,
) -> DataFrame:
    """Return each row's `doc_id`, `n_tokens`, `target_loss` and `background_loss` (in bits per token), and `score`.

    `score` is the target loss minus the background loss; lower means more similar to the target. The target model is
    trained on the documents in `target_ids`, and the background model on all documents. Scoring is leave-one-out: each
    document's own counts are excluded. Duplicate rows are counted and scored as separate copies.

    Text is lower-cased and split on whitespace, and an end-of-document token is appended, so null and empty texts also
    get a score. The vocabulary contains the words that occur at least `min_count` times in the target; all others map
    to one unknown token. Each context's bigram counts are smoothed with `prior_weight` pseudo-counts distributed
    according to the unigram model.
    """
    blocks, extent = encode_corpus(
        flag_ids(select_texts(documents), target_ids, "in_target"), min_count
    )

    def score_block(row: pa.Table, responses: pa.Table) -> pa.Table:
        return _compute_losses(
            TokenBlock.from_arrow(row), responses.sort_by("shard"), extent, prior_weight
        )

    responses = (
        blocks.mapInArrow(partial(_build_count_requests, extent), _REQUEST_SCHEMA)
        .groupBy("shard")
        .applyInArrow(_aggregate_ngram_counts, _RESPONSE_SCHEMA)
    )
    losses = (
        blocks.groupBy("block")
        .cogroup(responses.groupBy("block"))
        .applyInArrow(score_block, _SCORE_SCHEMA)
    )
    return losses.withColumn("score", col("target_loss") - col("background_loss"))


def _key_limit(extent: CorpusStats) -> int:
    return 2 ** min(
        (extent.id_limit * (extent.id_limit + 1)).bit_length(), _MAX_KEY_BITS
    )


def _index_ngrams(
    block: TokenBlock, extent: CorpusStats
) -> tuple[np.ndarray, np.ndarray]:
    """Return the block's sorted distinct n-gram keys and two rows of indices into them: each token's unigram and bigram.

    A bigram's context is the previous token, or the boundary token at the start of a document. Unigrams use an
    otherwise unused id as their context.
    """
    tokens = block.tokens.values.view(np.uint64)
    contexts = np.stack([np.full_like(tokens, extent.id_limit), np.roll(tokens, 1)])
    keys = (contexts * np.uint64(extent.id_limit) + tokens) * np.uint64(
        _HASH_MULTIPLIER
    ) & np.uint64(_key_limit(extent) - 1)
    distinct_keys, key_indices = np.unique(
        keys.ravel().view(np.int64), return_inverse=True
    )
    return distinct_keys, key_indices.reshape(keys.shape)


def _model_token_mask(model: str, block: TokenBlock) -> np.ndarray:
    return block.of_target() | (model == "background")


def _build_count_requests(
    extent: CorpusStats, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each block's n-gram keys and local counts, range-partitioned by key into one row per shard."""
    for row in iter_single_rows(batches):
        block = TokenBlock.from_arrow(row)
        keys, key_indices = _index_ngrams(block, extent)
        counts = {
            model: np.bincount(
                key_indices[:, _model_token_mask(model, block)].ravel(),
                minlength=len(keys),
            ).astype(np.int32)
            for model in _MODELS
        }
        requests = pack_by_shard(
            keys // (_key_limit(extent) // extent.shards + 1), {"ngram": keys, **counts}
        )
        yield requests.append_column("block", pa.repeat(row["block"][0], len(requests)))


def _aggregate_ngram_counts(requests: pa.Table) -> pa.Table:
    """Sum one shard's n-gram counts across all blocks and return the totals for each request, in request order."""
    requested_keys = unpack_rows(requests["ngram"], np.int64)
    ngram_codes = pd.factorize(requested_keys.values)[0]

    def sum_counts(model: str) -> pa.Array:
        counts = np.bincount(
            ngram_codes, unpack_rows(requests[model], np.int32).values
        ).astype(np.int64)
        return pack_rows(RaggedArray(counts[ngram_codes], requested_keys.lengths))

    return pa.table(
        [requests["block"], requests["shard"], *map(sum_counts, _MODELS)],
        ["block", "shard", *_MODELS],
    )


def _compute_losses(
    block: TokenBlock, global_counts: pa.Table, extent: CorpusStats, prior_weight: float
) -> pa.Table:
    rows = block.tokens.rows()
    lengths = block.tokens.lengths
    unigram_idx, bigram_idx = _index_ngrams(block, extent)[1]
    doc_unigram_counts = _value_counts_per_row(rows, unigram_idx)
    doc_bigram_counts = _value_counts_per_row(rows, bigram_idx)
    losses = {}
    for model, total_tokens in zip(_MODELS, (extent.target_tokens, extent.tokens)):
        in_model = _model_token_mask(model, block)
        counts = unpack_rows(global_counts[model], np.int64).values
        unigram_count = counts[unigram_idx] - in_model * doc_unigram_counts
        context_count = np.roll(counts[unigram_idx], 1) - in_model * np.roll(
            doc_unigram_counts, 1
        )
        bigram_count = counts[bigram_idx] - in_model * doc_bigram_counts
        unigram_prob = (unigram_count + 1) / (
            total_tokens - in_model * lengths[rows] + extent.distinct_ids
        )
        bigram_prob = (bigram_count + prior_weight * unigram_prob) / (
            context_count + prior_weight
        )
        losses[f"{model}_loss"] = (
            RaggedArray(-np.log2(bigram_prob), lengths).reduce(np.add) / lengths
        )
    return pa.table({"doc_id": block.doc_ids, "n_tokens": lengths, **losses})


def _value_counts_per_row(rows: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the number of times each value occurs within its row."""
    codes = pd.factorize(rows * (int(values.max()) + 1) + values)[0]
    return np.bincount(codes)[codes]
