"""Detect benchmark contamination in training documents using spaced seeds, which tolerate word substitutions.

A seed is a hash of the words at a mask's 1 positions; words at its 0 positions are ignored. Document seeds are joined
with benchmark seeds, and each hit gives a candidate alignment that is verified word by word.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    arrays_zip,
    bit_or,
    col,
    count_distinct,
    explode,
    expr,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    md5,
    shiftrightunsigned,
    size,
    struct,
    transform,
    unhex,
    when,
    zeroifnull,
    zip_with,
)

from soundmart.llm.arrays import RaggedArray
from soundmart.llm.batches import map_texts, to_struct_array
from soundmart.llm.corpus import drop_ids, select_texts
from soundmart.llm.words import hash_windows, hash_words
from soundmart.operators.joins import lookup
from soundmart.scratch import materialize, staged

_SEEDED = "words array<long>, seed array<long>, position array<int>"

# Bloom filter over the benchmark seeds: each seed sets this many bits in one of at most 2^23 longs (64 MB). Exceeding
# its capacity only lets more false positives reach the join.
_SIEVE_PROBES = 6
_SIEVE_CELLS_PER_SEED = 8
_MAX_SIEVE_BITS = 23


@dataclass(frozen=True)
class OverlapRule:
    """An item matches a document if, once aligned, at least `matches` of `window` consecutive words are equal.

    Case and punctuation are ignored. Items with fewer than `matches` words must match in full, and items with fewer than
    `min_item_words` are skipped as too short to indicate contamination. The default masks have no false negatives: for
    any three substitutions in a sixteen-word window, at least one mask avoids them all.
    """

    window: int = 16
    matches: int = 13
    min_item_words: int = 7
    masks: tuple[str, ...] = ("1111111", "1110100111", "11001110011", "11101000001011")

    def seed(
        self, texts: pa.Array, bloom_filter: np.ndarray | None = None
    ) -> pa.StructArray:
        """Return each text's `seed`s that pass the optional Bloom filter, their `position`s and, if any pass, its `words`."""
        words = hash_words(texts)
        offsets, seeds_per_mask = words.offsets(), []
        for mask in self.masks:
            seeds = hash_windows(
                words.values, [index for index, bit in enumerate(mask) if bit == "1"]
            )
            starts = (
                np.arange(len(seeds))
                if bloom_filter is None
                else _probe_seed_filter(seeds, bloom_filter)
            )
            starts = starts[
                starts + len(mask) <= offsets[offsets.searchsorted(starts, "right")]
            ]
            seeds_per_mask.append((starts, seeds[starts]))
        starts, seeds = map(np.concatenate, zip(*seeds_per_mask))
        order = np.argsort(starts)
        counts = np.diff(starts[order].searchsorted(offsets))
        positions = starts[order] - np.repeat(offsets[:-1], counts)
        return to_struct_array(
            words=RaggedArray(
                words.values[np.repeat(counts > 0, words.lengths)],
                words.lengths * (counts > 0),
            ).to_arrow(),
            seed=RaggedArray(seeds[order], counts).to_arrow(),
            position=RaggedArray(positions.astype(np.int32), counts).to_arrow(),
        )


def find_benchmark_overlaps(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Find every occurrence of a `benchmark` item (`item_id`, `text`) in the documents.

    Returns `doc_id`, `item_id`, the zero-based document positions of the match's `first_word` and `last_word`, and the
    number of `matched_words`. Items are deduplicated by text, keeping the lowest id (null if all their ids are null).
    Empty texts never match, and duplicate rows are reported once.
    """
    distinct_items = benchmark.groupBy("text").agg(F.min("item_id").alias("item_id"))
    item_seeds = map_texts("text", rule.seed, _SEEDED).alias("seeded")
    items = distinct_items.select(
        unhex(md5("text")).alias("item"), "item_id", item_seeds
    )
    with staged(items.select("item", "item_id", "seeded.*")) as items:
        items = items.filter(size("words") >= rule.min_item_words)
        bloom_filter = documents.sparkSession.sparkContext.broadcast(
            _build_seed_filter(items.select(explode("seed").alias("seed")))
        )
        filtered_seeds = map_texts(
            "text", lambda texts: rule.seed(texts, bloom_filter.value), _SEEDED
        ).alias("sifted")
        with staged(
            select_texts(documents)
            .select("doc_id", filtered_seeds)
            .select("doc_id", "sifted.*")
        ) as candidates:
            return materialize(
                _verify_overlaps(
                    _align_candidates(candidates.filter(size("seed") > 0), items), rule
                )
            )


def flag_contamination(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return each row's `doc_id`, a `contaminated` flag, the number of matching `items` and the maximum `matched_words`."""
    overlaps_by_doc = find_benchmark_overlaps(documents, benchmark, rule).groupBy(
        "doc_id"
    )
    overlap_stats = overlaps_by_doc.agg(
        count_distinct(struct("item_id")).alias("items"),
        F.max("matched_words").alias("most"),
    )
    return (
        select_texts(documents)
        .join(overlap_stats, "doc_id", "left")
        .select(
            "doc_id",
            isnotnull("items").alias("contaminated"),
            zeroifnull("items").alias("items"),
            zeroifnull("most").alias("matched_words"),
        )
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop documents that contain any benchmark item, preserving all columns."""
    return drop_ids(
        documents,
        find_benchmark_overlaps(documents, benchmark, rule).select("doc_id").distinct(),
    )


def _build_seed_filter(seeds: DataFrame) -> np.ndarray:
    index_bits = min(
        (_SIEVE_CELLS_PER_SEED * seeds.count() + 1).bit_length(), _MAX_SIEVE_BITS
    )
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {6 * probe}) & 63))"
        for probe in range(_SIEVE_PROBES)
    )
    cells = (
        seeds.groupBy(shiftrightunsigned("seed", 64 - index_bits))
        .agg(bit_or(expr(bitmask_sql)))
        .toArrow()
    )
    bloom_filter = np.zeros(2**index_bits, np.int64)
    bloom_filter[cells[0].to_numpy()] = cells[1].to_numpy()
    return bloom_filter.view(np.uint64)


def _probe_seed_filter(seeds: np.ndarray, bloom_filter: np.ndarray) -> np.ndarray:
    """Return the indices of the seeds that pass the benchmark's Bloom filter. False positives are possible."""
    cells = bloom_filter.take(
        (seeds >> np.uint64(65 - len(bloom_filter).bit_length())).view(np.int64)
    )
    candidate_indices = np.flatnonzero(cells != 0)
    for probe in range(_SIEVE_PROBES):
        bit = seeds[candidate_indices] >> np.uint64(6 * probe) & np.uint64(63)
        candidate_indices = candidate_indices[
            cells[candidate_indices] >> bit & np.uint64(1) == 1
        ]
    return candidate_indices


def _align_candidates(candidates: DataFrame, items: DataFrame) -> DataFrame:
    """Join on seed and return one row per alignment, with the document's words (`found`) and the item's (`expected`)."""
    seeds = inline(arrays_zip("seed", "position"))
    item_seeds = items.select(
        "item", size("words").alias("length"), seeds
    ).withColumnRenamed("position", "item_position")
    hits = lookup(
        candidates.select("doc_id", seeds),
        item_seeds,
        ["seed"],
        "inner",
        spread_by="doc_id",
    )
    alignments = hits.selectExpr(
        "doc_id", "item", "length", "position - item_position AS shift"
    ).distinct()

    doc_start = greatest("shift", lit(0))
    item_start = greatest(-col("shift"), lit(0))
    passages = alignments.join(
        candidates.select("doc_id", "words"), "doc_id"
    ).withColumns(
        {
            "start": doc_start,
            "found": F.slice("words", doc_start + 1, col("length") - item_start),
        }
    )
    aligned = lookup(
        passages.drop("words"),
        items.select("item", "item_id", "words"),
        ["item"],
        spread_by="doc_id",
    )
    return aligned.withColumn(
        "expected", F.slice("words", item_start + 1, size("found"))
    )


def _verify_overlaps(aligned: DataFrame, rule: OverlapRule) -> DataFrame:
    match_mask = zip_with(
        "found", "expected", lambda doc_word, item_word: doc_word == item_word
    )
    positions = transform(
        match_mask, lambda is_match, index: when(is_match, col("start") + index)
    )
    with_matches = aligned.withColumn("matched", array_compact(positions))
    min_span = _min_span_length(col("matched"), least("length", lit(rule.matches)))
    overlaps = with_matches.filter(min_span <= rule.window).select(
        "doc_id",
        "item_id",
        array_min("matched").alias("first_word"),
        array_max("matched").alias("last_word"),
        size("matched").alias("matched_words"),
    )
    return overlaps.distinct()


def _min_span_length(positions: Column, count: Column) -> Column:
    """Return the length of the shortest span covering `count` of the ascending positions, or null if there are too few."""
    end_positions = F.slice(positions, count, size(positions))
    return array_min(
        zip_with(positions, end_positions, lambda first, last: last - first + 1)
    )
