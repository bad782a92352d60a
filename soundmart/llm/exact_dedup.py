"""Exact deduplication using a tree merge of sorted digest runs.

Each partition sorts its digests into a run. Each round merges `fan_in` adjacent runs into one, as in a binomial tree,
and splits the digest range into `fan_in` times as many shards. Every merge up to the root therefore handles about one
partition's worth of digests, and a text takes one entry per run regardless of how many duplicates it has.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    regexp_replace,
    sha2,
    spark_partition_id,
    substring,
    unhex,
    xxhash64,
)

from soundmart.llm.arrays import run_start_mask
from soundmart.llm.corpus import drop_ids, keep_ids, select_texts
from soundmart.operators.joins import lookup
from soundmart.scratch import materialize

WHITE_SPACE = r"[\x20\x09-\x0D]+"

# A key is the text's SHA-256, followed by its length and an independent hash to guard against digest collisions.
_KEY_BYTES = 48
_ENTRY = np.dtype(
    [
        ("key", f"S{_KEY_BYTES}"),
        ("characters", "i8"),
        ("doc_id", "i8"),
        ("copies", "i8"),
    ]
)
_RUN_PIECES = "run long, shard long, entries binary"


def exact_duplicates(documents: DataFrame, fan_in: int = 8) -> DataFrame:
    """Return each row's `doc_id`, its duplicate group's `keep_id` and `group_size`, a `kept` flag and its `text_sha256`.

    Texts are hashed and compared with ASCII whitespace removed, so null, empty and blank texts are all equal. Each group
    keeps the row with the longest original text, breaking ties by lowest id. Duplicate input rows each count towards
    the group size and each appear in the result.
    """
    if fan_in < 2:
        raise ValueError("A merge takes at least two runs")
    digests = materialize(_compute_digests(select_texts(documents)))
    duplicate_keys = _merge_runs(digests, fan_in)
    keep_id = coalesce("keep_id", "doc_id")
    return lookup(digests, duplicate_keys, ["key"], spread_by="doc_id").select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("copies", lit(1)).alias("group_size"),
        (keep_id == col("doc_id")).alias("kept"),
        lower(F.hex(substring("key", 1, 32))).alias("text_sha256"),
    )


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Keep one row per distinct text, preserving all columns. Rows with the same id and text are also deduplicated."""
    duplicates_by_doc = (
        exact_duplicates(documents).filter("group_size > 1").groupBy("doc_id")
    )
    excluded_ids = materialize(
        duplicates_by_doc.agg(count_if("kept").alias("kept_rows")).filter(
            "kept_rows != 1"
        )
    )
    unique_docs = drop_ids(documents, excluded_ids)
    repeated_ids = excluded_ids.filter("kept_rows > 1")
    return (
        unique_docs
        if repeated_ids.isEmpty()
        else unique_docs.union(
            keep_ids(documents, repeated_ids).dropDuplicates(["doc_id", "text"])
        )
    )


def _compute_digests(texts: DataFrame) -> DataFrame:
    normalised_text = regexp_replace("text", WHITE_SPACE, "")
    collision_checks = (
        lpad(F.hex(value), 16, "0")
        for value in (octet_length(normalised_text), xxhash64(normalised_text))
    )
    return texts.select(
        spark_partition_id().alias("run"),
        unhex(concat(sha2(normalised_text, 256), *collision_checks)).alias("key"),
        length("text").alias("characters"),
        "doc_id",
    )


def _merge_runs(digests: DataFrame, fan_in: int) -> DataFrame:
    """Tree-merge the digest runs and return the `keep_id` and `copies` of each duplicated `key`."""
    max_run_id = digests.agg(F.max("run")).first()[0] or 0
    segments = digests.mapInArrow(partial(_build_initial_runs, fan_in), _RUN_PIECES)
    num_shards = fan_in
    while num_shards <= max_run_id:
        num_shards *= fan_in
        segments = _merge_round(segments, fan_in, num_shards)
    return segments.groupBy("shard").applyInArrow(
        _find_duplicate_keys, "key binary, keep_id long, copies long"
    )


def _build_initial_runs(
    fan_in: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        entries = np.ones(len(batch), _ENTRY)
        for field in ("key", "characters", "doc_id"):
            entries[field] = batch[field].to_numpy(zero_copy_only=False)
        run_ids = batch["run"].to_numpy()
        for run in np.unique(run_ids).tolist():
            yield from _partition_run(
                _merge(entries[run_ids == run]), run // fan_in, fan_in
            ).to_batches()


def _merge_round(segments: DataFrame, fan_in: int, num_shards: int) -> DataFrame:
    def merge_and_repartition(received: pa.Table) -> pa.Table:
        return _partition_run(
            _merge(_deserialize_entries(received)),
            received["run"][0].as_py() // fan_in,
            num_shards,
        )

    return segments.groupBy("run", "shard").applyInArrow(
        merge_and_repartition, _RUN_PIECES
    )


def _find_duplicate_keys(received: pa.Table) -> pa.Table:
    merged = _merge(_deserialize_entries(received))
    duplicates = merged[merged["copies"] > 1]
    keys = pa.array(duplicates["key"].copy(), pa.binary(_KEY_BYTES)).cast(pa.binary())
    return pa.table(
        {"key": keys, "keep_id": duplicates["doc_id"], "copies": duplicates["copies"]}
    )


def _deserialize_entries(segments: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(segments["entries"].to_pylist()), _ENTRY)


def _merge(entries: np.ndarray) -> np.ndarray:
    """Merge entries into a sorted run with one entry per key (longest text, then lowest id), summing `copies`.

    The stable sort detects and merges runs that are already sorted.
    """
    entries = entries[np.argsort(entries["key"], kind="stable")]
    is_group_start = run_start_mask(entries["key"])
    starts = np.flatnonzero(is_group_start)
    merged = entries[is_group_start]
    merged["copies"] = np.add.reduceat(entries["copies"], starts)
    merged["characters"] = np.maximum.reduceat(entries["characters"], starts)
    is_longest = (
        entries["characters"] == merged["characters"][np.cumsum(is_group_start) - 1]
    )
    merged["doc_id"] = np.minimum.reduceat(
        np.where(is_longest, entries["doc_id"], np.iinfo(np.int64).max), starts
    )
    return merged


def _partition_run(entries: np.ndarray, run: int, num_shards: int) -> pa.Table:
    """Split sorted entries into `num_shards` equal digest ranges, returning the non-empty segments to merge into `run`."""
    key_prefixes = entries["key"].astype("S4").view(">u4").astype(np.int64)
    shard_ids, starts = np.unique(key_prefixes * num_shards >> 32, return_index=True)
    segments = [segment.tobytes() for segment in np.split(entries, starts[1:])]
    return pa.table(
        {"run": np.full(len(shard_ids), run), "shard": shard_ids, "entries": segments}
    )
