"""Near-duplicate detection using BagMinHash signatures, LSH banding, exact verification and connected components.

Candidate pairs are never materialized. Documents that share a band are compared in small blocks, each of which emits
only enough verified edges to connect its similar documents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    first,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from soundmart.llm.arrays import RaggedArray, concat_ranges, splitmix64
from soundmart.llm.bag_minhash import exact_similarities, compute_signatures
from soundmart.llm.batches import (
    LARGE_SLICE_BYTES,
    map_texts,
    slice_batches,
    to_struct_array,
)
from soundmart.llm.corpus import drop_ids, keep_ids, select_texts
from soundmart.llm.shards import pack_by_shard, assign_shards, unpack_rows
from soundmart.llm.words import hash_words, shingles
from soundmart.operators.graphs import connected_components
from soundmart.operators.joins import lookup
from soundmart.scratch import materialize, staged

# When sizing blocks, a long text takes one document slot per this many shingles.
_SHINGLES_PER_SLOT = 1000

# The second pass replicates each text to every other block of its group, so its blocks are larger by this factor.
_SECOND_PASS_SCALE = 4

_POSTINGS_SCHEMA = (
    "shard long, shingle binary, doc_id binary, node binary, share binary"
)
_POSTING_DTYPES = {
    "shingle": np.uint64,
    "doc_id": np.int64,
    "node": np.int64,
    "share": np.float64,
}
_SLOTS_PER_SHARD = 512
_MAX_POSTINGS_PER_SHINGLE = 8
_EPSILON = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts match if their bags of `shingle_words`-word shingles reach the weighted Jaccard `threshold`.

    Case and punctuation are ignored. LSH misses a pair with similarity s with a probability of at most
    (1 - s ^ `band_slots`) ^ `bands`, which by default is one in 20,000 at the threshold.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    band_slots: int = 5

    def bags(self, texts: pa.Array) -> RaggedArray:
        """Return each text's shingles in sorted order, including duplicates."""
        return shingles(hash_words(texts), self.shingle_words).sorted()

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """Return each shingle bag's `fingerprint`, total `weight` and LSH `buckets`, one per signature band."""
        bags = self.bags(texts)
        band_hashes = (
            splitmix64(compute_signatures(bags, self.bands * self.band_slots))
            .reshape(-1, self.band_slots)
            .sum(axis=1)
        )
        return to_struct_array(
            fingerprint=pa.array(
                [hashlib.blake2b(bag, digest_size=16).digest() for bag in bags]
            ),
            weight=bags.lengths,
            buckets=RaggedArray(band_hashes, np.full(len(bags), self.bands)).to_arrow(),
        )

    def link(self, block: pa.Table) -> pa.Table:
        """Return edges from each `node` (`b`) in a block to the smallest one (`a`) reachable via similar `text`s."""
        block = block.sort_by("node")
        adjacency = (
            exact_similarities(self.bags(block["text"].combine_chunks()))
            >= self.threshold
        )
        roots = np.arange(len(adjacency))
        while (
            (min_roots := np.where(adjacency, roots, len(roots)).min(axis=1)) < roots
        ).any():
            roots = min_roots[min_roots]
        nodes = block["node"].to_numpy()
        has_edge = nodes[roots] != nodes
        return pa.table({"a": nodes[roots][has_edge], "b": nodes[has_edge]})


def near_duplicate_classes(
    documents: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    block_size: int = 128,
) -> DataFrame:
    """Return each row's `doc_id`, its `class_id` and a `kept` flag marking the representative of its class.

    A class is a connected component of the similarity graph, identified by its smallest `doc_id`. A text too short for
    a shingle matches only texts with the same words, so all texts without words form one class. Duplicate rows are
    preserved. `block_size` is roughly the number of texts compared at once; it bounds memory use without limiting
    recall.
    """
    texts = select_texts(documents)
    sketch = map_texts(
        "text", likeness.sketch, "fingerprint binary, weight long, buckets array<long>"
    )
    with staged(
        texts.select("doc_id", sketch.alias("sketch")).select("doc_id", "sketch.*")
    ) as sketches:
        # Deduplicate by fingerprint so that identical bags are searched only once.
        bags = sketches.groupBy("fingerprint").agg(
            F.min("doc_id").alias("doc_id"),
            first("weight").alias("weight"),
            first("buckets").alias("buckets"),
        )
        groups = _build_candidate_groups(bags, block_size)
        with staged(keep_ids(texts, groups).distinct()) as candidates:
            components = _find_components(groups, candidates, likeness, block_size)

        class_ids = components.groupBy("component").agg(
            F.min("doc_id").alias("class_id")
        )
        doc_classes = lookup(components, class_ids, ["component"], spread_by="doc_id")
        classes = bags.join(doc_classes, "doc_id", "left").select(
            "fingerprint", coalesce("class_id", "doc_id")
        )
        members = lookup(
            sketches,
            classes.toDF("fingerprint", "class_id"),
            ["fingerprint"],
            spread_by="doc_id",
        )
        return materialize(
            members.selectExpr("doc_id", "class_id", "doc_id = class_id AS kept")
        )


def drop_near_duplicates(
    documents: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep only the rows with the smallest `doc_id` in each near-duplicate class, preserving all columns."""
    return drop_ids(
        documents, near_duplicate_classes(documents, likeness).where("NOT kept")
    )


def _build_candidate_groups(bags: DataFrame, block_size: int) -> DataFrame:
    """Return the `doc_id`s in each `group`, their slot counts (`places`), and the group's number of `blocks`.

    Each bucket with at least two documents is assigned to the group of its best-connected member. Near-duplicates share
    many buckets but few groups, which limits text replication while ensuring that any two documents that share a bucket
    also share a group.
    """
    slots = ceil(col("weight") / _SHINGLES_PER_SLOT).alias("places")
    entries = bags.select("doc_id", slots, explode("buckets").alias("bucket"))
    bucket_sizes = entries.groupBy("bucket").count().where("count > 1")
    connectivity = F.sum("count").over(Window.partitionBy("doc_id"))
    with staged(
        lookup(
            entries, bucket_sizes, ["bucket"], "inner", spread_by="doc_id"
        ).withColumn("reach", connectivity)
    ) as collisions:
        bucket_groups = collisions.groupBy("bucket").agg(
            F.max(struct("reach", "doc_id"))["doc_id"].alias("group")
        )
        members = (
            lookup(collisions, bucket_groups, ["bucket"], spread_by="doc_id")
            .select("group", "doc_id", "places")
            .distinct()
        )
        block_counts = members.groupBy("group").agg(
            _block_count(F.sum("places"), block_size).alias("blocks")
        )
        return materialize(lookup(members, block_counts, ["group"], spread_by="doc_id"))


def _find_components(
    groups: DataFrame, texts: DataFrame, likeness: SimilarityConfig, block_size: int
) -> DataFrame:
    """Return the connected `component` of each `doc_id` that has an edge.

    The first pass fully resolves groups that fit in one block. Larger groups are hash-partitioned into blocks twice,
    with different salts, which connects a near-duplicate cluster of any size in linear time. The second pass compares
    documents that are still in different components.
    """
    salted = groups.withColumn(
        "deal", explode(sequence(lit(1), least("blocks", lit(2))))
    )
    blocked = salted.withColumns(
        {"block": pmod(xxhash64("doc_id", "deal"), "blocks"), "node": col("doc_id")}
    )
    first_pass = _find_block_components(
        blocked, ["group", "deal", "block"], texts, likeness
    ).toDF("doc_id", "node")
    large_groups = groups.where("blocks > 1")
    if large_groups.isEmpty():
        return first_pass.toDF("doc_id", "component")

    doc_nodes = first_pass.join(
        large_groups.select("doc_id").distinct(), "doc_id", "full"
    )
    doc_nodes = materialize(doc_nodes.withColumn("node", coalesce("node", "doc_id")))
    candidates = materialize(
        large_groups.select("doc_id", "places").distinct().join(doc_nodes, "doc_id")
    )
    unresolved = candidates.drop("places").join(
        _find_prunable_documents(candidates, texts, likeness), "doc_id", "anti"
    )
    with staged(large_groups.join(unresolved, "doc_id")) as members:
        tiles = _assign_tiles(members, _SECOND_PASS_SCALE * block_size)
        second_pass = _find_block_components(
            tiles, ["group", "low", "high"], texts, likeness
        )
    merged = lookup(doc_nodes, second_pass, ["node"], spread_by="doc_id")
    return materialize(
        merged.select("doc_id", coalesce("component", "node").alias("component"))
    )


def _find_block_components(
    members: DataFrame,
    block_keys: list[str],
    texts: DataFrame,
    likeness: SimilarityConfig,
) -> DataFrame:
    """Compare texts within the blocks defined by `block_keys` and return the `component` of each matched `node`."""
    blocks = (
        members.join(texts, "doc_id")
        .select(*block_keys, "node", "text")
        .groupBy(*block_keys)
    )
    return materialize(
        connected_components(
            blocks.applyInArrow(lambda rows: likeness.link(rows), "a long, b long")
        )
    )


def _find_prunable_documents(
    candidates: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return the `doc_id`s that cannot match another `node` because too many of their shingles occur only in their own.

    This prunes texts that are in a large group only because of boilerplate. Shingle postings are batched and sharded by
    hash range. Shares are summed per id, which is a valid bound only if the id has one row in `texts`, so ids with
    multiple rows are never pruned.
    """
    shards = candidates.agg(_block_count(F.sum("places"), _SLOTS_PER_SHARD)).first()[0]
    postings = texts.join(candidates, "doc_id").mapInArrow(
        partial(_build_postings, likeness, shards), _POSTINGS_SCHEMA
    )
    shard_shares = postings.groupBy("shard").applyInArrow(
        _sum_exclusive_shares, "doc_id long, share double"
    )
    exclusive_shares = shard_shares.groupBy("doc_id").agg(F.sum("share").alias("share"))
    duplicate_ids = texts.groupBy("doc_id").count().where("count > 1")
    return exclusive_shares.where(
        col("share") > 1 - likeness.threshold + _EPSILON
    ).join(duplicate_ids, "doc_id", "anti")


def _build_postings(
    likeness: SimilarityConfig, shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield postings with each shingle's share of its document's bag. Frequent shingles get one posting, of share 0."""
    for batch in slice_batches(batches, LARGE_SLICE_BYTES):
        bags = likeness.bags(batch["text"])
        distinct, weights = bags.runs()
        order = np.argsort(distinct.values)
        doc_frequencies = np.unique(distinct.values, return_counts=True)[1]
        is_rare = np.repeat(
            doc_frequencies <= _MAX_POSTINGS_PER_SHINGLE, doc_frequencies
        )
        should_emit = is_rare | (concat_ranges(doc_frequencies) == 0)
        shingle_hashes = distinct.values[order[should_emit]]
        row_indices = distinct.rows()[order[should_emit]]
        postings = {
            "shingle": shingle_hashes,
            "doc_id": batch["doc_id"].to_numpy()[row_indices],
            "node": batch["node"].to_numpy()[row_indices],
            "share": is_rare[should_emit]
            * weights[order[should_emit]]
            / bags.lengths[row_indices],
        }
        yield pack_by_shard(assign_shards(shingle_hashes, shards), postings)


def _sum_exclusive_shares(holdings: pa.Table) -> pa.Table:
    postings = pd.DataFrame(
        {
            name: unpack_rows(holdings[name], dtype).values
            for name, dtype in _POSTING_DTYPES.items()
        }
    )
    by_shingle = postings.groupby("shingle")
    is_exclusive = (by_shingle["node"].transform("nunique") == 1) & (
        by_shingle["share"].transform("min") > 0
    )
    return pa.Table.from_pandas(
        postings[is_exclusive].groupby("doc_id", as_index=False)["share"].sum()
    )


def _assign_tiles(members: DataFrame, block_size: int) -> DataFrame:
    """Replicate members so that any two in a group with different nodes share a tile, the block pair (`low`, `high`).

    The blocks of a group's largest node are numbered last and are never paired with each other.
    """
    node_sizes = members.groupBy("group", "node").agg(F.sum("places").alias("places"))
    layouts = node_sizes.groupBy("group").agg(
        F.max(struct("places", "node"))["node"].alias("main"),
        _block_count(F.max("places"), block_size).alias("main_blocks"),
        _block_count(F.sum("places") - F.max("places"), block_size).alias(
            "other_blocks"
        ),
    )
    in_main = col("node") == col("main")
    other_blocks = col("other_blocks")
    doc_hash = xxhash64("doc_id")
    block = when(in_main, other_blocks + pmod(doc_hash, "main_blocks")).otherwise(
        pmod(doc_hash, other_blocks)
    )
    partner_count = when(in_main, other_blocks).otherwise(
        other_blocks + col("main_blocks")
    )
    with_layout = lookup(
        members, layouts.where(other_blocks > 0), ["group"], "inner", spread_by="doc_id"
    )
    replicated = with_layout.withColumn(
        "partner", explode(sequence(lit(0), partner_count - 1))
    )
    return replicated.withColumns(
        {"low": least(block, "partner"), "high": greatest(block, "partner")}
    )


def _block_count(slots: Column, block_size: int) -> Column:
    return ceil(slots / block_size)
