"""Item co-occurrence counts over distinct (`item`, `member`) links.

Pair generation is quadratic in a member's item count, so a single account linked to much of the catalogue would
dominate the cost. These heavy members are excluded from pair generation and counted separately.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    first,
    greatest,
    least,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from soundmart.functions.aggregates import sum_columns
from soundmart.operators.joins import lookup
from soundmart.operators.ordering import top_k
from soundmart.scratch import materialize
from soundmart.session import shuffle_partitions

# A member is heavy when it has more items than this.
LIGHT_LIMIT = 500

# Maximum number of heavy members in an item's signature. The rest use tiled pair generation, like light members.
SIGNATURE_LIMIT = 1024

TILE_SIDE = 256


def count_cooccurrences(links: DataFrame) -> DataFrame:
    """Count the `shared` members of each co-occurring pair, where `item` < `other`.

    A member's items are hashed into chunks, and each pair of chunks forms a tile. This limits each array to about one
    chunk of items and distributes a member's tiles across all tasks.
    """
    chunk_counts = links.groupBy("member").count().filter("count > 1")
    chunk_counts = chunk_counts.select(
        "member", ceil(col("count") / TILE_SIDE).alias("chunks")
    )
    tile_sides = (
        lookup(links, chunk_counts, ["member"], "inner")
        .groupBy("member", "chunks", pmod(xxhash64("item"), "chunks").alias("chunk"))
        .agg(collect_list("item").alias("items"))
        .selectExpr(
            "member", "chunk", "items", "explode(sequence(0, chunks - 1)) AS facing"
        )
        .withColumns(
            {"low": least("chunk", "facing"), "high": greatest("chunk", "facing")}
        )
    )
    tiles = (
        tile_sides.repartition(
            shuffle_partitions(links.sparkSession), "member", "low", "high"
        )
        .groupBy("member", "low", "high")
        .agg(_chunk_items("low").alias("rows"), _chunk_items("high").alias("columns"))
    )
    pairs = (
        tiles.selectExpr("low = high AS diagonal", "columns", "explode(rows) AS a")
        .selectExpr("diagonal", "a", "explode(columns) AS b")
        .filter("a < b OR NOT diagonal")
        .selectExpr("least(a, b) AS item", "greatest(a, b) AS other")
    )
    return pairs.groupBy("item", "other").agg(count("*").alias("shared"))


def top_k_cooccurrences(
    links: DataFrame, k: int, min_shared: int, light_limit: int = LIGHT_LIMIT
) -> DataFrame:
    """Return the exact top `k` `other` items per `item` by `shared` member count, breaking ties by lowest id.

    Light members are counted by pair generation. An item's heavy members form its signature, and the overlap of two
    signatures is added to the pair's count. Pairs sharing only heavy members come from `_top_candidates_by_signature`.
    """
    links = materialize(links)
    degrees = links.groupBy("member").count().filter(col("count") > light_limit)
    heavy_members = materialize(
        degrees.orderBy(desc("count"), "member").limit(SIGNATURE_LIMIT)
    )
    pairs = _symmetrize_pairs(
        count_cooccurrences(lookup(links, heavy_members, ["member"], "anti"))
    )

    if not heavy_members.isEmpty():
        signature = sort_array(
            collect_list(struct("count", "member")), asc=False
        ).member.alias("signature")
        signatures = materialize(
            lookup(links, heavy_members, ["member"], "inner")
            .groupBy("item")
            .agg(signature)
        )
        candidates = pairs.unionByName(
            _top_candidates_by_signature(signatures, k, min_shared).withColumn(
                "shared", lit(0)
            )
        )
        light_counts = candidates.groupBy("item", "other").agg(*sum_columns("shared"))
        pairs = _with_overlap(light_counts, signatures).selectExpr(
            "item", "other", "shared + overlap AS shared"
        )

    return top_k(
        pairs.filter(col("shared") >= min_shared),
        ["item"],
        [desc("shared"), "other"],
        k,
    )


def _chunk_items(chunk_col: str) -> Column:
    """Return the items in one of a tile's two chunks, or null if that chunk is empty."""
    return first(when(col("chunk") == col(chunk_col), col("items")), ignorenulls=True)


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr(
        "stack(2, item, other, other, item) AS (item, other)", "shared"
    )


def _with_overlap(pairs: DataFrame, signatures: DataFrame) -> DataFrame:
    pairs = lookup(pairs, signatures.selectExpr("item", "signature AS ours"), ["item"])
    pairs = lookup(
        pairs, signatures.selectExpr("item AS other", "signature AS theirs"), ["other"]
    )
    overlap = zeroifnull(array_size(array_intersect("ours", "theirs")))
    return pairs.withColumn("overlap", overlap).drop("ours", "theirs")


def _top_candidates_by_signature(
    signatures: DataFrame, k: int, min_shared: int
) -> DataFrame:
    """Return the top `other` candidates per `item`, counting only heavy members.

    Light members can only increase these counts, so no other item can reach the top `k` without sharing a light member.
    Items with the same signature form an equivalence class, which is represented by its lowest id and contributes only
    its `k` + 1 lowest ids as candidates. Prefix filtering keeps the heaviest members out of pair generation: two
    classes that share `min_shared` members still share one after each drops its `min_shared` - 1 heaviest.
    """
    classes = materialize(
        signatures.groupBy("signature").agg(F.min("item").alias("item"))
    )
    classes = classes.filter(array_size("signature") >= min_shared)
    class_map = lookup(
        signatures, classes.withColumnRenamed("item", "class"), ["signature"], "inner"
    ).drop("signature")

    prefixes = classes.select(
        "item",
        explode(F.slice("signature", min_shared, SIGNATURE_LIMIT)).alias("member"),
    )
    class_pairs = (
        _symmetrize_pairs(count_cooccurrences(prefixes))
        .drop("shared")
        .union(classes.select("item", "item"))
    )
    top_classes = top_k(
        _with_overlap(class_pairs, classes), ["item"], [desc("overlap"), "other"], k + 1
    )

    top_ids = (
        top_k(class_map, ["class"], ["item"], k + 1)
        .groupBy("class")
        .agg(collect_list("item").alias("offers"))
    )
    candidates = lookup(top_classes, top_ids, {"other": "class"})
    candidates = candidates.selectExpr(
        "item AS class", "overlap", "explode(offers) AS other"
    )
    top_candidates = top_k(
        candidates, ["class"], [desc("overlap"), "other"], k + 1
    ).select("class", "other")
    return (
        lookup(class_map, top_candidates, ["class"], "inner")
        .filter("item != other")
        .drop("class")
    )
