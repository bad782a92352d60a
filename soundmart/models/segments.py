"""Cluster listeners by the genre distribution of their plays."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    expr,
    from_json,
    lit,
    sort_array,
    sqrt,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import StructType

from soundmart.operators.joins import lookup, drop_nulls
from soundmart.operators.ordering import OrderedScan
from soundmart.scratch import materialize

_FEATURES_SCHEMA = StructType().add("features", VectorUDT())


def listener_segments(
    listening: DataFrame, num_segments: int = 8, seed: int = 1
) -> DataFrame:
    """Return each user's k-means `segment` and the `distance` from their profile to that segment's centroid.

    A profile holds each `genre`'s share of the user's `playcount`. Genres are free text, so their cardinality is
    unbounded. Profiles are sparse vectors with one dimension per genre. If there are fewer distinct profiles than
    `num_segments`, each becomes its own segment.
    """
    counts = (
        drop_nulls(listening, "userid")
        .groupBy("userid", "genre")
        .agg(F.sum("playcount").alias("plays"))
    )
    totals = counts.groupBy("userid").agg(F.sum("plays").alias("all_plays"))
    shares = materialize(
        lookup(counts, totals, ["userid"]).selectExpr(
            "userid", "genre", "plays / all_plays AS share"
        )
    )

    if shares.isEmpty():
        return shares.selectExpr("userid", "0 AS segment", "0D AS distance")

    profiles = materialize(
        _build_feature_vectors(shares).sortWithinPartitions("userid")
    )
    model = KMeans(
        k=num_segments,
        seed=seed,
        maxIter=50,
        tol=1e-3,
        solver="row",
        predictionCol="segment",
    ).fit(profiles)
    return _with_distances(
        lookup(
            shares, materialize(model.transform(profiles).drop("features")), ["userid"]
        )
    )


def _build_feature_vectors(shares: DataFrame) -> DataFrame:
    """Build each user's sparse `features` vector by parsing JSON, as Spark has no built-in function to create one."""
    genres = materialize(
        shares.select("genre").distinct().withColumn("order", xxhash64("genre"))
    )
    genre_index = materialize(
        OrderedScan(genres, "order").sum_before(genres, [], axis=lit(1))
    )
    by_user = lookup(shares, genre_index, ["genre"], spread_by="userid").groupBy(
        "userid"
    )
    entries = by_user.agg(
        sort_array(collect_list(struct("axis", "share"))).alias("entries")
    )
    vector = expr(
        f"struct(0 AS type, {genre_index.count()} AS size, entries.axis AS indices, entries.share AS values)"
    )
    parsed = from_json(to_json(struct(vector.alias("features"))), _FEATURES_SCHEMA)
    return entries.select("userid", parsed["features"].alias("features"))


def _with_distances(shares: DataFrame) -> DataFrame:
    """Compute each user's Euclidean distance to their segment's centroid.

    A profile lists only the genres its user played. Every other genre in the segment contributes its squared mean.
    """
    sizes = shares.groupBy("segment").agg(F.round(F.sum("share")).alias("users"))
    centroids = lookup(
        shares.groupBy("segment", "genre").agg(F.sum("share").alias("total")),
        sizes,
        ["segment"],
    )
    centroids = materialize(
        centroids.selectExpr("segment", "genre", "total / users AS mean")
    )

    squared_norm = F.sum(F.pow("mean", 2))
    norms = centroids.groupBy("segment").agg(
        squared_norm.alias("norm"), count("*").alias("segment_genres")
    )
    by_user = lookup(
        shares, centroids, ["segment", "genre"], spread_by="userid"
    ).groupBy("userid", "segment")
    user_stats = by_user.agg(
        F.sum(F.pow(col("share") - col("mean"), 2)).alias("played"),
        squared_norm.alias("covered"),
        count("*").alias("genres"),
    )
    unplayed_term = expr("if(genres = segment_genres, 0, greatest(norm - covered, 0))")
    distance = sqrt(col("played") + unplayed_term).alias("distance")
    return lookup(user_stats, broadcast(norms), ["segment"]).select(
        "userid", "segment", distance
    )
