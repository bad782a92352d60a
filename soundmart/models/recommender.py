"""Recommend tracks that a listener has not played yet.

A listener's first track by an artist counts as a discovery, and each further one as a return to that artist. The model
treats their next new track as a mixture of these past choices: a discovery from the whole catalogue, or a return to one
of their artists. In both cases, a track's probability is proportional to its listener count.

Each artist therefore defines a candidate pool ranked by popularity, as does the catalogue. A listener's top `k`
unplayed tracks rank within the first `k` + (tracks already played) of their pools. The top `k` is therefore exact, and
needs a fixed number of candidates per play instead of a score for every user-track pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, isnull, least, lit, when, zeroifnull

from soundmart.operators.joins import lookup, union_all, drop_nulls
from soundmart.operators.ordering import OrderedScan, explode_sequence, top_k
from soundmart.scratch import materialize

_POOL_KEYS = ["is_artist", "shelf"]


def recommend_tracks(listening: DataFrame, k: int = 10) -> DataFrame:
    """Return each user's top `k` unplayed tracks among those in `listening` (`userid`, `trackid`, `artistid`)."""
    interactions = materialize(
        listening.select("userid", "trackid", "artistid").distinct()
    )
    pools = _build_candidate_pools(interactions)
    user_pools = materialize(
        _score_user_pools(interactions, pools).withColumn(
            "depth", least("length", col("known") + k)
        )
    )

    ranks = explode_sequence(
        user_pools.select("userid", *_POOL_KEYS, "chance_per_listener", "depth"),
        "depth",
        "place",
    )
    score = F.max(col("chance_per_listener") * col("listeners")).alias("score")
    # The join is skewed: every user matches the top ranks of the catalogue pool.
    candidates = lookup(ranks, pools, [*_POOL_KEYS, "place"], spread_by="userid")
    unplayed = (
        candidates.groupBy("userid", "trackid")
        .agg(score)
        .join(interactions, ["userid", "trackid"], "anti")
    )
    return top_k(unplayed, ["userid"], [desc("score"), "trackid"], k).select(
        "userid", "position", "trackid", "score"
    )


def _build_candidate_pools(interactions: DataFrame) -> DataFrame:
    """Return each track's `listeners` count and its popularity rank (`place`) in the catalogue and artist pools."""
    popularity = materialize(
        interactions.groupBy("trackid", "artistid").agg(count("*").alias("listeners"))
    )
    with_sort_key = popularity.withColumn("obscurity", -col("listeners"))
    pools = union_all(
        [_with_catalogue_pool(with_sort_key), _with_artist_pool(with_sort_key)]
    )
    ranked = OrderedScan(with_sort_key, "obscurity", "trackid").number(
        pools, _POOL_KEYS, "place"
    )
    return materialize(ranked.select(*_POOL_KEYS, "place", "trackid", "listeners"))


def _score_user_pools(interactions: DataFrame, pools: DataFrame) -> DataFrame:
    """Return each user's pools with their size (`length`), played track count (`known`) and `chance_per_listener`.

    A track's probability is `chance_per_listener` times its listener count. In an artist pool, this includes both the
    return and the discovery probability.
    """
    user_artists = interactions.groupBy("userid", "artistid").agg(
        count("*").alias("known")
    )
    user_artists = materialize(
        user_artists.withColumn(
            "returns", when(isnull("artistid"), 0).otherwise(col("known") - 1)
        )
    )
    user_totals = user_artists.groupBy("userid").agg(
        F.sum("known").alias("choices"), F.sum("returns").alias("all_returns")
    )
    pool_stats = pools.groupBy(_POOL_KEYS).agg(
        count("*").alias("length"), F.sum("listeners").alias("weight")
    )

    artist_pools = lookup(
        _with_artist_pool(user_artists.filter("returns > 0")),
        user_totals,
        ["userid"],
        spread_by="artistid",
    )
    artist_pools = lookup(artist_pools, pool_stats, _POOL_KEYS, spread_by="userid")
    catalogue_stats = pool_stats.filter("NOT is_artist")
    catalogue_size, catalogue_weight = (
        catalogue_stats.agg(F.max(name)).scalar() for name in ("length", "weight")
    )
    catalogue_pools = _with_catalogue_pool(user_totals).withColumns(
        {"known": col("choices"), "length": catalogue_size}
    )
    return_score = zeroifnull(col("returns") / col("weight"))
    discovery_score = (col("choices") - col("all_returns")) / catalogue_weight
    user_pools = union_all([artist_pools, catalogue_pools])
    return user_pools.withColumn(
        "chance_per_listener", (return_score + discovery_score) / col("choices")
    )


def _with_catalogue_pool(df: DataFrame) -> DataFrame:
    return df.withColumns({"is_artist": lit(False), "shelf": lit(0).cast("bigint")})


def _with_artist_pool(df: DataFrame) -> DataFrame:
    return drop_nulls(df, "artistid").withColumns(
        {"is_artist": lit(True), "shelf": col("artistid")}
    )
