"""Graph analytics on accounts, fans, artists and tracks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from soundmart.functions.text import normalize_login
from soundmart.operators.graphs import bipartite_pagerank, connected_components
from soundmart.operators.joins import lookup, drop_nulls
from soundmart.operators.overlap import top_k_cooccurrences
from soundmart.scratch import materialize
from soundmart.star.listening import (
    get_distinct_activity,
    filter_known_tracks,
    with_artist,
)


def duplicate_accounts(users: DataFrame) -> DataFrame:
    """Group accounts linked transitively by a shared email or username, using the lowest userid as the group id.

    Each account is linked only to the lowest userid with the same email and the lowest with the same username, rather
    than to every match, so a placeholder address shared by millions of accounts adds at most one edge per account.
    """
    accounts = users.select(
        "userid",
        normalize_login("email").alias("email"),
        normalize_login("username").alias("username"),
    )
    edges = accounts
    for column in ("email", "username"):
        min_user_ids = accounts.groupBy(column).agg(
            F.min("userid").alias(f"by_{column}")
        )
        edges = lookup(edges, min_user_ids, [column], spread_by="userid").drop(column)
    edges = materialize(
        edges.selectExpr(
            "userid", "coalesce(by_email, by_username, userid) AS a", "by_username AS b"
        )
    )

    labelled = lookup(
        edges, connected_components(edges), {"a": "node"}, spread_by="userid"
    )
    labelled = materialize(
        labelled.selectExpr("userid", "coalesce(component, a) AS component")
    )
    groups = labelled.groupBy("component").agg(
        F.min("userid").alias("group_id"), count("*").alias("group_size")
    )
    return lookup(labelled, groups, ["component"], spread_by="userid").drop("component")


def artist_influence_rank(
    likes: DataFrame, tracks: DataFrame, artists: DataFrame
) -> DataFrame:
    """Compute each liked artist's distinct fan count and PageRank score on the bipartite artist-fan graph."""
    artist_likes = with_artist(
        get_distinct_activity(drop_nulls(likes, "userid")), tracks, artists
    )
    edges = artist_likes.selectExpr("artistid AS item", "userid AS member").distinct()
    return bipartite_pagerank(edges).toDF("artistid", "fans", "score")


def tracks_liked_together(
    likes: DataFrame, tracks: DataFrame, k: int = 10, min_shared_fans: int = 2
) -> DataFrame:
    """For each track, return the top `k` other tracks by shared fans. There is no cap on likes per fan."""
    track_likes = filter_known_tracks(
        get_distinct_activity(drop_nulls(likes, "userid")), tracks
    )
    pairs = top_k_cooccurrences(
        track_likes.selectExpr("trackid AS item", "userid AS member").distinct(),
        k,
        min_shared_fans,
    )
    return pairs.selectExpr(
        "item AS trackid", "position", "other AS other_trackid", "shared AS shared_fans"
    )
