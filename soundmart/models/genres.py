"""Infer each artist's genre from a weighted vote of its listeners.

Each listener votes for their top genre, weighted by its share of the artists they play. Large genres are down-weighted,
as they would otherwise always win. All counts are leave-one-out, so an artist's stored genre never leaks into its own
prediction, and a mismatch is independent evidence that the stored genre may be wrong.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    equal_null,
    isnotnull,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from soundmart.operators.joins import lookup, drop_nulls
from soundmart.operators.ordering import top_k
from soundmart.scratch import materialize
from soundmart.star.listening import with_artist_genre


def infer_genres(listening: DataFrame, artists: DataFrame) -> DataFrame:
    """Return the stored `genre`, `predicted_genre` and `confidence` (vote share) for each `artistid` in `listening`.

    If an artist's listeners play no one else, fall back to the other artists' most common genre, with confidence 0.
    """
    pairs = drop_nulls(listening, "userid").select("userid", "artistid").distinct()
    user_artists = materialize(with_artist_genre(pairs, artists, "userid"))
    artist_stats = materialize(
        user_artists.groupBy("artistid", "genre").agg(count("*").alias("audience"))
    )
    by_genre = drop_nulls(artist_stats, "genre").groupBy("genre")
    genre_stats = by_genre.agg(
        count("*").alias("count"), F.sum("audience").alias("reach")
    )

    fallback_genres = (
        genre_stats.orderBy(desc("count"), "genre").limit(2).agg(_collect_top_genres())
    )
    predictions = artist_stats.join(
        _select_top_genres(
            _compute_genre_votes(user_artists), artist_stats, genre_stats
        ),
        "artistid",
        "left",
    )
    return predictions.withColumn("leaders", fallback_genres.scalar()).select(
        "artistid",
        "genre",
        coalesce("winner", _leave_one_out_top_genre().genre).alias("predicted_genre"),
        zeroifnull("confidence").alias("confidence"),
    )


def _compute_genre_votes(user_artists: DataFrame) -> DataFrame:
    """Sum the listeners' `votes` per artist and `candidate` genre."""
    counts = materialize(
        drop_nulls(user_artists, "genre").groupBy("userid", "genre").count()
    )
    top_genres = (
        top_k(counts, ["userid"], [desc("count"), "genre"], 2)
        .groupBy("userid")
        .agg(_collect_top_genres())
    )
    user_stats = top_genres.join(
        counts.groupBy("userid").agg(F.sum("count").alias("followed")), "userid"
    )

    num_other_artists = col("followed") - isnotnull("genre").cast("int")
    user_votes = lookup(
        user_artists, user_stats, ["userid"], "inner", spread_by="artistid"
    )
    user_votes = user_votes.withColumn("choice", _leave_one_out_top_genre())
    by_candidate = user_votes.groupBy(
        "artistid", col("choice.genre").alias("candidate")
    )
    return by_candidate.agg(
        F.sum(try_divide(-col("choice.minus_count"), num_other_artists)).alias("votes")
    ).filter("votes > 0")


def _select_top_genres(
    votes: DataFrame, artist_stats: DataFrame, genre_stats: DataFrame
) -> DataFrame:
    """Select each artist's top genre (`winner`) and its `confidence`.

    Weights are cast to single precision so that summation order does not affect tie-breaking.
    """
    own_reach = when(equal_null("candidate", "genre"), col("audience")).otherwise(0)
    weight = (col("votes") / sqrt(col("reach") - own_reach)).cast("float")
    weighted = lookup(
        votes.join(artist_stats, "artistid"), genre_stats, {"candidate": "genre"}
    ).withColumn("weight", weight)
    return weighted.groupBy("artistid").agg(
        F.min(struct(-col("weight"), "candidate")).candidate.alias("winner"),
        (F.max("weight") / F.sum("weight")).alias("confidence"),
    )


def _collect_top_genres() -> Column:
    return collect_list(struct("count", "genre")).alias("leaders")


def _leave_one_out_top_genre() -> Column:
    """Return the top genre of the two `leaders` after excluding the row's own artist from its genre's count.

    Counts are negated so that the minimum struct is the most frequent genre, with ties broken by name.
    """

    def exclude_current_artist(entry: Column) -> Column:
        negated_count = equal_null(entry.genre, "genre").cast("int") - entry["count"]
        return struct(negated_count.alias("minus_count"), entry.genre.alias("genre"))

    return array_min(transform("leaders", exclude_current_artist))
