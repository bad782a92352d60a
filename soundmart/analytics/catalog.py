"""Track, album and artist metrics. `valid_plays` contains deduplicated plays with a date and a positive play count."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    isnotnull,
    isnull,
    lit,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from soundmart.functions.aggregates import max_columns, sum_or_zero, sum_columns
from soundmart.functions.dates import week_start, year_and_month
from soundmart.operators.joins import lookup, union_all, drop_nulls
from soundmart.operators.ordering import top_k
from soundmart.scratch import materialize
from soundmart.star.listening import (
    deduplicate_plays,
    join_tracks,
    filter_known_tracks,
    with_genre,
)

LAUNCH_DAYS = 28
RECENT_DAYS = 548


def weekly_genre_charts(
    valid_plays: DataFrame, tracks: DataFrame, artists: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top `k` tracks by plays per genre and week (starting Monday), with the previous week's position."""
    by_week = valid_plays.groupBy(week_start("playdate").alias("week_start"), "trackid")
    totals = with_genre(
        by_week.agg(F.sum("playcount").alias("totalplays")), tracks, artists
    )
    charts = top_k(totals, ["week_start", "genre"], [desc("totalplays"), "trackid"], k)
    previous_week_window = (
        Window.partitionBy("trackid")
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    previous_position = (
        F.min("position").over(previous_week_window).alias("previous_position")
    )
    return charts.select(
        "week_start", "genre", "position", "trackid", "totalplays", previous_position
    )


def album_performance(
    albums: DataFrame, tracks: DataFrame, valid_plays: DataFrame, likes: DataFrame
) -> DataFrame:
    """Count each album's tracks, total plays, plays in its first four weeks, distinct listeners and distinct fans."""
    releases = albums.select("albumid", "releasedate")
    album_tracks = lookup(
        tracks.select("trackid", "albumid"),
        releases,
        ["albumid"],
        "inner",
        spread_by="trackid",
    )
    events = union_all([valid_plays, likes.withColumn("liked", lit(True))]).withColumn(
        "id", coalesce("playid", "likeid")
    )
    in_launch_period = datediff("playdate", "releasedate").between(0, LAUNCH_DAYS - 1)
    by_user = lookup(
        events, materialize(album_tracks), ["trackid"], "inner", spread_by="id"
    ).groupBy("albumid", "userid")
    per_user = by_user.agg(
        F.sum("playcount").alias("totalplays"),
        F.sum(when(in_launch_period, col("playcount"))).alias("launch_plays"),
        *max_columns("liked"),
    )
    has_user_id = isnotnull("userid")
    measures = per_user.groupBy("albumid").agg(
        *sum_columns("totalplays", "launch_plays"),
        count_if(has_user_id & isnotnull("totalplays")).alias("listeners"),
        count_if(has_user_id & col("liked")).alias("fans"),
    )
    return (
        albums.select("albumid", "title", "releasedate")
        .join(
            tracks.groupBy("albumid").agg(count("*").alias("track_count")),
            "albumid",
            "left",
        )
        .join(measures, "albumid", "left")
        .fillna(0)
        .withColumn("launch_plays", when(isnotnull("releasedate"), col("launch_plays")))
        .drop("releasedate")
    )


def track_like_conversion(
    tracks: DataFrame, plays: DataFrame, likes: DataFrame
) -> DataFrame:
    """Compute each track's distinct listeners and likers, and the share of listeners who also liked it."""
    play_events = plays.filter("playcount > 0").withColumn("listened", lit(True))
    events = drop_nulls(
        union_all([play_events, likes.withColumn("liked", lit(True))]), "userid"
    )
    per_user = events.groupBy("trackid", "userid").agg(
        *max_columns("listened", "liked")
    )
    counts = per_user.groupBy("trackid").agg(
        count("listened").alias("listeners"),
        count("liked").alias("likers"),
        count_if(col("listened") & col("liked")).alias("listening_likers"),
    )
    report = tracks.select("trackid").join(counts, "trackid", "left").fillna(0)
    return report.withColumn("like_rate", try_divide("listening_likers", "listeners"))


def catalog_age_mix(valid_plays: DataFrame, tracks: DataFrame) -> DataFrame:
    """Break down monthly plays by track age on the play date: unreleased, launch, recent, older or undated."""
    age_days = datediff("playdate", "releasedate")
    bands = {
        "unreleased": age_days < 0,
        "launch": age_days.between(0, LAUNCH_DAYS - 1),
        "recent": age_days.between(LAUNCH_DAYS, RECENT_DAYS - 1),
        "older": age_days >= RECENT_DAYS,
        "undated": isnull(age_days),
    }
    plays_with_release_date = join_tracks(
        valid_plays, tracks.select("trackid", "releasedate")
    )
    measures = (
        sum_or_zero(when(band, col("playcount"))).alias(f"{name}_plays")
        for name, band in bands.items()
    )
    return plays_with_release_date.groupBy(*year_and_month("playdate")).agg(*measures)


def artist_concentration(valid_plays: DataFrame) -> DataFrame:
    """Compute the top artist's share of plays and the Gini coefficient per month, over the artists played that month.

    Artists with equal play counts are grouped into one row before ranking. A month with n plays has fewer than
    sqrt(2n) distinct play counts, which bounds the window partition size.
    """
    per_artist = valid_plays.groupBy(*year_and_month("playdate"), "artistid").agg(
        F.sum("playcount").alias("plays")
    )
    histogram = per_artist.groupBy("year", "month", "plays").agg(
        count("*").alias("tied")
    )
    plays, num_tied = col("plays"), col("tied")
    mean_rank = (
        F.sum(num_tied).over(Window.partitionBy("year", "month").orderBy("plays"))
        - (num_tied - 1) / 2
    )

    num_artists = F.sum(num_tied)
    total_plays = F.sum(plays * num_tied)
    gini = (
        2 * F.sum(col("mean_rank") * plays * num_tied) / total_plays - num_artists - 1
    ) / num_artists
    by_month = histogram.withColumn("mean_rank", mean_rank).groupBy("year", "month")
    return by_month.agg(
        num_artists.alias("artists"),
        total_plays.alias("totalplays"),
        (F.max(plays) / total_plays).alias("leader_share"),
        gini.alias("gini"),
    )


def detect_play_spikes(
    plays: DataFrame,
    tracks: DataFrame,
    min_plays: int = 100,
    factor: int = 10,
    lookback_days: int = 28,
) -> DataFrame:
    """Return days when a known track reaches `min_plays` and `factor` times its daily mean over the prior `lookback_days`.

    A spike with few `listeners` suggests fake plays, while many suggest a viral track. Duplicate records can only
    increase a total, so a cheap sum over the raw `plays` prunes most tracks before deduplication and exact aggregation.
    """
    filtered_plays = plays.filter("playdate IS NOT NULL AND playcount > 0")
    upper_bounds = filtered_plays.groupBy("trackid", "playdate").agg(
        *sum_columns("playcount")
    )
    candidate_days = upper_bounds.filter(col("playcount") >= min_plays)
    candidate_tracks = materialize(
        tracks.select("trackid").join(candidate_days, "trackid", "semi")
    )

    by_day = deduplicate_plays(
        filter_known_tracks(filtered_plays, candidate_tracks)
    ).groupBy("trackid", "playdate")
    daily = by_day.agg(
        F.sum("playcount").alias("totalplays"),
        count_distinct("userid").alias("listeners"),
    )
    lookback_window = (
        Window.partitionBy("trackid")
        .orderBy(unix_date("playdate"))
        .rangeBetween(-lookback_days, -1)
    )
    prior_plays = zeroifnull(F.sum("totalplays").over(lookback_window)).alias(
        "prior_plays"
    )
    total_plays = col("totalplays")
    is_spike = (total_plays >= min_plays) & (
        total_plays * lookback_days >= col("prior_plays") * factor
    )
    return daily.select(
        "trackid", "playdate", "totalplays", prior_plays, "listeners"
    ).filter(is_spike)
