"""Approximate queries over the snapshot at `data_dir`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from soundmart.sketches import estimates
from soundmart.sources.snapshot import read_tables
from soundmart.sources.store import create_temp_store
from soundmart.star.listening import (
    get_distinct_activity,
    get_dated_plays,
    get_positive_plays,
    get_monthly_activity,
    with_artist,
    with_listening_time,
)
from soundmart.tables import ARTISTS, PLAYS, TRACKS


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct listeners per day, month, quarter and year from persisted daily sketches."""
    sketches = estimates.update_daily_listeners(
        create_temp_store(spark), *read_tables(spark, data_dir, PLAYS)
    )
    return estimates.listeners_by_period(sketches)


def approx_artist_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each artist's distinct monthly listeners."""
    plays, tracks, artists = read_tables(spark, data_dir, PLAYS, TRACKS, ARTISTS)
    return estimates.artist_reach(
        with_artist(get_monthly_activity(plays), tracks, artists)
    )


def approx_heavy_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which tracks account for at least 0.5% of a month's listening records."""
    return estimates.find_heavy_hitter_tracks(
        get_dated_plays(*read_tables(spark, data_dir, PLAYS))
    )


def approx_listening_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of monthly listening time per user."""
    plays, tracks = read_tables(spark, data_dir, PLAYS, TRACKS)
    return estimates.listening_quantiles(
        with_listening_time(get_positive_plays(plays), tracks)
    )


def approx_similar_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of artists with high listener overlap."""
    plays, tracks, artists = read_tables(spark, data_dir, PLAYS, TRACKS, ARTISTS)
    return estimates.similar_artists(
        with_artist(get_distinct_activity(plays), tracks, artists)
    )
