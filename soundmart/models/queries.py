"""Train and run the models on the snapshot in `data_dir`. The default dates hold out its last months as a test set."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from soundmart.models import churn, forecast, genres, recommender, segments
from soundmart.sources.snapshot import read_tables
from soundmart.star.listening import (
    get_distinct_activity,
    deduplicate_plays,
    join_tracks,
    with_artist,
    with_genre,
)
from soundmart.tables import ARTISTS, PAYMENTS, PLANS, PLAYS, TRACKS


def recommend_tracks(
    spark: SparkSession, data_dir: str, before: date = date(2024, 1, 1)
) -> DataFrame:
    """Recommend ten unplayed tracks per listener, based on plays earlier than the cutoff date `before`."""
    plays, tracks = read_tables(spark, data_dir, PLAYS, TRACKS)
    training_plays = plays.filter("userid IS NOT NULL AND playcount > 0").filter(
        col("playdate") < before
    )
    listening = join_tracks(
        get_distinct_activity(training_plays), tracks.select("trackid", "artistid")
    )
    return recommender.recommend_tracks(listening)


def predict_payer_churn(
    spark: SparkSession, data_dir: str, month: date = date(2023, 12, 1)
) -> DataFrame:
    """Return the predicted risk and actual outcome of churn over the next two months for each payer in `month`."""
    payments, plays, plans = read_tables(spark, data_dir, PAYMENTS, PLAYS, PLANS)
    return churn.churned(payments, month).join(
        churn.predict_churn_risk(payments, plays, plans, month), "user_id"
    )


def listener_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster listeners into eight segments by genre distribution."""
    plays, tracks, artists = read_tables(spark, data_dir, PLAYS, TRACKS, ARTISTS)
    valid_plays = deduplicate_plays(
        plays.filter("userid IS NOT NULL AND playcount > 0")
    )
    return segments.listener_segments(with_genre(valid_plays, tracks, artists))


def forecast_daily_listeners(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2024, 2, 1),
    last: date = date(2024, 2, 29),
) -> DataFrame:
    """Return each genre's forecast and actual daily listeners from `first` to `last`."""
    plays, tracks, artists = read_tables(spark, data_dir, PLAYS, TRACKS, ARTISTS)
    listening = with_genre(get_distinct_activity(plays, "playdate"), tracks, artists)
    return forecast.forecast_daily_listeners(listening, first, last)


def infer_artist_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's stored genre and the genre inferred from its listeners."""
    plays, tracks, artists = read_tables(spark, data_dir, PLAYS, TRACKS, ARTISTS)
    return genres.infer_genres(
        with_artist(get_distinct_activity(plays), tracks, artists), artists
    )
