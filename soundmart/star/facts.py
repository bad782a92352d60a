"""The three fact tables: lifetime totals per track, one subscription month per payment, and one row per play."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, coalesce, col, isnull, when, zeroifnull

from soundmart.functions.durations import listening_time
from soundmart.operators.joins import lookup
from soundmart.star.calendar import date_id
from soundmart.star.listening import (
    get_dated_plays,
    find_hot_users_and_tracks,
    get_track_durations,
    with_listening_time,
    with_user_version,
)
from soundmart.tables import FACT_SUBSCRIPTION


def fact_streaming(tracks: DataFrame) -> DataFrame:
    """Return each track's lifetime play count and listening time in seconds."""
    durations = get_track_durations(tracks, "playcount")
    return durations.select(
        "trackid", "playcount", listening_time().alias("listeningtime")
    )


def add_plays(fact: DataFrame, plays: DataFrame, tracks: DataFrame) -> DataFrame:
    """Add the play counts from `plays`, which must already be deduplicated, to the `fact_streaming` totals."""
    increments = plays.groupBy("trackid").agg(F.sum("playcount").alias("added"))
    return (
        fact.join(increments, "trackid", "left")
        .join(get_track_durations(tracks), "trackid", "left")
        .withColumn(
            "playcount", coalesce(zeroifnull("playcount") + col("added"), "playcount")
        )
        .withColumn(
            "listeningtime",
            when(isnull("added"), col("listeningtime")).otherwise(listening_time()),
        )
        .select(fact.columns)
    )


def fact_subscription(fees: DataFrame, origin: Column, as_of: date) -> DataFrame:
    """Build a one-month period for each booked fee. Unlike in `dim_user`, the end date is exclusive for `iscurrent`."""
    end_date = add_months("startdate", 1)
    periods = fees.withColumns(
        {
            "enddate": end_date,
            "iscurrent": end_date > as_of,
            "dateid": date_id("startdate", origin),
        }
    )
    return periods.select(FACT_SUBSCRIPTION.columns)


def filter_matching_user_versions(
    subscriptions: DataFrame, versions: DataFrame
) -> DataFrame:
    """Return the `fact_subscription` rows whose one-month period exactly matches a user version's paid period."""
    join_keys = ["userid", "startdate", "enddate", "iscurrent"]
    return lookup(subscriptions, versions, join_keys, "semi", spread_by="payment_id")


def fact_plays(
    plays: DataFrame, tracks: DataFrame, versions: DataFrame, origin: Column
) -> DataFrame:
    """Build one row per dated play of a known track, with its `dateid` and the user version effective on that date."""
    hot_keys = find_hot_users_and_tracks(plays)
    enriched = with_user_version(
        with_listening_time(get_dated_plays(plays), tracks, hot=hot_keys),
        versions,
        hot=hot_keys,
    )
    dateid = date_id("playdate", origin).alias("dateid")
    return enriched.select(
        "playid", "userid", "startdate", "trackid", dateid, "playcount", "listeningtime"
    )
