"""Queries that build each star schema table directly from the snapshot in `data_dir`."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from soundmart.defaults import AS_OF
from soundmart.sources.snapshot import read_tables
from soundmart.star import calendar, dimensions, facts, payers
from soundmart.star.fees import booked_fees
from soundmart.tables import ALBUMS, ARTISTS, PAYMENTS, PLANS, PLAYS, TRACKS, USERS


def first_and_latest_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payer's first and latest payment date, last amount and last plan."""
    return payers.summarize_payments(*read_tables(spark, data_dir, PAYMENTS))


def paid_through(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return the period covered by each payer's last amount, including for accounts that no longer exist."""
    payments, plans = read_tables(spark, data_dir, PAYMENTS, PLANS)
    return payers.compute_paid_periods(
        payers.summarize_payments(payments), plans, as_of
    )


def dim_user(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Build the user dimension: every user, with the period covered by their latest payment."""
    return dimensions.dim_user(
        *read_tables(spark, data_dir, USERS, PAYMENTS, PLANS), as_of
    )


def dim_user_history(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Build the user history dimension, with one version per user and payment date."""
    return dimensions.dim_user_history(
        *read_tables(spark, data_dir, USERS, PAYMENTS, PLANS), as_of
    )


def dim_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the artist dimension."""
    return dimensions.dim_artist(*read_tables(spark, data_dir, ARTISTS))


def dim_album(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the album dimension."""
    return dimensions.dim_album(*read_tables(spark, data_dir, ALBUMS))


def dim_track(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the track dimension."""
    return dimensions.dim_track(*read_tables(spark, data_dir, TRACKS))


def subscription_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the subscription plan dimension."""
    return dimensions.subscription_plan(*read_tables(spark, data_dir, PLANS))


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension, with one row per day from the earliest track release to the latest."""
    (tracks,) = read_tables(spark, data_dir, TRACKS)
    return calendar.dim_time(calendar.select_dates(tracks, "releasedate"))


def fact_streaming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the streaming fact table, with each track's lifetime play count and listening time in seconds."""
    return facts.fact_streaming(*read_tables(spark, data_dir, TRACKS))


def fact_subscription(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Build the subscription fact table, with a one-month period and its fee for each payment."""
    payments, users, plans, tracks = read_tables(
        spark, data_dir, PAYMENTS, USERS, PLANS, TRACKS
    )
    return facts.fact_subscription(
        booked_fees(payments, users, plans),
        calendar.earliest_release_date(tracks),
        as_of,
    )


def fact_subscription_exact(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return subscription periods that match a user version on `startdate`, `enddate` and `iscurrent`."""
    subscriptions = fact_subscription(spark, data_dir, as_of)
    return facts.filter_matching_user_versions(
        subscriptions, dim_user_history(spark, data_dir, as_of)
    )


def fact_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the plays fact table, linking each play to its date and the user version in effect on that date."""
    plays, tracks, users, payments = read_tables(
        spark, data_dir, PLAYS, TRACKS, USERS, PAYMENTS
    )
    return facts.fact_plays(
        plays,
        tracks,
        dimensions.build_user_version_keys(users, payments),
        calendar.earliest_release_date(tracks),
    )
