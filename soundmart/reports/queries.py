"""Standard reports computed directly from the snapshot in `data_dir`, without loading the star schema first."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from soundmart.defaults import REPORT_END, REPORT_START
from soundmart.operators.joins import drop_nulls
from soundmart.reports import standard
from soundmart.scratch import materialize
from soundmart.sources.snapshot import read_tables
from soundmart.star import dimensions
from soundmart.star.fees import booked_fees, build_user_version_fees
from soundmart.star.listening import (
    get_dated_plays,
    deduplicate_plays,
    get_monthly_activity,
    filter_known_tracks,
    filter_plays_between,
    with_listening_time,
    with_user_version,
)
from soundmart.tables import ARTISTS, PAYMENTS, PLANS, PLAYS, TRACKS, USERS


def monthly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct listeners per month."""
    plays, tracks = read_tables(spark, data_dir, PLAYS, TRACKS)
    return standard.monthly_active_users(
        filter_known_tracks(get_monthly_activity(plays), tracks)
    )


def monthly_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct listener count and listening time in seconds per month."""
    plays, tracks = read_tables(spark, data_dir, PLAYS, TRACKS)
    return standard.monthly_engagement(
        with_listening_time(get_dated_plays(plays), tracks)
    )


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum subscription fees per month."""
    return standard.monthly_revenue(_read_booked_fees(spark, data_dir))


def monthly_revenue_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum subscription fees per month and plan."""
    return standard.monthly_revenue(_read_booked_fees(spark, data_dir), by_plan=True)


def top_tracks(
    spark: SparkSession,
    data_dir: str,
    start: date = REPORT_START,
    end: date = REPORT_END,
    k: int = 10,
) -> DataFrame:
    """Return the `k` most played tracks between the `start` and `end` dates."""
    plays, tracks = read_tables(spark, data_dir, PLAYS, TRACKS)
    return standard.top_tracks(
        deduplicate_plays(filter_plays_between(plays, start, end)), tracks, k
    )


def revenue_by_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute fees to the artists that users played after paying, counting the fee once per play."""
    plays, tracks, artists = read_tables(spark, data_dir, PLAYS, TRACKS, ARTISTS)
    user_versions = materialize(
        build_user_version_fees(*read_tables(spark, data_dir, PAYMENTS, USERS, PLANS))
    )
    paid_plays = with_user_version(
        get_dated_plays(drop_nulls(plays, "userid")), user_versions, "fee", "booked"
    ).filter("booked")
    return standard.revenue_by_artist(paid_plays, tracks, artists)


def plan_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct subscriber count and total fees per plan."""
    plans = dimensions.subscription_plan(*read_tables(spark, data_dir, PLANS))
    return standard.plan_performance(_read_booked_fees(spark, data_dir), plans)


def user_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users by the month of their latest payment, which is the start date of their user dimension row."""
    return standard.user_growth(
        dimensions.build_user_version_keys(
            *read_tables(spark, data_dir, USERS, PAYMENTS)
        )
    )


def first_time_payers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users by the month of their first payment."""
    user_versions = dimensions.build_user_version_keys(
        *read_tables(spark, data_dir, USERS, PAYMENTS)
    )
    return standard.user_growth(user_versions, first_payment=True)


def artist_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum plays per artist name and month."""
    plays, tracks, artists = read_tables(spark, data_dir, PLAYS, TRACKS, ARTISTS)
    return standard.artist_trend(get_dated_plays(plays), tracks, artists)


def _read_booked_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    return booked_fees(*read_tables(spark, data_dir, PAYMENTS, USERS, PLANS))
