"""The user, catalogue and plan dimensions. Passwords are never copied from the operational tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from soundmart.operators.joins import drop_nulls
from soundmart.schema import Table
from soundmart.sources.base import Source
from soundmart.star.payers import (
    compute_paid_periods,
    summarize_payments,
    build_payment_summary_history,
)
from soundmart.tables import (
    ALBUMS,
    ARTISTS,
    DIM_ALBUM,
    DIM_ARTIST,
    DIM_PLAN,
    DIM_TRACK,
    DIM_USER,
    PLANS,
    TRACKS,
)


def dim_user(
    users: DataFrame, payments: DataFrame, plans: DataFrame, as_of: date
) -> DataFrame:
    """Build one row per user with the period starting at their latest payment. Dates are null if they never paid."""
    periods = compute_paid_periods(summarize_payments(payments), plans, as_of)
    return (
        users.join(periods, "userid", "left")
        .fillna({"iscurrent": False})
        .select(DIM_USER.columns)
    )


def dim_user_history(
    users: DataFrame, payments: DataFrame, plans: DataFrame, as_of: date
) -> DataFrame:
    """Build one version per user and payment date, matching the history that daily `dim_user` loads would produce."""
    periods = compute_paid_periods(
        build_payment_summary_history(payments), plans, as_of
    )
    return periods.join(users, "userid").select(DIM_USER.columns)


def build_user_version_keys(users: DataFrame, payments: DataFrame) -> DataFrame:
    """Build only the keys of `dim_user_history`, for facts computed without a persisted star schema."""
    version_keys = (
        drop_nulls(payments, "date")
        .selectExpr("user_id AS userid", "date AS startdate")
        .distinct()
    )
    return version_keys.join(users, "userid", "semi")


def dim_artist(artists: DataFrame) -> DataFrame:
    """Build the artist dimension from the source rows, unchanged."""
    return artists.select(DIM_ARTIST.columns)


def dim_album(albums: DataFrame) -> DataFrame:
    """Build the album dimension, dropping the artist and genre columns."""
    return albums.select(DIM_ALBUM.columns)


def dim_track(tracks: DataFrame) -> DataFrame:
    """Build the track dimension, keeping the artist key so plays can be joined to `dim_artist`."""
    return tracks.select(DIM_TRACK.columns)


def subscription_plan(plans: DataFrame) -> DataFrame:
    """Build the plan dimension from plan IDs and names. Prices are stored in the fact tables."""
    return plans.selectExpr("subscription_plan_id AS subscriptionplanid", "name")


def build_one_to_one_dimensions(source: Source) -> dict[Table, DataFrame]:
    """Build the four dimensions whose rows map one-to-one to those of an operational table."""
    return {
        DIM_ARTIST: dim_artist(source.read(ARTISTS)),
        DIM_ALBUM: dim_album(source.read(ALBUMS)),
        DIM_TRACK: dim_track(source.read(TRACKS)),
        DIM_PLAN: subscription_plan(source.read(PLANS)),
    }
