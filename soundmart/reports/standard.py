"""Standard reports. They run on either the stored star schema or a raw snapshot, as both provide the same inputs:

- `listening`: one row per play of a known track, with `userid`, `trackid`, `playdate`, `playcount`, `listeningtime`
- `fees`: one row per booked payment, with `userid`, `startdate`, `subscriptionplanid`, `monthlyfee`

Months without activity are omitted. Nulls sort as the greatest value, matching the operational database.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    count,
    count_distinct,
    desc_nulls_first,
)

from soundmart.functions.aggregates import money_sum, sum_columns
from soundmart.functions.dates import month_start, year_and_month
from soundmart.operators.joins import drop_nulls
from soundmart.star.listening import join_tracks


def monthly_active_users(listening: DataFrame) -> DataFrame:
    """Count distinct listeners per month. Duplicate plays do not affect the result."""
    return listening.groupBy(*year_and_month("playdate")).agg(
        count_distinct("userid").alias("monthlyactiveusers")
    )


def monthly_engagement(listening: DataFrame) -> DataFrame:
    """Count distinct listeners and sum seconds listened per month. Anonymous plays count only toward the time."""
    per_user = listening.groupBy(month_start("playdate").alias("start"), "userid").agg(
        *sum_columns("listeningtime")
    )
    report = per_user.groupBy(*year_and_month("start")).agg(
        count("userid").alias("activeusers"),
        F.sum("listeningtime").alias("totallisteningtime"),
    )
    return report.orderBy("year", "month")


def monthly_revenue(fees: DataFrame, by_plan: bool = False) -> DataFrame:
    """Sum fees per month, and also per plan if `by_plan` is set."""
    group_keys = [
        *year_and_month("startdate"),
        *(["subscriptionplanid"] if by_plan else []),
    ]
    return fees.groupBy(*group_keys).agg(money_sum("monthlyfee").alias("totalrevenue"))


def top_tracks(listening: DataFrame, tracks: DataFrame, k: int = 10) -> DataFrame:
    """Return the `k` most played known tracks, breaking ties by lowest track id."""
    totals = listening.groupBy("trackid").agg(F.sum("playcount").alias("totalplays"))
    report = tracks.select("trackid", "title").join(totals, "trackid")
    return report.orderBy(desc_nulls_first("totalplays"), "trackid").limit(k)


def sum_fees_by_version(fees: DataFrame) -> DataFrame:
    """Sum booked fees into one `fee` per user version. Pre-aggregating avoids a many-to-many join with plays."""
    return fees.groupBy("userid", "startdate").agg(F.sum("monthlyfee").alias("fee"))


def revenue_by_artist(
    paid_plays: DataFrame, tracks: DataFrame, artists: DataFrame
) -> DataFrame:
    """Attribute revenue to artists, given plays with their user version's `fee`. Each play counts the full fee.

    This measures an artist's paying audience, so the totals do not reconcile with actual revenue.
    """
    per_track = (
        paid_plays.groupBy("trackid")
        .agg(F.sum("fee").alias("fee"))
        .join(tracks, "trackid")
    )
    per_artist = per_track.groupBy("artistid").agg(
        money_sum("fee").alias("totalrevenue")
    )
    report = artists.select("artistid", "name").join(per_artist, "artistid")
    return report.orderBy(desc_nulls_first("totalrevenue"), "artistid")


def plan_performance(fees: DataFrame, plans: DataFrame) -> DataFrame:
    """Return the distinct subscriber count and total fees per plan dimension row, highest revenue first."""
    totals = fees.groupBy("subscriptionplanid").agg(
        count_distinct("userid").alias("subscribercount"),
        money_sum("monthlyfee").alias("totalrevenue"),
    )
    return plans.join(totals, "subscriptionplanid").orderBy(
        desc_nulls_first("totalrevenue"), "subscriptionplanid"
    )


def user_growth(user_versions: DataFrame, first_payment: bool = False) -> DataFrame:
    """Count users by the start month of their latest version, or their first if `first_payment`. Not cumulative."""
    agg_func = F.min if first_payment else F.max
    start_dates = (
        drop_nulls(user_versions, "startdate")
        .groupBy("userid")
        .agg(agg_func("startdate").alias("startdate"))
    )
    return (
        start_dates.groupBy(*year_and_month("startdate"))
        .agg(count("*").alias("newusers"))
        .orderBy("year", "month")
    )


def artist_trend(
    listening: DataFrame, tracks: DataFrame, artists: DataFrame
) -> DataFrame:
    """Sum plays per artist name and month, merging artists with the same name. Pre-aggregates before joining names."""
    artist_plays = join_tracks(listening, tracks.select("trackid", "artistid"))
    per_artist = artist_plays.groupBy(
        "artistid", month_start("playdate").alias("start")
    ).agg(*sum_columns("playcount"))
    with_names = per_artist.join(artists, "artistid")
    report = with_names.groupBy("name", *year_and_month("start")).agg(
        F.sum("playcount").alias("totalplays")
    )
    return report.orderBy(asc_nulls_last("name"), "year", "month")
