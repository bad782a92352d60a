"""Audience metrics: active users, retention and per-user listening activity.

`listening` contains plays of known tracks with a non-null date. All distinct counts are exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    get,
    isnotnull,
    isnull,
    lag,
    lead,
    least,
    lit,
    posexplode,
    struct,
    when,
)

from soundmart.functions.aggregates import sum_or_zero, sum_columns
from soundmart.functions.dates import period_labels, month_start, year_and_month
from soundmart.operators.joins import lookup, drop_nulls
from soundmart.operators.ordering import OrderedScan
from soundmart.operators.periods import (
    compute_daily_running_totals,
    fill_missing_months,
)
from soundmart.operators.sizing import aggregate_in_tasks
from soundmart.scratch import materialize

SECONDS_PER_DAY = 24 * 60 * 60


def rolling_active_users(
    listening: DataFrame, window_sizes: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """For each day, count distinct listeners over trailing windows of `window_sizes` days.

    Each active day counts a user until the window expires or their next active day, whichever comes first. This emits
    one increment and one decrement per window, so the cost does not grow with the window size.
    """
    active = drop_nulls(listening, "userid").select("userid", "playdate").distinct()
    next_active_date = lead("playdate").over(
        Window.partitionBy("userid").orderBy("playdate")
    )
    gap_days = least(datediff(next_active_date, "playdate"), lit(max(window_sizes)))
    gap_counts = (
        active.select("playdate", gap_days.alias("pause"))
        .groupBy("playdate", "pause")
        .count()
    )

    deltas = {
        f"users_{size}d": when(col("span") == size, col("change")).otherwise(0)
        for size in window_sizes
    }
    changes = (
        gap_counts.withColumn("span", explode(lit(list(window_sizes))))
        .selectExpr(
            "*",
            "stack(2, playdate, count, date_add(playdate, least(pause, span)), -count) AS (date, change)",
        )
        .withColumns(deltas)
    )
    return compute_daily_running_totals(changes, "playdate", *deltas)


def monthly_listener_retention(listening: DataFrame) -> DataFrame:
    """Count first-time, retained and returning listeners per month, plus those who lapsed since the previous month."""
    active = drop_nulls(listening, "userid").select(
        "userid", month_start("playdate").alias("month_start")
    )
    previous_active_month = lag("month_start").over(
        Window.partitionBy("userid").orderBy("month_start")
    )
    by_month = (
        active.distinct()
        .withColumn("previous", previous_active_month)
        .groupBy("month_start")
    )
    previous_month = add_months("month_start", -1)
    monthly = by_month.agg(
        count("*").alias("active"),
        count_if(isnull("previous")).alias("first_time"),
        count_if(col("previous") == previous_month).alias("retained"),
        count_if(col("previous") < previous_month).alias("returned"),
    )
    months = fill_missing_months(
        monthly, lit(True), "active", "first_time", "retained", "returned"
    )
    return months.withColumn(
        "lapsed",
        lag("active", 1, 0).over(Window.orderBy("month_start")) - col("retained"),
    )


def monthly_playlist_activity(playlists: DataFrame) -> DataFrame:
    """Count new playlists, distinct `creators` and first-time creators per month."""
    by_owner = drop_nulls(playlists, "creationdate").groupBy(
        "userid", month_start("creationdate").alias("start")
    )
    is_first = col("start") == F.min("start").over(Window.partitionBy("userid"))
    by_month = (
        by_owner.count()
        .withColumn("is_first", is_first)
        .groupBy(*year_and_month("start"))
    )
    return by_month.agg(
        F.sum("count").alias("playlists"),
        count("userid").alias("creators"),
        count_if(isnotnull("userid") & col("is_first")).alias("first_time_creators"),
    )


def listening_rollup(listening: DataFrame, num_tasks: int) -> DataFrame:
    """Roll up listeners, plays and `listeningtime` per genre and overall, by month, quarter, year and all time.

    A user is counted only in their first active month of a period, i.e. when their previous active month is outside it.
    This makes distinct counts additive, so only monthly totals, not users or plays, are exploded to the four periods.
    The per-user aggregation is distributed across `num_tasks` tasks.
    """
    measures = sum_columns("totalplays", "listeningtime")
    genres = explode(array(coalesce("genre", lit("unknown")), lit("ALL")))
    plays = listening.withColumnRenamed("playcount", "totalplays").withColumn(
        "month", month_start("playdate")
    )
    group_keys = ["userid", "genre", "month"]
    per_user = aggregate_in_tasks(
        plays.withColumn("genre", genres), group_keys, measures, num_tasks, "playid"
    )
    monthly = (
        per_user.withColumn(
            "previous",
            lag("month").over(Window.partitionBy("userid", "genre").orderBy("month")),
        )
        .groupBy("genre", "month", "previous")
        .agg(count("userid").alias("users"), *measures)
    )
    periods = monthly.select(
        "*", posexplode(array(*period_labels("month"))).alias("level", "period")
    )
    is_first = isnull("previous") | (
        get(array(*period_labels("previous")), "level") != col("period")
    )
    listeners = sum_or_zero(when(is_first, col("users"))).alias("listeners")
    return periods.groupBy("genre", "period").agg(listeners, *measures)


def detect_suspicious_listening(
    listening: DataFrame, min_plays: int = 100, min_percent: int = 80
) -> DataFrame:
    """Return user-days with over 24 hours of listening or with one track on repeat.

    A track is on repeat if it has at least `min_percent` of the user's plays on a day with `min_plays` or more. Both
    patterns suggest account sharing or streaming fraud and should be reviewed before artists are paid.
    """
    measures = sum_columns("playcount", "listeningtime")
    per_track = (
        drop_nulls(listening, "userid")
        .groupBy("userid", "playdate", "trackid")
        .agg(*measures)
    )
    daily = per_track.groupBy("userid", "playdate").agg(
        count("*").alias("tracks"),
        *measures,
        F.max("playcount").alias("top_track_plays"),
    )
    plays = col("playcount")
    is_looped = (plays >= min_plays) & (
        col("top_track_plays") * 100 >= plays * min_percent
    )
    reason = when(is_looped, "one track on repeat").when(
        col("listeningtime") > SECONDS_PER_DAY, "over 24 hours"
    )
    return drop_nulls(daily.withColumn("reason", reason), "reason").withColumnRenamed(
        "playcount", "totalplays"
    )


def year_in_review(listening: DataFrame, users: DataFrame) -> DataFrame:
    """Return each known user's active days, `listeningtime`, top track and artist, and rank by listening time.

    Ties for top track or artist are broken by lowest id, and users with equal listening time share a rank. Each play
    is unpivoted into three facets (day, track and artist) so that the plays are scanned and shuffled only once.
    """
    facets = "stack(3, 'day', bigint(unix_date(playdate)), 'track', trackid, 'artist', artistid) AS (facet, id)"
    facet_totals = (
        drop_nulls(
            listening.selectExpr("userid", "playcount", "listeningtime", facets),
            "userid",
            "id",
        )
        .groupBy("userid", "facet", "id")
        .agg(*sum_columns("playcount", "listeningtime"))
    )

    def when_facet(facet: str, value: Column) -> Column:
        return when(col("facet") == facet, value)

    most_played_first = struct(-col("playcount"), "id")
    summaries = facet_totals.groupBy("userid").agg(
        count(when_facet("day", col("id"))).alias("active_days"),
        sum_or_zero(when_facet("day", col("listeningtime"))).alias("listeningtime"),
        F.min(when_facet("track", most_played_first)).id.alias("top_trackid"),
        F.min(when_facet("artist", most_played_first)).id.alias("top_artistid"),
    )
    return _with_listener_rank(materialize(summaries.join(users, "userid", "semi")))


def _with_listener_rank(summaries: DataFrame) -> DataFrame:
    histogram = (
        summaries.groupBy("listeningtime")
        .count()
        .withColumn("order", -col("listeningtime"))
    )
    ranks = OrderedScan(histogram, "order").sum_before(
        histogram, [], ahead=col("count")
    )
    return lookup(
        summaries,
        ranks.selectExpr("listeningtime", "ahead + 1 AS listener_rank"),
        ["listeningtime"],
    )
