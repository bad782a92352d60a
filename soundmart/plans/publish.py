"""Publish the eight standard reports from the stored star schema."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, lit

from soundmart.defaults import REPORT_END, REPORT_START
from soundmart.functions.aggregates import sum_or_zero
from soundmart.operators.joins import lookup, union_all
from soundmart.reports import standard
from soundmart.schema import BIGINT, INT, MONEY_TOTAL, TEXT, Table
from soundmart.session import run_concurrently
from soundmart.sources.base import Source
from soundmart.sources.publication import ParquetPublisher
from soundmart.tables import (
    DIM_ARTIST,
    DIM_PLAN,
    DIM_TIME,
    DIM_TRACK,
    DIM_USER_HISTORY,
    FACT_PLAYS,
    FACT_SUBSCRIPTION,
)

# The last column of each report is its main measure.
_MONTH_COLUMNS = {"year": INT, "month": INT}
MONTHLY_ACTIVE_USERS = Table(
    "monthly_active_users", {**_MONTH_COLUMNS, "monthlyactiveusers": BIGINT}
)
MONTHLY_REVENUE = Table(
    "monthly_revenue", {**_MONTH_COLUMNS, "totalrevenue": MONEY_TOTAL}
)
TOP_TRACKS = Table(
    "top_tracks", {"trackid": BIGINT, "title": TEXT, "totalplays": BIGINT}
)
REVENUE_BY_ARTIST = Table(
    "revenue_by_artist", {"artistid": BIGINT, "name": TEXT, "totalrevenue": MONEY_TOTAL}
)
MONTHLY_ENGAGEMENT = Table(
    "monthly_engagement",
    {**_MONTH_COLUMNS, "activeusers": BIGINT, "totallisteningtime": BIGINT},
)
PLAN_PERFORMANCE = Table(
    "plan_performance",
    {
        "subscriptionplanid": BIGINT,
        "name": TEXT,
        "subscribercount": BIGINT,
        "totalrevenue": MONEY_TOTAL,
    },
)
USER_GROWTH = Table("user_growth", {**_MONTH_COLUMNS, "newusers": BIGINT})
ARTIST_TREND = Table(
    "artist_trend", {"name": TEXT, **_MONTH_COLUMNS, "totalplays": BIGINT}
)

REPORTS = (
    MONTHLY_ACTIVE_USERS,
    MONTHLY_REVENUE,
    TOP_TRACKS,
    REVENUE_BY_ARTIST,
    MONTHLY_ENGAGEMENT,
    PLAN_PERFORMANCE,
    USER_GROWTH,
    ARTIST_TREND,
)


def top_tracks(warehouse: Source, start: date, end: date, k: int = 10) -> DataFrame:
    """Return the `k` most played tracks from `start` to `end` inclusive, pruning partitions for other months."""
    plays = warehouse.read(FACT_PLAYS).filter(
        col("playmonth").between(start.replace(day=1), end)
    )
    days = warehouse.read(DIM_TIME).filter(col("date").between(start, end))
    return standard.top_tracks(
        plays.join(broadcast(days), "dateid", "semi"), warehouse.read(DIM_TRACK), k
    )


def publish_reports(
    warehouse: Source,
    output: ParquetPublisher,
    start: date = REPORT_START,
    end: date = REPORT_END,
) -> None:
    """Compute the reports using only the star schema tables and write each to its own directory.

    Previous versions are replaced only after all eight are complete. `start` and `end` apply only to top tracks.
    """
    plays, fees, tracks, artists = map(
        warehouse.read, (FACT_PLAYS, FACT_SUBSCRIPTION, DIM_TRACK, DIM_ARTIST)
    )
    # These reports need at most monthly grain, so use the partition column instead of joining the time dimension.
    listening = plays.withColumnRenamed("playmonth", "playdate")
    plays_with_fees = lookup(
        listening,
        standard.sum_fees_by_version(fees),
        ["userid", "startdate"],
        "inner",
        spread_by="playid",
    )
    reports = {
        REVENUE_BY_ARTIST: standard.revenue_by_artist(plays_with_fees, tracks, artists),
        ARTIST_TREND: standard.artist_trend(listening, tracks, artists),
        MONTHLY_ENGAGEMENT: standard.monthly_engagement(listening),
        TOP_TRACKS: top_tracks(warehouse, start, end),
        MONTHLY_REVENUE: standard.monthly_revenue(fees),
        PLAN_PERFORMANCE: standard.plan_performance(fees, warehouse.read(DIM_PLAN)),
        USER_GROWTH: standard.user_growth(warehouse.read(DIM_USER_HISTORY)),
    }
    with output.release() as staging:
        run_concurrently(
            output.spark,
            {
                report: partial(staging.write, report, df)
                for report, df in reports.items()
            },
        )
        # Reuse the engagement report's active user counts to avoid another scan of the plays.
        engagement = staging.read(MONTHLY_ENGAGEMENT)
        staging.write(
            MONTHLY_ACTIVE_USERS,
            engagement.withColumnRenamed("activeusers", "monthlyactiveusers"),
        )


def control_totals(output: Source) -> DataFrame:
    """Return each published report's row count and the sum of its main measure, for reconciliation."""
    return union_all(
        output.read(report).agg(
            lit(report.name).alias("report"),
            count("*").alias("row_count"),
            sum_or_zero(col(report.columns[-1]).cast("decimal(38,2)")).alias("total"),
        )
        for report in REPORTS
    )
