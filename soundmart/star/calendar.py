"""The calendar dimension.

`dateid` numbers days from an origin date with ID 1, so earlier dates get IDs of 0 or less and fact tables can derive
the key without a join. The origin is a scalar subquery, evaluated in the same job that uses it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    datediff,
    dayofmonth,
    explode,
    month,
    quarter,
    sequence,
    year,
)

from soundmart.operators.joins import union_all


def earliest_release_date(tracks: DataFrame) -> Column:
    """Return the earliest track release date, used as the origin of a new calendar."""
    return tracks.agg(F.min("releasedate")).scalar()


def get_calendar_origin(calendar: DataFrame) -> Column:
    """Return the origin of an existing calendar, or null if it is empty."""
    return calendar.agg(F.min(date_sub("date", col("dateid") - 1))).scalar()


def date_id(date_column: str, origin: Column) -> Column:
    """Return the `dateid` for `date_column` relative to `origin`."""
    return datediff(date_column, origin) + 1


def dim_time(dates: DataFrame, origin: Column | None = None) -> DataFrame:
    """Build one row per day from the earliest to the latest `date`. `origin` defaults to the earliest date."""
    date_range = dates.agg(F.min("date").alias("first"), F.max("date").alias("last"))
    date_range = date_range.withColumn(
        "origin", col("first") if origin is None else coalesce(origin, "first")
    )
    return date_range.withColumn("date", explode(sequence("first", "last"))).select(
        date_id("date", col("origin")).alias("dateid"),
        "date",
        month("date").alias("month"),
        quarter("date").alias("quarter"),
        year("date").alias("year"),
        dayofmonth("date").alias("day"),
    )


def extended(
    calendar: DataFrame, dates: DataFrame, default_origin: Column | None = None
) -> DataFrame:
    """Extend the calendar in both directions to cover every `date`, preserving existing IDs.

    `default_origin` is used only if the calendar is empty.
    """
    origin = (
        get_calendar_origin(calendar)
        if default_origin is None
        else coalesce(get_calendar_origin(calendar), default_origin)
    )
    return dim_time(calendar.select("date").union(dates), origin)


def select_dates(df: DataFrame, date_column: str) -> DataFrame:
    """Select `date_column` as `date`, the input column for building a calendar."""
    return df.select(col(date_column).alias("date"))


def get_activity_dates(
    tracks: DataFrame, payments: DataFrame, plays: DataFrame
) -> DataFrame:
    """Return all release, payment and play dates that the warehouse calendar must cover."""
    return union_all(
        [
            select_dates(tracks, "releasedate"),
            select_dates(payments, "date"),
            select_dates(plays, "playdate"),
        ]
    )
