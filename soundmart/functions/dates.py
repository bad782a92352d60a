"""Date arithmetic expressions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    date_from_unix_date,
    date_sub,
    lit,
    month,
    trunc,
    unix_date,
    weekday,
    when,
    year,
)

_EPOCH = date(1970, 1, 1)


def month_start(date_col: str | Column) -> Column:
    """Truncate `date_col` to the first day of its month."""
    return trunc(date_col, "month")


def week_start(date_col: str | Column) -> Column:
    """Return the Monday on or before `date_col`."""
    return date_sub(date_col, weekday(date_col))


def year_and_month(date_col: str) -> list[Column]:
    """Return the `year` and `month` columns used as grouping keys in monthly reports."""
    return [year(date_col).alias("year"), month(date_col).alias("month")]


def month_number(date_col: str | Column) -> Column:
    """Return a month index that increases by one per calendar month, across year boundaries."""
    return year(date_col) * 12 + month(date_col)


def period_labels(date_col: str) -> list[Column]:
    """Return the month, quarter, year and all-time labels for `date_col`, e.g. 2023-04, 2023-Q2, 2023, ALL."""
    return [
        *(
            date_format(date_col, pattern)
            for pattern in ("yyyy-MM", "yyyy-'Q'Q", "yyyy")
        ),
        lit("ALL"),
    ]


def try_add_days(date_col: str, days: Column) -> Column:
    """Add a 64-bit number of days to `date_col`, returning null if the result is outside the years 1 to 9999."""
    epoch_days = unix_date(date_col) + days
    in_range = epoch_days.between((date.min - _EPOCH).days, (date.max - _EPOCH).days)
    return date_from_unix_date(when(in_range, epoch_days).cast("int"))
