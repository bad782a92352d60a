"""Date range operations: interval merging, running totals and gap filling.

Rows are aggregated to one per key and day before any window runs, so the number of days bounds each window partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count_if,
    date_sub,
    datediff,
    explode,
    expr,
    lead,
    least,
    posexplode,
    sequence,
    when,
)

from soundmart.functions.aggregates import sum_columns


def merge_periods(
    periods: DataFrame, key: str, start: str, end: str, *measures: str
) -> DataFrame:
    """Merge overlapping or adjacent periods per key (gaps and islands), summing the measures.

    Both `start` and `end` are inclusive.
    """
    by_start = periods.groupBy(key, start).agg(
        F.max(end).alias(end), *sum_columns(*measures)
    )
    return merge_distinct_periods(by_start, [key], start, end, *measures)


def merge_distinct_periods(
    periods: DataFrame, keys: Sequence[str], start: str, end: str, *measures: str
) -> DataFrame:
    """Like `merge_periods`, but requires one row per key and start. Input partitioned by a key is not reshuffled."""
    window = Window.partitionBy(*keys).orderBy(start)
    max_prior_end = F.max(end).over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        periods.withColumn("_follows_gap", datediff(start, max_prior_end) > 1)
        .withColumn("_run", count_if("_follows_gap").over(window))
        .groupBy(*keys, "_run")
        .agg(F.min(start).alias(start), F.max(end).alias(end), *sum_columns(*measures))
        .drop("_run")
    )


def compute_daily_running_totals(
    deltas: DataFrame, last_day: str, *measures: str
) -> DataFrame:
    """Convert per-`date` deltas into a running total of each measure for every day.

    The output spans the first delta to the maximum `last_day`. The unpartitioned window holds only one row per date.
    """
    by_date = deltas.groupBy("date").agg(
        F.max(last_day).alias("_last"), *sum_columns(*measures)
    )
    window = Window.orderBy("date")
    all_dates = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    totals = by_date.select(
        "date",
        least(
            date_sub(lead("date").over(window), 1), F.max("_last").over(all_dates)
        ).alias("_until"),
        *(F.sum(name).over(window).alias(name) for name in measures),
    )
    return totals.filter("date <= _until").select(
        explode(sequence("date", "_until")).alias("date"), *measures
    )


def fill_missing_months(
    monthly: DataFrame, is_observed: Column, *measures: str
) -> DataFrame:
    """Return one row per `month_start` from the first row to the last `is_observed` row, zero-filling missing months.

    `monthly` must have at most one row per month, which keeps the unpartitioned window small.
    """
    window = Window.orderBy("month_start")
    all_months = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    last_month = F.max(when(is_observed, col("month_start"))).over(all_months)
    fill_until = least(add_months(lead("month_start").over(window), -1), last_month)
    months = sequence("month_start", "_until", expr("INTERVAL 1 MONTH"))
    is_missing = col("_offset") > 0
    return (
        monthly.withColumn("_until", fill_until)
        .filter("month_start <= _until")
        .select(posexplode(months).alias("_offset", "month_start"), *measures)
        .withColumns(
            {name: when(is_missing, 0).otherwise(col(name)) for name in measures}
        )
        .drop("_offset")
    )
