"""Forecast each genre's daily listeners as a linear trend with multiplicative weekly seasonality.

Seasonality is shared across genres, since a small genre has too few listeners to estimate its own. After the first
aggregation there is one row per genre and day, so the regressions are plain grouped aggregates. They are fitted
on the full history, with more weight on recent days.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count_distinct,
    date_add,
    datediff,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    try_divide,
)

from soundmart.operators.joins import lookup, drop_nulls
from soundmart.scratch import materialize


def forecast_daily_listeners(
    listening: DataFrame,
    start_date: date,
    end_date: date,
    half_life_days: float = 56,
    trend_days: float = 56,
) -> DataFrame:
    """Return the `actual` and `forecast` listeners per `genre` and day from `start_date` to `end_date`.

    The model is fitted only on days before `start_date`, with weights that halve every `half_life_days`. A slope fitted
    on few days is mostly noise, so every slope is shrunk toward zero: by about half for a genre with `trend_days` of
    history, and hardly at all for one with a long history.
    """
    day = datediff("playdate", lit(start_date)).alias("day")
    by_day = drop_nulls(listening, "userid", "playdate").groupBy("genre", day)
    counts = materialize(by_day.agg(count_distinct("userid").alias("actual")))
    genres = counts.filter("day < 0").groupBy("genre").agg(F.min("day").alias("since"))

    def fill_missing_days(start: Column, end: int) -> DataFrame:
        date_spine = genres.select(
            "genre", explode(sequence(start, lit(end))).alias("day")
        )
        return (
            date_spine.join(counts, ["genre", "day"], "left")
            .fillna(0)
            .withColumn("weekday", pmod("day", lit(7)))
        )

    history = fill_missing_days(col("since"), -1).withColumn(
        "weight", F.pow(2, col("day") / half_life_days)
    )
    seasonality = broadcast(
        history.groupBy("weekday").agg(_weighted_mean(col("actual")).alias("factor"))
    )
    deseasonalized = lookup(history, seasonality, ["weekday"]).withColumn(
        "level", try_divide("actual", "factor")
    )
    trends = _fit_trends(drop_nulls(deseasonalized, "level"), trend_days)

    future = lookup(
        fill_missing_days(lit(0), (end_date - start_date).days),
        seasonality,
        ["weekday"],
    ).join(trends, "genre", "left")
    seasonal_factor = coalesce("factor", seasonality.agg(avg("factor")).scalar())
    forecast = greatest(
        (col("level") + col("slope") * col("day")) * seasonal_factor, lit(0.0)
    )
    return future.select(
        "genre",
        date_add(lit(start_date), "day").alias("date"),
        "actual",
        forecast.alias("forecast"),
    )


def _fit_trends(deseasonalized: DataFrame, trend_days: float) -> DataFrame:
    """Fit each genre's intercept (`level` on day 0) and daily `slope` by weighted ridge regression."""
    day = col("day").cast("double")
    level = col("level")
    mean_day = _weighted_mean(day)
    mean_level = _weighted_mean(level)
    covariance = _weighted_mean(day * level) - mean_day * mean_level
    variance = _weighted_mean(day * day) - mean_day * mean_day
    # For n consecutive days, the sum of squared deviations from the mean is about n^3 / 12.
    slope = covariance / (
        variance + try_divide(lit(trend_days**3 / 12), F.sum("weight"))
    )
    return deseasonalized.groupBy("genre").agg(
        (mean_level - slope * mean_day).alias("level"), slope.alias("slope")
    )


def _weighted_mean(value: Column) -> Column:
    return try_divide(F.sum(value * col("weight")), F.sum("weight"))
