"""Approximate distinct counts, frequent items, quantiles and similarity. Each task emits one small sketch per group."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    date_format,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
)

from soundmart.functions.dates import period_labels, year_and_month
from soundmart.operators.joins import drop_nulls
from soundmart.operators.similarity import JaccardSearch
from soundmart.schema import DATE, Domain, Table
from soundmart.sources.store import TableStore

# 2^14 HyperLogLog registers: a standard error of about 0.8% in at most 16 kB, and far less at low cardinality.
_LOG_REGISTERS = 14

DAILY_LISTENERS = Table(
    "daily_listener_sketches",
    {"playdate": DATE, "sketch": Domain("binary")},
    key=("playdate",),
)


def update_daily_listeners(store: TableStore, plays: DataFrame) -> DataFrame:
    """Merge plays into the stored daily listener sketches and return the sketches. The update is idempotent."""
    plays_by_day = drop_nulls(plays, "userid", "playdate").groupBy("playdate")
    new_sketches = plays_by_day.agg(
        hll_sketch_agg("userid", _LOG_REGISTERS).alias("sketch")
    )
    with store.transaction() as txn:
        sketches_by_day = (
            txn.read(DAILY_LISTENERS).union(new_sketches).groupBy("playdate")
        )
        return txn.replace(
            DAILY_LISTENERS,
            sketches_by_day.agg(hll_union_agg("sketch").alias("sketch")),
        )


def listeners_by_period(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct listeners per day, month, quarter and year and for all time, using only the daily sketches."""
    periods = array(date_format("playdate", "yyyy-MM-dd"), *period_labels("playdate"))
    by_period = daily_sketches.select(
        explode(periods).alias("period"), "sketch"
    ).groupBy("period")
    return by_period.agg(
        hll_sketch_estimate(hll_union_agg("sketch")).alias("listeners")
    )


def artist_reach(listening: DataFrame) -> DataFrame:
    """Estimate distinct listeners per `artistid` and month."""
    by_month = drop_nulls(listening, "userid", "playdate").groupBy(
        "artistid", *year_and_month("playdate")
    )
    return by_month.agg(
        hll_sketch_estimate(hll_sketch_agg("userid", _LOG_REGISTERS)).alias("listeners")
    )


def find_heavy_hitter_tracks(plays: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return every track with at least `min_share` of a month's distinct plays, and none with less than half of that.

    The frequent-items sketch is sized to keep its error below a quarter of `min_share`, and the reporting cutoff is
    three quarters of `min_share`.
    """
    cutoff = 0.75 * min_share
    max_items_tracked = math.ceil(20 / min_share)
    top_k = call_function(
        "approx_top_k",
        col("trackid"),
        lit(math.ceil(1 / cutoff)),
        lit(max_items_tracked),
    )
    by_month = drop_nulls(plays, "trackid", "playdate").groupBy(
        *year_and_month("playdate")
    )
    monthly_stats = by_month.agg(
        top_k.alias("leaders"), count("*").alias("month_records")
    )
    top_tracks = monthly_stats.selectExpr(
        "year", "month", "inline(leaders) AS (trackid, records)", "month_records"
    )
    return top_tracks.filter(col("records") >= cutoff * col("month_records"))


def listening_quantiles(listening: DataFrame, rank_error: float = 0.0005) -> DataFrame:
    """Estimate the monthly p50, p90 and p99 of total `listeningtime` per user, each within `rank_error`."""
    by_user = drop_nulls(listening, "userid", "listeningtime").groupBy(
        *year_and_month("playdate"), "userid"
    )
    monthly_stats = (
        by_user.agg(F.sum("listeningtime").alias("total"))
        .groupBy("year", "month")
        .agg(
            expr("count(*) AS listeners"),
            percentile_approx(
                "total", [0.5, 0.9, 0.99], math.ceil(1 / rank_error)
            ).alias("found"),
        )
    )
    return monthly_stats.selectExpr(
        "year",
        "month",
        "listeners",
        "found[0] AS p50",
        "found[1] AS p90",
        "found[2] AS p99",
    )


def similar_artists(listening: DataFrame, min_listeners: int = 10) -> DataFrame:
    """Find artist pairs whose listener sets have a Jaccard similarity of at least 0.1, with high recall from 0.15."""
    artist_listeners = (
        drop_nulls(listening, "userid")
        .selectExpr("artistid AS item", "userid AS member")
        .distinct()
    )
    pairs = JaccardSearch(
        min_listeners, min_similarity=0.1, sure_similarity=0.15
    ).pairs(artist_listeners)
    return pairs.toDF("artistid", "other_artistid", "similarity")
