"""Data quality rules that no constraint enforces. A rising violation count indicates an upstream problem."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
)

from soundmart.functions.durations import normalize_duration
from soundmart.operators.joins import lookup, union_all
from soundmart.schema import Table
from soundmart.sources.base import Source
from soundmart.star.fees import with_price
from soundmart.star.listening import deduplicate_plays, join_tracks
from soundmart.tables import ALBUMS, PAYMENTS, PLANS, PLAYS, SUBSCRIPTIONS, TRACKS


def check_plausibility(source: Source) -> DataFrame:
    """Return `rows_checked` and `rows_broken` for each rule on each non-empty table.

    Plays are deduplicated before they are checked. A comparison with null does not count as a violation.
    """
    return union_all(
        check(source)
        for check in (_check_tracks, _plays, _check_payments, _check_subscriptions)
    )


def _check_tracks(source: Source) -> DataFrame:
    albums = source.read(ALBUMS).selectExpr(
        "albumid", "artistid AS album_artist", "releasedate AS album_release"
    )
    rules = {
        "invalid duration": isnotnull("duration")
        & isnull(normalize_duration("duration")),
        "other artist than its album": expr("artistid != album_artist"),
        "released before its album": expr("releasedate < album_release"),
    }
    return _count_violations(
        TRACKS,
        lookup(source.read(TRACKS), albums, ["albumid"], spread_by="trackid"),
        rules,
    )


def _plays(source: Source) -> DataFrame:
    release_dates = source.read(TRACKS).select("trackid", "releasedate")
    rules = {
        "count not positive": expr("playcount <= 0"),
        "played before release": expr("playdate < releasedate"),
        "received before played": expr("date(received_at) < playdate"),
    }
    return _count_violations(
        PLAYS,
        join_tracks(deduplicate_plays(source.read(PLAYS)), release_dates, "left"),
        rules,
    )


def _check_payments(source: Source) -> DataFrame:
    rules = {
        "paid for a free plan": expr("price = 0 AND amount > 0"),
        "paid for more than a year": expr("price > 0 AND amount > 12 * price"),
    }
    return _count_violations(
        PAYMENTS, with_price(source.read(PAYMENTS), source.read(PLANS)), rules
    )


def _check_subscriptions(source: Source) -> DataFrame:
    rules = {
        "lacks a date": expr("start_date IS NULL OR end_date IS NULL"),
        "ends before it starts": expr("end_date < start_date"),
    }
    return _count_violations(SUBSCRIPTIONS, source.read(SUBSCRIPTIONS), rules)


def _count_violations(
    table: Table, df: DataFrame, rules: Mapping[str, Column]
) -> DataFrame:
    """Count the violations of all of a table's rules in a single pass."""
    counts = map_from_arrays(lit(list(rules)), array(*map(count_if, rules.values())))
    totals = df.agg(count("*").alias("rows_checked"), counts.alias("counts")).filter(
        "rows_checked > 0"
    )
    by_rule = totals.select(
        "rows_checked", explode("counts").alias("rule", "rows_broken")
    )
    return by_rule.select(
        lit(table.name).alias("table_name"), "rule", "rows_checked", "rows_broken"
    )
