"""Tables maintained incrementally from the plays stream.

`build_plays_writer` deduplicates plays and passes the new ones to any of the updates below, in a single transaction.
A watermark would bound Spark's state only by dropping late plays, and without one the state would hold every ID ever
seen. Jobs therefore keep all state in their tables, and each micro-batch reads only the dates it affects.
Tracks are reloaded from `catalogue` for each micro-batch, so new releases are picked up without a restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, datediff, desc, lit, when
from pyspark.sql.streaming import DataStreamWriter

from soundmart.functions.aggregates import max_columns, sum_or_zero, sum_columns
from soundmart.functions.dates import month_start, year_and_month
from soundmart.operators.joins import lookup, union_all, drop_nulls
from soundmart.operators.ordering import top_k
from soundmart.operators.periods import merge_distinct_periods
from soundmart.operators.pruning import prune_by_spans
from soundmart.operators.sizing import aggregate_in_tasks, estimate_num_tasks
from soundmart.plans.ledger import record_new_plays, play_ledger
from soundmart.plans.play_fact import with_rejection_reason
from soundmart.schema import BIGINT, DATE, INT, TEXT, Table
from soundmart.scratch import staged
from soundmart.sources.base import Source
from soundmart.sources.store import TableStore, Transaction
from soundmart.star.listening import with_listening_time
from soundmart.streaming.changelog import Changelog
from soundmart.streaming.sink import Update, into_store
from soundmart.tables import PLAYS, TRACKS

STREAM_NAME = "plays"

LOADED_PLAYS = Table(
    "loaded_plays",
    {
        "playid": BIGINT,
        "userid": BIGINT,
        "trackid": BIGINT,
        "artistid": BIGINT,
        "playdate": DATE,
        "playcount": INT,
        "listeningtime": BIGINT,
    },
    key=("playid",),
)
REJECTED_PLAYS = LOADED_PLAYS.quarantine(PLAYS.domains)

MONTH_LISTENERS = Table(
    "month_listeners", {"playmonth": DATE, "userid": BIGINT}, cluster_by=("playmonth",)
)
ENGAGEMENT = Table(
    "live_engagement",
    {"year": INT, "month": INT, "activeusers": BIGINT, "totallisteningtime": BIGINT},
)

TRACK_DAY_PLAYS = Table(
    "track_day_plays",
    {"playdate": DATE, "trackid": BIGINT, "playcount": BIGINT},
    cluster_by=("playdate",),
)
DAILY_CHART = Table(
    "daily_top_tracks",
    {
        "playdate": DATE,
        "position": INT,
        "trackid": BIGINT,
        "title": TEXT,
        "totalplays": BIGINT,
    },
)

LATE_PLAYS = Table("late_plays", {**PLAYS.domains, "delay_days": INT}, key=("playid",))
_DAY_COUNT_COLUMNS = ("on_time_records", "on_time_plays", "late_records", "late_plays")
DAY_TOTALS = Table(
    "day_totals",
    {
        "playdate": DATE,
        **dict.fromkeys(_DAY_COUNT_COLUMNS, BIGINT),
        "max_delay_days": INT,
    },
)

# Streaks are stored as one segment per month, so a play affects only its own month, however late it arrives.
STREAKS = Changelog(
    "listening_streaks",
    {
        "userid": BIGINT,
        "playmonth": DATE,
        "first_day": DATE,
        "last_day": DATE,
        "records": BIGINT,
    },
    key=("userid", "playmonth", "last_day"),
    bucket_by=("playmonth",),
)


def build_plays_writer(
    plays: DataFrame, store: TableStore, *updates: Update, name: str = STREAM_NAME
) -> DataStreamWriter:
    """Build a writer that applies `updates` once per play. Streams that share a store each need a unique `name`."""

    def process_batch(tables: Transaction, batch: DataFrame) -> None:
        new_plays = record_new_plays(tables, get_received_plays_table(name), batch)
        for update in updates:
            update(tables, new_plays)

    return into_store(plays, store, name, process_batch)


def get_received_plays_table(stream_name: str = STREAM_NAME) -> Table:
    """Return the ledger table that tracks the distinct plays received by a stream."""
    return play_ledger(f"{stream_name}_received", *PLAYS.columns)


def load_plays(tables: Transaction, plays: DataFrame, catalogue: Source) -> None:
    """Append plays with their artist and listening time. Quarantine those with a null date or an unknown track."""
    validated_plays = with_rejection_reason(
        plays, catalogue.read(TRACKS), "reason", "artistid"
    )
    tables.append(LOADED_PLAYS, validated_plays.filter("reason IS NULL"))
    tables.append(
        REJECTED_PLAYS, validated_plays.filter("reason IS NOT NULL").hint("rebalance")
    )


def update_engagement(tables: Transaction, plays: DataFrame, catalogue: Source) -> None:
    """Update monthly active users and listening time. Each user is counted when first seen in a month."""
    dated_plays = drop_nulls(plays, "playdate").withColumn(
        "playmonth", month_start("playdate")
    )
    listening = with_listening_time(dated_plays, catalogue.read(TRACKS))
    existing_listeners = prune_by_spans(
        tables.read(MONTH_LISTENERS), "playmonth", dated_plays, "playmonth"
    )
    batch_listeners = (
        drop_nulls(listening, "userid").select(MONTH_LISTENERS.columns).distinct()
    )
    new_listeners = tables.append(
        MONTH_LISTENERS,
        batch_listeners.join(existing_listeners, MONTH_LISTENERS.columns, "anti"),
    )
    partial_totals = [
        tables.read(ENGAGEMENT),
        new_listeners.select(*year_and_month("playmonth"), lit(1).alias("activeusers")),
        listening.select(
            *year_and_month("playmonth"),
            col("listeningtime").alias("totallisteningtime"),
        ),
    ]
    aggregations = (
        sum_or_zero("activeusers").alias("activeusers"),
        *sum_columns("totallisteningtime"),
    )
    tables.replace(
        ENGAGEMENT,
        union_all(partial_totals).groupBy("year", "month").agg(*aggregations),
    )


def update_daily_chart(
    tables: Transaction, plays: DataFrame, catalogue: Source, length: int = 10
) -> None:
    """Update each day's top `length` tracks. A micro-batch adds its play counts and re-ranks only affected dates."""
    positive_plays = plays.filter("playdate IS NOT NULL AND playcount > 0")
    batch_dates = positive_plays.select("playdate").distinct()
    pruned_counts = prune_by_spans(
        tables.read(TRACK_DAY_PLAYS), "playdate", positive_plays, "playdate"
    )
    existing_counts = lookup(pruned_counts, batch_dates, ["playdate"], "semi")
    new_counts = tables.append(
        TRACK_DAY_PLAYS,
        positive_plays.groupBy("playdate", "trackid").agg(*sum_columns("playcount")),
    )

    totals = (
        existing_counts.union(new_counts)
        .groupBy("playdate", "trackid")
        .agg(F.sum("playcount").alias("totalplays"))
    )
    totals_with_title = totals.join(
        catalogue.read(TRACKS).select("trackid", "title"), "trackid"
    )
    charts = top_k(
        totals_with_title, ["playdate"], [desc("totalplays"), "trackid"], length
    )
    tables.replace(
        DAILY_CHART,
        tables.read(DAILY_CHART)
        .join(batch_dates, "playdate", "anti")
        .unionByName(charts),
    )


def update_day_totals(
    tables: Transaction, plays: DataFrame, grace_days: int = 2
) -> None:
    """Update daily on-time and late totals, and append plays delayed by more than `grace_days` to `LATE_PLAYS`.

    Lateness is based on each record's `received_at`, so it does not depend on processing time.
    """
    plays_with_delay = drop_nulls(plays, "playdate").withColumn(
        "delay_days", datediff("received_at", "playdate")
    )
    is_late = col("delay_days") > grace_days
    playcount = col("playcount")
    tables.append(LATE_PLAYS, plays_with_delay.filter(is_late).hint("rebalance"))
    batch_totals = plays_with_delay.groupBy("playdate").agg(
        count_if(~is_late).alias("on_time_records"),
        sum_or_zero(when(~is_late, playcount)).alias("on_time_plays"),
        count_if(is_late).alias("late_records"),
        sum_or_zero(when(is_late, playcount)).alias("late_plays"),
        F.max("delay_days").alias("max_delay_days"),
    )
    by_day = tables.read(DAY_TOTALS).unionByName(batch_totals).groupBy("playdate")
    tables.replace(
        DAY_TOTALS,
        by_day.agg(*sum_columns(*_DAY_COUNT_COLUMNS), *max_columns("max_delay_days")),
    )


def update_streaks(tables: Transaction, plays: DataFrame) -> None:
    """Update each user's streaks of consecutive listening days. A late play may extend a streak or merge two."""
    valid_plays = drop_nulls(plays, "userid", "playdate").withColumn(
        "playmonth", month_start("playdate")
    )
    new_segments = valid_plays.selectExpr(
        "*", "playdate AS first_day", "playdate AS last_day", "1 AS records", "1 AS new"
    )
    user_month_key = ["userid", "playmonth"]
    streak_key = list(STREAKS.table.key)
    aggregations = [*max_columns("last_day"), *sum_columns("records", "new")]

    with staged(
        STREAKS.read(tables, within=valid_plays.select(user_month_key).distinct())
    ) as existing_segments:
        existing_count = existing_segments.count()
        num_tasks = estimate_num_tasks(tables.spark, existing_count + plays.count())
        segments = aggregate_in_tasks(
            union_all([existing_segments, new_segments]),
            [*user_month_key, "first_day"],
            aggregations,
            num_tasks,
            "playid",
        )
        streaks = merge_distinct_periods(
            segments, user_month_key, "first_day", "last_day", "records", "new"
        )
        stale_keys = (
            existing_segments.select(streak_key).join(streaks, streak_key, "anti")
            if existing_count
            else None
        )
        STREAKS.upsert(tables, streaks.filter("new > 0"), removed_keys=stale_keys)


def read_streaks(source: Source, min_days: int = 2) -> DataFrame:
    """Return stored streaks lasting at least `min_days`, including ongoing ones."""
    changelog = source.read(STREAKS.table)
    # A task holds each segment twice: once to find its current revision and once to merge it into a streak.
    num_tasks = estimate_num_tasks(source.spark, 2 * changelog.count())
    segments = STREAKS.table.current(changelog.repartition(num_tasks, "userid"))
    streaks = merge_distinct_periods(
        segments, ["userid"], "first_day", "last_day", "records"
    )
    streaks = streaks.withColumn("days", datediff("last_day", "first_day") + 1)
    return streaks.filter(col("days") >= min_days).select(
        "userid", "first_day", "last_day", "days", "records"
    )
