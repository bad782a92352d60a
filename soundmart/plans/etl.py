"""Load the star schema from the operational tables."""

from __future__ import annotations

import logging
import uuid
from collections import Counter
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from soundmart.operators.loading import (
    ALREADY_STORED,
    INSERTED,
    load_checked,
    get_rejection_counts,
)
from soundmart.plans.play_fact import (
    UNDATED,
    UNKNOWN_TRACK,
    NewPlays,
    append_to_play_fact,
    unstored_plays,
)
from soundmart.schema import BIGINT, DATE, TEXT, Table
from soundmart.session import run_concurrently
from soundmart.sources.base import OpenedTables, Source, Target, count_rows_by_table
from soundmart.star import calendar, dimensions, facts
from soundmart.star.fees import booked_fees
from soundmart.tables import (
    ALBUMS,
    ARTISTS,
    DIM_ALBUM,
    DIM_ARTIST,
    DIM_PLAN,
    DIM_TIME,
    DIM_TRACK,
    DIM_USER,
    DIM_USER_HISTORY,
    FACT_PLAYS,
    FACT_STREAMING,
    FACT_SUBSCRIPTION,
    PAYMENTS,
    PLANS,
    PLAYS,
    TRACKS,
    USERS,
)

log = logging.getLogger(__name__)

# Maps each star table to the source table counted for `rows_read` in the load log.
MAIN_SOURCES = {
    DIM_USER: USERS,
    DIM_USER_HISTORY: PAYMENTS,
    DIM_ARTIST: ARTISTS,
    DIM_ALBUM: ALBUMS,
    DIM_TRACK: TRACKS,
    DIM_TIME: TRACKS,
    DIM_PLAN: PLANS,
    FACT_STREAMING: TRACKS,
    FACT_SUBSCRIPTION: PAYMENTS,
    FACT_PLAYS: PLAYS,
}

LOAD_LOG = Table(
    "load_log",
    {
        "load_id": TEXT,
        "as_of": DATE,
        "table_name": TEXT,
        "rows_read": BIGINT,
        "rows_built": BIGINT,
        "rows_already_stored": BIGINT,
        "rows_quarantined": BIGINT,
        "rows_inserted": BIGINT,
    },
)


def load_star(source: Source, target: Target, as_of: date) -> DataFrame:
    """Build the ten star tables, dimensions first, append rows with new keys and return this run's load log entries.

    The load is insert-only, so user versions accumulate and each keeps the `iscurrent` flag it was inserted with.
    Rows that violate a key constraint are quarantined, mainly users with no start or end date. Each append is atomic
    and skips existing keys, so an interrupted load can be resumed by rerunning it.
    """
    source = OpenedTables(source, MAIN_SOURCES.values())
    target.create_missing(*MAIN_SOURCES, LOAD_LOG)
    rows_read = count_rows_by_table(source, source.tables.keys() - {PLAYS})
    with unstored_plays(source.read(PLAYS), target.read(FACT_PLAYS)) as plays:
        rows_read[PLAYS.name] = plays.delivered
        outcomes = _load_dimensions(source, plays, target, as_of)
        outcomes |= _load_facts(source, plays, target, as_of)

    load_id, log_entries = uuid.uuid4().hex, []
    for table, main_source in MAIN_SOURCES.items():
        counts = outcomes[table]
        log.info("Loaded %s: %s", table.name, dict(counts))
        metrics = (
            counts.total(),
            counts[ALREADY_STORED],
            get_rejection_counts(counts).total(),
            counts[INSERTED],
        )
        log_entries.append(
            (load_id, as_of, table.name, rows_read[main_source.name], *metrics)
        )
    report = LOAD_LOG.of(target.spark, log_entries)
    target.append(LOAD_LOG, report.hint("rebalance"))
    return report


def _load_dimensions(
    source: Source, plays: NewPlays, target: Target, as_of: date
) -> dict[Table, Counter[str]]:
    users, tracks, plans, payments = map(source.read, (USERS, TRACKS, PLANS, PAYMENTS))
    dates = calendar.get_activity_dates(tracks, payments, plays.dates.toDF("playdate"))
    dimension_dfs = {
        DIM_USER: dimensions.dim_user(users, payments, plans, as_of),
        DIM_USER_HISTORY: dimensions.dim_user_history(users, payments, plans, as_of),
        DIM_TIME: calendar.extended(
            target.read(DIM_TIME), dates, calendar.earliest_release_date(tracks)
        ),
        **dimensions.build_one_to_one_dimensions(source),
    }
    load_jobs = {
        table: partial(load_checked, target, table, df)
        for table, df in dimension_dfs.items()
    }
    return run_concurrently(target.spark, load_jobs)


def _load_facts(
    source: Source, plays: NewPlays, target: Target, as_of: date
) -> dict[Table, Counter[str]]:
    users, tracks, plans, payments = map(source.read, (USERS, TRACKS, PLANS, PAYMENTS))
    origin = calendar.get_calendar_origin(target.read(DIM_TIME))
    subscriptions = facts.fact_subscription(
        booked_fees(payments, users, plans), origin, as_of
    )
    load_jobs = {
        FACT_PLAYS: partial(
            append_to_play_fact, target, plays, ignoring=(UNDATED, UNKNOWN_TRACK)
        ),
        FACT_SUBSCRIPTION: partial(
            load_checked, target, FACT_SUBSCRIPTION, subscriptions
        ),
        FACT_STREAMING: partial(
            load_checked, target, FACT_STREAMING, facts.fact_streaming(tracks)
        ),
    }
    return run_concurrently(target.spark, load_jobs)
