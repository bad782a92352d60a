"""Incremental updates to the star schema between full loads: new dates, new plays and changed values."""

from __future__ import annotations

from collections import Counter
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from soundmart.functions.dates import month_start
from soundmart.operators.joins import union_all, drop_nulls
from soundmart.operators.loading import append_new_keys
from soundmart.operators.merging import merge
from soundmart.operators.pruning import prune_by_spans
from soundmart.plans.ledger import record_new_plays, play_ledger
from soundmart.plans.play_fact import append_to_play_fact, unstored_plays
from soundmart.session import run_concurrently
from soundmart.sources.base import Source, Target
from soundmart.sources.store import TableStore
from soundmart.star import calendar, dimensions, email_versions, facts
from soundmart.star.email_versions import EMAIL_VERSIONS
from soundmart.star.listening import get_distinct_activity, filter_known_tracks
from soundmart.tables import DIM_TIME, FACT_PLAYS, FACT_STREAMING

# Ledger of the plays already merged into `fact_streaming`.
MERGED_PLAYS = play_ledger("fact_streaming_plays", "trackid", "playcount")


def extend_calendar(target: Target, dates: DataFrame) -> int:
    """Extend the calendar to cover every `date` and return the number of days added. Existing ids stay valid."""
    target.create_missing(DIM_TIME)
    return append_new_keys(
        target, DIM_TIME, calendar.extended(target.read(DIM_TIME), dates), DIM_TIME.key
    )


def load_play_batch(target: Target, plays: DataFrame) -> Counter[str]:
    """Append a batch of plays to the play fact table by `playdate` month and return the outcome counts.

    Plays with no date or no matching track in `dim_track` are quarantined. A redelivered play has the same date,
    so only the batch's months are scanned for existing ids, avoiding a full table scan.
    """
    target.create_missing(FACT_PLAYS)
    with unstored_plays(
        plays,
        prune_by_spans(
            target.read(FACT_PLAYS), "playmonth", plays, month_start("playdate")
        ),
    ) as new_plays:
        extend_calendar(target, new_plays.dates)
        return append_to_play_fact(target, new_plays)


def merge_plays_into_track_totals(
    store: TableStore, plays: DataFrame, tracks: DataFrame
) -> None:
    """Add plays to the counts in `fact_streaming`, which an insert-only load never updates.

    The updated counts and their play ids are committed in one transaction, so no play is counted twice. Plays with
    a null count or a track missing from the fact table are skipped and can be merged later.
    """
    with store.transaction() as txn:
        fact_df = txn.read(FACT_STREAMING)
        candidate_plays = get_distinct_activity(
            drop_nulls(plays, "playcount"), "playid", "playcount", "received_at"
        )
        matched_plays = filter_known_tracks(candidate_plays, fact_df)
        txn.replace(
            FACT_STREAMING,
            facts.add_plays(
                fact_df, record_new_plays(txn, MERGED_PLAYS, matched_plays), tracks
            ),
        )


def merge_email_changes(
    store: TableStore, users: DataFrame, calls: DataFrame
) -> DataFrame:
    """Insert initial email versions for new users, merge the changes in `calls` and return the updated history."""
    append_new_keys(
        store, EMAIL_VERSIONS, email_versions.build_initial_versions(users), ["userid"]
    )
    with store.transaction() as txn:
        return txn.replace(
            EMAIL_VERSIONS,
            email_versions.merge_email_changes(txn.read(EMAIL_VERSIONS), calls),
        )


def refresh_dimensions(source: Source, store: TableStore) -> DataFrame:
    """Upsert the artist, album, track and plan dimensions to apply source updates that an insert-only load misses.

    Rows deleted from the source are kept because facts may reference them. All four tables are updated atomically.
    Return the `table_name`, `id` and `action` of each changed row.
    """
    with store.transaction() as txn:
        merge_jobs = {
            table: partial(merge, txn, table, df)
            for table, df in dimensions.build_one_to_one_dimensions(source).items()
        }
        changes_by_table = run_concurrently(store.spark, merge_jobs)
    return union_all(
        changes.select(
            lit(table.name).alias("table_name"), col(*table.key).alias("id"), "action"
        )
        for table, changes in changes_by_table.items()
    )
