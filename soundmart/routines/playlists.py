"""Routines that create and rename playlists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from soundmart.functions.text import exceeds_max_length
from soundmart.operators.integrity import flag_orphans
from soundmart.operators.joins import lookup
from soundmart.routines.batch import (
    CALL_OUTCOMES,
    CallBatch,
    apply_updates,
    existed_at_call,
    inserted_rows,
    is_call,
    build_row_origins,
    filter_by_outcome,
)
from soundmart.routines.names import (
    CREATE_PLAYLIST,
    INSERTED,
    NOT_FOUND,
    REJECTED,
    RENAME_PLAYLIST,
    UPDATED,
)
from soundmart.sources.base import read_parents
from soundmart.tables import PLAYLISTS

ROUTINES = (CREATE_PLAYLIST, RENAME_PLAYLIST)


def apply_calls(batch: CallBatch) -> None:
    """Insert playlists whose owner exists or is null, then apply renames to both existing and new playlists.

    Titles that exceed the maximum length are rejected.
    """
    existing_playlists = batch.tables.read(PLAYLISTS)
    create_outcomes = CALL_OUTCOMES.empty(batch.tables.spark)
    if batch.has(CREATE_PLAYLIST):
        create_outcomes = batch.record(_resolve_create_outcomes(batch))
        batch.tables.append(PLAYLISTS, inserted_rows(create_outcomes, CREATE_PLAYLIST))
    if batch.has(RENAME_PLAYLIST):
        playlists = build_row_origins(
            existing_playlists,
            filter_by_outcome(create_outcomes, CREATE_PLAYLIST, INSERTED),
            "playlistid",
            "playlist",
        )
        rename_outcomes = batch.record(_resolve_rename_outcomes(batch, playlists))
        updated_playlists = apply_updates(
            batch.tables.read(PLAYLISTS),
            rename_outcomes,
            RENAME_PLAYLIST,
            "playlistid",
            "title",
        )
        batch.tables.replace(PLAYLISTS, updated_playlists)


def _resolve_create_outcomes(batch: CallBatch) -> DataFrame:
    calls = batch.calls_with_ids().filter(is_call(CREATE_PLAYLIST))
    calls = flag_orphans(
        calls, read_parents(batch.tables, PLAYLISTS), "orphan", spread_by="seq"
    )
    is_invalid = col("orphan") | exceeds_max_length(PLAYLISTS, "title")
    return calls.withColumn("outcome", when(is_invalid, REJECTED).otherwise(INSERTED))


def _resolve_rename_outcomes(batch: CallBatch, playlists: DataFrame) -> DataFrame:
    calls = lookup(
        batch.calls.filter(is_call(RENAME_PLAYLIST)),
        playlists,
        ["playlistid"],
        spread_by="seq",
    )
    outcome = (
        when(~existed_at_call("playlist"), NOT_FOUND)
        .when(exceeds_max_length(PLAYLISTS, "title"), REJECTED)
        .otherwise(UPDATED)
    )
    return calls.withColumn("outcome", outcome)
