"""Queries that dry-run the routine calls in the snapshot at `data_dir`. Changes are written to a temporary clone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from soundmart.operators.ordering import OrderedScan
from soundmart.routines import billing, ids, names
from soundmart.routines.batch import (
    CALL_OUTCOMES,
    is_call,
    get_latest_updates,
    filter_by_outcome,
)
from soundmart.routines.replay import replay_calls
from soundmart.schema import Table
from soundmart.sources.snapshot import Snapshot, read_tables
from soundmart.sources.store import TableStore, clone_to_temp_store
from soundmart.tables import (
    LIKES,
    PLAYLISTS,
    ROUTINE_CALLS,
    SNAPSHOT_TABLES,
    SUBSCRIPTIONS,
    TRACKS,
    USERS,
)


def replay_routine_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full call log in order and return each call's outcome and the id of any inserted row."""
    outcomes = _replay_on_clone(spark, data_dir).read(CALL_OUTCOMES)
    has_inserted = col("outcome").isin(
        names.INSERTED, names.SUBSCRIBED, names.PLAN_NOT_FOUND
    )
    return outcomes.select(
        "seq", "routine", "outcome", when(has_inserted, col("drawn_id")).alias("new_id")
    )


def add_like(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add likes, skipping existing (userid, trackid) pairs and rejecting unknown users and tracks."""
    return _replay_inserts(spark, data_dir, names.ADD_LIKE).select(
        "seq", "userid", "trackid", "outcome", "likeid"
    )


def remove_like(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete all likes that match each call's (userid, trackid) pair."""
    outcomes = _replay_on_clone(spark, data_dir, names.REMOVE_LIKE).read(CALL_OUTCOMES)
    return outcomes.select("seq", "userid", "trackid", "rows_deleted", "outcome")


def apply_like_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply interleaved adds and removes, and return each like with its origin: a stored row or the inserting call."""
    store = _replay_on_clone(spark, data_dir, names.ADD_LIKE, names.REMOVE_LIKE)
    inserts = filter_by_outcome(
        store.read(CALL_OUTCOMES), names.ADD_LIKE, names.INSERTED
    )
    likes_with_seq = store.read(LIKES).join(
        inserts.selectExpr("drawn_id AS likeid", "seq"), "likeid", "left"
    )
    return likes_with_seq.selectExpr(
        "if(seq IS NULL, 'stored', 'call') AS origin",
        "coalesce(seq, likeid) AS origin_id",
        "userid",
        "trackid",
    )


def process_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record payments and create a one-year subscription for each payment with a known plan."""
    return billing.build_receipts(
        _replay_on_clone(spark, data_dir, names.PROCESS_PAYMENT).read(CALL_OUTCOMES)
    )


def check_subscription_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the subscription status for each request, based on the stored subscriptions."""
    calls, subscriptions = read_tables(spark, data_dir, ROUTINE_CALLS, SUBSCRIPTIONS)
    requests = calls.filter(is_call(names.CHECK_STATUS))
    return billing.with_subscription_status(requests, subscriptions).select(
        "seq", "userid", "status"
    )


def create_new_album(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert albums, rejecting unknown artists and text that exceeds the maximum length."""
    return _replay_inserts(spark, data_dir, names.CREATE_ALBUM)


def create_new_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert artists, allowing duplicate names and rejecting text that exceeds the maximum length."""
    return _replay_inserts(spark, data_dir, names.CREATE_ARTIST)


def create_new_playlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert playlists, rejecting unknown owners and titles that exceed the maximum length."""
    return _replay_inserts(spark, data_dir, names.CREATE_PLAYLIST)


def delete_album(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete albums, rejecting those still referenced by a track."""
    return (
        _replay_on_clone(spark, data_dir, names.DELETE_ALBUM)
        .read(CALL_OUTCOMES)
        .select("seq", "albumid", "outcome")
    )


def delete_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete artists, rejecting those still referenced by an album or a track."""
    return (
        _replay_on_clone(spark, data_dir, names.DELETE_ARTIST)
        .read(CALL_OUTCOMES)
        .select("seq", "artistid", "outcome")
    )


def update_user_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply email updates and return the users, each with the `seq` of the call that last updated it."""
    return _replay_updates(spark, data_dir, names.UPDATE_EMAIL, USERS, "email").drop(
        "password"
    )


def update_playlist_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply title updates and return the playlists, each with the `seq` of the call that last updated it."""
    return _replay_updates(spark, data_dir, names.RENAME_PLAYLIST, PLAYLISTS, "title")


def add_track_to_album(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply album reassignments and return the tracks, each with the `seq` of the call that last updated it."""
    tracks = _replay_updates(spark, data_dir, names.MOVE_TRACK, TRACKS, "albumid")
    return tracks.select("trackid", "artistid", "albumid", "updated_by")


def apply_catalog_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay interleaved track moves, album deletes and artist deletes, and return their order-dependent outcomes."""
    store = _replay_on_clone(
        spark, data_dir, names.MOVE_TRACK, names.DELETE_ALBUM, names.DELETE_ARTIST
    )
    return store.read(CALL_OUTCOMES).select("seq", "routine", "outcome")


def assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive ids to insert calls in call order, starting after each target table's maximum id."""
    snapshot = Snapshot(spark, data_dir)
    calls = snapshot.read(ROUTINE_CALLS).filter(is_call(*ids.INSERT_TARGETS))
    max_ids = {
        routine: ids.max_key(snapshot.read(table), table)
        for routine, table in ids.INSERT_TARGETS.items()
    }
    table_name = ids.value_for_routine(
        {routine: table.name for routine, table in ids.INSERT_TARGETS.items()}
    )
    calls_with_ids = ids.assign_ids(calls, max_ids, OrderedScan(calls, "seq"), "new_id")
    return calls_with_ids.select("seq", table_name.alias("table_name"), "new_id")


def _replay_on_clone(spark: SparkSession, data_dir: str, *routines: str) -> TableStore:
    """Clone the snapshot, replay the calls to `routines` (all routines by default) and return the clone."""
    snapshot = Snapshot(spark, data_dir)
    store = clone_to_temp_store(snapshot, *SNAPSHOT_TABLES, SUBSCRIPTIONS)
    calls = snapshot.read(ROUTINE_CALLS)
    replay_calls(store, calls.filter(is_call(*routines)) if routines else calls)
    return store


def _replay_inserts(spark: SparkSession, data_dir: str, routine: str) -> DataFrame:
    key_column, *value_columns = ids.INSERT_TARGETS[routine].columns
    outcomes = _replay_on_clone(spark, data_dir, routine).read(CALL_OUTCOMES)
    new_id = when(col("outcome") == names.INSERTED, col("drawn_id"))
    return outcomes.select("seq", "outcome", new_id.alias(key_column), *value_columns)


def _replay_updates(
    spark: SparkSession, data_dir: str, routine: str, table: Table, column: str
) -> DataFrame:
    store = _replay_on_clone(spark, data_dir, routine)
    updates = get_latest_updates(
        store.read(CALL_OUTCOMES), routine, *table.key, column
    ).drop("new_value")
    return store.read(table).join(updates, list(table.key), "left")
