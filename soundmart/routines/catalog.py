"""Create and delete artists and albums, and move tracks between albums.

These calls have a circular dependency. A deletion succeeds only if its row is no longer referenced. Whether a track or
album still references it depends on which moves and inserts succeeded, and those fail if their own target was already
deleted. Outcomes are therefore resolved by fixed-point iteration: assume no deletions, derive the deletions that the
resulting outcomes allow, recompute the outcomes, and stop when no move or insert changes outcome. Each outcome depends
only on earlier calls, so every iteration resolves at least one more step of each dependency chain, and the fixed point
matches serial execution. The tables are read once; the iterations process only the calls.

During resolution, the calls have these intermediate columns:

- `artist`, `album`, `track`: the origin struct of the referenced row, or null if the row is unknown
- `owner`: the artist that the call references, directly or through its album
- `album_uses`, `artist_uses`: the number of stored rows that reference the call's album and artist
- `album_deleted_by`, `artist_deleted_by`: the `seq` of the calls currently assumed to delete its album and its owner
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, lit, struct, when

from soundmart.functions.nulls import is_true
from soundmart.functions.text import exceeds_max_length
from soundmart.operators.joins import lookup, union_all, drop_nulls
from soundmart.routines.batch import (
    CallBatch,
    apply_deletions,
    apply_updates,
    existed_at_call,
    inserted_rows,
    is_call,
    build_row_origins,
    filter_by_outcome,
)
from soundmart.routines.names import (
    CREATE_ALBUM,
    CREATE_ARTIST,
    DELETE_ALBUM,
    DELETE_ARTIST,
    DELETED,
    INSERTED,
    MOVE_TRACK,
    NOT_FOUND,
    REJECTED,
    UPDATED,
)
from soundmart.scratch import materialize
from soundmart.tables import ALBUMS, ARTISTS, TRACKS

ROUTINES = (CREATE_ARTIST, CREATE_ALBUM, MOVE_TRACK, DELETE_ALBUM, DELETE_ARTIST)

_DELETIONS = ("album_deleted_by", "artist_deleted_by")


def apply_calls(batch: CallBatch) -> None:
    """Apply the calls, rejecting overlong values, missing parent rows and deletions of rows still referenced."""
    outcomes = batch.record(_resolve_until_converged(batch, _with_targets(batch)))
    tables = batch.tables
    for table, create, delete in (
        (ARTISTS, CREATE_ARTIST, DELETE_ARTIST),
        (ALBUMS, CREATE_ALBUM, DELETE_ALBUM),
    ):
        if batch.has(create):
            tables.append(table, inserted_rows(outcomes, create))
        if batch.has(delete):
            tables.replace(
                table, apply_deletions(tables.read(table), outcomes, delete, *table.key)
            )
    if batch.has(MOVE_TRACK):
        tables.replace(
            TRACKS,
            apply_updates(
                tables.read(TRACKS), outcomes, MOVE_TRACK, "trackid", "albumid"
            ),
        )


def _with_targets(batch: CallBatch) -> DataFrame:
    tracks, albums, artists = map(batch.tables.read, (TRACKS, ALBUMS, ARTISTS))
    calls = batch.calls_with_ids()
    if batch.has(CREATE_ARTIST, CREATE_ALBUM) and len(batch.routines) > 1:
        # Materialize before self-joining the calls with the rows they create.
        calls = materialize(calls)

    new_artists = batch.needed_by(
        calls.filter(is_call(CREATE_ARTIST) & _artist_lengths_valid()), CREATE_ARTIST
    )
    known_artists = build_row_origins(artists, new_artists, "artistid", "artist")
    calls = lookup(
        calls,
        batch.needed_by(known_artists, CREATE_ALBUM, DELETE_ARTIST),
        ["artistid"],
        spread_by="seq",
    )

    may_succeed = _album_lengths_valid() & (
        isnull("artistid") | existed_at_call("artist")
    )
    new_albums = batch.needed_by(
        calls.filter(is_call(CREATE_ALBUM) & may_succeed), CREATE_ALBUM
    )
    known_albums = build_row_origins(albums, new_albums, "albumid", "album", "artistid")
    calls = lookup(
        calls,
        batch.needed_by(known_albums, MOVE_TRACK, DELETE_ALBUM),
        ["albumid"],
        spread_by="seq",
    )

    known_tracks = tracks.select("trackid", struct("albumid").alias("track"))
    calls = lookup(
        calls, batch.needed_by(known_tracks, MOVE_TRACK), ["trackid"], spread_by="seq"
    )
    owner = when(is_call(MOVE_TRACK, DELETE_ALBUM), col("album.artistid")).otherwise(
        col("artistid")
    )
    return calls.withColumn("owner", owner)


def _with_reference_counts(batch: CallBatch, calls: DataFrame) -> DataFrame:
    tracks = batch.tables.read(TRACKS)
    albums = batch.tables.read(ALBUMS)
    album_ref_counts = tracks.groupBy("albumid").agg(count("*").alias("album_uses"))
    artist_refs = tracks.select("artistid").union(albums.select("artistid"))
    artist_ref_counts = artist_refs.groupBy("artistid").agg(
        count("*").alias("artist_uses")
    )
    calls = lookup(
        calls,
        batch.needed_by(album_ref_counts, DELETE_ALBUM),
        ["albumid"],
        spread_by="seq",
    )
    return lookup(
        calls,
        batch.needed_by(artist_ref_counts, DELETE_ARTIST),
        ["artistid"],
        spread_by="seq",
    )


def _resolve_until_converged(batch: CallBatch, calls: DataFrame) -> DataFrame:
    outcome = _outcome()
    calls = calls.withColumns(
        dict.fromkeys(_DELETIONS, lit(None).cast("bigint"))
    ).withColumn("outcome", outcome)
    if not batch.has(DELETE_ALBUM, DELETE_ARTIST):
        return calls

    calls = materialize(_with_reference_counts(batch, calls))
    outcome_changed = is_call(MOVE_TRACK, CREATE_ALBUM) & (
        col("outcome") != col("assumed")
    )
    while True:
        album_deletions = _resolve_album_deletions(batch, calls)
        artist_deletions = _resolve_artist_deletions(batch, calls, album_deletions)
        calls = calls.drop(*_DELETIONS).withColumn("assumed", col("outcome"))
        calls = lookup(
            calls,
            album_deletions.selectExpr("target", "seq AS album_deleted_by"),
            {"albumid": "target"},
        )
        calls = lookup(
            calls,
            artist_deletions.selectExpr("target", "seq AS artist_deleted_by"),
            {"owner": "target"},
        )
        calls = calls.withColumn("outcome", outcome)
        if not batch.has(MOVE_TRACK, CREATE_ALBUM):
            return calls
        calls = materialize(calls)
        if calls.filter(outcome_changed).isEmpty():
            return calls


def _outcome() -> Column:
    """Compute a call's outcome, assuming its `album_deleted_by` and `artist_deleted_by` are correct."""
    seq = col("seq")
    album_exists = _album_existed() & ~_is_before("album_deleted_by", "seq")
    artist_exists = existed_at_call("artist") & ~_is_before("artist_deleted_by", "seq")
    is_missing = (
        is_call(MOVE_TRACK) & isnull("track")
        | is_call(DELETE_ALBUM) & ~album_exists
        | is_call(DELETE_ARTIST) & ~artist_exists
    )
    return (
        when(is_missing, NOT_FOUND)
        .when(is_call(CREATE_ARTIST) & _artist_lengths_valid(), INSERTED)
        .when(
            is_call(CREATE_ALBUM)
            & _album_lengths_valid()
            & (isnull("artistid") | artist_exists),
            INSERTED,
        )
        .when(is_call(MOVE_TRACK) & (isnull("albumid") | album_exists), UPDATED)
        .when(is_call(DELETE_ALBUM) & (col("album_deleted_by") == seq), DELETED)
        .when(is_call(DELETE_ARTIST) & (col("artist_deleted_by") == seq), DELETED)
        .otherwise(REJECTED)
    )


def _resolve_album_deletions(batch: CallBatch, calls: DataFrame) -> DataFrame:
    """Return successful album deletions, adjusting the old and new album's reference count for each successful move."""
    deltas = []
    if batch.has(DELETE_ALBUM) and batch.has(MOVE_TRACK):
        moves = filter_by_outcome(calls, MOVE_TRACK, UPDATED)
        moves = batch.scan.max_before(
            moves, ["trackid"], previous=struct("seq", "albumid")
        )
        moves = moves.withColumn(
            "former", expr("if(previous IS NULL, track.albumid, previous.albumid)")
        )
        deltas.append(
            materialize(
                moves.selectExpr(
                    "seq", "stack(2, albumid, 1, former, -1) AS (target, change)"
                )
            )
        )
    attempts = batch.needed_by(calls, DELETE_ALBUM).filter(
        is_call(DELETE_ALBUM) & _album_existed()
    )
    return _find_first_valid_deletions(
        batch,
        attempts.selectExpr("seq", "albumid AS target", "album_uses AS uses", "owner"),
        deltas,
    )


def _resolve_artist_deletions(
    batch: CallBatch, calls: DataFrame, album_deletions: DataFrame
) -> DataFrame:
    """Return successful artist deletions, adjusting reference counts for created and deleted albums."""
    deltas = []
    if batch.has(DELETE_ARTIST) and batch.has(CREATE_ALBUM, DELETE_ALBUM):
        deltas.append(
            filter_by_outcome(calls, CREATE_ALBUM, INSERTED).selectExpr(
                "seq", "owner AS target", "1 AS change"
            )
        )
        deltas.append(
            album_deletions.selectExpr("seq", "owner AS target", "-1 AS change")
        )
    attempts = batch.needed_by(calls, DELETE_ARTIST).filter(
        is_call(DELETE_ARTIST) & existed_at_call("artist")
    )
    return _find_first_valid_deletions(
        batch,
        attempts.selectExpr("seq", "owner AS target", "artist_uses AS uses", "owner"),
        deltas,
    )


def _find_first_valid_deletions(
    batch: CallBatch, attempts: DataFrame, deltas: list[DataFrame]
) -> DataFrame:
    """Return the first delete attempt per `target` with no references left (stored `uses` plus earlier deltas is 0)."""

    def get_first_attempts(unreferenced: DataFrame) -> DataFrame:
        return unreferenced.groupBy("target").agg(
            F.min("seq").alias("seq"), F.min("owner").alias("owner")
        )

    attempts = attempts.fillna({"uses": 0})
    if not deltas:
        return get_first_attempts(attempts.filter("uses = 0"))
    events = drop_nulls(union_all([attempts, *deltas]), "target")
    events = batch.scan.sum_before(events, ["target"], changed=col("change"))
    return materialize(get_first_attempts(events.filter("uses + changed = 0")))


def _artist_lengths_valid() -> Column:
    return ~exceeds_max_length(ARTISTS, "name", "genre")


def _album_lengths_valid() -> Column:
    return ~exceeds_max_length(ALBUMS, "title", "genre")


def _album_existed() -> Column:
    """Check whether the album was created before the call. Creation fails if its artist was already deleted."""
    return existed_at_call("album") & ~_is_before(
        "artist_deleted_by", "album.created_by"
    )


def _is_before(left_col: str, right_col: str) -> Column:
    return is_true(col(left_col) < col(right_col))
