"""Tests that batch replay of a call log produces the same outcomes and tables as sequential execution."""

import random
from datetime import datetime
from decimal import Decimal

import pytest

from soundmart.routines import names, queries
from soundmart.routines.batch import CALL_OUTCOMES
from soundmart.routines.catalog import ROUTINES as CATALOGUE_ROUTINES
from soundmart.routines.replay import replay_calls
from soundmart.tables import (
    ALBUMS,
    ARTISTS,
    PAYMENTS,
    PLANS,
    ROUTINE_CALLS,
    SNAPSHOT_TABLES,
    SUBSCRIPTIONS,
    TRACKS,
    USERS,
)
from tests.support.awkward import (
    ROUTINE_ARGUMENTS,
    OVERLONG_TEXT,
    generate_edge_case_tables,
    call,
)
from tests.support.compare import to_multiset, fetch_sql_rows
from tests.support.faults import crash_while_writing
from tests.support.one_call_at_a_time import ReferenceService
from tests.support.tables import create_store

TABLES = (*SNAPSHOT_TABLES, SUBSCRIPTIONS)
SINGLE_PAYER_TABLES = {
    USERS: [(1, "a", None, None)],
    PLANS: [(1, "Solo", Decimal(5), None)],
}


def assert_replay_matches_sequential_calls(spark, tmp_path, tables, *batches):
    store = create_store(spark, tmp_path, tables)
    service = ReferenceService(tables)
    for batch in batches:
        replay_calls(store, ROUTINE_CALLS.of(spark, batch))
    outcomes = service.run(list({row for batch in batches for row in batch}))
    assert to_multiset(
        store.read(CALL_OUTCOMES).select("seq", "outcome")
    ) == to_multiset(outcomes.items())
    for table in TABLES:
        assert to_multiset(store.read(table)) == to_multiset(
            service.rows(table)
        ), table.name
    return list(outcomes.values())


def track(trackid, albumid, artistid=None):
    return trackid, None, artistid, albumid, None, None, None


def album(albumid, artistid=None):
    return albumid, None, artistid, None, None


def test_replays_mixed_log_in_overlapping_batches(spark, tmp_path):
    tables = generate_edge_case_tables(seed=1)
    log = sorted(tables[ROUTINE_CALLS])
    assert_replay_matches_sequential_calls(
        spark, tmp_path, tables, log[:150], log[100:], log
    )


@pytest.mark.parametrize("seed", range(2))
def test_replays_interdependent_catalogue_calls(spark, tmp_path, seed):
    rng = random.Random(seed)
    tables = {
        ARTISTS: [(key, None, None) for key in range(1, 7)],
        ALBUMS: [album(key, rng.choice([None, 1, 2, 3, 9])) for key in range(1, 9)],
        TRACKS: [
            track(key, rng.choice([None, 1, 2, 3, 10]), rng.choice([None, 1, 8]))
            for key in range(1, 6)
        ],
    }
    log = []
    for seq in range(300):
        routine, approx_max_id = rng.choice(CATALOGUE_ROUTINES), 7 + seq // 5
        arguments = {
            name: rng.choice([None, *range(approx_max_id - 7, approx_max_id + 2)])
            for name in ("artistid", "albumid")
        }
        arguments |= {
            "trackid": rng.randrange(6),
            "genre": rng.choice([*"abcdefg", OVERLONG_TEXT]),
        }
        log.append(
            call(
                seq,
                routine,
                **{name: arguments.get(name) for name in ROUTINE_ARGUMENTS[routine]},
            )
        )
    assert (
        assert_replay_matches_sequential_calls(spark, tmp_path, tables, log).count(
            "deleted"
        )
        > 20
    )


def test_replays_chain_of_dependent_deletes(spark, tmp_path):
    tables = {
        ALBUMS: [album(key) for key in range(4)],
        TRACKS: [track(key, key) for key in range(1, 4)],
    }
    log = [call(2 * key, names.DELETE_ALBUM, albumid=key) for key in range(4)]
    log += [
        call(2 * key - 1, names.MOVE_TRACK, trackid=key, albumid=key - 1)
        for key in range(1, 4)
    ]
    outcomes = assert_replay_matches_sequential_calls(spark, tmp_path, tables, log)
    assert outcomes == [
        "deleted",
        "rejected",
        "rejected",
        "updated",
        "deleted",
        "rejected",
        "rejected",
    ]


def test_new_playlists_and_subscriptions_are_visible_only_to_later_calls(
    spark, tmp_path
):
    log = [
        call(1, names.RENAME_PLAYLIST, playlistid=1, title="too early"),
        call(2, names.CREATE_PLAYLIST, userid=1, title="new"),
        call(3, names.RENAME_PLAYLIST, playlistid=1, title="renamed"),
        call(4, names.CHECK_STATUS, userid=1),
        call(5, names.PROCESS_PAYMENT, userid=1, plan_id=1),
        call(6, names.CHECK_STATUS, datetime(2025, 2, 28, 23), userid=1),
        call(7, names.CHECK_STATUS, datetime(2025, 3, 1), userid=1),
        call(8, names.PROCESS_PAYMENT, plan_id=1),
        call(9, names.CHECK_STATUS),
    ]
    outcomes = assert_replay_matches_sequential_calls(
        spark, tmp_path, SINGLE_PAYER_TABLES, log
    )
    assert outcomes[:3] == [names.NOT_FOUND, names.INSERTED, names.UPDATED]
    assert outcomes[3:7] == [
        names.NO_SUBSCRIPTION,
        names.SUBSCRIBED,
        names.ACTIVE,
        names.EXPIRED,
    ]


def test_replay_is_atomic_on_failure_and_idempotent_on_retry(spark, tmp_path):
    store = create_store(spark, tmp_path, SINGLE_PAYER_TABLES)
    log = ROUTINE_CALLS.of(
        spark, [call(1, names.PROCESS_PAYMENT, userid=1, plan_id=1), call(2, "sing")]
    )
    with crash_while_writing(SUBSCRIPTIONS):
        replay_calls(store, log)
    assert [
        store.read(table).count() for table in (PAYMENTS, SUBSCRIPTIONS, CALL_OUTCOMES)
    ] == [0, 0, 0]
    assert to_multiset(replay_calls(store, log).select("outcome")) == to_multiset(
        [(names.SUBSCRIBED,), (names.UNKNOWN_ROUTINE,)]
    )
    assert replay_calls(store, log).isEmpty()
    assert [
        store.read(table).count() for table in (PAYMENTS, SUBSCRIPTIONS, CALL_OUTCOMES)
    ] == [1, 1, 2]


@pytest.mark.parametrize(
    ("query", "routines"),
    [
        (queries.replay_routine_calls, tuple(ROUTINE_ARGUMENTS)),
        (
            queries.apply_catalog_changes,
            (names.MOVE_TRACK, names.DELETE_ALBUM, names.DELETE_ARTIST),
        ),
    ],
)
def test_snapshot_log_replay_matches_reference_service(
    spark, medium_dir, query, routines
):
    def read_rows(table):
        return fetch_sql_rows(
            medium_dir, f"SELECT {', '.join(table.columns)} FROM {table.name}"
        )

    log = [row for row in read_rows(ROUTINE_CALLS) if row[1] in routines]
    expected = ReferenceService({table: read_rows(table) for table in TABLES}).run(log)
    assert to_multiset(
        query(spark, medium_dir).select("seq", "outcome")
    ) == to_multiset(expected.items())
