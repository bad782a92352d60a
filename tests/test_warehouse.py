"""Tests for star schema loads, incremental updates and report publishing, including crash recovery."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from soundmart.defaults import AS_OF
from soundmart.plans import increments, publish, sql
from soundmart.plans.etl import LOAD_LOG, MAIN_SOURCES, load_star
from soundmart.plans.ingest import record_quarantine, upsert
from soundmart.plans.late_payments import merge_late_payments
from soundmart.plans.play_fact import PLAY_QUARANTINE
from soundmart.quality.keys import KEY_FINDINGS, audit_keys
from soundmart.reports import queries as reports
from soundmart.reports import sql as reports_sql
from soundmart.sources.publication import ParquetPublisher
from soundmart.sources.snapshot import Snapshot
from soundmart.sources.store import TableStore
from soundmart.star import facts
from soundmart.star import sql as star_sql
from soundmart.tables import (
    CSV_RECORDS,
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
    ROUTINE_CALLS,
    STAR_TABLES,
    TRACKS,
    USERS,
)
from tests.support.awkward import generate_edge_case_tables
from tests.support.compare import assert_matches_sql, to_multiset, fetch_sql_rows
from tests.support.faults import crash_while_writing
from tests.support.tables import add_file, create_store, write_snapshot


@pytest.fixture(scope="module")
def source(spark, awkward_dir):
    return Snapshot(spark, awkward_dir)


@pytest.fixture(scope="module")
def star(spark, source, tmp_path_factory):
    """Return a star schema store whose initial load crashed while writing a fact table and was rerun."""
    store = TableStore(spark, str(tmp_path_factory.mktemp("star")))
    with crash_while_writing(FACT_PLAYS):
        load_star(source, store, AS_OF)
    load_star(source, store, AS_OF)
    return store


@pytest.mark.parametrize(
    "table",
    [pytest.param(table, id=table.name) for table in STAR_TABLES if table != DIM_TIME],
)
def test_restarted_load_inserts_or_quarantines_each_row_exactly_once(
    star, awkward_dir, table
):
    combined_df = (
        star.read(table)
        .union(star.read(table.quarantine()).drop("reason"))
        .drop("playmonth")
    )
    assert to_multiset(combined_df) == to_multiset(
        fetch_sql_rows(awkward_dir, getattr(star_sql, table.name.upper()))
    )


def test_users_with_null_start_or_end_date_are_quarantined_with_reason(star):
    assert star.read(DIM_USER).filter("startdate IS NULL OR enddate IS NULL").isEmpty()
    reasons = {row.reason for row in star.read(DIM_USER.quarantine()).collect()}
    assert reasons and reasons <= {"null_key", "missing_value"}


def test_load_log_shows_restart_inserts_only_remaining_rows(star):
    entries = star.read(LOAD_LOG).collect()
    assert [row.table_name for row in entries if row.rows_inserted] == [FACT_PLAYS.name]
    assert all(
        row.rows_built
        == row.rows_already_stored + row.rows_quarantined + row.rows_inserted
        for row in entries
    )


def test_missing_source_table_fails_load_before_any_write(spark, tmp_path):
    target = TableStore(spark, str(tmp_path / "star"))
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        load_star(Snapshot(spark, str(tmp_path)), target, AS_OF)
    assert not target.exists()


def test_published_reports_match_sql_and_are_replaced_atomically(
    spark, star, awkward_dir, tmp_path
):
    publisher = ParquetPublisher(spark, str(tmp_path))
    publish.publish_reports(star, publisher, date(2024, 1, 1), date(2024, 12, 31))
    initial_top_tracks = to_multiset(publisher.read(publish.TOP_TRACKS))
    with crash_while_writing(publish.MONTHLY_ACTIVE_USERS):
        publish.publish_reports(star, publisher)
    assert to_multiset(publisher.read(publish.TOP_TRACKS)) == initial_top_tracks
    publish.publish_reports(star, publisher)
    for report in publish.REPORTS:
        parquet_df = spark.read.parquet(str(tmp_path / report.name))
        assert_matches_sql(
            parquet_df, awkward_dir, getattr(reports_sql, report.name.upper())
        )


def test_top_tracks_filters_by_date_range(spark, star, awkward_dir):
    start, end = date(2023, 1, 30), date(2023, 2, 27)
    reference_sql = f"""
    SELECT trackid, title, sum(p.playcount) FROM (SELECT DISTINCT * FROM plays) p JOIN tracks USING (trackid)
    WHERE playdate BETWEEN '{start}' AND '{end}' GROUP BY ALL ORDER BY 3 DESC NULLS FIRST, 1 LIMIT 3"""
    assert publish.top_tracks(star, start, end, 3).collect() == fetch_sql_rows(
        awkward_dir, reference_sql
    )
    assert reports.top_tracks(
        spark, awkward_dir, start, end, 3
    ).collect() == fetch_sql_rows(awkward_dir, reference_sql)


def test_second_load_appends_user_versions_and_preserves_date_ids(spark, tmp_path):
    def make_payment(payment_id, payment_date):
        return payment_id, 1, Decimal("5.00"), payment_date, 1, None

    tables = {
        USERS: [(1, "ann", None, None)],
        PLANS: [(1, None, Decimal("5.00"), None)],
    }
    tables = (
        dict.fromkeys(MAIN_SOURCES.values(), [])
        | tables
        | {PAYMENTS: [make_payment(1, date(2024, 1, 1))]}
    )
    source = Snapshot(spark, write_snapshot(tmp_path, tables))
    store = TableStore(spark, str(tmp_path / "star"))
    load_star(source, store, date(2024, 1, 15))
    add_file(tmp_path, PAYMENTS, [make_payment(2, date(2024, 2, 10))])
    add_file(tmp_path, TRACKS, [(1, *[None] * 5, date(2023, 12, 30))])
    load_star(source, store, AS_OF)

    versions_df = store.read(DIM_USER).select("startdate", "enddate", "iscurrent")
    expected_versions = [
        (date(2024, 1, 1), date(2024, 1, 31), True),
        (date(2024, 2, 10), date(2024, 3, 11), True),
    ]
    assert to_multiset(versions_df) == to_multiset(expected_versions)
    assert to_multiset(
        store.read(FACT_SUBSCRIPTION).select("payment_id", "dateid")
    ) == to_multiset([(1, 1), (2, 41)])
    assert store.read(DIM_TIME).orderBy("date").first()[:2] == (-1, date(2023, 12, 30))


def test_merging_late_payments_matches_full_load(spark, source, star, tmp_path):
    tables = generate_edge_case_tables()
    initial_source = Snapshot(
        spark, write_snapshot(tmp_path, tables | {PAYMENTS: tables[PAYMENTS][:70]})
    )
    store = TableStore(spark, str(tmp_path / "star"))
    late_payments_df = PAYMENTS.of(spark, tables[PAYMENTS][70:])
    load_star(initial_source, store, AS_OF)
    initial_commit = store.latest()
    with crash_while_writing(FACT_PLAYS):
        merge_late_payments(store, initial_source, late_payments_df, AS_OF)
    assert store.latest() == initial_commit

    assert not merge_late_payments(
        store, initial_source, late_payments_df, AS_OF
    ).isEmpty()
    merge_commit = store.latest()
    assert (
        merge_late_payments(store, source, late_payments_df, AS_OF).isEmpty()
        and store.latest() == merge_commit
    )
    for table in (DIM_USER_HISTORY, FACT_SUBSCRIPTION, FACT_PLAYS):
        assert to_multiset(store.read(table)) == to_multiset(star.read(table))


def test_audit_counts_and_writes_composite_key_violations(spark, tmp_path):
    period = (date(2024, 1, 1), date(2024, 1, 31), False)
    users = [
        (1, None, None, *period),
        (2, None, None, *period),
        (2, None, None, *period),
        (3, *[None] * 4, False),
    ]
    subscriptions = [
        (payment_id, user_id, *period, None, None, None)
        for payment_id, user_id in enumerate([1, 2, 4, 4, None])
    ]
    tables = {
        DIM_USER: DIM_USER.of(spark, users),
        FACT_SUBSCRIPTION: FACT_SUBSCRIPTION.of(spark, subscriptions),
    }
    publisher = ParquetPublisher(spark, str(tmp_path))
    report_df = audit_keys(tables, publisher).drop("key_columns")
    assert report_df.collect() == [
        ("dim_user", "primary", 4, 1, 3),
        ("fact_subscription", "foreign", 5, 1, 2),
    ]
    expected_findings = [
        ("2|2024-01-01|2024-01-31|false", 2),
        ("3|null|null|false", 1),
        ("4|2024-01-01|2024-01-31|false", 2),
    ]
    assert to_multiset(
        publisher.read(KEY_FINDINGS).select("key_text", "row_count")
    ) == to_multiset(expected_findings)


def test_late_plays_load_into_play_month_partition_and_preserve_date_ids(
    spark, tmp_path
):
    def make_batch(*plays):
        return PLAYS.of(
            spark,
            [
                (play_id, None, track_id, day, 2, datetime(2024, 3, 1))
                for play_id, track_id, day in plays
            ],
        )

    store = create_store(
        spark, tmp_path, {DIM_TRACK: [(1, None, None, "00:01:00", None)]}
    )
    first_play = (1, 1, date(2024, 2, 1))
    late_play = (2, 1, date(2024, 1, 30))
    second_batch_df = make_batch(
        first_play, late_play, late_play, (3, 1, None), (4, 9, date(2024, 2, 1))
    )
    increments.load_play_batch(store, make_batch(first_play))
    with crash_while_writing(FACT_PLAYS):
        increments.load_play_batch(store, second_batch_df)
    outcomes = increments.load_play_batch(store, second_batch_df)

    assert outcomes == {
        "already_stored": 1,
        "inserted": 1,
        "undated": 1,
        "unknown_track": 1,
    }
    assert not increments.load_play_batch(store, make_batch())
    loaded_df = store.read(FACT_PLAYS).select(
        "playid", "dateid", "listeningtime", "playmonth"
    )
    assert to_multiset(loaded_df) == to_multiset(
        [(1, 1, 120, date(2024, 2, 1)), (2, -1, 120, date(2024, 1, 1))]
    )
    assert to_multiset(store.read(DIM_TIME).select("dateid", "day")) == to_multiset(
        [(-1, 30), (0, 31), (1, 1)]
    )
    quarantined_df = store.read(PLAY_QUARANTINE).select("playid", "reason")
    assert to_multiset(quarantined_df) == to_multiset(
        [(3, "undated"), (4, "unknown_track")]
    )


def test_plays_are_merged_into_track_totals_exactly_once(
    spark, source, awkward_dir, tmp_path
):
    store = TableStore(spark, str(tmp_path))
    plays_df = source.read(PLAYS)
    tracks_df = source.read(TRACKS)
    store.append(FACT_STREAMING, facts.fact_streaming(tracks_df))
    increments.merge_plays_into_track_totals(
        store, plays_df.filter("playid < 900"), tracks_df
    )
    with crash_while_writing(FACT_STREAMING):
        increments.merge_plays_into_track_totals(store, plays_df, tracks_df)
    for _ in range(2):
        increments.merge_plays_into_track_totals(store, plays_df, tracks_df)
    assert to_multiset(store.read(FACT_STREAMING)) == to_multiset(
        row[:3] for row in fetch_sql_rows(awkward_dir, sql.FACT_STREAMING_UPSERT)
    )


def test_email_versions_are_independent_of_batching_and_replays(
    spark, source, awkward_dir, tmp_path
):
    store = TableStore(spark, str(tmp_path))
    calls_df = source.read(ROUTINE_CALLS)
    for batch_df in (
        calls_df.filter("seq < 600"),
        calls_df.filter("seq >= 600"),
        calls_df,
    ):
        versions_df = increments.merge_email_changes(
            store, source.read(USERS), batch_df
        )
    assert_matches_sql(
        versions_df.drop("opened_by"), awkward_dir, sql.DIM_USER_CLOSE_VERSIONS
    )


def test_upsert_recovers_from_crash_and_is_idempotent(spark, source, tmp_path):
    store = TableStore(spark, str(tmp_path))
    records_df = source.read(CSV_RECORDS).filter("table_name = 'users'")
    store.attach(source, USERS)
    with crash_while_writing(USERS):
        upsert(records_df, store, USERS)
    assert to_multiset(store.read(USERS)) == to_multiset(source.read(USERS))
    merged_df = upsert(records_df, store, USERS).drop("action")
    quarantined_rows = to_multiset(store.read(record_quarantine(USERS)))
    assert to_multiset(upsert(records_df, store, USERS)) == to_multiset(
        (*row, "unchanged") for row in merged_df.collect()
    )
    assert (
        quarantined_rows
        and to_multiset(store.read(record_quarantine(USERS))) == quarantined_rows
    )
