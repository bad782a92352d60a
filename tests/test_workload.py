"""Tests for read volume, write volume and task skew when no table is small enough to broadcast."""

from datetime import date, datetime, timedelta

import pytest

from soundmart.analytics import network
from soundmart.defaults import AS_OF
from soundmart.models.recommender import recommend_tracks
from soundmart.operators import skew
from soundmart.operators.graphs import bipartite_pagerank, connected_components
from soundmart.plans.etl import load_star
from soundmart.reports import queries as reports
from soundmart.routines import names
from soundmart.routines import queries as routines
from soundmart.sources.snapshot import Snapshot
from soundmart.sources.store import TableStore
from soundmart.star import queries as star
from soundmart.streaming import plays
from soundmart.tables import LIKES, PLAYS, ROUTINE_CALLS, TRACKS, USERS
from tests.support.awkward import IDS, generate_edge_case_tables, call
from tests.support.compare import to_multiset
from tests.support.tables import write_snapshot
from tests.support.work import recorded

NUM_ROWS = 60_000


@pytest.fixture(autouse=True)
def without_broadcasts(configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture(scope="module")
def busy_dir(tmp_path_factory):
    """Write a snapshot whose plays and routine calls tables are much larger than the others."""
    play_date = date(2023, 6, 1)
    arrival_time = datetime(2023, 6, 1)
    large_tables = {
        PLAYS: [
            (key, IDS[key % 7], IDS[key % 11], play_date, 1, arrival_time)
            for key in range(NUM_ROWS)
        ],
        ROUTINE_CALLS: [
            call(seq, names.ADD_LIKE, userid=seq % 50, trackid=seq % 700)
            for seq in range(NUM_ROWS)
        ],
    }
    return write_snapshot(
        tmp_path_factory.mktemp("busy"), generate_edge_case_tables() | large_tables
    )


@pytest.mark.parametrize(
    ("query", "scans"),
    [(star.fact_plays, 2), (reports.revenue_by_artist, 2), (routines.add_like, 10)],
)
def test_scans_of_largest_table_and_its_copies_are_bounded(
    spark, busy_dir, query, scans
):
    with recorded(spark) as metrics:
        query(spark, busy_dir).write.format("noop").mode("overwrite").save()
    assert metrics.rows_read // NUM_ROWS <= scans


def test_load_stages_new_plays_once_and_skips_existing_plays(spark, busy_dir, tmp_path):
    for scans, writes in ((4, 2), (2, 0)):
        with recorded(spark) as metrics:
            load_star(
                Snapshot(spark, busy_dir), TableStore(spark, str(tmp_path)), AS_OF
            )
        assert (metrics.rows_read // NUM_ROWS, metrics.rows_written // NUM_ROWS) == (
            scans,
            writes,
        )


def recommendations(rows):
    return recommend_tracks(
        rows.selectExpr(
            "id div 3 AS userid", "key % 50 AS trackid", "key % 5 AS artistid"
        ),
        k=1,
    )


def duplicate_accounts(rows):
    return network.duplicate_accounts(
        rows.selectExpr(
            "id AS userid", "string(key) AS email", "string(id) AS username"
        )
    )


def components(rows):
    return connected_components(rows.selectExpr("-key AS a", "id AS b"))


def ranks(rows):
    return bipartite_pagerank(
        rows.selectExpr("key AS item", "id div 3 AS member"), tolerance=0.01
    ).drop("score")


@pytest.mark.parametrize(
    "job", [recommendations, duplicate_accounts, components, ranks]
)
def test_salting_distributes_hot_key_across_tasks(spark, configure, monkeypatch, job):
    skewed_df = spark.range(NUM_ROWS).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 10 * NUM_ROWS)
    unsalted_result = to_multiset(job(skewed_df))

    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 200)
    with recorded(spark) as metrics:
        assert to_multiset(job(skewed_df)) == unsalted_result
    assert metrics.largest_share(min_rows=NUM_ROWS // 4) < 0.25


def test_compacting_single_month_partition_avoids_task_skew(spark, configure, tmp_path):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    store = TableStore(spark, str(tmp_path))
    for offset in range(2):
        listeners_df = spark.range(offset, NUM_ROWS, 2).selectExpr(
            "DATE '2024-01-01' AS playmonth", "id AS userid"
        )
        store.append(plays.MONTH_LISTENERS, listeners_df)
    with recorded(spark) as metrics:
        store.compact(plays.MONTH_LISTENERS)
    assert metrics.largest_share(min_rows=NUM_ROWS) < 0.25


def test_late_play_does_not_trigger_full_history_scan(spark, configure, tmp_path):
    configure({"parquet.page.row.count.limit": "200"})
    store = TableStore(spark, str(tmp_path))
    start_date = date(2010, 1, 1)

    def process_batch(user_days):
        rows = [
            (key, user_id, 1, start_date + timedelta(day_offset), 1, None)
            for key, (user_id, day_offset) in enumerate(user_days)
        ]
        with store.transaction() as txn:
            plays.update_streaks(txn, PLAYS.of(spark, rows))

    process_batch(
        (user_id, day_offset)
        for user_id in range(30)
        for day_offset in range(0, 4000, 2)
    )
    with recorded(spark) as metrics:
        process_batch([(5, 31), (5, 3999)])
    assert metrics.rows_read < NUM_ROWS / 4
    streaks_df = plays.read_streaks(store).select("first_day", "days")
    assert to_multiset(streaks_df) == to_multiset(
        [(date(2010, 1, 31), 3), (start_date + timedelta(3998), 2)]
    )
