"""Tests that large sorts and aggregations are partitioned by row count, not compressed size. All inputs are synthetic."""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest

from soundmart.analytics import queries as analytics
from soundmart.analytics.sql import LISTENING_BY_SUBSCRIPTION_STATUS, LISTENING_ROLLUP
from soundmart.plans.changes import publish_changes
from soundmart.plans.ingest import ingest
from soundmart.sources.csv_lines import assemble_records, read_lines
from soundmart.sources.publication import ParquetPublisher
from soundmart.tables import ARTISTS, LIKES, PLAYS, TRACKS, USERS
from tests.support.awkward import IDS, generate_edge_case_tables
from tests.support.compare import to_multiset, fetch_sql_rows
from tests.support.csv_by_character import split_records
from tests.support.tables import create_store, write_snapshot
from tests.support.work import recorded

NUM_ROWS = 12_000


@pytest.fixture(autouse=True)
def small_tasks(configure, monkeypatch):
    """Make AQE coalesce partitions as it would for a large input, and scale the library's limits down to the test data."""
    configure({"spark.sql.adaptive.coalescePartitions.parallelismFirst": "false"})
    monkeypatch.setattr("soundmart.operators.sizing.ROWS_PER_TASK", NUM_ROWS // 8)
    monkeypatch.setattr("soundmart.sources.csv_lines.LINES_PER_BLOCK", 3)


def test_single_input_split_is_sorted_across_tasks(spark, tmp_path):
    (tmp_path / "file").write_text('1,"two\nlines"\n' + "2,plain\n" * NUM_ROWS)
    with recorded(spark) as metrics:
        records = (
            assemble_records(read_lines(spark, [str(tmp_path)]))
            .drop("file_name")
            .collect()
        )
    assert sorted(records) == list(
        enumerate(['1,"two\nlines"', *["2,plain"] * NUM_ROWS])
    )
    assert metrics.largest_share(min_rows=NUM_ROWS) < 0.25


def test_record_assembly_is_independent_of_block_boundaries(spark, tmp_path):
    rng = random.Random(5)
    tokens = [
        '"',
        '"',
        '""',
        ",",
        "\n",
        "\n",
        "\r\n",
        "\r",
        "a",
        '"\n',
        '\n",',
        "b\n" * 7,
    ]
    contents = [
        "".join(rng.choices(tokens, k=rng.choice([3, 12, 200]))) for _ in range(30)
    ]
    for file_id, content in enumerate(contents):
        (tmp_path / str(file_id)).write_bytes(content.encode())
    records = assemble_records(read_lines(spark, [str(tmp_path)])).collect()
    expected = [
        (file_id, *record)
        for file_id, text in enumerate(contents)
        for record in enumerate(split_records(text))
    ]
    assert (
        sorted(
            (int(Path(file_name).name), record_id, text)
            for file_name, record_id, text in records
        )
        == expected
    )


def test_export_deduplication_avoids_task_skew(spark, tmp_path):
    record_expr = "concat(if(id % 2 = 0, 0, id), ',n', id, ',pop') AS record_text"
    export = {
        ARTISTS: spark.range(NUM_ROWS).selectExpr(
            "'artists.csv' AS file_name", "id AS record_id", record_expr
        )
    }
    source = create_store(spark, tmp_path, {ARTISTS: [(0, f"n{NUM_ROWS - 2}", "pop")]})
    with recorded(spark) as metrics:
        changes_df = publish_changes(
            export,
            source,
            ParquetPublisher(spark, str(tmp_path / "changes")),
            [ARTISTS],
        )
    assert to_multiset(changes_df.select("id", "change")) == to_multiset(
        (key, "deleted") for key in range(1, NUM_ROWS, 2)
    )
    assert metrics.largest_share(min_rows=NUM_ROWS // 2) < 0.25


@pytest.mark.parametrize(
    "track",
    ["id % 500", "if(id % 2 = 0, 7, id % 500)", "if(id % 2 = 0, '', string(id % 500))"],
)
def test_ingest_key_validation_avoids_task_skew(
    spark, configure, monkeypatch, tmp_path, track
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr("soundmart.operators.skew.ROWS_PER_SALT", 200)
    parent_tables = {
        USERS: [(key, *[None] * 3) for key in range(999)],
        TRACKS: [(key, *[None] * 6) for key in range(500)],
    }
    store = create_store(spark, tmp_path, parent_tables | {LIKES: [(0, 0, 0)]})
    record_expr = f"concat(id, ',', id % 1000, ',', {track}) AS record_text"
    records_df = spark.range(NUM_ROWS).selectExpr(
        "'likes.csv' AS file_name", "id AS record_id", record_expr
    )
    with recorded(spark) as metrics:
        report = (
            ingest({LIKES: records_df}, store).filter("table_name = 'likes'").first()
        )
    assert (report.already_stored, report.orphan, report.inserted) == (
        1,
        12,
        NUM_ROWS - 13,
    )
    assert to_multiset(store.read(LIKES).select("likeid")) == to_multiset(
        (key,) for key in range(NUM_ROWS) if key % 1000 != 999
    )
    assert metrics.largest_share(min_rows=NUM_ROWS // 2) < 0.25


@pytest.fixture(scope="module")
def crowd_dir(tmp_path_factory):
    """Write a skewed snapshot: many users play on three days around month end; one has 25% of all plays on one day."""
    start_date = date(2023, 5, 29)
    arrival_time = datetime(2023, 6, 1)
    user_ids = [key // 4 if key % 4 else 0 for key in range(NUM_ROWS)]
    plays = [
        (key, user_id, IDS[key % 11], start_date + timedelta(key % 4), 1, arrival_time)
        for key, user_id in enumerate(user_ids)
    ]
    return write_snapshot(
        tmp_path_factory.mktemp("crowd"), generate_edge_case_tables() | {PLAYS: plays}
    )


def assert_no_task_skew(spark, snapshot_dir, query, reference_sql):
    with recorded(spark) as metrics:
        assert to_multiset(query(spark, snapshot_dir)) == to_multiset(
            fetch_sql_rows(snapshot_dir, reference_sql)
        )
    assert metrics.largest_share(min_rows=NUM_ROWS // 4) < 0.25


def test_listening_rollup_avoids_task_skew(spark, crowd_dir):
    assert_no_task_skew(spark, crowd_dir, analytics.listening_rollup, LISTENING_ROLLUP)


def test_listening_by_subscription_status_avoids_task_skew(spark, crowd_dir):
    query = analytics.listening_by_subscription_status
    assert_no_task_skew(spark, crowd_dir, query, LISTENING_BY_SUBSCRIPTION_STATUS)
