import shutil
from datetime import date
from pathlib import Path

import pytest
from pyspark import TaskContext

from soundmart.schema import BIGINT, DATE, TEXT, Table
from soundmart.scratch import materialize, staged
from soundmart.sources.store import ConcurrentWriteError, TableStore
from tests.support.compare import to_multiset
from tests.support.faults import crash_while_writing
from tests.support.tables import create_dataframe

NOTES = Table("notes", {"id": BIGINT, "text": TEXT})
EVENTS = Table(
    "events", {"month": DATE, "id": BIGINT}, partition_by=("month",), sort_by=("id",)
)
JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "store"))


def local_path(uri):
    return Path(uri.removeprefix("file:"))


def test_missing_table_reads_empty_and_append_matches_columns_by_name(spark, store):
    assert store.read(NOTES).isEmpty()
    store.append(
        NOTES, create_dataframe(spark, [("a", 0, 1)], "text string, other int, id int")
    )
    assert TableStore(spark, store.root).read(NOTES).collect() == [(1, "a")]


def test_multi_table_transaction_is_atomic(spark, store):
    store.append(NOTES, NOTES.of(spark, [(1, "old")]))
    with crash_while_writing(EVENTS), store.transaction() as txn:
        txn.replace(NOTES, NOTES.of(spark, [(1, "new")]))
        txn.append(EVENTS, EVENTS.of(spark, [(JANUARY, 1)]))
    assert store.read(NOTES).collect() == [(1, "old")]
    assert store.read(EVENTS).isEmpty()
    assert len(store.unused_paths(NOTES)) == len(store.unused_paths(EVENTS)) == 1


def test_self_overwrite_preserves_snapshot_isolation(spark, store):
    store.append(NOTES, NOTES.of(spark, [(1, "a"), (2, "b")]))
    original_df = store.read(NOTES)
    with store.transaction() as txn:
        txn.replace(NOTES, txn.read(NOTES).filter("id = 2"))
    assert (original_df.count(), store.read(NOTES).count()) == (2, 1)


def test_concurrent_write_conflict_fails_second_commit(spark, store):
    with pytest.raises(ConcurrentWriteError), store.transaction() as txn:
        txn.append(NOTES, NOTES.of(spark, [(1, "slow")]))
        TableStore(spark, store.root).append(NOTES, NOTES.of(spark, [(2, "fast")]))
    assert store.read(NOTES).collect() == [(2, "fast")]


def test_latest_returns_most_recent_commit(spark, store):
    for version in range(1, 21):
        store.create_missing(Table(f"table{version}", {}))
        assert TableStore(spark, store.root).latest().number == version


def test_copied_store_with_partitioned_table_is_readable(spark, store, tmp_path):
    for rows in ([(JANUARY, 1), (FEBRUARY, 2)], [], [(JANUARY, 3)]):
        store.append(EVENTS, EVENTS.of(spark, rows))
    copied_df = TableStore(
        spark, shutil.copytree(local_path(store.root), tmp_path / "copy")
    ).read(EVENTS)
    assert to_multiset(copied_df) == to_multiset(
        [(JANUARY, 1), (FEBRUARY, 2), (JANUARY, 3)]
    )
    assert all(
        "/copy/" in path and "/month=2024-0" in path for path in copied_df.inputFiles()
    )


def test_compaction_merges_only_small_directories_and_deletes_no_files(spark, store):
    store.append(NOTES, spark.range(5000).selectExpr("id", "md5(string(id)) AS text"))
    for note_id in range(3):
        store.append(NOTES, NOTES.of(spark, [(note_id, "a")]))
    expected_rows, (large_path, *small_paths) = to_multiset(
        store.read(NOTES)
    ), store.paths(NOTES)
    store.compact(NOTES, below_bytes=50_000)
    assert to_multiset(store.read(NOTES)) == expected_rows
    assert len(store.paths(NOTES)) == 2 and large_path in store.paths(NOTES)
    assert store.unused_paths(NOTES) == sorted(small_paths)


def test_task_retries_do_not_duplicate_rows(spark, store):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("simulated loss of an executor")

    df = spark.range(1000, numPartitions=2).selectExpr("id", "'a' AS text")
    store.append(NOTES, df.mapInArrow(fail_first_attempt, df.schema))
    assert to_multiset(store.read(NOTES)) == to_multiset(df)


def test_intermediate_results_use_checkpoint_dir_and_staged_files_are_cleaned_up(spark):
    checkpoint_dir = local_path(
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    materialized_path = local_path(materialize(spark.range(3)).inputFiles()[0])
    with pytest.raises(ZeroDivisionError), staged(spark.range(3)) as staged_df:
        staged_path = local_path(staged_df.inputFiles()[0])
        raise ZeroDivisionError
    assert materialized_path.is_relative_to(
        checkpoint_dir
    ) and staged_path.is_relative_to(checkpoint_dir)
    assert materialized_path.exists() and not staged_path.exists()
