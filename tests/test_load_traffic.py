"""Tests for the shuffle and write volume of warehouse loads and rewrites. All data is synthetic."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from soundmart.defaults import AS_OF
from soundmart.operators.loading import load_checked, screened
from soundmart.plans.erasure import erase_users
from soundmart.plans.increments import load_play_batch
from soundmart.plans.late_payments import merge_late_payments
from soundmart.plans.play_fact import PLAY_QUARANTINE, unstored_plays
from soundmart.plans.refresh import Warehouse
from soundmart.tables import (
    DIM_TIME,
    DIM_TRACK,
    DIM_USER_HISTORY,
    FACT_PLAYS,
    PAYMENTS,
    PLAYS,
    USERS,
)
from tests.support.compare import to_multiset
from tests.support.tables import create_store
from tests.support.work import recorded

NUM_ROWS = 20_000
DAY = date(2023, 6, 1)


def assert_arrival_times_are_not_shuffled(spark, stored):
    shuffle_sizes = []
    for seconds in ("0", "hash(id)"):
        received_at_expr = f"timestamp_seconds({seconds}) AS received_at"
        plays = PLAYS.padded(
            spark.range(NUM_ROWS).selectExpr("id AS playid", received_at_expr)
        )
        with recorded(spark) as metrics, unstored_plays(
            plays, spark.range(stored).toDF("playid")
        ) as new_plays:
            assert (new_plays.delivered, new_plays.already_stored) == (NUM_ROWS, stored)
        shuffle_sizes.append(metrics.bytes_shuffled)
    assert shuffle_sizes[1] == pytest.approx(shuffle_sizes[0], rel=0.01)


def test_initial_load_does_not_shuffle_arrival_times(spark):
    assert_arrival_times_are_not_shuffled(spark, stored=0)


def test_quarantined_plays_preserve_arrival_times(spark, tmp_path):
    star = create_store(
        spark, tmp_path, {DIM_TRACK: [(1, None, None, "00:01:00", None)]}
    )
    cases = [
        (1, 1, DAY),
        (2, 1, None),
        (None, 1, DAY),
        (3, 9, DAY),
        (4, None, DAY),
        (5, 9, None),
    ]
    rows = [
        (key, 7, track, day, 2, datetime(2023, 6, 2, hour))
        for hour, (key, track, day) in enumerate(cases)
    ]
    load_play_batch(star, PLAYS.of(spark, rows * 2))
    reasons = ["undated", "null_key", "unknown_track", "unknown_track", "undated"]
    assert to_multiset(star.read(PLAY_QUARANTINE)) == to_multiset(
        (*row, reason) for row, reason in zip(rows[1:], reasons)
    )
    assert star.read(FACT_PLAYS).collect() == [(1, 7, None, 1, 1, 2, 120, DAY)]


@pytest.fixture
def warehouse(spark, tmp_path):
    """Return a warehouse whose star schema holds one day of plays, split evenly across 100 users."""
    stores = Warehouse(spark, str(tmp_path / "warehouse"))
    plays = spark.range(NUM_ROWS).selectExpr(
        "id AS playid", "id % 100 AS userid", "1 dateid", f"DATE '{DAY}' playmonth"
    )
    stores.star.append(FACT_PLAYS, FACT_PLAYS.padded(plays))
    stores.star.append(DIM_TIME, DIM_TIME.of(spark, [(1, DAY, 6, 2, 2023, 1)]))
    return stores


def test_late_payments_shuffle_plays_once_for_lookup_and_once_for_update(
    spark, configure, tmp_path, warehouse
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    source = create_store(spark, tmp_path, {USERS: [(7, None, None, None)]})
    late_payments = PAYMENTS.of(spark, [(1, 7, Decimal("5.00"), DAY, None, None)])
    with recorded(spark) as metrics:
        merge_late_payments(warehouse.star, source, late_payments, AS_OF)
    start_dates = warehouse.star.read(FACT_PLAYS).select("playid", "startdate")
    assert to_multiset(start_dates) == to_multiset(
        (key, DAY if key % 100 == 7 else None) for key in range(NUM_ROWS)
    )
    assert metrics.rows_shuffled // NUM_ROWS == 2


def test_validated_rows_are_staged_with_zstd_compression(spark):
    with screened(
        spark.range(NUM_ROWS).selectExpr("id", "'inserted' AS outcome")
    ) as batch:
        assert batch.outcomes == {"inserted": NUM_ROWS}
        assert {path.split(".")[-2] for path in batch.rows.inputFiles()} == {"zstd"}


def test_incremental_load_does_not_shuffle_arrival_times(spark):
    assert_arrival_times_are_not_shuffled(spark, stored=NUM_ROWS // 2)


def test_play_fact_table_uses_zstd_compression(warehouse):
    assert {
        path.split(".")[-2] for path in warehouse.star.read(FACT_PLAYS).inputFiles()
    } == {"zstd"}


def test_small_user_erasure_does_not_shuffle_plays(spark, tmp_path, warehouse):
    output = Warehouse(spark, str(tmp_path / "erased"))
    with recorded(spark) as metrics:
        erase_users(warehouse, spark.range(1).toDF("userid"), output)
    plays = output.star.read(FACT_PLAYS).select("playid", "userid", "playmonth")
    assert to_multiset(plays) == to_multiset(
        (key, key % 100 or None, DAY) for key in range(NUM_ROWS)
    )
    assert metrics.rows_shuffled < NUM_ROWS / 100


@pytest.fixture
def joined_star(spark, configure, tmp_path):
    """Return a star schema with 50 one-minute tracks and 100 single-version users, with broadcast joins disabled."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    star = create_store(
        spark,
        tmp_path,
        {DIM_TRACK: [(key, None, None, "00:01:00", None) for key in range(50)]},
    )
    versions = [(key, None, None, DAY, None, None) for key in range(100)]
    star.append(DIM_USER_HISTORY, DIM_USER_HISTORY.of(spark, versions))
    return star


def generate_plays(spark, num_rows, playid_expr="id", day="0"):
    column_exprs = (
        "playid % 100 AS userid",
        "playid % 50 AS trackid",
        f"DATE '{DAY}' + int({day}) AS playdate",
    )
    return PLAYS.padded(
        spark.range(num_rows).selectExpr(
            f"{playid_expr} AS playid", *column_exprs, "2 AS playcount"
        )
    )


def test_load_shuffles_plays_only_for_track_and_user_joins(spark, joined_star):
    with recorded(spark) as metrics:
        assert load_play_batch(
            joined_star, generate_plays(spark, NUM_ROWS + 500, f"id % {NUM_ROWS}")
        ) == {"inserted": NUM_ROWS}
    assert to_multiset(joined_star.read(FACT_PLAYS)) == to_multiset(
        (n, n % 100, DAY, n % 50, 1, 2, 120, DAY) for n in range(NUM_ROWS)
    )
    assert metrics.rows_shuffled // NUM_ROWS == 2


def test_incremental_load_shuffles_only_ids_of_existing_plays(
    spark, configure, warehouse
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "3k"})
    warehouse.star.append(DIM_TRACK, DIM_TRACK.padded(spark.range(50).toDF("trackid")))
    with recorded(spark) as metrics:
        outcomes = load_play_batch(
            warehouse.star,
            generate_plays(spark, NUM_ROWS + 500, f"id % {NUM_ROWS + 100}"),
        )
    assert outcomes == {"already_stored": NUM_ROWS, "inserted": 100}
    assert metrics.rows_shuffled // NUM_ROWS == 1


def test_existing_play_lookup_distinguishes_adjacent_ids_across_bigint_range(spark):
    ids = [
        -(2**63),
        1 - 2**63,
        -65,
        -64,
        -1,
        0,
        1,
        63,
        64,
        127,
        2**62,
        2**62 + 1,
        2**63 - 2,
        2**63 - 1,
    ]
    plays = PLAYS.padded(
        spark.createDataFrame([(key,) for key in [*ids, None] * 2], "playid bigint")
    )
    for existing_ids, new_ids in ((ids[::2], ids[1::2]), (ids[1::2], ids[::2])):
        with unstored_plays(
            plays,
            spark.createDataFrame([(key,) for key in existing_ids], "playid bigint"),
        ) as new_plays:
            assert (
                new_plays.delivered,
                new_plays.already_stored,
                new_plays.distinct,
            ) == (30, 7, 8)
            assert {row.playid for row in new_plays.rows.collect()} == {*new_ids, None}


def test_deduplicates_plays_with_same_id_and_conflicting_tracks(spark, joined_star):
    rows = [
        (1, 7, 3, None, 2, None),
        (1, None, 4, DAY, 2, None),
        (1, 7, None, DAY, None, None),
    ]
    assert load_play_batch(joined_star, PLAYS.of(spark, rows)) == {"inserted": 1}
    assert joined_star.read(FACT_PLAYS).collect() == [(1, 7, DAY, 4, 1, 2, 120, DAY)]


def test_heavily_duplicated_plays_are_deduplicated_before_shuffle(spark, joined_star):
    with recorded(spark) as metrics:
        assert load_play_batch(
            joined_star, generate_plays(spark, NUM_ROWS, "least(id, 9)")
        ) == {"inserted": 10}
    assert metrics.rows_shuffled < NUM_ROWS / 10


def test_load_spanning_many_months_writes_one_file_per_month(
    spark, configure, monkeypatch, joined_star
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    monkeypatch.setattr("soundmart.plans.play_fact.MAX_MONTHS_PER_TASK", 2)
    load_play_batch(joined_star, generate_plays(spark, 300, day="id % 3 * 31"))
    assert len(joined_star.read(FACT_PLAYS).inputFiles()) == 3


def test_user_versions_join_existing_history_without_extra_shuffle(spark, joined_star):
    versions = spark.range(NUM_ROWS).selectExpr(
        "id % 1000 AS userid", f"DATE '{DAY}' + int(id div 1000) AS startdate"
    )
    load_checked(
        joined_star,
        DIM_USER_HISTORY,
        DIM_USER_HISTORY.padded(versions.filter("userid > 0")),
    )
    with recorded(spark) as metrics:
        outcomes = load_checked(
            joined_star,
            DIM_USER_HISTORY,
            DIM_USER_HISTORY.padded(versions.repartition("userid")),
        )
    assert outcomes == {"already_stored": NUM_ROWS - 19, "inserted": 19}
    keys = joined_star.read(DIM_USER_HISTORY).select("userid", "startdate")
    assert to_multiset(keys) == to_multiset(
        (key % 1000, DAY + timedelta(key // 1000)) for key in range(NUM_ROWS)
    )
    assert metrics.rows_shuffled // NUM_ROWS == 1


def test_user_join_and_write_parallelism_scales_with_row_count(
    spark, configure, monkeypatch, joined_star
):
    configure({"spark.sql.shuffle.partitions": "2"})
    monkeypatch.setattr("soundmart.operators.sizing.ROWS_PER_TASK", 200)
    with recorded(spark) as metrics:
        assert load_play_batch(joined_star, generate_plays(spark, NUM_ROWS)) == {
            "inserted": NUM_ROWS
        }
    assert to_multiset(joined_star.read(FACT_PLAYS)) == to_multiset(
        (n, n % 100, DAY, n % 50, 1, 2, 120, DAY) for n in range(NUM_ROWS)
    )
    assert metrics.largest_share(NUM_ROWS) < 0.2


def test_null_play_id_never_counts_as_already_stored(spark):
    ids = spark.createDataFrame([(None,), (0,)], "playid bigint")
    with unstored_plays(PLAYS.padded(ids), ids) as new_plays:
        assert (
            new_plays.already_stored,
            [row.playid for row in new_plays.rows.collect()],
        ) == (1, [None])
