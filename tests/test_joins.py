import random
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import date_add, spark_partition_id

from soundmart.operators import skew
from soundmart.operators.as_of import with_latest_event
from soundmart.operators.joins import flag_matches, lookup
from soundmart.operators.pruning import prune_by_spans, prune_by_min_max
from tests.support.compare import to_multiset
from tests.support.tables import create_dataframe


@pytest.fixture
def rows(spark):
    return create_dataframe(spark, [(0,), (1,), (1,), (2,), (None,)], "key bigint")


@pytest.fixture
def table(spark):
    return create_dataframe(
        spark, [(0, "zero"), (1, "one"), (None, "null")], "id bigint, name string"
    )


@pytest.mark.parametrize(
    ("how", "expected"),
    [
        ("left", [(0, "zero"), (1, "one"), (1, "one"), (2, None), (None, None)]),
        ("inner", [(0, "zero"), (1, "one"), (1, "one")]),
        ("semi", [(0,), (1,), (1,)]),
        ("anti", [(2,), (None,)]),
    ],
)
def test_null_join_keys_do_not_match(rows, table, how, expected):
    assert to_multiset(lookup(rows, table, {"key": "id"}, how)) == to_multiset(expected)


def test_null_safe_lookup_matches_null_keys(rows, table):
    assert to_multiset(
        lookup(rows, table, {"key": "id"}, "anti", nulls_match=True)
    ) == to_multiset([(2,)])


def test_match_flags_are_never_null(rows, table):
    expected = [(0, True), (1, True), (1, True), (2, False), (None, False)]
    assert to_multiset(
        flag_matches(rows, table, {"key": "id"}, "found")
    ) == to_multiset(expected)


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salting_balances_hot_and_null_keys_without_changing_result(
    spark, configure, monkeypatch, how
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 200)
    key_expr = "CASE id % 4 WHEN 0 THEN 0 WHEN 1 THEN -1 WHEN 2 THEN id END AS key"
    skewed_df = spark.range(60_000).selectExpr("id", key_expr)
    lookup_df = spark.range(0, 60_000, 3).selectExpr("id key", "-id value")
    joined_df = lookup(skewed_df, lookup_df, ["key"], how, spread_by="id")
    assert to_multiset(joined_df) == to_multiset(
        skewed_df.join(lookup_df, "key", how).select(joined_df.columns)
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 0.25 * sum(partition_sizes)


def test_aqe_splits_unsalted_hot_key_between_aggregations_on_join_key(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        }
    )
    skewed_df = spark.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS value"
    )
    key_counts_df = skewed_df.groupBy("key").count()
    result_df = (
        lookup(skewed_df, key_counts_df, ["key"])
        .groupBy("key")
        .agg(F.max("count").alias("count"), F.max("value"))
    )
    result_df = result_df.filter("count > 1")
    assert [row["count"] for row in result_df.collect()] == [30_000]
    assert "skew=true" in result_df._jdf.queryExecution().executedPlan().toString()


def test_min_max_pruning_skips_files_outside_batch_range(spark, tmp_path, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    spark.range(1000, numPartitions=10).write.parquet(str(tmp_path / "stored"))
    batch_df = create_dataframe(
        spark, [(420, None), (450, 510)], "low bigint, high bigint"
    )
    pruned_df = prune_by_min_max(
        spark.read.parquet(str(tmp_path / "stored")), "id", batch_df, "low", "high"
    )
    assert sorted(row.id for row in pruned_df.collect()) == list(range(420, 511))
    scan = pruned_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() == 200


def test_span_pruning_skips_files_between_batch_date_ranges(spark, tmp_path, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    days_df = spark.range(1000, numPartitions=10).selectExpr(
        "id", "date_from_unix_date(id) AS day"
    )
    days_df.write.parquet(str(tmp_path / "stored"))
    batch_df = days_df.filter("id IN (3, 950, 951)")
    pruned_df = prune_by_spans(
        spark.read.parquet(str(tmp_path / "stored")),
        "day",
        batch_df,
        ("day", date_add("day", 2)),
    )
    assert sorted(row.id for row in pruned_df.collect()) == [
        3,
        4,
        5,
        950,
        951,
        952,
        953,
    ]
    scan = pruned_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() == 200


@pytest.mark.parametrize("broadcast_threshold", ["10m", "-1"])
def test_as_of_join_matches_brute_force_search(spark, configure, broadcast_threshold):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_threshold})
    rng = random.Random(1)
    days = [date(2023, 12, 25) + timedelta(offset) for offset in range(100)] + [
        date(1, 1, 1),
        date(9999, 12, 31),
        None,
    ]
    event_starts = {(1, day) for day in days} | {
        (rng.choice([2, 3, None]), rng.choice(days)) for _ in range(12)
    }
    events = [
        (key, day, rng.choice([None, index]))
        for index, (key, day) in enumerate(sorted(event_starts, key=repr))
    ]
    rows = [(key, day) for key in (1, 2, 3, 4, None) for day in days] * 2

    def find_latest_event(key, day):
        candidates = [
            event[1:]
            for event in events
            if None not in (key, day, event[1]) and event[0] == key
        ]
        return max(
            (event for event in candidates if event[0] <= day), default=(None, None)
        )

    left_df = create_dataframe(spark, rows, "key int, day date")
    right_df = create_dataframe(spark, events, "key int, since date, value int")
    assert to_multiset(
        with_latest_event(left_df, right_df, "key", "day", "since")
    ) == to_multiset((*row, *find_latest_event(*row)) for row in rows)
