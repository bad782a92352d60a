import random

from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc

from soundmart.operators.ordering import OrderedScan, explode_sequence, top_k
from tests.support.compare import to_multiset
from tests.support.tables import create_dataframe


def test_running_aggregates_match_brute_force_over_preceding_rows(spark):
    rng = random.Random(2)
    # The last IDs are indistinguishable at double precision.
    seq_values = [*rng.sample(range(-1000, 1000), 300), *range(2**62, 2**62 + 30)]
    rows = [
        (rng.choice("aaaabbc"), seq, rng.choice([None, -5, 1, 2, 30]))
        for seq in seq_values
    ]
    df = create_dataframe(spark, rows, "key string, seq bigint, value int")
    scan = OrderedScan(df, "seq")
    result = scan.max_before(
        scan.sum_before(df, ["key"], total=col("value")), ["key"], top=col("value")
    )

    def aggregate_preceding(key, seq):
        values = [
            row[2]
            for row in rows
            if row[0] == key and row[1] < seq and row[2] is not None
        ]
        return sum(values), max(values, default=None)

    assert to_multiset(result) == to_multiset(
        (*row, *aggregate_preceding(*row[:2])) for row in rows
    )


def test_row_numbering_orders_by_low_cardinality_column_then_id(spark):
    rng = random.Random(3)
    rows = [(rng.randrange(4), seq) for seq in range(200)]
    df = create_dataframe(spark, rows, "day int, seq bigint")
    numbered_df = OrderedScan(df, "day", "seq").number(df, [], "place")
    assert to_multiset(numbered_df) == to_multiset(
        (*row, row_number) for row_number, row in enumerate(sorted(rows), 1)
    )


def test_ordered_scan_handles_empty_input(spark):
    df = create_dataframe(spark, [], "seq bigint")
    assert OrderedScan(df, "seq").number(df, [], "place").isEmpty()


def test_top_k_keeps_all_rows_of_groups_smaller_than_k(spark):
    df = create_dataframe(
        spark, [("a", 1), ("a", 3), ("a", 2), ("b", 7)], "key string, value int"
    )
    assert to_multiset(top_k(df, ["key"], [desc("value")], 2)) == to_multiset(
        [("a", 3, 1), ("a", 2, 2), ("b", 7, 1)]
    )


def test_explode_sequence_covers_ranges_spanning_multiple_chunks(spark):
    exploded_df = explode_sequence(
        create_dataframe(spark, [(1,), (10_000,), (25_001,)], "last bigint"),
        "last",
        "n",
    )
    summary = exploded_df.groupBy("last").agg(
        F.min("n"), F.max("n"), count("*"), count_distinct("n")
    )
    assert to_multiset(summary) == to_multiset(
        (last, 1, last, last, last) for last in (1, 10_000, 25_001)
    )
