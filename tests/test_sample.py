from pyspark.sql.functions import col, isnotnull

from soundmart.functions.durations import duration_seconds
from soundmart.quality.audits import check_foreign_keys, check_primary_keys
from soundmart.sources.base import count_rows_by_table
from soundmart.sources.sample import SampleSource
from soundmart.tables import DELIVERED_TABLES, PAYMENTS, PLANS, PLAYS, TRACKS, USERS
from tests.support.compare import to_multiset


def test_row_counts_scale_except_for_plans_and_features(spark):
    counts = count_rows_by_table(SampleSource(spark, scale=2), DELIVERED_TABLES)
    assert [counts[table.name] for table in DELIVERED_TABLES] == [
        200,
        50,
        250,
        1750,
        20,
        4000,
        3,
        4,
        800,
    ]


def test_satisfies_primary_and_foreign_key_constraints(spark):
    sample = SampleSource(spark, scale=0.3)
    assert (
        check_primary_keys(
            sample, {table: table.key for table in DELIVERED_TABLES}
        ).collect()
        == []
    )
    assert check_foreign_keys(sample, (*DELIVERED_TABLES, PLAYS)).collect() == []


def test_values_are_within_expected_ranges(spark):
    sample = SampleSource(spark, scale=5)
    plans = sample.read(PLANS).select("name", "price").collect()
    assert plans == [("Free", 0), ("Student", 5), ("Premium", 10), ("Family", 15)]
    payments = sample.read(PAYMENTS).collect()
    assert {row.amount for row in payments} == set(range(25, 77 * 25 + 1, 25))
    assert {row.subscription_plan_id for row in payments} == {2, 3, 4}
    assert all(
        row.date.year >= 1970 and row.date <= sample.last_day for row in payments
    )
    is_valid = col("playcount").between(1, 10**9) & isnotnull(
        duration_seconds("duration")
    )
    assert sample.read(TRACKS).filter(is_valid).count() == sample.size(TRACKS)


def test_rows_depend_on_seed_but_not_on_partitioning(spark, configure):
    users = to_multiset(SampleSource(spark, seed=1).read(USERS))
    configure({"spark.sql.leafNodeDefaultParallelism": "3"})
    assert to_multiset(SampleSource(spark, seed=1).read(USERS)) == users
    assert not to_multiset(SampleSource(spark, seed=2).read(USERS)) & users
