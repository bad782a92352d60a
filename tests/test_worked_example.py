"""Star schema and report tests on a six-user dataset small enough to verify by hand. The as-of date is 2024-03-01."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from soundmart.reports import queries as reports
from soundmart.star import queries as star
from soundmart.tables import ARTISTS, PAYMENTS, PLANS, PLAYS, TRACKS, USERS
from tests.support.compare import to_multiset
from tests.support.tables import write_snapshot

day = date.fromisoformat
ARRIVAL_TIME = datetime(2024, 3, 1)


@pytest.fixture(scope="module")
def example(tmp_path_factory):
    tables = {
        USERS: [(user_id, f"user{user_id}", None, None) for user_id in range(1, 7)],
        PLANS: [
            (1, "Free", Decimal(0), None),
            (2, "Student", Decimal(5), None),
            (3, "Premium", Decimal(10), None),
        ],
        ARTISTS: [(1, "Echo", None), (2, "Echo", None), (3, "Nova", None)],
        TRACKS: [
            (1, "A", 1, None, 10**9, "23:59:59", day("2023-11-01")),
            (2, "B", 2, None, 10, "1900-01-01 00:03:20.9", day("2024-03-01")),
            (3, "C", 3, None, 0, "00:01:00", day("2024-01-01")),
        ],
        PAYMENTS: [
            (1, 1, Decimal("10.00"), day("2024-01-31"), 3, None),
            (2, 1, Decimal("20.50"), day("2023-12-15"), 2, None),
            (3, 2, Decimal("10.00"), day("2024-01-31"), 3, None),
            (4, 3, Decimal("25.00"), day("2024-02-29"), 1, None),
            (5, 5, Decimal("5.00"), day("2023-11-01"), 2, None),
            (6, 5, Decimal("10.00"), day("2024-02-01"), None, None),
            (7, 6, Decimal("5.00"), day("2024-02-01"), 2, None),
        ],
        PLAYS: [
            (1, 1, 1, day("2023-12-31"), 2, ARRIVAL_TIME),
            (2, 1, 2, day("2024-01-31"), 3, ARRIVAL_TIME),
            (2, 1, 2, day("2024-01-31"), 3, ARRIVAL_TIME),
            (3, 1, 2, day("2024-02-01"), 1, ARRIVAL_TIME),
            (4, 2, 1, day("2024-01-31"), 1, ARRIVAL_TIME),
            (5, 4, 3, day("2023-12-31"), 2, ARRIVAL_TIME),
        ],
    }
    return write_snapshot(tmp_path_factory.mktemp("example"), tables)


def test_dim_user_period_uses_latest_date_with_last_recorded_amount_and_plan(
    spark, example
):
    assert star.dim_user(spark, example).drop("username", "email").orderBy(
        "userid"
    ).collect() == [
        (1, day("2024-01-31"), day("2024-06-01"), True),
        (2, day("2024-01-31"), day("2024-03-01"), True),
        (3, day("2024-02-29"), None, False),
        (4, None, None, False),
        (5, day("2024-02-01"), day("2024-04-01"), True),
        (6, day("2024-02-01"), day("2024-03-02"), True),
    ]


def test_dim_user_history_includes_previous_versions(spark, example):
    previous_versions_df = star.dim_user_history(spark, example).exceptAll(
        star.dim_user(spark, example)
    )
    assert previous_versions_df.drop("username", "email").orderBy(
        "userid"
    ).collect() == [
        (1, day("2023-12-15"), day("2024-04-15"), True),
        (5, day("2023-11-01"), day("2023-12-01"), False),
    ]


def test_dim_time_starts_at_first_release_and_includes_leap_day(spark, example):
    days = star.dim_time(spark, example).orderBy("dateid").collect()
    assert len(days) == 122
    assert days[0] == (1, day("2023-11-01"), 11, 4, 2023, 1)
    assert days[120] == (121, day("2024-02-29"), 2, 1, 2024, 29)


def test_listening_time_avoids_int32_overflow_and_truncates_fractional_seconds(
    spark, example
):
    assert to_multiset(star.fact_streaming(spark, example)) == to_multiset(
        [(1, 10**9, 86399 * 10**9), (2, 10, 2000), (3, 0, 0)]
    )


def test_subscription_lasts_one_calendar_month_and_expires_on_end_date(spark, example):
    assert star.fact_subscription(spark, example).orderBy("payment_id").collect() == [
        (1, 1, day("2024-01-31"), day("2024-02-29"), False, 92, 3, 10),
        (2, 1, day("2023-12-15"), day("2024-01-15"), False, 45, 2, 5),
        (3, 2, day("2024-01-31"), day("2024-02-29"), False, 92, 3, 10),
        (4, 3, day("2024-02-29"), day("2024-03-29"), True, 121, 1, 0),
        (5, 5, day("2023-11-01"), day("2023-12-01"), False, 1, 2, 5),
        (7, 6, day("2024-02-01"), day("2024-03-01"), False, 93, 2, 5),
    ]
    assert [
        row.payment_id for row in star.fact_subscription_exact(spark, example).collect()
    ] == [5]


def test_fact_plays_joins_latest_user_version_as_of_play_date(spark, example):
    start_dates = [
        row.startdate
        for row in star.fact_plays(spark, example).orderBy("playid").collect()
    ]
    assert start_dates == [
        day("2023-12-15"),
        day("2024-01-31"),
        day("2024-01-31"),
        day("2024-01-31"),
        None,
    ]


@pytest.mark.parametrize(
    ("report", "expected"),
    [
        (reports.monthly_active_users, [(2023, 12, 2), (2024, 1, 2), (2024, 2, 1)]),
        (reports.top_tracks, [(1, "A", 2), (3, "C", 2)]),
        (reports.revenue_by_artist, [(2, "Echo", 20), (1, "Echo", 15)]),
        (
            reports.monthly_engagement,
            [(2023, 12, 2, 172918), (2024, 1, 2, 86999), (2024, 2, 1, 200)],
        ),
        (
            reports.plan_performance,
            [(3, "Premium", 2, 20), (2, "Student", 3, 15), (1, "Free", 1, 0)],
        ),
        (reports.user_growth, [(2024, 1, 2), (2024, 2, 3)]),
        (
            reports.artist_trend,
            [
                ("Echo", 2023, 12, 2),
                ("Echo", 2024, 1, 4),
                ("Echo", 2024, 2, 1),
                ("Nova", 2023, 12, 2),
            ],
        ),
    ],
)
def test_reports_return_expected_rows_in_order(spark, example, report, expected):
    assert report(spark, example).collect() == expected


def test_monthly_revenue_sums_plan_prices_not_payment_amounts(spark, example):
    expected = [(2023, 11, 5), (2023, 12, 5), (2024, 1, 20), (2024, 2, 5)]
    assert to_multiset(reports.monthly_revenue(spark, example)) == to_multiset(expected)
