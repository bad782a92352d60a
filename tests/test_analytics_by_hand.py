"""Tests for analytics queries on small inputs with hand-computed expected results."""

from datetime import date
from decimal import Decimal

import pytest

from soundmart.analytics import queries
from soundmart.tables import (
    ARTISTS,
    PAYMENTS,
    PLANS,
    PLAYLISTS,
    PLAYS,
    SUBSCRIPTIONS,
    TRACKS,
    USERS,
)
from tests.support.compare import to_multiset
from tests.support.tables import write_snapshot

day = date.fromisoformat

CATALOGUE = {
    USERS: [(key, None, None, None) for key in range(20)],
    PLANS: [(1, "Premium", Decimal("10.00"), None)],
    ARTISTS: [(key, None, None) for key in (1, 2)],
    TRACKS: [
        (1, None, 1, None, None, "00:01:00", day("2024-01-01")),
        (2, None, 2, None, None, "10:00:00", day("2000-01-01")),
    ],
}


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, tables: query(
        spark, write_snapshot(tmp_path, CATALOGUE | tables)
    )


def payments(*user_dates):
    return [
        (key, user, Decimal("10.00"), day(paid_on), 1, "Card")
        for key, (user, paid_on) in enumerate(user_dates)
    ]


def plays(*rows):
    return [
        (key, user, track, day(played_on), count, None)
        for key, (user, track, played_on, count) in enumerate(rows)
    ]


def test_payer_survival_excludes_payers_starting_in_latest_month(run):
    payment_rows = payments(
        (0, "2023-06-15"), *((user, "2024-02-15") for user in range(1, 10))
    )
    assert run(queries.payer_survival, {PAYMENTS: payment_rows}).collect() == [
        (1, 1, 1, 1, 0.0)
    ]


def test_active_payers_are_at_risk_except_in_latest_month(run):
    months_by_user = {
        0: ["2023-06"],
        1: ["2023-06", "2023-07"],
        2: ["2024-01", "2024-02"],
        3: ["2023-12", "2024-01", "2024-02"],
    }
    payment_rows = payments(
        *(
            (user, f"{month}-15")
            for user, months in months_by_user.items()
            for month in months
        )
    )
    assert to_multiset(
        run(queries.payer_survival, {PAYMENTS: payment_rows})
    ) == to_multiset([(1, 1, 4, 1, 0.75), (1, 2, 2, 1, 0.375)])


def test_expired_subscription_lapses_only_after_grace_period(run):
    periods = [
        (1, "2023-01-01", "2024-01-10"),
        (1, "2024-01-11", "2025-01-10"),
        (2, "2023-01-01", "2024-01-10"),
        (2, "2024-02-10", "2025-01-10"),
        (3, "2023-01-01", "2024-01-30"),
        (4, "2023-01-01", "2024-01-31"),
        (5, "2023-01-01", "2024-02-28"),
        (5, "2024-03-05", "2025-01-01"),
    ]
    subscriptions = [(user, 1, day(start), day(end)) for user, start, end in periods]
    result_df = run(queries.subscription_renewals, {SUBSCRIPTIONS: subscriptions})
    assert result_df.columns[2:] == [
        "expiries",
        "renewed",
        "won_back",
        "lapsed",
        "pending",
    ]
    assert to_multiset(result_df) == to_multiset(
        [(2024, 1, 4, 1, 1, 1, 1), (2024, 2, 1, 0, 0, 0, 1)]
    )


def test_listener_conversion_uses_thirty_day_window(run):
    play_rows = plays(
        *((user, 1, "2023-01-10", 1) for user in range(4)), (0, 1, "2023-05-01", 1)
    )
    payment_rows = payments(
        (0, "2023-01-09"), (1, "2023-02-09"), (2, "2023-02-10"), (9, "2023-01-10")
    )
    assert run(
        queries.listener_conversion, {PLAYS: play_rows, PAYMENTS: payment_rows}
    ).collect() == [(2023, 1, 4, 1, 1, 1, 1)]


def test_payment_methods_normalizes_names_and_nets_out_refunds(run):
    charges = [
        (1, "10.00", "Card"),
        (1, "-4.00", " card "),
        (2, "10.00", "CARD"),
        (None, None, ""),
    ]
    payment_rows = [
        (key, user, amount and Decimal(amount), day("2024-01-05"), 1, method)
        for key, (user, amount, method) in enumerate(charges)
    ]
    expected = [(2024, 1, "card", 3, 2, 16, 1, 4), (2024, 1, "unknown", 1, 0, 0, 0, 0)]
    assert to_multiset(
        run(queries.payment_methods, {PAYMENTS: payment_rows})
    ) == to_multiset(expected)


def test_playlist_creator_counts_as_new_only_once(run):
    user_dates = [
        (1, "2024-01-01"),
        (1, "2024-01-31"),
        (1, "2024-02-01"),
        (2, "2024-02-02"),
        (None, "2024-02-03"),
    ]
    playlists = [
        (key, user, None, day(created_on))
        for key, (user, created_on) in enumerate(user_dates)
    ]
    assert to_multiset(
        run(queries.playlist_activity, {PLAYLISTS: playlists})
    ) == to_multiset([(2024, 1, 2, 1, 1), (2024, 2, 3, 2, 1)])


def test_suspicious_listening_flags_repeat_plays_and_days_over_24_hours(run):
    play_counts = [(1, 1, 98), (1, 2, 2), (2, 1, 99), (3, 2, 3), (4, 2, 2)]
    play_rows = plays(
        *((user, track, "2024-01-05", count) for user, track, count in play_counts)
    )
    flagged_df = run(queries.suspicious_listening, {PLAYS: play_rows}).select(
        "userid", "totalplays", "listeningtime", "reason"
    )
    assert to_multiset(flagged_df) == to_multiset(
        [(1, 100, 77_880, "one track on repeat"), (3, 3, 108_000, "over 24 hours")]
    )


def test_plays_are_bucketed_by_track_age(run):
    play_rows = plays(
        (1, 1, "2023-12-31", 1),
        (1, 1, "2024-01-01", 2),
        (1, 2, "2024-01-01", 4),
        (1, 1, "2024-06-01", 8),
    )
    expected = [
        (2023, 12, 1, 0, 0, 0, 0),
        (2024, 1, 0, 2, 0, 4, 0),
        (2024, 6, 0, 0, 8, 0, 0),
    ]
    assert to_multiset(run(queries.catalog_age_mix, {PLAYS: play_rows})) == to_multiset(
        expected
    )


def test_artist_concentration_for_uniform_and_skewed_months(run):
    play_rows = plays(
        (1, 1, "2024-01-01", 5),
        (1, 2, "2024-01-01", 5),
        (1, 1, "2024-02-01", 1),
        (1, 2, "2024-02-01", 3),
    )
    expected = [(2024, 1, 2, 10, 0.5, 0.0), (2024, 2, 2, 4, 0.75, 0.25)]
    assert to_multiset(
        run(queries.artist_concentration, {PLAYS: play_rows})
    ) == to_multiset(expected)
