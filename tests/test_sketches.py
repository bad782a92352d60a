"""Tests that approximate results stay within their stated error bounds of the exact results."""

from collections import Counter, defaultdict

import pytest

from soundmart.sketches import estimates, queries
from soundmart.sources.snapshot import Snapshot
from soundmart.sources.store import TableStore
from soundmart.sql import LISTENING
from soundmart.tables import PLAYS
from tests.support.compare import fetch_sql_rows

ARTIST_LISTENERS_SQL = """
SELECT artistid, playdate, userid FROM plays JOIN tracks USING (trackid) JOIN artists USING (artistid)
WHERE userid IS NOT NULL
"""


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def count_listeners_by_period(snapshot_dir):
    listeners = defaultdict(set)
    for day, user in fetch_sql_rows(
        snapshot_dir,
        "SELECT playdate, userid FROM plays WHERE playdate NOTNULL AND userid NOTNULL",
    ):
        for period in (
            f"{day}",
            f"{day:%Y-%m}",
            f"{day.year}-Q{(day.month + 2) // 3}",
            f"{day.year}",
            "ALL",
        ):
            listeners[period].add(user)
    return {period: len(users) for period, users in listeners.items()}


def test_approx_active_users_within_tolerance(spark, folder):
    estimated = dict(queries.approx_active_users(spark, folder).collect())
    assert estimated == pytest.approx(
        count_listeners_by_period(folder), rel=0.05, abs=2
    )


def test_daily_sketches_do_not_double_count_overlapping_batches(
    spark, awkward_dir, tmp_path
):
    store = TableStore(spark, str(tmp_path))
    plays_df = Snapshot(spark, awkward_dir).read(PLAYS)
    for batch_df in (plays_df.filter("playid < 1200"), plays_df.filter("playid > 800")):
        sketches_df = estimates.update_daily_listeners(store, batch_df)
    assert dict(
        estimates.listeners_by_period(sketches_df).collect()
    ) == count_listeners_by_period(awkward_dir)


def test_approx_artist_reach_within_tolerance(spark, folder):
    exact_sql = f"SELECT artistid, year(playdate), month(playdate), count(DISTINCT userid) FROM ({ARTIST_LISTENERS_SQL})"
    expected = {
        row[:3]: row[3]
        for row in fetch_sql_rows(
            folder, f"{exact_sql} WHERE playdate IS NOT NULL GROUP BY ALL"
        )
    }
    estimated = {
        row[:3]: row[3] for row in queries.approx_artist_reach(spark, folder).collect()
    }
    assert estimated == pytest.approx(expected, rel=0.05, abs=2)


def assert_heavy_hitter_tracks(heavy_hitters, exact_counts):
    monthly_totals = Counter()
    for (year, month, _), count in exact_counts.items():
        monthly_totals[year, month] += count
    assert {
        key
        for key, count in exact_counts.items()
        if count >= 0.005 * monthly_totals[key[:2]]
    } <= {row[:3] for row in heavy_hitters}
    for row in heavy_hitters:
        assert row.month_records == monthly_totals[row[:2]]
        assert exact_counts[row[:3]] >= 0.0025 * row.month_records
        assert abs(row.records - exact_counts[row[:3]]) <= 0.0025 * row.month_records


def test_approx_heavy_tracks_within_error_bounds(spark, folder):
    exact_sql = """
        SELECT year(playdate), month(playdate), trackid, count(DISTINCT playid) FROM plays
        WHERE trackid IS NOT NULL AND playdate IS NOT NULL GROUP BY ALL
    """
    exact_counts = {row[:3]: row[3] for row in fetch_sql_rows(folder, exact_sql)}
    assert_heavy_hitter_tracks(
        queries.approx_heavy_tracks(spark, folder).collect(), exact_counts
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    track_id_expr = "CASE WHEN id % 200 = 0 THEN -1 WHEN id % 500 = 1 THEN -2 WHEN id % 3 = 0 THEN -3 ELSE id END AS trackid"
    plays_df = spark.range(200_000, numPartitions=4).selectExpr(
        track_id_expr, "DATE '2024-01-31' AS playdate"
    )
    exact_counts = {
        (2024, 1, track): count
        for track, count in Counter(plays_df.toArrow()["trackid"].to_pylist()).items()
    }
    assert_heavy_hitter_tracks(
        estimates.find_heavy_hitter_tracks(plays_df).collect(), exact_counts
    )


def test_approx_listening_quantiles_within_rank_error(spark, folder):
    exact_sql = f"""
        WITH {LISTENING} SELECT year, month, list(total) FROM (
            SELECT year, month, userid, sum(listeningtime)::BIGINT AS total FROM listening
            WHERE playcount > 0 AND userid IS NOT NULL AND listeningtime IS NOT NULL GROUP BY ALL
        ) GROUP BY ALL
    """
    totals_by_month = {row[:2]: row[2] for row in fetch_sql_rows(folder, exact_sql)}
    estimated = queries.approx_listening_quantiles(spark, folder).collect()
    assert {row[:2]: row.listeners for row in estimated} == {
        month: len(totals) for month, totals in totals_by_month.items()
    }
    for row in estimated:
        totals = totals_by_month[row[:2]]
        for quantile, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert value in totals
            assert sum(total < value for total in totals) <= (quantile + 0.005) * len(
                totals
            )
            assert sum(total <= value for total in totals) >= (quantile - 0.005) * len(
                totals
            )


def test_approx_similar_artists_has_exact_scores_and_high_recall(spark, folder):
    exact_sql = f"""
        WITH links AS (
            SELECT *, count(*) OVER (PARTITION BY artistid) AS size
            FROM (SELECT DISTINCT artistid, userid FROM ({ARTIST_LISTENERS_SQL})) QUALIFY size >= 10
        )
        SELECT a.artistid, b.artistid, count(*) / (a.size + b.size - count(*))
        FROM links a JOIN links b ON a.userid = b.userid AND a.artistid < b.artistid
        GROUP BY a.artistid, b.artistid, a.size, b.size
    """
    expected = {row[:2]: row[2] for row in fetch_sql_rows(folder, exact_sql)}
    actual = {
        row[:2]: row[2]
        for row in queries.approx_similar_artists(spark, folder).collect()
    }
    assert actual == pytest.approx({pair: expected[pair] for pair in actual})
    assert min(actual.values()) >= 0.1
    high_similarity_pairs = {
        pair for pair, similarity in expected.items() if similarity >= 0.15
    }
    assert (
        len(high_similarity_pairs & actual.keys())
        >= 0.97 * len(high_similarity_pairs)
        > 0
    )
