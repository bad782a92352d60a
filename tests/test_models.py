"""Tests that each model beats a naive baseline on held-out data, avoids data leakage, and handles edge cases."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from soundmart.models import churn, forecast, genres, queries, segments
from soundmart.sources.snapshot import read_tables
from soundmart.star.listening import with_artist, with_genre
from soundmart.tables import ARTISTS, PAYMENTS, PLANS, PLAYS, TRACKS
from tests.support.compare import fetch_sql_rows
from tests.support.tables import create_dataframe

WITH_GENRE = """
SELECT DISTINCT p.*, artistid, nullif(lower(trim(genre, ' ')), '') AS genre
FROM plays p JOIN tracks USING (trackid) JOIN artists USING (artistid) WHERE userid IS NOT NULL
"""


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def get_played_tracks(folder, date_predicate):
    tracks_by_user = defaultdict(set)
    valid_plays_sql = "plays p JOIN tracks USING (trackid) WHERE userid IS NOT NULL AND p.playcount > 0"
    for user, track in fetch_sql_rows(
        folder,
        f"SELECT userid, trackid FROM {valid_plays_sql} AND playdate {date_predicate}",
    ):
        tracks_by_user[user].add(track)
    return tracks_by_user


def get_recommendations(spark, folder, **options):
    recommendations = defaultdict(list)
    for row in (
        queries.recommend_tracks(spark, folder, **options).orderBy("position").collect()
    ):
        recommendations[row.userid].append((row.trackid, row.score))
        assert row.position == len(recommendations[row.userid])
    return recommendations


def test_recommendation_hit_rate_beats_popularity_baseline(spark, medium_dir):
    train = get_played_tracks(medium_dir, "< '2024-01-01'")
    holdout = get_played_tracks(medium_dir, ">= '2024-01-01'")
    listener_counts = Counter(track for tracks in train.values() for track in tracks)
    popular_tracks = sorted(
        listener_counts, key=lambda track: (-listener_counts[track], track)
    )
    recommendations = get_recommendations(spark, medium_dir)
    hits = sum(
        not holdout[user].isdisjoint(dict(recommendations[user])) for user in train
    )
    unplayed = {
        user: [track for track in popular_tracks if track not in train[user]]
        for user in train
    }
    assert hits > 1.5 * sum(
        not holdout[user].isdisjoint(unplayed[user][:10]) for user in train
    )


@pytest.mark.parametrize(
    ("snapshot", "before"),
    [("small_dir", date(2024, 1, 1)), ("awkward_dir", date(2023, 1, 2))],
)
def test_recommendations_are_top_scoring_unplayed_tracks(
    spark, request, snapshot, before
):
    folder = request.getfixturevalue(snapshot)
    train = get_played_tracks(folder, f"< '{before}'")
    artist_by_track = dict(
        fetch_sql_rows(folder, "SELECT trackid, artistid FROM tracks")
    )
    listener_counts = Counter(track for tracks in train.values() for track in tracks)
    artist_weights = Counter(
        artist_by_track[track] for track in listener_counts.elements()
    )
    recommendations = get_recommendations(spark, folder, before=before)
    for user, tracks in train.items():
        artist_counts = Counter(
            artist_by_track[track]
            for track in tracks
            if artist_by_track[track] is not None
        )
        repeat_counts = artist_counts - Counter(artist_counts.keys())
        discovery_weight = (
            len(tracks) - repeat_counts.total()
        ) / listener_counts.total()
        scores = {
            track: count
            * (
                repeat_counts[artist_by_track[track]]
                / artist_weights[artist_by_track[track]]
                + discovery_weight
            )
            / len(tracks)
            for track, count in listener_counts.items()
            if track not in tracks
        }
        assert dict(recommendations[user]) == pytest.approx(
            {track: scores[track] for track, _ in recommendations[user]}
        )
        assert list(dict(recommendations[user]).values()) == pytest.approx(
            sorted(scores.values(), reverse=True)[:10]
        )


def test_churn_scores_all_december_payers(spark, awkward_dir):
    payers_sql = """
        SELECT user_id, NOT bool_or(date BETWEEN '2024-01-01' AND '2024-02-29') FROM payments
        WHERE user_id IS NOT NULL GROUP BY user_id HAVING bool_or(date BETWEEN '2023-12-01' AND '2023-12-31')
    """
    rows = queries.predict_payer_churn(spark, awkward_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        fetch_sql_rows(awkward_dir, payers_sql)
    )
    assert all(0 <= row.risk <= 1 for row in rows)


def test_churn_risk_meets_auc_threshold_without_data_leakage(spark, medium_dir):
    rows = queries.predict_payer_churn(spark, medium_dir).collect()
    churned_risks, retained_risks = (
        np.array([row.risk for row in rows if row.churned == churned])
        for churned in (True, False)
    )
    assert (np.sign(churned_risks[:, None] - retained_risks).mean() + 1) / 2 >= 0.7

    payments, plays, plans = read_tables(spark, medium_dir, PAYMENTS, PLAYS, PLANS)
    past_plays = plays.filter("year(playdate) < 2024 AND year(received_at) < 2024")
    point_in_time_risks = churn.predict_churn_risk(
        payments.filter("year(date) < 2024"), past_plays, plans, date(2023, 12, 1)
    )
    assert dict(point_in_time_risks.collect()) == pytest.approx(
        {row.user_id: row.risk for row in rows}, abs=2e-6
    )


def test_churn_scoring_works_in_session_with_observed_metrics(spark):
    spark.range(1).observe(Observation(), F.count("*")).collect()
    user_months = [
        (user, month)
        for user in range(12)
        for month in (range(1, 13) if user < 3 else [user + 1])
    ]
    rows = [
        (key, user, None, date(2023, month, 5), None, None)
        for key, (user, month) in enumerate(user_months)
    ]
    predictions = churn.predict_churn_risk(
        PAYMENTS.of(spark, rows),
        PLAYS.empty(spark),
        PLANS.empty(spark),
        date(2023, 12, 1),
    )
    risks = dict(predictions.collect())
    assert risks.keys() == {0, 1, 2, 11}
    assert 0 <= risks[0] < 0.5 < risks[11] <= 1


def test_churn_risk_defaults_to_50_percent_without_history(spark):
    payments = PAYMENTS.of(spark, [(1, 7, None, date(2023, 12, 31), None, None)])
    risks = churn.predict_churn_risk(
        payments, PLAYS.empty(spark), PLANS.empty(spark), date(2023, 12, 1)
    )
    assert risks.collect() == [(7, 0.5)]


def test_segments_are_compact_with_exact_centroid_distances(spark, folder):
    counts_sql = f"SELECT userid, genre, sum(playcount)::BIGINT FROM ({WITH_GENRE}) WHERE playcount > 0 AND genre NOTNULL"
    play_counts = {
        row[:2]: row[2] for row in fetch_sql_rows(folder, f"{counts_sql} GROUP BY ALL")
    }
    assert_compact_segments(
        queries.listener_segments(spark, folder).collect(), play_counts
    )


def assert_compact_segments(rows, play_counts):
    assert sorted(row.userid for row in rows) == sorted(
        {user for user, _ in play_counts}
    )

    genre_names = sorted({genre for _, genre in play_counts})
    profiles = np.array(
        [
            [play_counts.get((row.userid, genre), 0) for genre in genre_names]
            for row in rows
        ]
    )
    profiles = profiles / profiles.sum(axis=1, keepdims=True)
    segment_ids, labels = np.unique([row.segment for row in rows], return_inverse=True)
    centroids = np.array(
        [profiles[labels == label].mean(axis=0) for label in range(len(segment_ids))]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(rows)), labels]
    assert set(segment_ids) <= set(range(8))
    assert [row.distance for row in rows] == pytest.approx(assigned_distances, abs=1e-7)
    assert (assigned_distances <= distances.min(axis=1) + 1e-9).mean() >= 0.95
    assert (assigned_distances**2).sum() <= 0.6 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()


def collect_segments(spark, play_counts):
    plays_df = create_dataframe(
        spark,
        [(*key, count) for key, count in play_counts.items()],
        "userid int, genre string, playcount int",
    )
    return segments.listener_segments(plays_df).collect()


def test_rare_genres_separate_segments_despite_many_common_genres(spark):
    common_counts = {
        (user, f"common {genre}"): 10 for user in range(24) for genre in range(300)
    }
    play_counts = common_counts | {
        (user, f"rare {user % 8}"): 20 + user // 8 for user in range(24)
    }
    rows = collect_segments(spark, play_counts)
    assert_compact_segments(rows, play_counts)
    assert (
        len({(row.userid % 8, row.segment) for row in rows})
        == len({row.segment for row in rows})
        == 8
    )


def test_one_segment_per_profile_when_fewer_profiles_than_segments(spark):
    rows = collect_segments(
        spark,
        {
            (user, f"genre {genre}"): 1
            for user in range(6)
            for genre in range(user % 2, 40, 2)
        },
    )
    assert (
        len({(row.userid % 2, row.segment) for row in rows})
        == len({row.segment for row in rows})
        == 2
    )
    assert [row.distance for row in rows] == pytest.approx([0] * 6, abs=1e-7)


def count_daily_listeners(folder):
    counts_sql = f"SELECT genre, playdate, count(DISTINCT userid) FROM ({WITH_GENRE}) GROUP BY ALL"
    return Counter(
        {
            row[:2]: row[2]
            for row in fetch_sql_rows(folder, counts_sql)
            if None not in row
        }
    )


def test_forecast_covers_every_genre_and_day(spark, folder):
    counts = count_daily_listeners(folder)
    known_genres = {genre for genre, day in counts if day < date(2024, 2, 1)}
    keys = [
        (genre, date(2024, 2, day)) for genre in known_genres for day in range(1, 30)
    ]
    rows = queries.forecast_daily_listeners(spark, folder).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (*key, counts[key]) for key in keys
    )
    assert all(0 <= row.forecast < math.inf for row in rows)


def test_forecast_beats_seasonal_naive_baseline_without_data_leakage(spark, medium_dir):
    counts = count_daily_listeners(medium_dir)
    rows = queries.forecast_daily_listeners(spark, medium_dir).collect()
    baseline = [
        counts[row.genre, date(2024, 1, 25) + timedelta((row.date.day - 1) % 7)]
        for row in rows
    ]
    baseline_error = sum(
        abs(row.actual - prediction)
        for row, prediction in zip(rows, baseline, strict=True)
    )
    assert sum(abs(row.actual - row.forecast) for row in rows) < 0.9 * baseline_error

    past_plays = with_genre(
        *read_tables(spark, medium_dir, PLAYS, TRACKS, ARTISTS)
    ).filter("playdate < '2024-02-01'")
    point_in_time_rows = forecast.forecast_daily_listeners(
        past_plays, date(2024, 2, 1), date(2024, 2, 29)
    ).collect()
    assert {row[:2]: row.forecast for row in point_in_time_rows} == pytest.approx(
        {row[:2]: row.forecast for row in rows}
    )


def test_forecast_gives_older_plays_lower_but_nonzero_weight(spark):
    start_date = date(2024, 2, 1)

    def forecast_with_spike(days_ago):
        plays = [(0, age) for age in range(1, 500)] + [
            (user, days_ago) for user in range(1, 200) if days_ago
        ]
        rows = [(user, start_date - timedelta(age), "pop") for user, age in plays]
        plays_df = create_dataframe(
            spark, rows, "userid int, playdate date, genre string"
        )
        return (
            forecast.forecast_daily_listeners(plays_df, start_date, start_date)
            .first()
            .forecast
        )

    baseline, with_old_spike, with_recent_spike = map(
        forecast_with_spike, (None, 420, 7)
    )
    assert baseline == pytest.approx(1)
    assert 1e-3 < abs(with_old_spike - baseline) < abs(with_recent_spike - baseline)


def test_every_played_artist_is_assigned_a_known_genre(spark, awkward_dir):
    genre_by_artist = dict(
        fetch_sql_rows(
            awkward_dir, f"SELECT DISTINCT artistid, genre FROM ({WITH_GENRE})"
        )
    )
    rows = queries.infer_artist_genre(spark, awkward_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(genre_by_artist.items())
    assert all(
        row.predicted_genre in set(genre_by_artist.values()) - {None}
        and 0 <= row.confidence <= 1
        for row in rows
    )


def test_genre_inference_beats_majority_baseline_without_label_leakage(
    spark, medium_dir
):
    rows = [
        row
        for row in queries.infer_artist_genre(spark, medium_dir).collect()
        if row.genre
    ]
    ((_, majority_count),) = Counter(row.genre for row in rows).most_common(1)
    assert sum(
        row.genre == row.predicted_genre for row in rows
    ) >= majority_count + 0.1 * len(rows)

    plays, tracks, artists = read_tables(spark, medium_dir, PLAYS, TRACKS, ARTISTS)
    is_target_artist = col("artistid") == rows[0].artistid
    relabelled = artists.withColumn(
        "genre", when(is_target_artist, "yodel").otherwise(col("genre"))
    )
    new_prediction = (
        genres.infer_genres(with_artist(plays, tracks, artists), relabelled)
        .filter(is_target_artist)
        .first()
    )
    assert new_prediction[2:] == (
        rows[0].predicted_genre,
        pytest.approx(rows[0].confidence),
    )
