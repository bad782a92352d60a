"""Analytics queries that run against the snapshot in `data_dir`."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from soundmart.analytics import (
    audience,
    catalog,
    lifecycle,
    network,
    revenue,
    subscribers,
)
from soundmart.defaults import AS_OF, REPORT_YEAR
from soundmart.operators.joins import drop_nulls
from soundmart.operators.sizing import estimate_num_tasks
from soundmart.sources.snapshot import read_tables
from soundmart.star.fees import booked_fees
from soundmart.star.listening import (
    get_distinct_activity,
    get_dated_plays,
    get_positive_plays,
    get_monthly_activity,
    filter_known_tracks,
    filter_plays_between,
    get_track_genres,
    with_artist,
    with_listening_time,
)
from soundmart.tables import (
    ALBUMS,
    ARTISTS,
    LIKES,
    PAYMENTS,
    PLANS,
    PLAYLISTS,
    PLAYS,
    SUBSCRIPTIONS,
    TRACKS,
    USERS,
)


def payer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly payer counts and amounts paid for each first-payment cohort."""
    return revenue.payer_cohorts(*read_tables(spark, data_dir, PAYMENTS))


def revenue_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the monthly change in fees into started, increased, decreased and stopped amounts."""
    return revenue.revenue_movements(_load_booked_fees(spark, data_dir))


def plan_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plan upgrades and downgrades per month."""
    return revenue.plan_transitions(_load_booked_fees(spark, data_dir))


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly cash against booked fees, reporting unbooked payments and duplicate charges."""
    return revenue.payment_reconciliation(
        *read_tables(spark, data_dir, PAYMENTS, USERS, PLANS)
    )


def payment_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly payers, cash and refunds by payment method."""
    return revenue.payment_methods(*read_tables(spark, data_dir, PAYMENTS))


def artist_revenue_pro_rata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate monthly fees to artists by their share of total plays."""
    return revenue.artist_revenue_pro_rata(
        _load_booked_fees(spark, data_dir), _load_plays_with_artist(spark, data_dir)
    )


def artist_revenue_user_centric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each payer's monthly fees to the artists that payer played."""
    return revenue.artist_revenue_user_centric(
        _load_booked_fees(spark, data_dir), _load_plays_with_artist(spark, data_dir)
    )


def daily_active_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users with an active subscription on each day."""
    return subscribers.daily_active_subscribers(
        *read_tables(spark, data_dir, SUBSCRIPTIONS)
    )


def subscription_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's continuous subscription periods and the gaps between them."""
    return subscribers.subscription_coverage(
        *read_tables(spark, data_dir, SUBSCRIPTIONS)
    )


def listening_by_subscription_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down monthly listening by the listener's subscription status on the play date."""
    plays, tracks, subscriptions = read_tables(
        spark, data_dir, PLAYS, TRACKS, SUBSCRIPTIONS
    )
    num_tasks = estimate_num_tasks(spark, plays.count() + subscriptions.count())
    listening = filter_known_tracks(
        get_dated_plays(plays.repartition(num_tasks, "playid")), tracks
    )
    return subscribers.listening_by_subscription_status(
        listening, subscriptions, num_tasks
    )


def listener_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each month's new listeners by whether and how soon they convert to payers."""
    return lifecycle.listener_conversion(*read_tables(spark, data_dir, PLAYS, PAYMENTS))


def payer_survival(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Estimate the share of payers retained over consecutive months, by initial plan."""
    return lifecycle.payer_survival(_load_booked_fees(spark, data_dir), as_of)


def subscription_renewals(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Count monthly subscription expiries by outcome: renewed, won back, lapsed or pending."""
    return lifecycle.subscription_renewals(
        *read_tables(spark, data_dir, SUBSCRIPTIONS), as_of
    )


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each day, count distinct listeners over the trailing 1, 7 and 30 days."""
    plays, tracks = read_tables(spark, data_dir, PLAYS, TRACKS)
    daily_activity = get_distinct_activity(drop_nulls(plays, "playdate"), "playdate")
    return audience.rolling_active_users(filter_known_tracks(daily_activity, tracks))


def listener_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count first-time, retained, returning and lapsed listeners per month."""
    plays, tracks = read_tables(spark, data_dir, PLAYS, TRACKS)
    return audience.monthly_listener_retention(
        filter_known_tracks(get_monthly_activity(plays), tracks)
    )


def playlist_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new playlists, distinct creators and first-time creators per month."""
    return audience.monthly_playlist_activity(*read_tables(spark, data_dir, PLAYLISTS))


def listening_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up plays, listening time and distinct listeners per genre by month, quarter, year and all time."""
    plays, tracks, artists = read_tables(spark, data_dir, PLAYS, TRACKS, ARTISTS)
    track_genres = get_track_genres(tracks, artists, "duration")
    # Each play is exploded into two rows: one for its genre and one for the all-genres total.
    num_tasks = estimate_num_tasks(spark, 2 * plays.count())
    listening = with_listening_time(
        get_dated_plays(plays.repartition(num_tasks, "playid")), track_genres, "genre"
    )
    return audience.listening_rollup(listening, num_tasks)


def suspicious_listening(spark: SparkSession, data_dir: str) -> DataFrame:
    """The days on which an account played one track on repeat, or listened for more than 24 hours."""
    plays, tracks = read_tables(spark, data_dir, PLAYS, TRACKS)
    return audience.detect_suspicious_listening(
        with_listening_time(get_positive_plays(plays), tracks)
    )


def user_year_in_review(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return each user's listening time, active days, top track and artist, and rank for `year`."""
    plays, tracks, users = read_tables(spark, data_dir, PLAYS, TRACKS, USERS)
    valid_plays = get_positive_plays(
        filter_plays_between(plays, date(year, 1, 1), date(year, 12, 31))
    )
    return audience.year_in_review(
        with_listening_time(valid_plays, tracks, "artistid"), users
    )


def weekly_genre_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each genre's weekly top ten tracks, with the previous week's position."""
    plays, tracks, artists = read_tables(spark, data_dir, PLAYS, TRACKS, ARTISTS)
    return catalog.weekly_genre_charts(get_positive_plays(plays), tracks, artists)


def album_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each album's tracks, total plays, launch plays, listeners and fans."""
    albums, tracks, plays, likes = read_tables(
        spark, data_dir, ALBUMS, TRACKS, PLAYS, LIKES
    )
    return catalog.album_performance(albums, tracks, get_positive_plays(plays), likes)


def track_like_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number and share of each track's listeners who also liked it."""
    return catalog.track_like_conversion(
        *read_tables(spark, data_dir, TRACKS, PLAYS, LIKES)
    )


def catalog_age_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down monthly plays by track age on the play date."""
    plays, tracks = read_tables(spark, data_dir, PLAYS, TRACKS)
    return catalog.catalog_age_mix(get_positive_plays(plays), tracks)


def artist_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the monthly concentration of plays across artists."""
    return catalog.artist_concentration(_load_plays_with_artist(spark, data_dir))


def play_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a track's plays spike above its trailing average."""
    return catalog.detect_play_spikes(*read_tables(spark, data_dir, PLAYS, TRACKS))


def duplicate_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts linked by a shared email or username."""
    return network.duplicate_accounts(*read_tables(spark, data_dir, USERS))


def artist_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score artists by PageRank centrality in the artist-fan graph."""
    return network.artist_influence_rank(
        *read_tables(spark, data_dir, LIKES, TRACKS, ARTISTS)
    )


def tracks_liked_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each track, return the top ten other tracks by shared fans."""
    return network.tracks_liked_together(*read_tables(spark, data_dir, LIKES, TRACKS))


def _load_booked_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    return booked_fees(*read_tables(spark, data_dir, PAYMENTS, USERS, PLANS))


def _load_plays_with_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    plays, tracks, artists = read_tables(spark, data_dir, PLAYS, TRACKS, ARTISTS)
    return with_artist(get_positive_plays(plays), tracks, artists)
