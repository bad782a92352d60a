"""Shared transformations for cleaning plays and joining them to tracks, artists and user versions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from soundmart.functions.aggregates import max_columns
from soundmart.functions.dates import month_start
from soundmart.functions.durations import duration_seconds, listening_time
from soundmart.functions.text import normalize_label
from soundmart.operators.as_of import with_latest_event
from soundmart.operators.joins import lookup, drop_nulls
from soundmart.operators.skew import HotKeys
from soundmart.scratch import materialize


def deduplicate_plays(plays: DataFrame) -> DataFrame:
    """Deduplicate plays by `playid`.

    Duplicates are exact copies, so taking each column's maximum preserves its value. This shuffles half as many fields
    as `dropDuplicates` and still lets the optimizer prune unused columns.
    """
    return plays.groupBy("playid").agg(
        *max_columns(*(name for name in plays.columns if name != "playid"))
    )


def get_dated_plays(plays: DataFrame) -> DataFrame:
    """Return deduplicated plays with a non-null `playdate`."""
    return deduplicate_plays(drop_nulls(plays, "playdate"))


def get_positive_plays(plays: DataFrame) -> DataFrame:
    """Return deduplicated, dated plays with a positive `playcount`, which excludes skips and corrections."""
    return get_dated_plays(plays.filter("playcount > 0"))


def get_distinct_activity(df: DataFrame, *columns: str | Column) -> DataFrame:
    """Return the distinct combinations of `userid`, `trackid` and `columns` from plays or likes."""
    return df.select("userid", "trackid", *columns).distinct()


def get_monthly_activity(plays: DataFrame) -> DataFrame:
    """Return distinct (user, track, month) rows for dated plays, with `playdate` truncated to the month start."""
    return get_distinct_activity(
        drop_nulls(plays, "playdate"), month_start("playdate").alias("playdate")
    )


def find_hot_users_and_tracks(
    plays: DataFrame, num_tasks: int | None = None
) -> HotKeys:
    """Find hot keys for jobs that join plays to both users and tracks. `num_tasks` is passed to `HotKeys`."""
    return HotKeys(plays, "userid", "trackid", spread_by="playid", tasks=num_tasks)


def filter_plays_between(plays: DataFrame, start: date, end: date) -> DataFrame:
    """Return plays with a `playdate` between `start` and `end`, inclusive."""
    return plays.filter(col("playdate").between(start, end))


def get_track_durations(tracks: DataFrame, *columns: str) -> DataFrame:
    """Return each track's duration in `seconds`, along with the requested `columns`."""
    return tracks.select(
        "trackid", *columns, duration_seconds("duration").alias("seconds")
    )


def join_tracks(
    df: DataFrame, tracks: DataFrame, how: str = "inner", hot: HotKeys | None = None
) -> DataFrame:
    """Join `df` to a table with one row per `trackid`, spreading popular tracks across tasks to mitigate skew."""
    spread_by = hot or next(
        (name for name in ("playid", "userid") if name in df.columns), None
    )
    return lookup(df, tracks, ["trackid"], how, spread_by=spread_by)


def filter_known_tracks(df: DataFrame, tracks: DataFrame) -> DataFrame:
    """Return rows whose `trackid` exists in `tracks`."""
    return join_tracks(df, tracks, "semi")


def with_artist(df: DataFrame, tracks: DataFrame, artists: DataFrame) -> DataFrame:
    """Add the track's `artistid`, dropping rows with an unknown track or artist."""
    track_artists = lookup(
        tracks.select("trackid", "artistid"),
        artists,
        ["artistid"],
        "semi",
        spread_by="trackid",
    )
    return join_tracks(df, track_artists)


def with_artist_genre(df: DataFrame, artists: DataFrame, spread_by: str) -> DataFrame:
    """Add the normalized `genre` for each row's `artistid`, or null if there is none."""
    genres = artists.select("artistid", normalize_label("genre").alias("genre"))
    return lookup(df, genres, ["artistid"], spread_by=spread_by)


def get_track_genres(tracks: DataFrame, artists: DataFrame, *columns: str) -> DataFrame:
    """Return each track with its artist's `genre` and the requested `columns`.

    The result is materialized because Spark cannot estimate a join's output size and would otherwise shuffle all plays
    before discovering that this side is small.
    """
    return materialize(
        with_artist_genre(tracks, artists, "trackid").select(
            "trackid", "genre", *columns
        )
    )


def with_genre(df: DataFrame, tracks: DataFrame, artists: DataFrame) -> DataFrame:
    """Add the normalized `genre` of the track's artist, dropping rows without one."""
    return join_tracks(df, drop_nulls(get_track_genres(tracks, artists), "genre"))


def with_listening_time(
    plays: DataFrame, tracks: DataFrame, *columns: str, hot: HotKeys | None = None
) -> DataFrame:
    """Add `listeningtime` and the requested track `columns`, dropping plays of unknown tracks."""
    plays_with_duration = join_tracks(
        plays, get_track_durations(tracks, *columns), hot=hot
    )
    return plays_with_duration.withColumn("listeningtime", listening_time()).drop(
        "seconds"
    )


def with_user_version(
    plays: DataFrame, versions: DataFrame, *columns: str, hot: HotKeys | None = None
) -> DataFrame:
    """Add `startdate` and `columns` from the user version in effect as of each `playdate`, or nulls if none matches."""
    version_starts = versions.select("userid", "startdate", *columns)
    return with_latest_event(
        plays,
        version_starts,
        "userid",
        "playdate",
        "startdate",
        spread_by=hot or "playid",
    )
