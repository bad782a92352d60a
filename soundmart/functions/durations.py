"""Expressions for track durations, which the source system stores as HH:MM:SS times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, nullif, regexp_extract

# HH:MM:SS, under 24 hours. Some producers add a placeholder date prefix or fractional seconds.
CLOCK_PATTERN = (
    r"\A(?:1900-01-01 )?((?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])(?:\.[0-9]+)?\z"
)


def normalize_duration(duration: str) -> Column:
    """Normalize a duration to HH:MM:SS, returning null if it is not a valid time."""
    return nullif(regexp_extract(duration, CLOCK_PATTERN, 1), lit(""))


def duration_seconds(duration: str) -> Column:
    """Convert a duration to whole seconds, returning null if it is not a valid time."""
    return normalize_duration(duration).cast("interval hour to second").cast("bigint")


def listening_time(
    playcount_col: str = "playcount", seconds_col: str = "seconds"
) -> Column:
    """Compute listening time in seconds, using bigint to avoid overflow since a play count can reach a billion."""
    return col(playcount_col).cast("bigint") * col(seconds_col)
