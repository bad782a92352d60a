"""Generate synthetic operational tables at any scale for demos and load tests.

Values are derived from a hash of the seed, column name and row ID, so the output is deterministic regardless of
partitioning or task retries. All primary and foreign key constraints are satisfied.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    date_add,
    element_at,
    format_string,
    get,
    initcap,
    lit,
    pmod,
    split,
    xxhash64,
)

from soundmart.defaults import AS_OF
from soundmart.schema import Table
from soundmart.tables import (
    ALBUMS,
    ARTISTS,
    LIKES,
    PAYMENTS,
    PLANS,
    PLAYLISTS,
    PLAYS,
    PREMIUM_FEATURES,
    TRACKS,
    USERS,
)

# Monthly price of each subscription plan, in plan ID order.
_PLAN_PRICES = {"Free": 0, "Student": 5, "Premium": 10, "Family": 15}

# Row counts at scale 1, followed by row counts for the fixed-size tables.
_SCALED_ROW_COUNTS = {
    USERS: 100,
    ARTISTS: 25,
    ALBUMS: 125,
    TRACKS: 875,
    PLAYLISTS: 10,
    LIKES: 2000,
    PAYMENTS: 400,
    PLAYS: 4000,
}
_FIXED_ROW_COUNTS = {PREMIUM_FEATURES: 3, PLANS: len(_PLAN_PRICES)}

_SYLLABLES = [
    prefix + suffix
    for prefix in "bdfgklmnprstvz"
    for suffix in ("a", "e", "i", "o", "u", "an", "el", "or")
]
_GENRES = (
    "blues",
    "classical",
    "country",
    "electronic",
    "folk",
    "hip hop",
    "jazz",
    "metal",
    "pop",
    "reggae",
    "rock",
)
_PAYMENT_METHODS = (
    "American Express",
    "Discover",
    "JCB",
    "Maestro",
    "Mastercard",
    "Visa",
)

_FIRST_DAY = date(1970, 1, 1)
_PLAY_HISTORY_DAYS = 730


@dataclass(frozen=True)
class SampleSource:
    """Synthetic source for the nine operational tables and plays, with 100 users per unit of `scale`."""

    spark: SparkSession
    scale: float = 1.0
    seed: int = 0
    last_day: date = AS_OF

    def size(self, table: Table) -> int:
        """Return the table's row count. IDs range from 1 to this count."""
        return _FIXED_ROW_COUNTS.get(table) or math.ceil(
            _SCALED_ROW_COUNTS[table] * self.scale
        )

    def has(self, table: Table) -> bool:
        """Return whether this source can generate the table."""
        return table in _NON_KEY_COLUMN_GENERATORS

    def read(self, table: Table) -> DataFrame:
        """Generate the table. Foreign keys are drawn independently, so a track's artist may differ from its album's."""
        draw = _RandomColumnGenerator(f"{self.seed}/{table.name}", self.last_day)
        fk_columns = {
            fk.columns[0]: draw.number(fk.columns[0], 1, self.size(fk.parent))
            for fk in table.foreign_keys
        }
        columns = {
            table.columns[0]: col("id"),
            **fk_columns,
            **_NON_KEY_COLUMN_GENERATORS[table](draw),
        }
        return table.conform(
            self.spark.range(1, self.size(table) + 1).withColumns(columns)
        )


@dataclass(frozen=True)
class _RandomColumnGenerator:
    """Generates uniformly distributed columns for one table. Different names produce independent values."""

    seed: str
    last_day: date

    def number(self, name: str, low: int, high: int) -> Column:
        return (
            pmod(xxhash64(lit(f"{self.seed}/{name}"), "id"), lit(high - low + 1)) + low
        )

    def one_of(self, name: str, values: Sequence[str]) -> Column:
        choices = split(lit(",".join(values)), ",")
        return get(choices, self.number(name, 0, len(values) - 1).cast("int"))

    def word(self, name: str, num_syllables: int = 2) -> Column:
        return concat(
            *(self.one_of(f"{name}/{i}", _SYLLABLES) for i in range(num_syllables))
        )

    def phrase(self, name: str, num_words: int) -> Column:
        return initcap(
            concat_ws(" ", *(self.word(f"{name}/{i}") for i in range(num_words)))
        )

    def day(self, name: str, start_date: date = _FIRST_DAY) -> Column:
        return date_add(
            lit(start_date),
            self.number(name, 0, (self.last_day - start_date).days).cast("int"),
        )

    def clock_time(self, name: str) -> Column:
        parts = (
            self.number(f"{name}/{unit}", 0, high)
            for unit, high in (("hour", 23), ("minute", 59), ("second", 59))
        )
        return format_string("%02d:%02d:%02d", *parts)


def _generate_user_columns(draw: _RandomColumnGenerator) -> dict[str, Column]:
    username = concat(draw.word("username", 3), "id")
    return {
        "username": username,
        "email": format_string("%s@%s.example", username, draw.word("email")),
        "password": concat(lit("dummy-"), draw.word("password", 4)),
    }


def _generate_artist_columns(draw: _RandomColumnGenerator) -> dict[str, Column]:
    return {"name": draw.phrase("name", 2), "genre": draw.one_of("genre", _GENRES)}


def _generate_album_columns(draw: _RandomColumnGenerator) -> dict[str, Column]:
    return {
        "title": draw.phrase("title", 3),
        "genre": draw.one_of("genre", _GENRES),
        "releasedate": draw.day("date"),
    }


def _generate_track_columns(draw: _RandomColumnGenerator) -> dict[str, Column]:
    return {
        "title": draw.phrase("title", 2),
        "playcount": draw.number("playcount", 1, 10**9),
        "duration": draw.clock_time("duration"),
        "releasedate": draw.day("date"),
    }


def _generate_playlist_columns(draw: _RandomColumnGenerator) -> dict[str, Column]:
    return {"title": draw.phrase("title", 2), "creationdate": draw.day("date")}


def _generate_like_columns(_: _RandomColumnGenerator) -> dict[str, Column]:
    """Return no columns, since likes have only key columns. Duplicate (user, track) pairs are possible."""
    return {}


def _generate_premium_feature_columns(
    draw: _RandomColumnGenerator,
) -> dict[str, Column]:
    return {"name": draw.word("name", 3)}


def _generate_plan_columns(draw: _RandomColumnGenerator) -> dict[str, Column]:
    plan_id = col("id").cast("int")
    return {
        "name": element_at(lit(list(_PLAN_PRICES)), plan_id),
        "price": element_at(lit(list(_PLAN_PRICES.values())), plan_id),
        "description": draw.phrase("description", 4),
    }


def _generate_payment_columns(draw: _RandomColumnGenerator) -> dict[str, Column]:
    """Generate payment columns, excluding the free plan."""
    return {
        "amount": draw.number("amount", 1, 77) * 25,
        "date": draw.day("date"),
        "subscription_plan_id": draw.number("plan", 2, len(_PLAN_PRICES)),
        "method": draw.one_of("method", _PAYMENT_METHODS),
    }


def _plays(draw: _RandomColumnGenerator) -> dict[str, Column]:
    play_date = draw.day("date", draw.last_day - timedelta(_PLAY_HISTORY_DAYS))
    received_at = concat_ws(" ", play_date, draw.clock_time("arrival"))
    return {
        "playdate": play_date,
        "playcount": draw.number("playcount", 1, 3),
        "received_at": received_at,
    }


_NON_KEY_COLUMN_GENERATORS = {
    USERS: _generate_user_columns,
    ARTISTS: _generate_artist_columns,
    ALBUMS: _generate_album_columns,
    TRACKS: _generate_track_columns,
    PLAYLISTS: _generate_playlist_columns,
    LIKES: _generate_like_columns,
    PREMIUM_FEATURES: _generate_premium_feature_columns,
    PLANS: _generate_plan_columns,
    PAYMENTS: _generate_payment_columns,
    PLAYS: _plays,
}
