"""Allocate ids for rows inserted by routines, since the tables have no sequences of their own."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when, zeroifnull

from soundmart.operators.ordering import OrderedScan
from soundmart.routines.names import (
    ADD_LIKE,
    CREATE_ALBUM,
    CREATE_ARTIST,
    CREATE_PLAYLIST,
    PROCESS_PAYMENT,
)
from soundmart.schema import Table
from soundmart.tables import ALBUMS, ARTISTS, LIKES, PAYMENTS, PLAYLISTS

INSERT_TARGETS = {
    ADD_LIKE: LIKES,
    PROCESS_PAYMENT: PAYMENTS,
    CREATE_ALBUM: ALBUMS,
    CREATE_ARTIST: ARTISTS,
    CREATE_PLAYLIST: PLAYLISTS,
}


def max_key(df: DataFrame, table: Table) -> Column:
    """Return a scalar subquery for the maximum of the table's key in `df`, or 0 if there are no rows."""
    return df.agg(zeroifnull(F.max(*table.key))).scalar()


def value_for_routine(values: Mapping[str, Column | str]) -> Column:
    """Return the value mapped to each call's routine, or null if there is none."""
    routine = col("routine")
    return coalesce(*(when(routine == name, value) for name, value in values.items()))


def assign_ids(
    calls: DataFrame, last_ids: Mapping[str, Column], scan: OrderedScan, id_col: str
) -> DataFrame:
    """Add `id_col` with gapless ids in call order, continuing from each routine's last id. Other routines get null."""
    return scan.number(calls, ["routine"], id_col).withColumn(
        id_col, value_for_routine(last_ids) + col(id_col)
    )
