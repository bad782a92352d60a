"""Routines that add and remove likes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, isnotnull, isnull, when

from soundmart.functions.nulls import all_not_null
from soundmart.operators.integrity import flag_orphans
from soundmart.operators.joins import lookup
from soundmart.operators.skew import HotKeys
from soundmart.routines.batch import (
    CallBatch,
    inserted_rows,
    is_call,
    filter_by_outcome,
)
from soundmart.routines.names import (
    ADD_LIKE,
    ALREADY_LIKED,
    DELETED,
    INSERTED,
    NO_LIKE,
    REJECTED,
    REMOVE_LIKE,
)
from soundmart.scratch import staged
from soundmart.sources.base import read_parents
from soundmart.tables import LIKES

ROUTINES = (ADD_LIKE, REMOVE_LIKE)

_PAIR = ["userid", "trackid"]


def apply_calls(batch: CallBatch) -> None:
    """Apply a batch of add and remove calls to the likes table.

    An add inserts a like unless its (userid, trackid) pair already exists or references a missing user or track.
    A remove deletes every like for the pair. A pair containing a null never matches, so it is never treated as a
    duplicate and never deleted.
    """
    likes = batch.tables.read(LIKES)
    with staged(_enrich_calls(batch, likes)) as calls:
        outcomes = batch.record(_resolve_outcomes(batch, calls))
    if not batch.has(REMOVE_LIKE):
        batch.tables.append(LIKES, inserted_rows(outcomes, ADD_LIKE))
        return

    removals = (
        filter_by_outcome(outcomes, REMOVE_LIKE, DELETED)
        .groupBy(_PAIR)
        .agg(F.max("seq").alias("removed_by"))
    )
    effective_outcomes = lookup(outcomes, removals, _PAIR).filter(
        "removed_by IS NULL OR removed_by < seq"
    )
    retained_likes = lookup(likes, removals, _PAIR, "anti", spread_by="likeid")
    batch.tables.replace(
        LIKES, retained_likes.union(inserted_rows(effective_outcomes, ADD_LIKE))
    )


def _enrich_calls(batch: CallBatch, likes: DataFrame) -> DataFrame:
    """Return the calls with their assigned ids, their pair's existing like count (`stored`) and an `orphan` flag."""
    hot_keys = HotKeys(batch.calls, _PAIR, *_PAIR, spread_by="seq")
    calls = lookup(
        batch.calls_with_ids(),
        likes.groupBy(_PAIR).agg(count("*").alias("stored")),
        _PAIR,
        spread_by=hot_keys,
    )
    return flag_orphans(
        calls,
        read_parents(batch.tables, LIKES) if batch.has(ADD_LIKE) else {},
        "orphan",
        hot_keys,
    )


def _resolve_outcomes(batch: CallBatch, calls: DataFrame) -> DataFrame:
    """Derive each call's outcome from the latest preceding add and remove for its pair, regardless of their outcomes.

    Existing likes remain until the first remove. After that, the pair has one like if its latest call was a valid add.
    """
    is_add = is_call(ADD_LIKE)
    is_remove = is_call(REMOVE_LIKE)
    seq = col("seq")
    calls = batch.scan.max_before(
        calls, _PAIR, last_add=when(is_add, seq), last_removal=when(is_remove, seq)
    )

    is_orphan = col("orphan")
    previous_is_add = col("last_add") == greatest("last_add", "last_removal")
    like_count = (
        when(isnotnull("stored") & isnull("last_removal"), col("stored"))
        .when(previous_is_add & all_not_null(_PAIR) & ~is_orphan, 1)
        .otherwise(0)
    )
    outcome = (
        when(is_remove, when(like_count > 0, DELETED).otherwise(NO_LIKE))
        .when(like_count > 0, ALREADY_LIKED)
        .when(is_orphan, REJECTED)
        .otherwise(INSERTED)
    )
    return calls.withColumns(
        {"outcome": outcome, "rows_deleted": when(is_remove, like_count)}
    )
