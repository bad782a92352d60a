"""Shared helpers for routine families: the outcome log, id allocation, and inserts, updates and deletes."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, max_by, struct, when

from soundmart.operators.joins import union_all
from soundmart.operators.ordering import OrderedScan
from soundmart.routines.ids import INSERT_TARGETS, assign_ids, max_key
from soundmart.routines.names import DELETED, INSERTED, UPDATED
from soundmart.schema import BIGINT, TEXT, Table
from soundmart.sources.store import Transaction
from soundmart.tables import ROUTINE_CALLS

# Log of every applied call and its arguments. `drawn_id` is the id allocated to an insert call, even if it failed.
CALL_OUTCOMES = Table(
    "call_outcomes",
    {
        **ROUTINE_CALLS.domains,
        "outcome": TEXT,
        "drawn_id": BIGINT,
        "rows_deleted": BIGINT,
    },
    key=("seq",),
)


@dataclass(frozen=True)
class CallBatch:
    """A batch of calls for one routine family, with the set of `routines` they invoke."""

    tables: Transaction
    calls: DataFrame
    routines: frozenset[str]

    @cached_property
    def scan(self) -> OrderedScan:
        """Scan for computing running aggregates in call order."""
        return OrderedScan(self.calls, "seq")

    def has(self, *routines: str) -> bool:
        """Return whether the batch calls any of the given routines."""
        return not self.routines.isdisjoint(routines)

    def needed_by(self, df: DataFrame, *routines: str) -> DataFrame:
        """Return `df` if any of the routines is called, else an empty DataFrame so the optimizer prunes its joins."""
        return df if self.has(*routines) else df.limit(0)

    def calls_with_ids(self) -> DataFrame:
        """Return the calls with a `drawn_id` allocated to each insert call.

        As with a database sequence, a failed call consumes its id and ids are never reused. A call's id is therefore
        independent of other calls' outcomes and of batch boundaries.
        """
        last_ids = {
            routine: self._last_id(routine)
            for routine in INSERT_TARGETS
            if self.has(routine)
        }
        if not last_ids:
            return self.calls.withColumn("drawn_id", lit(None).cast("bigint"))
        return assign_ids(self.calls, last_ids, self.scan, "drawn_id")

    def record(self, outcomes: DataFrame) -> DataFrame:
        """Append resolved calls to the outcome log and return the written rows."""
        return self.tables.append(CALL_OUTCOMES, CALL_OUTCOMES.padded(outcomes))

    def _last_id(self, routine: str) -> Column:
        table = INSERT_TARGETS[routine]
        allocated_ids = (
            self.tables.read(CALL_OUTCOMES).filter(is_call(routine)).select("drawn_id")
        )
        return max_key(
            self.tables.read(table).select(*table.key).union(allocated_ids), table
        )


def is_call(*routines: str) -> Column:
    """Return a predicate matching calls to any of the given routines."""
    return col("routine").isin(*routines)


def filter_by_outcome(outcomes: DataFrame, routine: str, outcome: str) -> DataFrame:
    """Return the routine's calls with the given outcome."""
    return outcomes.filter(is_call(routine) & (col("outcome") == outcome))


def inserted_rows(outcomes: DataFrame, routine: str) -> DataFrame:
    """Return the rows that the routine's successful calls insert into its target table."""
    table = INSERT_TARGETS[routine]
    return (
        filter_by_outcome(outcomes, routine, INSERTED)
        .withColumn(table.key[0], col("drawn_id"))
        .select(table.columns)
    )


def get_latest_updates(
    outcomes: DataFrame, routine: str, key: str, column: str
) -> DataFrame:
    """Return the routine's latest successful update per key: its `new_value`, and its `seq` as `updated_by`."""
    updates = filter_by_outcome(outcomes, routine, UPDATED).groupBy(key)
    return updates.agg(
        max_by(column, "seq").alias("new_value"), F.max("seq").alias("updated_by")
    )


def apply_updates(
    df: DataFrame, outcomes: DataFrame, routine: str, key: str, column: str
) -> DataFrame:
    """Set `column` from the routine's latest successful update per key. The new value may be null."""
    joined = df.join(get_latest_updates(outcomes, routine, key, column), key, "left")
    value = when(isnull("updated_by"), col(column)).otherwise(col("new_value"))
    return joined.withColumn(column, value).select(df.columns)


def apply_deletions(
    df: DataFrame, outcomes: DataFrame, routine: str, key: str
) -> DataFrame:
    """Remove the rows deleted by the routine's successful calls."""
    return df.join(
        filter_by_outcome(outcomes, routine, DELETED).select(key), key, "anti"
    )


def build_row_origins(
    existing: DataFrame,
    insert_calls: DataFrame,
    key: str,
    output_col: str,
    *columns: str,
) -> DataFrame:
    """Return the `key` and an origin struct, `output_col`, for every row that may exist during a batch.

    The struct holds the given columns and `created_by`: the `seq` of the insert call, or null for an existing row.
    """
    created = insert_calls.select(
        col("drawn_id").alias(key), *columns, col("seq").alias("created_by")
    )
    return union_all([existing.select(key, *columns), created]).select(
        key, struct("created_by", *columns).alias(output_col)
    )


def existed_at_call(origin_col: str) -> Column:
    """Check whether a row was created before the call, given its nullable struct from `build_row_origins`."""
    created_by = col(origin_col).created_by
    return isnotnull(origin_col) & (isnull(created_by) | (created_by < col("seq")))
