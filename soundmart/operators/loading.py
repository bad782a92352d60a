"""Idempotent insert-only loads: a row is appended only if its key is new.

In a checked load, `classify_rows` assigns each incoming row an outcome and `screened` stages and counts the results.
Only then are accepted rows appended and rejected rows quarantined.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_list,
    count_if,
    lit,
    when,
)

from soundmart.functions.aggregates import max_columns, sum_columns
from soundmart.functions.nulls import any_null
from soundmart.operators.integrity import flag_orphans, find_key_violations
from soundmart.operators.joins import flag_matches, lookup, union_all
from soundmart.operators.sizing import aggregate_in_tasks, estimate_num_tasks
from soundmart.operators.skew import HotKeys
from soundmart.schema import DATE, ForeignKey, Table
from soundmart.scratch import COMPACT_CODEC, staged
from soundmart.session import run_concurrently
from soundmart.sources.base import Target, read_parents

# Possible outcomes for an incoming row, in order of precedence.
NULL_KEY = "null_key"
ALREADY_STORED = "already_stored"
MISSING_VALUE = "missing_value"
REPEATED_KEY = "repeated_key"
ORPHAN = "orphan"
INSERTED = "inserted"


class ConstraintViolation(ValueError):
    """Raised when a strict load rejects rows. The target table is left unchanged."""


def append_new_keys(
    target: Target, table: Table, batch: DataFrame, key: Sequence[str]
) -> int:
    """Append batch rows whose `key` is not in the table and return their count. Key comparison is null-safe.

    Existing rows are never updated, and the batch is not deduplicated. A missing table is treated as empty, and no
    file is added when there are no new rows.
    """
    target.create_missing(table)
    with staged(_filter_new_keys(target, table, batch, key)) as new_rows:
        if count := new_rows.count():
            target.append(table, new_rows)
        return count


def load_checked(
    target: Target,
    table: Table,
    rows: DataFrame,
    quarantine: Table | None = None,
    strict: bool = False,
    row_id: str | None = None,
    tasks: int | None = None,
) -> Counter[str]:
    """Append new rows that satisfy the table's constraints and return the row count per outcome.

    Rejected rows go to `quarantine` with a reason. If there are any, a `strict` load raises and appends nothing.
    See `classify_rows` for `row_id` and `tasks`.
    """
    quarantine = quarantine or table.quarantine()
    classified = classify_rows(
        rows, table, target.read(table), read_parents(target, table), row_id, tasks
    )
    with screened(classified, unique=table.key, row_id=row_id) as batch:
        if strict and (rejection_counts := get_rejection_counts(batch.outcomes)):
            set_aside(target, quarantine, batch.refused)
            raise ConstraintViolation(
                f"{table.name} was not loaded: {dict(rejection_counts)}"
            )
        return batch.write(target, table, quarantine)


def classify_rows(
    rows: DataFrame,
    table: Table,
    stored: DataFrame,
    parents: Mapping[ForeignKey, DataFrame],
    row_id: str | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Assign each row an `outcome` independently of the rest of the batch, preserving any outcome already set.

    External input may contain any number of duplicates per key and needs a `row_id` to salt by. Derived rows have
    unique keys, so their join with the stored rows can reuse an earlier shuffle. See `HotKeys` for `tasks`.
    """
    keys = (table.key, *(foreign_key.columns for foreign_key in parents))
    hot_keys = HotKeys(rows, *keys, spread_by=row_id or table.key[0], tasks=tasks)
    rows = flag_orphans(rows, parents, "_orphan", hot_keys)
    flagged = (
        flag_matches(rows, stored, table.key, "_stored", hot_keys)
        if row_id
        else _flag_existing_keys(rows, stored, table)
    )
    outcome = (
        when(any_null(table.key), NULL_KEY)
        .when(col("_stored"), ALREADY_STORED)
        .when(any_null(table.required), MISSING_VALUE)
        .when(col("_orphan"), ORPHAN)
        .otherwise(INSERTED)
    )
    if "outcome" in rows.columns:
        outcome = coalesce("outcome", outcome)
    return flagged.withColumn("outcome", outcome).drop("_stored", "_orphan")


@dataclass(frozen=True)
class ValidatedBatch:
    """Staged rows with an `outcome` column, and the row count per outcome."""

    rows: DataFrame
    outcomes: Counter[str]

    @property
    def accepted(self) -> DataFrame:
        """The rows to insert."""
        return self.rows.filter(col("outcome") == INSERTED)

    @property
    def refused(self) -> DataFrame:
        """The rows to quarantine, with their rejection `reason`."""
        return self.rows.filter(
            ~col("outcome").isin(INSERTED, ALREADY_STORED)
        ).withColumnRenamed("outcome", "reason")

    def write(self, target: Target, table: Table, quarantine: Table) -> Counter[str]:
        """Append accepted rows, quarantine rejected rows, and return the outcome counts."""
        writes = {}
        if self.outcomes[INSERTED]:
            writes[table] = partial(target.append, table, self.accepted)
        if get_rejection_counts(self.outcomes):
            writes[quarantine] = partial(set_aside, target, quarantine, self.refused)
        run_concurrently(target.spark, writes)
        return self.outcomes


@contextmanager
def screened(
    judged: DataFrame, unique: Sequence[str] = (), row_id: str | None = None
) -> Iterator[ValidatedBatch]:
    """Stage classified rows for the `with` block, rejecting all new rows that are duplicated on the `unique` columns.

    Rows that are already stored are counted but not staged. See `classify_rows` for `row_id`.
    """
    is_new = col("outcome") != ALREADY_STORED
    observation = Observation()
    observed = judged.observe(
        observation, count_if(is_new).alias("new"), count_if(~is_new).alias("stored")
    )
    with staged(observed.filter(is_new), compression=COMPACT_CODEC) as rows:
        outcomes = +Counter({ALREADY_STORED: observation.get["stored"]})
        if num_new := observation.get["new"]:
            counts = rows.withColumn("count", lit(1))
            outcomes += collect_outcome_counts(
                _count_outcomes_by_key(counts, num_new, unique, row_id)
                if unique
                else counts
            )
        if outcomes[REPEATED_KEY]:
            with staged(
                find_key_violations(rows.filter(_is_dedup_candidate()), unique)
            ) as duplicate_keys:
                yield ValidatedBatch(
                    _reject_duplicate_keys(rows, duplicate_keys, unique), outcomes
                )
        else:
            yield ValidatedBatch(rows, outcomes)


def collect_outcome_counts(counts: DataFrame) -> Counter[str]:
    """Sum `count` per `outcome` and collect the totals to the driver."""
    return Counter(dict(counts.groupBy("outcome").sum("count").collect()))


def get_rejection_counts(outcomes: Counter[str]) -> Counter[str]:
    """Return the counts for outcomes that send a row to quarantine."""
    return Counter(
        {
            name: count
            for name, count in outcomes.items()
            if name not in (INSERTED, ALREADY_STORED)
        }
    )


def set_aside(target: Target, quarantine: Table, refused: DataFrame) -> None:
    """Quarantine rejected rows, skipping those already quarantined for the same reason."""
    target.create_missing(quarantine)
    target.append(
        quarantine, _filter_new_keys(target, quarantine, refused, quarantine.columns)
    )


def _filter_new_keys(
    target: Target, table: Table, rows: DataFrame, key: Sequence[str]
) -> DataFrame:
    return lookup(
        table.conform(rows),
        target.read(table).select(*key).distinct(),
        key,
        "anti",
        nulls_match=True,
    )


def _flag_existing_keys(batch: DataFrame, stored: DataFrame, table: Table) -> DataFrame:
    """Add the `_stored` flag. (entity, date) keys join on the entity alone, since its number of dates is bounded."""
    entity, *rest = table.key
    if [table.domains[name] for name in rest] != [DATE]:
        return batch.join(
            stored.select(*table.key, lit(True).alias("_stored")),
            list(table.key),
            "left",
        )
    days = stored.groupBy(entity).agg(collect_list(*rest).alias("_days"))
    return (
        batch.join(days, entity, "left")
        .withColumn("_stored", array_contains("_days", col(*rest)))
        .drop("_days")
    )


def _is_dedup_candidate() -> Column:
    return col("outcome").isin(INSERTED, ORPHAN)


def _count_outcomes_by_key(
    rows: DataFrame, num_rows: int, key: Sequence[str], row_id: str | None
) -> DataFrame:
    """Return partial counts per final `outcome`, accounting for duplicate keys. Only the keys are shuffled."""
    candidates = rows.filter(_is_dedup_candidate()).withColumn(
        "_orphan", col("outcome") == ORPHAN
    )
    aggregates = [*sum_columns("count"), *max_columns("_orphan")]
    if row_id:
        by_key = aggregate_in_tasks(
            candidates,
            key,
            aggregates,
            estimate_num_tasks(rows.sparkSession, num_rows),
            row_id,
        )
    else:
        by_key = candidates.groupBy(*key).agg(*aggregates)
    outcome = (
        when(col("count") > 1, REPEATED_KEY)
        .when(col("_orphan"), ORPHAN)
        .otherwise(INSERTED)
    )
    return union_all(
        [by_key.withColumn("outcome", outcome), rows.filter(~_is_dedup_candidate())]
    )


def _reject_duplicate_keys(
    rows: DataFrame, duplicate_keys: DataFrame, key: Sequence[str]
) -> DataFrame:
    flagged = flag_matches(rows, duplicate_keys, key, "_repeated")
    outcome = when(col("_repeated") & _is_dedup_candidate(), REPEATED_KEY).otherwise(
        col("outcome")
    )
    return flagged.withColumn("outcome", outcome).drop("_repeated")
