"""Audit the primary and foreign keys of stored tables, including composite keys."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct

from soundmart.functions.aggregates import sum_or_zero
from soundmart.functions.nulls import any_null
from soundmart.functions.text import key_text
from soundmart.operators.integrity import find_key_violations, find_orphan_keys
from soundmart.operators.joins import union_all
from soundmart.schema import BIGINT, TEXT, Table
from soundmart.sources.publication import ParquetPublisher
from soundmart.tables import (
    DELIVERED_TABLES,
    DIM_USER,
    DIMENSIONS,
    FACT_PLAYS,
    FACT_STREAMING,
    FACT_SUBSCRIPTION,
    SUBSCRIPTIONS,
)

_CONSTRAINT_COLUMNS = {"table_name": TEXT, "kind": TEXT, "key_columns": TEXT}
KEY_FINDINGS = Table(
    "key_findings", {**_CONSTRAINT_COLUMNS, "key_text": TEXT, "row_count": BIGINT}
)


@dataclass(frozen=True)
class Constraint:
    """A primary key on `columns` or, if `parent` is set, a foreign key that references the parent's primary key."""

    table: Table
    columns: tuple[str, ...]
    parent: Constraint | None = None

    def labels(self) -> list[Column]:
        """Return the literal columns that identify this constraint in a report."""
        values = (
            self.table.name,
            "foreign" if self.parent else "primary",
            ",".join(self.columns),
        )
        return [
            lit(value).alias(name) for name, value in zip(_CONSTRAINT_COLUMNS, values)
        ]


def _foreign_key_constraints(tables: Iterable[Table]) -> list[Constraint]:
    return [
        Constraint(
            table,
            foreign_key.columns,
            Constraint(foreign_key.parent, foreign_key.parent.key),
        )
        for table in tables
        for foreign_key in table.foreign_keys
    ]


# Loads match a user's row on the start date only, but its primary key includes the full validity period.
_USER_PERIOD_KEY = Constraint(DIM_USER, ("userid", "startdate", "enddate", "iscurrent"))

WAREHOUSE_KEYS = (
    _USER_PERIOD_KEY,
    *(
        Constraint(table, table.key)
        for table in (*DELIVERED_TABLES, *DIMENSIONS)
        if table is not DIM_USER
    ),
    *_foreign_key_constraints(
        (
            *DELIVERED_TABLES,
            SUBSCRIPTIONS,
            FACT_STREAMING,
            FACT_SUBSCRIPTION,
            FACT_PLAYS,
        )
    ),
    Constraint(FACT_SUBSCRIPTION, _USER_PERIOD_KEY.columns, _USER_PERIOD_KEY),
)


def audit_keys(
    table_dfs: Mapping[Table, DataFrame],
    output: ParquetPublisher,
    constraints: Sequence[Constraint] = WAREHOUSE_KEYS,
) -> DataFrame:
    """Write each violating key value with its row count, and summarize every constraint covered by `table_dfs`.

    Each summary row has the table's `row_count`, `null_rows` (rows with a null key column) and `bad_rows` (rows with
    a null or duplicate primary key, or a fully non-null foreign key with no matching parent).
    """
    applicable = [
        key
        for key in constraints
        if key.table in table_dfs and (key.parent or key).table in table_dfs
    ]
    if not applicable:
        raise ValueError("None of the tables with a key is stored")
    with output.release() as staging:
        staging.write(
            KEY_FINDINGS,
            union_all(_find_violations(table_dfs, key) for key in applicable),
        )

    violations = output.read(KEY_FINDINGS).select(
        *_CONSTRAINT_COLUMNS, col("row_count").alias("bad_rows")
    )
    tables = dict.fromkeys(key.table for key in applicable)
    table_stats = (
        _sizes(table_dfs[table], [key for key in applicable if key.table is table])
        for table in tables
    )
    counts = (
        sum_or_zero(name).alias(name) for name in ("row_count", "null_rows", "bad_rows")
    )
    return (
        union_all([violations, *table_stats])
        .groupBy(*_CONSTRAINT_COLUMNS)
        .agg(*counts)
        .orderBy(*_CONSTRAINT_COLUMNS)
    )


def _find_violations(
    table_dfs: Mapping[Table, DataFrame], key: Constraint
) -> DataFrame:
    if key.parent:
        join_keys = dict(zip(key.columns, key.parent.columns, strict=True))
        violations = find_orphan_keys(
            table_dfs[key.table], table_dfs[key.parent.table], join_keys
        )
    else:
        violations = find_key_violations(table_dfs[key.table], key.columns)
    return violations.select(
        *key.labels(), key_text(key.columns).alias("key_text"), "row_count"
    )


def _sizes(df: DataFrame, keys: Sequence[Constraint]) -> DataFrame:
    """Compute `row_count` and `null_rows` for all keys of a table in a single scan."""
    key_stats = (
        struct(
            *key.labels(),
            count("*").alias("row_count"),
            count_if(any_null(key.columns)).alias("null_rows"),
        )
        for key in keys
    )
    return df.agg(array(*key_stats).alias("sizes")).select(inline("sizes"))
