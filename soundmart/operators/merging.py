"""Upserts: update rows whose key already exists and insert the rest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import equal_null, isnull, struct, when

from soundmart.schema import Table
from soundmart.scratch import materialize
from soundmart.sources.store import Transaction

INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"


def merge(tables: Transaction, table: Table, rows: DataFrame) -> DataFrame:
    """Upsert `rows`, which must have unique keys, and return the inserted and updated rows with their `action`.

    Values are compared with exact, null-safe equality. The table is rewritten only if a stored row has changed.
    """
    key = list(table.key)
    row_struct = struct(*table.columns)
    stored = tables.read(table)
    joined = table.conform(rows).join(
        stored.select(*key, row_struct.alias("_stored")), key, "left"
    )
    action = when(isnull("_stored"), INSERTED).otherwise(UPDATED).alias("action")
    changes = materialize(
        joined.filter(~equal_null(row_struct, "_stored")).select(*table.columns, action)
    )

    actions = {row.action for row in changes.select("action").distinct().collect()}
    if UPDATED in actions:
        tables.replace(
            table, stored.join(changes, key, "anti").unionByName(changes.drop("action"))
        )
    elif actions:
        tables.append(table, changes)
    return changes
