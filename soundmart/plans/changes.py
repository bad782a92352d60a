"""Change data feed of the rows inserted, updated or deleted since an export."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    equal_null,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from soundmart.functions.durations import duration_seconds
from soundmart.operators.joins import union_all, drop_nulls
from soundmart.operators.sizing import aggregate_in_tasks, estimate_num_tasks
from soundmart.quality.records import Deliveries, parse_records
from soundmart.schema import TEXT, Table
from soundmart.session import run_concurrently
from soundmart.sources.base import Source
from soundmart.sources.publication import ParquetPublisher

_SIDES = ("old", "new")

# Including its values and file path, a record uses about as much memory as this many narrow rows.
_ROWS_PER_RECORD = 3


def change_table(table: Table) -> Table:
    """Return the change feed schema: the key, `change` type, `changed_columns` for updates, and old and new values."""
    value_domains = {
        f"{side}_{name}": table.domains[name]
        for side in _SIDES
        for name in _value_columns(table)
    }
    key_domains = {name: table.domains[name] for name in table.key}
    return Table(
        f"{table.name}_changes",
        {**key_domains, "change": TEXT, "changed_columns": TEXT, **value_domains},
        key=table.key,
    )


def publish_changes(
    export: Deliveries,
    source: Source,
    output: ParquetPublisher,
    tables: Sequence[Table],
) -> DataFrame:
    """Overwrite each table's feed with its changes since the export, and return them by `table_name` and `id`.

    The old snapshot contains all valid records with a non-null key, even from corrupt files. Duplicate keys resolve to
    the last record by file name and record id. Values are compared after parsing, so format differences are ignored.
    """

    def write_changes(draft: ParquetPublisher, table: Table) -> None:
        old_df = (
            _parse_exported_rows(export[table], table)
            if table in export
            else table.empty(source.spark)
        )
        draft.write(
            change_table(table), diff_snapshots(old_df, source.read(table), table)
        )

    with output.release() as draft:
        run_concurrently(
            source.spark,
            {table: partial(write_changes, draft, table) for table in tables},
        )
    return union_all(
        output.read(change_table(table)).select(
            lit(table.name).alias("table_name"),
            col(*table.key).alias("id"),
            "change",
            "changed_columns",
        )
        for table in tables
    )


def diff_snapshots(old_df: DataFrame, new_df: DataFrame, table: Table) -> DataFrame:
    """Compare two snapshots using null-safe equality and return the differences as `change_table` rows."""
    key_cols = list(table.key)
    value_cols = _value_columns(table)
    before, after = (
        df.select(*key_cols, struct(*value_cols).alias(side))
        for side, df in zip(_SIDES, (old_df, new_df))
    )

    def has_changed(name: str) -> Column:
        normalize = duration_seconds if table.domains[name].is_clock else col
        return ~equal_null(*(normalize(f"{side}.{name}") for side in _SIDES))

    changed_cols = concat_ws(
        ",", *(when(has_changed(name), name) for name in value_cols)
    )
    change_type = (
        when(isnull("old"), "inserted")
        .when(isnull("new"), "deleted")
        .when(changed_cols != "", "updated")
    )
    changed_df = drop_nulls(
        before.join(after, key_cols, "full").withColumn("change", change_type), "change"
    )
    return changed_df.select(
        *key_cols,
        "change",
        when(col("change") == "updated", changed_cols).alias("changed_columns"),
        *(
            col(f"{side}.{name}").alias(f"{side}_{name}")
            for side in _SIDES
            for name in value_cols
        ),
    )


def _parse_exported_rows(records: DataFrame, table: Table) -> DataFrame:
    parsed_df = drop_nulls(parse_records(records, table), *table.key)
    packed_df = parsed_df.withColumns(
        {"last": struct(*table.columns), "place": struct("file_name", "record_id")}
    )
    agg_exprs = [max_by("last", "place").alias("last"), F.max("place").alias("place")]
    num_tasks = estimate_num_tasks(
        records.sparkSession, records.count() * _ROWS_PER_RECORD
    )
    return aggregate_in_tasks(
        packed_df, table.key, agg_exprs, num_tasks, "place"
    ).select(*table.key, *(f"last.{name}" for name in _value_columns(table)))


def _value_columns(table: Table) -> list[str]:
    return [name for name in table.columns if name not in table.key]
