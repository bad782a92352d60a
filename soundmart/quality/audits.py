"""Report domain, key and foreign key constraint violations. Valid tables produce no rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    broadcast,
    coalesce,
    col,
    lit,
    posexplode_outer,
    when,
)

from soundmart.functions.csv_text import split_fields, validation_error
from soundmart.functions.text import key_text
from soundmart.operators.integrity import find_key_violations, find_orphan_keys
from soundmart.operators.joins import lookup, union_all, drop_nulls
from soundmart.schema import INT, TEXT, ForeignKey, Table
from soundmart.sources.base import Source

# One row per declared column: its table's field count (`width`), its position (`place`) and its domain index.
_LAYOUT = Table(
    "layout",
    {
        "table_name": TEXT,
        "width": INT,
        "place": INT,
        "column_name": TEXT,
        "domain": INT,
    },
)


def check_domains(records: DataFrame, tables: Sequence[Table]) -> DataFrame:
    """Return CSV fields that violate their column's type, range or length, checking all tables in one pass.

    Records that are malformed or have the wrong field count cannot be mapped to columns and are skipped.
    """
    domains = list(
        dict.fromkeys(domain for table in tables for domain in table.domains.values())
    )
    layout = [
        (table.name, len(table.domains), position, name, domains.index(domain))
        for table in tables
        for position, (name, domain) in enumerate(table.domains.items())
    ]
    parsed = records.withColumn("fields", split_fields(col("record_text"))).withColumn(
        "width", array_size("fields")
    )
    fields = parsed.select(
        "record_id",
        "table_name",
        "width",
        posexplode_outer("fields").alias("place", "value"),
    )
    mapped_fields = lookup(
        fields,
        broadcast(_LAYOUT.of(records.sparkSession, layout)),
        ["table_name", "width", "place"],
    )

    def validate_domain(index: int) -> Column:
        return when(
            col("domain") == index, validation_error(col("value"), domains[index])
        )

    error = coalesce(*map(validate_domain, range(len(domains)))).alias("problem")
    return drop_nulls(
        mapped_fields.select("record_id", "table_name", "column_name", error, "value"),
        "problem",
    )


def check_primary_keys(
    source: Source, keys: Mapping[Table, Sequence[str]]
) -> DataFrame:
    """Return the null or duplicate values of the given keys, formatted as a pipe-delimited `key_text`."""

    def find_violations(table: Table, key: Sequence[str]) -> DataFrame:
        return find_key_violations(source.read(table), key).select(
            lit(table.name).alias("table_name"),
            key_text(key).alias("key_text"),
            "problem",
            "row_count",
        )

    return union_all(find_violations(table, key) for table, key in keys.items())


def check_foreign_keys(source: Source, tables: Iterable[Table]) -> DataFrame:
    """Return each single-column foreign key value that is missing from its parent table, with its row count."""

    def find_violations(table: Table, foreign_key: ForeignKey) -> DataFrame:
        (column,) = foreign_key.columns
        return find_orphan_keys(
            source.read(table), source.read(foreign_key.parent), foreign_key.on
        ).select(
            lit(table.name).alias("child_table"),
            lit(column).alias("child_column"),
            col(column).alias("missing_id"),
            "row_count",
        )

    return union_all(
        find_violations(table, foreign_key)
        for table in tables
        for foreign_key in table.foreign_keys
    )
