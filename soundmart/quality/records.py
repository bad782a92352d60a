"""Parse raw CSV records, one unparsed `record_text` per row, into typed rows."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    array_size,
    col,
    get,
    isnotnull,
    isnull,
    lit,
    lower,
    struct,
    when,
)

from soundmart.functions.csv_text import parse_value, split_fields, validation_error
from soundmart.schema import Table
from soundmart.tables import DELIVERED_TABLES

# Raw records keyed by target table.
Deliveries = Mapping[Table, DataFrame]

_LINEAGE_COLUMNS = ("record_id", "file_name", "record_text")


def filter_table_records(records: DataFrame, table: Table) -> DataFrame:
    """Filter a multi-table feed to the records for the given table."""
    return records.filter(col("table_name") == table.name)


def split_by_table(records: DataFrame) -> Deliveries:
    """Split a multi-table feed into one DataFrame per target table."""
    return {table: filter_table_records(records, table) for table in DELIVERED_TABLES}


def parse_records(
    records: DataFrame, table: Table, by_name: bool = False, with_problems: bool = False
) -> DataFrame:
    """Parse each record into lineage columns, a `valid` flag and the table's columns (all null if invalid).

    A record is valid when it is well-formed CSV with the expected field count and every value conforms to its domain.
    Fields map to columns by position or, with `by_name`, case-insensitively by the file's `header_text`. In that case
    the header must include the table's key, missing columns are null, and unknown columns are ignored.

    `with_problems` adds a `problems` array with the `column_name`, `problem` and `value` of each invalid field.
    """
    split = records.withColumn("_fields", split_fields(col("record_text")))
    if by_name:
        split = split.withColumn("_header", F.split(lower("header_text"), ","))
    mapped = split.select(
        *_LINEAGE_COLUMNS,
        (_fields_by_name(table) if by_name else _fields_by_position(table)).alias(
            "_texts"
        ),
    )

    raw_values = {
        name: get("_texts", index) for index, name in enumerate(table.columns)
    }
    typed = mapped.withColumns(
        {
            name: parse_value(raw, table.domains[name])
            for name, raw in raw_values.items()
        }
    )
    field_checks = (isnull(raw) | isnotnull(name) for name, raw in raw_values.items())
    validated = typed.withColumn(
        "valid", reduce(and_, field_checks, isnotnull("_texts"))
    )

    valid = col("valid")
    values = [when(valid, col(name)).alias(name) for name in table.columns]
    error_columns = (
        [when(~valid, _validation_errors(raw_values, table)).alias("problems")]
        if with_problems
        else []
    )
    return validated.select(*_LINEAGE_COLUMNS, valid, *values, *error_columns)


def _validation_errors(raw_values: Mapping[str, Column], table: Table) -> Column:
    def validate_field(name: str) -> Column:
        error = validation_error(raw_values[name], table.domains[name]).alias("problem")
        return struct(
            lit(name).alias("column_name"), error, raw_values[name].alias("value")
        )

    return F.filter(
        array(*map(validate_field, raw_values)),
        lambda field: isnotnull(field["problem"]),
    )


def _fields_by_position(table: Table) -> Column:
    """Return the raw values in table column order, or null if the field count is wrong."""
    return when(array_size("_fields") == len(table.columns), col("_fields"))


def _fields_by_name(table: Table) -> Column:
    """Like `_fields_by_position`, but look up each column's position in the header."""
    key_checks = (array_contains("_header", name) for name in table.key)
    matches_header = reduce(
        and_, key_checks, array_size("_fields") == array_size("_header")
    )
    indices = (
        (array_position("_header", name) - 1).cast("int") for name in table.columns
    )
    return when(matches_header, array(*(get("_fields", index) for index in indices)))
