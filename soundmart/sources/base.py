"""Source and target interfaces used by the jobs."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from soundmart.operators.joins import union_all
from soundmart.schema import ForeignKey, Table


class Source(Protocol):
    """A data source that reads tables by their definitions."""

    spark: SparkSession

    def has(self, table: Table) -> bool:
        """Return whether the table exists, even if it is empty."""

    def read(self, table: Table) -> DataFrame:
        """Read the table with its declared schema."""


class Target(Source, Protocol):
    """A source that also supports appends."""

    def create_missing(self, *tables: Table) -> None:
        """Create an empty table for each of `tables` that does not exist yet."""

    def append(self, table: Table, df: DataFrame, keep_layout: bool = False) -> object:
        """Append `df`, matching columns by name. `keep_layout` skips the shuffle used to produce larger files."""


class OpenedTables:
    """A source that opens each of the given tables once, so that all steps of a job see the same files."""

    def __init__(self, source: Source, tables: Iterable[Table]):
        self.spark = source.spark
        self.tables = {table: source.read(table) for table in dict.fromkeys(tables)}

    def has(self, table: Table) -> bool:
        """Return whether the table was opened."""
        return table in self.tables

    def read(self, table: Table) -> DataFrame:
        """Return the table as of the time it was opened."""
        return self.tables[table]


def read_parents(source: Source, table: Table) -> dict[ForeignKey, DataFrame]:
    """Read the parent table referenced by each of the table's foreign keys."""
    return {
        foreign_key: source.read(foreign_key.parent)
        for foreign_key in table.foreign_keys
    }


def count_rows_by_table(source: Source, tables: Iterable[Table]) -> Counter[str]:
    """Return row counts by table name, computed in a single job."""
    table_names = union_all(
        source.read(table).select(lit(table.name).alias("name")) for table in tables
    )
    return Counter(dict(table_names.groupBy("name").count().collect()))
