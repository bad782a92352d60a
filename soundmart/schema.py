"""Classes for defining table schemas: column types, keys and file layout."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit


@dataclass(frozen=True)
class Domain:
    """A column's Spark SQL type, with an optional maximum length or clock-time constraint."""

    sql_type: str
    max_length: int | None = None
    is_clock: bool = False


BIGINT = Domain("bigint")
INT = Domain("int")
BOOLEAN = Domain("boolean")
DATE = Domain("date")
TIMESTAMP = Domain("timestamp_ntz")
MONEY = Domain("decimal(10,2)")
MONEY_TOTAL = Domain("decimal(20,2)")
TEXT = Domain("string")
TEXT_50 = Domain("string", max_length=50)
TEXT_255 = Domain("string", max_length=255)
CLOCK = Domain("string", is_clock=True)


@dataclass(frozen=True)
class ForeignKey:
    """Columns that must match the primary key of `parent`, unless any of them is null."""

    columns: tuple[str, ...]
    parent: Table

    @property
    def on(self) -> dict[str, str]:
        """The join keys, mapping each foreign key column to its parent column."""
        return dict(zip(self.columns, self.parent.key, strict=True))


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition.

    `required` lists the non-nullable columns other than the primary key. `partition_by` lists the partition columns.
    `sort_by` sorts rows within each file so that Parquet statistics can be used for data skipping.
    `cluster_by` lists columns by which incoming rows are roughly ordered; compaction must preserve that order.
    """

    name: str
    domains: Mapping[str, Domain]
    key: tuple[str, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    required: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    cluster_by: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        """The column names, in schema order."""
        return list(self.domains)

    @property
    def ddl(self) -> str:
        """The schema as a Spark DDL string."""
        return ", ".join(
            f"`{name}` {domain.sql_type}" for name, domain in self.domains.items()
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the table's columns from `df` by name, in schema order, and cast them to their declared types."""
        return df.selectExpr(
            *(
                f"CAST(`{name}` AS {domain.sql_type}) `{name}`"
                for name, domain in self.domains.items()
            )
        )

    def padded(self, df: DataFrame) -> DataFrame:
        """Conform `df` to the schema, filling missing columns with nulls."""
        missing_columns = set(self.domains).difference(df.columns)
        return self.conform(
            df.withColumns(dict.fromkeys(sorted(missing_columns), lit(None)))
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with this schema, built so that the optimizer can eliminate joins against it."""
        return self.padded(spark.range(0)).limit(0)

    def of(self, spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
        """Create a small DataFrame, such as a load's row counts, from Python tuples in column order."""
        if not rows:
            return self.empty(spark)
        columns = dict(
            zip(self.columns, map(list, zip(*rows, strict=True)), strict=True)
        )
        return spark.createDataFrame(pyarrow.table(columns), self.ddl)

    def quarantine(self, domains: Mapping[str, Domain] | None = None) -> Table:
        """Return the quarantine table for rejected rows: this table's columns (or `domains`) plus a `reason`."""
        return Table(
            f"{self.name}_quarantine", {**(domains or self.domains), "reason": TEXT_50}
        )
