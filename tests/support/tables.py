"""Helpers for building small test DataFrames and Parquet tables from Python rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from pathlib import Path

import pyarrow
import pyarrow.parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from soundmart.schema import Table
from soundmart.sources.snapshot import Snapshot
from soundmart.sources.store import TableStore

Rows = Sequence[tuple]

_ARROW_TYPES = {
    "bigint": pyarrow.int64(),
    "int": pyarrow.int32(),
    "string": pyarrow.string(),
    "date": pyarrow.date32(),
    "timestamp_ntz": pyarrow.timestamp("us"),
    "decimal(10,2)": pyarrow.decimal128(10, 2),
    "decimal(16,4)": pyarrow.decimal128(16, 4),
}


def create_dataframe(spark: SparkSession, rows: Rows, ddl: str) -> DataFrame:
    return spark.createDataFrame(
        _to_arrow_table(rows, to_arrow_schema(StructType.fromDDL(ddl))), ddl
    )


def add_file(snapshot_dir: Path, table: Table, rows: Rows) -> None:
    """Append the rows to a snapshot table as a new Parquet part file."""
    table_dir = snapshot_dir / f"{table.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    schema = pyarrow.schema(
        {name: _ARROW_TYPES[domain.sql_type] for name, domain in table.domains.items()}
    )
    pyarrow.parquet.write_table(
        _to_arrow_table(rows, schema),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def write_snapshot(snapshot_dir: Path, tables: Mapping[Table, Rows]) -> str:
    for table, rows in tables.items():
        add_file(snapshot_dir, table, rows)
    return str(snapshot_dir)


def create_store(
    spark: SparkSession, base_dir: Path, tables: Mapping[Table, Rows]
) -> TableStore:
    """Create a store under `base_dir`, seeded with the given rows."""
    store = TableStore(spark, str(base_dir / "store"))
    store.attach(Snapshot(spark, write_snapshot(base_dir / "start", tables)), *tables)
    return store


def _to_arrow_table(rows: Rows, schema: pyarrow.Schema) -> pyarrow.Table:
    return pyarrow.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
