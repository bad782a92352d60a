"""Order-insensitive comparison of results with each other and with DuckDB."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow
import pytest
from pyspark.sql import DataFrame


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter[tuple]:
    """Return the rows as a multiset for order-insensitive comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def run_sql(snapshot_dir: str, sql: str) -> pyarrow.Table:
    """Run a query in DuckDB with the snapshot's tables registered as views."""
    with duckdb.connect() as connection:
        for path in Path(snapshot_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def fetch_sql_rows(snapshot_dir: str, sql: str) -> list[tuple]:
    return _to_tuples(run_sql(snapshot_dir, sql))


def assert_matches_sql(result_df: DataFrame, snapshot_dir: str, sql: str) -> None:
    """Assert that columns, types and rows match the DuckDB result, within floating-point tolerance."""
    actual = result_df.toArrow()
    expected = run_sql(snapshot_dir, sql)
    columns, expected_columns = (
        [(field.name, field.type) for field in table.schema]
        for table in (actual, expected)
    )
    assert columns == expected_columns, f"{columns} != {expected_columns}"
    rows, expected_rows = (
        sorted(_to_tuples(table), key=_non_float_key) for table in (actual, expected)
    )
    for row, expected_row in zip(rows, expected_rows):
        approx_row = tuple(
            pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            for value in expected_row
        )
        assert row == approx_row, f"{row} != {expected_row}"
    assert len(rows) == len(
        expected_rows
    ), f"{len(rows)} rows instead of {len(expected_rows)}"


def _to_tuples(table: pyarrow.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def _non_float_key(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float)])
