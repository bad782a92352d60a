"""Publish tables for downstream consumers. `<root>/<table>` contains only the table's latest version.

A release is staged under `_drafts` and moved into place once all its tables are written. Replaced versions are
archived under `_earlier`; retention is handled externally.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession

from soundmart.schema import Table
from soundmart.sources.files import HadoopPath, generate_folder_name
from soundmart.sources.store import TableStore


class ParquetPublisher:
    """Publishes each table as a Parquet folder under a common root. Supports one writing application at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = HadoopPath(spark, str(root)).uri

    def path(self, table: Table) -> str:
        """Return the path of the table's folder."""
        return f"{self.root}/{table.name}"

    def exists(self) -> bool:
        """Return whether a release has been published under this root."""
        return self._at("_earlier").exists()

    def has(self, table: Table) -> bool:
        """Return whether the table has been written."""
        return self._at(table.name).exists()

    def read(self, table: Table) -> DataFrame:
        """Read the table's current files. Raises if the table is missing."""
        return self._load(self.spark.read.schema(table.ddl), self.path(table))

    def write(self, table: Table, df: DataFrame) -> DataFrame:
        """Write a table that does not exist yet and read it back."""
        self._save(table.conform(df).write, self.path(table))
        return self.read(table)

    @contextmanager
    def release(self) -> Iterator[ParquetPublisher]:
        """Yield an empty staging publisher whose tables replace those of the same name on successful exit.

        Where renames are atomic, as on HDFS, readers never see a partially written folder. A failure during the final
        renames can leave some tables stale and one missing until the next release.
        """
        if TableStore(self.spark, self.root).exists():
            raise ValueError(
                f"{self.root} is a table store, whose folders may not be replaced"
            )
        release_id = generate_folder_name()
        staging_folder = self._at(f"_drafts/{release_id}")
        archive_folder = self._at(f"_earlier/{release_id}")
        staging_folder.create_folder()
        yield type(self)(self.spark, staging_folder.uri)
        archive_folder.create_folder()
        for name in staging_folder.names():
            if self._at(name).exists():
                self._at(name).move_to(self._at(f"_earlier/{release_id}/{name}"))
            self._at(f"_drafts/{release_id}/{name}").move_to(self._at(name))

    def _load(self, reader: DataFrameReader, path: str) -> DataFrame:
        return reader.parquet(path)

    def _save(self, writer: DataFrameWriter, path: str) -> None:
        writer.parquet(path)

    def _at(self, relative_path: str) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.root}/{relative_path}")
