"""A read-only snapshot of the service's data: a folder with one `<table>.parquet` file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from soundmart.schema import Table
from soundmart.session import shuffle_partitions
from soundmart.sources.files import HadoopPath

# Input bytes per shuffle partition in each micro-batch when a stream processes a backlog.
_BATCH_BYTES_PER_PARTITION = 128 * 2**20

# By default, Spark ignores files modified over a week before the newest file, which could skip late-arriving files.
_MAX_FILE_AGE = "36500d"


class Snapshot:
    """Reads tables using their declared schemas. Reading a missing table raises an error."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder)

    def path(self, table: Table) -> str:
        """Return the path of the table's file or folder."""
        return f"{self.folder}/{table.name}.parquet"

    def has(self, table: Table) -> bool:
        """Return whether the snapshot contains the table."""
        return HadoopPath(self.spark, self.path(table)).exists()

    def read(self, table: Table) -> DataFrame:
        """Read the table's current files."""
        return self.spark.read.schema(table.ddl).parquet(self.path(table))

    def stream(self, table: Table) -> DataFrame:
        """Read the table as a stream of existing and newly arriving files."""
        if not self.has(table):
            raise FileNotFoundError(self.path(table))
        batch_bytes = _BATCH_BYTES_PER_PARTITION * shuffle_partitions(self.spark)
        reader = self.spark.readStream.schema(table.ddl).options(
            maxBytesPerTrigger=batch_bytes, maxFileAge=_MAX_FILE_AGE
        )
        # The file source requires a folder or a glob; a glob also matches single-file tables.
        return reader.parquet(f"{self.folder}/{{{table.name}.parquet}}")


def read_tables(spark: SparkSession, folder: str, *tables: Table) -> list[DataFrame]:
    """Read the given tables from the snapshot in `folder`."""
    snapshot = Snapshot(spark, folder)
    return [snapshot.read(table) for table in tables]
