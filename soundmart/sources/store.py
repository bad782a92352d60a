"""A Parquet table store with atomic multi-table commits.

Spark writes each batch of rows to a new folder, `<root>/<table>/write=<id>`. A numbered JSON manifest in
`<root>/_commits` then lists the folders that make up each table. Readers use the latest manifest, so a job that fails
before committing leaves the tables unchanged. Files are never overwritten or deleted.
"""

from __future__ import annotations

import json
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession

from soundmart.schema import Table
from soundmart.scratch import COMPACT_CODEC, create_scratch_folder
from soundmart.sources.files import HadoopPath, generate_folder_name
from soundmart.sources.snapshot import Snapshot

SMALL_FOLDER_BYTES = 2**30


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer has modified a table that this transaction also modifies."""


@dataclass(frozen=True)
class Commit:
    """Manifest for one version of a store: each table's folders and the last batch ID written by each stream."""

    number: int = 0
    folders: dict[str, list[str]] = field(default_factory=dict)
    batches: dict[str, int] = field(default_factory=dict)


class TableStore:
    """Stores tables under a common root. Supports one writing application at a time; missing tables read as empty."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = HadoopPath(spark, str(root)).uri
        self._known = Commit()
        self._lock = threading.RLock()

    def exists(self) -> bool:
        """Return whether anything has been committed under this root."""
        return self.latest().number > 0

    def has(self, table: Table) -> bool:
        """Return whether the table has been registered or written."""
        return self.begin().has(table)

    def read(self, table: Table) -> DataFrame:
        """Read the table as of the latest commit. Later commits do not affect the result."""
        return self.begin().read(table)

    def append(
        self, table: Table, df: DataFrame, keep_layout: bool = False
    ) -> DataFrame:
        """Append `df` in its own commit, matching columns by name, and return the written rows."""
        with self.transaction() as transaction:
            return transaction.append(table, df, keep_layout)

    def create_missing(self, *tables: Table) -> None:
        """Register any missing tables as empty."""
        with self.transaction() as transaction:
            transaction.create_missing(*tables)

    def attach(self, snapshot: Snapshot, *tables: Table) -> None:
        """Initialize missing tables from a snapshot's files without copying or ever modifying them."""
        with self.transaction() as transaction:
            for table in tables:
                transaction.create(
                    table, HadoopPath(self.spark, snapshot.path(table)).uri
                )

    def begin(self) -> Transaction:
        """Begin a transaction on the current state, isolated from later commits."""
        return Transaction(self, self.latest())

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Yield a transaction and commit it atomically on exit. Nothing is committed if the block raises."""
        transaction = self.begin()
        yield transaction
        if transaction.changed or transaction.batches:
            self._commit(transaction)

    def latest(self) -> Commit:
        """Return the latest commit, using exponential search to avoid listing a long commit log."""
        with self._lock:
            number, step = self._known.number, 1
            while step:
                if self._commit_file(number + step).exists():
                    number, step = number + step, step * 2
                else:
                    step //= 2
            if number > self._known.number:
                self._known = Commit(
                    **json.loads(self._commit_file(number).read_text())
                )
            return self._known

    def added_since(self, table: Table, commit: Commit) -> DataFrame:
        """Return the rows written to the table after `commit`."""
        base_folders = set(commit.folders.get(table.name, []))
        return self.read_folders(
            table,
            [
                folder
                for folder in self.begin().folders(table)
                if folder not in base_folders
            ],
        )

    def paths(self, table: Table) -> list[str]:
        """Return the table's current folder paths, for use by external readers."""
        return [self._resolve(folder) for folder in self.begin().folders(table)]

    def unused_paths(self, table: Table) -> list[str]:
        """Return the folders of superseded versions and uncommitted writes, for external retention cleanup."""
        table_root = HadoopPath(self.spark, self._resolve(table.name))
        all_paths = (
            {f"{table_root.uri}/{name}" for name in table_root.names()}
            if table_root.exists()
            else set()
        )
        return sorted(all_paths.difference(self.paths(table)))

    def compact(
        self,
        table: Table,
        below_bytes: int = SMALL_FOLDER_BYTES,
        keep_first: bool = False,
    ) -> None:
        """Compact folders smaller than `below_bytes` into one with well-sized files. `keep_first` skips the oldest."""
        with self.transaction() as transaction:
            folders = transaction.folders(table)
            candidates = folders[1:] if keep_first else folders
            small_folders = [
                folder
                for folder in candidates
                if HadoopPath(self.spark, self._resolve(folder)).size() < below_bytes
            ]
            if len(small_folders) > 1:
                df = self.read_folders(table, small_folders)
                # The extra columns let range partitioning split a skewed day or month across partitions.
                range_columns = dict.fromkeys(
                    [*table.cluster_by, *(table.key or table.columns)]
                )
                repartitioned = (
                    df.repartitionByRange(*range_columns)
                    if table.cluster_by
                    else df.hint("rebalance")
                )
                transaction.changed[table.name] = [
                    folder for folder in folders if folder not in small_folders
                ]
                transaction.append(table, repartitioned)

    def read_folders(self, table: Table, folders: list[str]) -> DataFrame:
        """Read the table's rows from the given folders."""
        if not folders:
            return table.empty(self.spark)
        reader = self.spark.read.schema(table.ddl)
        paths = [self._resolve(folder) for folder in folders]
        if table.partition_by:
            return (
                reader.option("basePath", self._resolve(table.name))
                .parquet(*paths)
                .select(table.columns)
            )
        return reader.parquet(*paths)

    def write_folder(self, table: Table, df: DataFrame) -> str:
        """Write `df` to a new, uncommitted folder and return its relative path."""
        folder = f"{table.name}/write={generate_folder_name()}"
        df = table.conform(df)
        if table.sort_by:
            df = df.sortWithinPartitions(*table.partition_by, *table.sort_by)
        # Spark chooses broadcast joins by file size, so use stronger compression only for partitioned fact tables.
        compression = COMPACT_CODEC if table.partition_by else None
        df.write.partitionBy(*table.partition_by).parquet(
            self._resolve(folder), compression=compression
        )
        return folder

    def _resolve(self, folder: str) -> str:
        """Return the folder's URI. Managed folders are relative so the store can move; attached ones are full URIs."""
        return folder if ":" in folder else f"{self.root}/{folder}"

    def _commit_file(self, number: int) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.root}/_commits/{number:010}.json")

    def _commit(self, transaction: Transaction) -> None:
        with self._lock:
            latest = self.latest()
            for name in transaction.changed:
                if latest.folders.get(name) != transaction.base.folders.get(name):
                    raise ConcurrentWriteError(
                        f"{name} changed in {self.root} during this transaction"
                    )
            commit = Commit(
                latest.number + 1,
                latest.folders | transaction.changed,
                latest.batches | transaction.batches,
            )
            self._commit_file(commit.number).publish_text(
                json.dumps(asdict(commit), indent=1)
            )
            self._known = commit


class Transaction:
    """A view of the tables as of a base commit, plus this transaction's own writes. Can be shared across threads."""

    def __init__(self, store: TableStore, base: Commit):
        self.spark = store.spark
        self.base = base
        self.number = base.number + 1
        self.changed: dict[str, list[str]] = {}
        self.appended_to: set[Table] = set()
        self.batches: dict[str, int] = {}
        self._store = store
        self._lock = threading.Lock()

    def folders(self, table: Table) -> list[str]:
        """Return the table's folders, oldest first."""
        return self.changed.get(table.name, self.base.folders.get(table.name, []))

    def has(self, table: Table) -> bool:
        """Return whether the table has been registered or written."""
        return table.name in self.changed or table.name in self.base.folders

    def read(self, table: Table) -> DataFrame:
        """Read the table, including this transaction's uncommitted writes."""
        return self._store.read_folders(table, self.folders(table))

    def create(self, table: Table, *folders: str) -> None:
        """Register the table with the given folders if it does not exist."""
        if not self.has(table):
            self.changed.setdefault(table.name, list(folders))

    def create_missing(self, *tables: Table) -> None:
        """Register any missing tables as empty."""
        for table in tables:
            self.create(table)

    def truncate(self, *tables: Table) -> None:
        """Truncate the tables without deleting their files."""
        for table in tables:
            self.changed[table.name] = []

    def append(
        self, table: Table, df: DataFrame, keep_layout: bool = False
    ) -> DataFrame:
        """Append `df`, matching columns by name, and return the written rows.

        `keep_layout` skips the shuffle for a partitioned table. Each task then writes one file per partition value.
        """
        folder = self._store.write_folder(
            table, df if keep_layout else _apply_write_layout(table, df)
        )
        with self._lock:
            self.changed[table.name] = [*self.folders(table), folder]
            self.appended_to.add(table)
        return self._store.read_folders(table, [folder])

    def replace(
        self, table: Table, df: DataFrame, keep_layout: bool = False
    ) -> DataFrame:
        """Replace the table's contents with `df` and return the written rows. `df` may be derived from the table.

        `keep_layout` skips the shuffle for a partitioned table when `df` is already clustered by partition value.
        """
        self.changed[table.name] = [
            self._store.write_folder(
                table, df if keep_layout else _apply_write_layout(table, df)
            )
        ]
        return self.read(table)


def _apply_write_layout(table: Table, df: DataFrame) -> DataFrame:
    """Rebalance a partitioned table so large partitions are split across tasks and small ones get a single file."""
    return (
        table.conform(df).hint("rebalance", *table.partition_by)
        if table.partition_by
        else df
    )


def create_temp_store(spark: SparkSession) -> TableStore:
    """Create an empty store that is deleted when the application exits."""
    return TableStore(spark, create_scratch_folder(spark))


def clone_to_temp_store(snapshot: Snapshot, *tables: Table) -> TableStore:
    """Shallow-clone the tables into a temporary store, where they can be modified without affecting the snapshot."""
    store = create_temp_store(snapshot.spark)
    store.attach(snapshot, *tables)
    return store
