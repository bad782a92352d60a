"""CLI command handlers. Each takes locations and dates, runs a job, and returns its report, if any.

A location is a JDBC URL, the root of a table store, or, for reads only, a Parquet snapshot or published reports.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit
from pyspark.sql.streaming import DataStreamWriter

from soundmart import registry
from soundmart.operators.joins import union_all
from soundmart.plans import changes as change_feed
from soundmart.plans import erasure, etl, increments, late_payments, publish, transfer
from soundmart.plans import ingest as ingestion
from soundmart.plans.refresh import Warehouse, refresh_warehouse
from soundmart.quality.keys import WAREHOUSE_KEYS, audit_keys
from soundmart.routines.replay import replay_calls
from soundmart.schema import BIGINT, TEXT, Table
from soundmart.sources.base import Source, Target
from soundmart.sources.csv_files import CsvExport, read_deliveries
from soundmart.sources.database import Database
from soundmart.sources.files import HadoopPath
from soundmart.sources.publication import ParquetPublisher
from soundmart.sources.sample import SampleSource
from soundmart.sources.snapshot import Snapshot
from soundmart.sources.store import TableStore
from soundmart.streaming import likes, payments, plays
from soundmart.streaming.sink import drain
from soundmart.tables import (
    CSV_RECORDS,
    DELIVERED_TABLES,
    DIM_TRACK,
    PAYMENTS,
    PLAYS,
    ROUTINE_CALLS,
    SUBSCRIPTIONS,
    USERS,
)

# Spark config key for the path to a JSON file of extra `Database` arguments. Using a file keeps passwords off the
# command line: {"properties": {"user": ..., "password": ...}, "names": {"users": "user"}, "connections": 8}
DATABASE_SETTINGS = "spark.soundmart.databaseSettings"

STREAMS = ("plays", "payments", "paid-periods", "payment-use", "likes")

_OUTCOME_COUNTS = Table("outcomes", {"outcome": TEXT, "count": BIGINT})
_UNUSED_PATHS = Table("unused", {"unused_path": TEXT})


def generate(spark: SparkSession, output: str, scale: float, seed: int) -> None:
    """Generate synthetic data: CSV files for the nine operational tables, and plays as Parquet."""
    sample = SampleSource(spark, scale, seed)
    sample.read(PLAYS).write.parquet(Snapshot(spark, output).path(PLAYS))
    transfer.export_csv(sample, CsvExport(spark, output), DELIVERED_TABLES)


def attach(spark: SparkSession, snapshot: str, target: str) -> None:
    """Initialize a store's missing tables from a Parquet snapshot without copying its files."""
    snapshot_source = Snapshot(spark, snapshot)
    available_tables = [
        table
        for table in (*DELIVERED_TABLES, SUBSCRIPTIONS, PLAYS)
        if snapshot_source.has(table)
    ]
    if not available_tables:
        raise FileNotFoundError(f"{snapshot} holds no operational table")
    TableStore(spark, target).attach(snapshot_source, *available_tables)


def ingest(
    spark: SparkSession, delivery: str, target: str, strict: bool, by_name: bool
) -> DataFrame:
    """Load delivered CSV files into the operational tables, inserting only new keys."""
    deliveries = read_deliveries(spark, delivery, with_headers=by_name)
    return ingestion.ingest(deliveries, _open_target(spark, target), strict, by_name)


def stage(spark: SparkSession, delivery: str, target: str, by_name: bool) -> DataFrame:
    """Stage delivered CSV files, accepting or rejecting each as a whole, and record invalid values in `bad_values`."""
    deliveries = read_deliveries(spark, delivery, with_headers=by_name)
    return ingestion.stage_valid_files(
        deliveries, TableStore(spark, target), by_name
    ).orderBy(desc("bad_records"))


def upsert(
    spark: SparkSession, delivery: str, target: str, by_name: bool
) -> DataFrame | None:
    """Upsert CSV files into the operational tables, keeping the last record per key by file name and record order."""
    store = TableStore(spark, target)
    order_by = ("file_name", "record_id")
    actions = [
        ingestion.upsert(df, store, table, by_name, order_by).select(
            lit(table.name).alias("table_name"), "action"
        )
        for table, df in read_deliveries(spark, delivery, with_headers=by_name).items()
    ]
    return _count_by(union_all(actions), "table_name", "action") if actions else None


def replay(spark: SparkSession, calls: str, target: str) -> DataFrame:
    """Replay a Parquet log of routine calls against the operational tables, skipping calls already applied."""
    outcomes = replay_calls(
        TableStore(spark, target), _read_feed(spark, ROUTINE_CALLS, calls)
    )
    return _count_by(outcomes, "routine", "outcome")


def load_star(spark: SparkSession, source: str, target: str, as_of: date) -> DataFrame:
    """Build the star schema from the operational tables, inserting only new keys."""
    return etl.load_star(
        _open_source(spark, source), _open_target(spark, target), as_of
    )


def load_plays(spark: SparkSession, batch: str, target: str) -> DataFrame:
    """Append a Parquet batch of listening records to the play fact table of an existing star schema."""
    outcomes = increments.load_play_batch(
        _open_target(spark, target), _read_feed(spark, PLAYS, batch)
    )
    return _OUTCOME_COUNTS.of(spark, sorted(outcomes.items()))


def merge_plays(spark: SparkSession, batch: str, target: str) -> None:
    """Merge a Parquet batch of plays into an existing star schema's per-track totals, counting each record once."""
    star = TableStore(spark, target)
    increments.merge_plays_into_track_totals(
        star, _read_feed(spark, PLAYS, batch), star.read(DIM_TRACK)
    )


def merge_emails(spark: SparkSession, calls: str, source: str, target: str) -> None:
    """Merge email changes from a call log into the versioned email dimension. Run this before replaying the log."""
    users = _open_source(spark, source).read(USERS)
    increments.merge_email_changes(
        TableStore(spark, target), users, _read_feed(spark, ROUTINE_CALLS, calls)
    )


def refresh_dimensions(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Apply artist, album, track and plan changes to the dimensions of an existing star schema."""
    changes = increments.refresh_dimensions(
        _open_source(spark, source), TableStore(spark, target)
    )
    return _count_by(changes, "table_name", "action")


def merge_payments(
    spark: SparkSession, batch: str, source: str, target: str, as_of: date
) -> DataFrame:
    """Merge a Parquet batch of late-arriving payments into the star schema and list the plays whose version changes."""
    batch_df = _read_feed(spark, PAYMENTS, batch)
    return late_payments.merge_late_payments(
        TableStore(spark, target), _open_source(spark, source), batch_df, as_of
    )


def publish_reports(
    spark: SparkSession, source: str, output: str, start: date, end: date
) -> DataFrame:
    """Publish the eight standard reports from an existing star schema, replacing the previous reports."""
    publisher = ParquetPublisher(spark, output)
    publish.publish_reports(_open_source(spark, source), publisher, start, end)
    return publish.control_totals(publisher)


def top_tracks(
    spark: SparkSession, source: str, start: date, end: date, limit: int
) -> DataFrame:
    """List the most played tracks in a date range from an existing star schema."""
    return publish.top_tracks(_open_source(spark, source), start, end, limit)


def audit(spark: SparkSession, warehouse: str, output: str) -> DataFrame:
    """Validate every primary and foreign key in a warehouse and write the violations."""
    stored_tables = Warehouse(spark, warehouse).stored(
        {key.table for key in WAREHOUSE_KEYS}
    )
    return audit_keys(stored_tables, ParquetPublisher(spark, output))


def erase(spark: SparkSession, warehouse: str, users: str, output: str) -> DataFrame:
    """Write a new warehouse without the listed users. The original warehouse retains their data until you delete it."""
    report = erasure.erase_users(
        Warehouse(spark, warehouse), spark.read.parquet(users), Warehouse(spark, output)
    )
    return report.orderBy("table_name")


def refresh(
    spark: SparkSession,
    delivery: str,
    warehouse: str,
    as_of: date,
    start: date,
    end: date,
    strict: bool,
    by_name: bool,
) -> DataFrame:
    """Run the full pipeline: ingest CSV files, load the star schema and publish the reports."""
    stores = Warehouse(spark, warehouse)
    deliveries = read_deliveries(spark, delivery, with_headers=by_name)
    refresh_warehouse(deliveries, stores, as_of, start, end, strict, by_name)
    return publish.control_totals(stores.reports)


def export(
    spark: SparkSession, source: str, output: str, tables: Sequence[str]
) -> None:
    """Export tables as CSV files in the format that `ingest` reads, replacing the previous export."""
    transfer.export_csv(
        _open_source(spark, source), CsvExport(spark, output), _resolve_tables(tables)
    )


def changes(
    spark: SparkSession, since: str, source: str, output: str, tables: Sequence[str]
) -> DataFrame:
    """Write a change feed of rows inserted, updated or deleted since a CSV export, with their old and new values."""
    previous = read_deliveries(spark, since)
    current = _open_source(spark, source)
    feed = change_feed.publish_changes(
        previous, current, ParquetPublisher(spark, output), _resolve_tables(tables)
    )
    return _count_by(feed, "table_name", "change")


def extract(
    spark: SparkSession, source: str, target: str, tables: Sequence[str]
) -> DataFrame:
    """Extract full tables from a database into a store, replacing the previous extract."""
    return transfer.extract(
        _open_source(spark, source), TableStore(spark, target), _resolve_tables(tables)
    )


def stream(
    spark: SparkSession,
    job: str,
    snapshot: str,
    target: str,
    as_of: date,
    every: str | None,
) -> None:
    """Stream new files from a snapshot's feeds, resuming from the last checkpoint."""
    writer = _build_stream_writer(
        job, Snapshot(spark, snapshot), TableStore(spark, target), as_of
    )
    if every:
        writer.trigger(processingTime=every).start().awaitTermination()
    else:
        drain(writer)


def query(
    spark: SparkSession, name: str, snapshot: str, save_to: str | None
) -> DataFrame | None:
    """Run a named query on a Parquet snapshot."""
    return _save_or_return(registry.QUERIES[name](spark, snapshot), save_to)


def sql(
    spark: SparkSession, statement: str, source: str, save_to: str | None
) -> DataFrame | None:
    """Run an ad hoc SQL query, with each source table registered as a temporary view of the same name."""
    data_source = _open_source(spark, source)
    for name, table in registry.TABLES.items():
        if data_source.has(table):
            data_source.read(table).createOrReplaceTempView(name)
    return _save_or_return(spark.sql(statement), save_to)


def show(spark: SparkSession, table: str, source: str) -> DataFrame:
    """Print rows from a stored table, report, log or quarantine table."""
    data_source = _open_source(spark, source)
    if table in registry.CHANGELOGS:
        return registry.CHANGELOGS[table].read(data_source)
    return data_source.read(registry.TABLES[table])


def compact(spark: SparkSession, table: str, target: str) -> DataFrame:
    """Compact the small directories created by appends to a table, and list the paths that are no longer used."""
    store = TableStore(spark, target)
    if changelog := registry.CHANGELOGS.get(table):
        changelog.table.drop_dead_revisions(store)
    else:
        store.compact(registry.TABLES[table])
    unused_paths = store.unused_paths(
        changelog.table if changelog else registry.TABLES[table]
    )
    return _UNUSED_PATHS.of(spark, [(path,) for path in unused_paths])


def _build_stream_writer(
    job: str, feeds: Snapshot, store: TableStore, as_of: date
) -> DataStreamWriter:
    match job:
        case "plays":
            track_updates = (
                plays.load_plays,
                plays.update_engagement,
                plays.update_daily_chart,
            )
            updates = [partial(update, catalogue=feeds) for update in track_updates]
            updates += [plays.update_day_totals, plays.update_streaks]
            return plays.build_plays_writer(feeds.stream(PLAYS), store, *updates)
        case "payments":
            return payments.ingest_payments(feeds.stream(CSV_RECORDS), feeds, store)
        case "paid-periods":
            return payments.build_paid_periods_writer(
                feeds.stream(PAYMENTS), feeds, store, as_of
            )
        case "payment-use":
            return payments.build_payment_usage_writer(
                feeds.stream(PAYMENTS), feeds.stream(PLAYS), store
            )
        case "likes":
            return likes.follow_likes(feeds.stream(ROUTINE_CALLS), feeds, store)
    raise ValueError(f"{job} is none of {STREAMS}")


def _count_by(df: DataFrame, *columns: str) -> DataFrame:
    return df.groupBy(*columns).count().orderBy(*columns)


def _read_feed(spark: SparkSession, table: Table, path: str) -> DataFrame:
    return spark.read.schema(table.ddl).parquet(path)


def _save_or_return(result: DataFrame, save_to: str | None) -> DataFrame | None:
    if save_to is None:
        return result
    result.write.parquet(save_to)
    return None


def _resolve_tables(names: Sequence[str]) -> list[Table]:
    return [registry.TABLES[name] for name in names]


def _open_source(spark: SparkSession, location: str) -> Source:
    """Open a location for reading, pinning a table store to its current commit.

    A mistyped store path is treated as a snapshot, so it fails on read.
    """
    if location.startswith("jdbc:"):
        return _open_database(spark, location)
    store = TableStore(spark, location)
    publisher = ParquetPublisher(spark, location)
    if store.exists():
        return store.begin()
    return publisher if publisher.exists() else Snapshot(spark, location)


def _open_target(spark: SparkSession, location: str) -> Target:
    return (
        _open_database(spark, location)
        if location.startswith("jdbc:")
        else TableStore(spark, location)
    )


def _open_database(spark: SparkSession, url: str) -> Database:
    path = spark.conf.get(DATABASE_SETTINGS, None)
    return Database(
        spark, url, **(json.loads(HadoopPath(spark, path).read_text()) if path else {})
    )
