"""Typed reads and audits of the snapshot in `data_dir`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from soundmart.functions.durations import duration_seconds
from soundmart.quality import audits, plausibility
from soundmart.quality.records import filter_table_records, parse_records
from soundmart.schema import Table
from soundmart.sources.snapshot import Snapshot
from soundmart.tables import (
    CSV_RECORDS,
    DELIVERED_TABLES,
    LIKES,
    PAYMENTS,
    PLAYS,
    SNAPSHOT_TABLES,
    SUBSCRIPTIONS,
    TRACKS,
)

# Keys that should be unique and non-null but are not enforced upstream.
INTENDED_KEYS = {
    PLAYS: ("playid",),
    LIKES: ("userid", "trackid"),
    SUBSCRIPTIONS: ("user_id", "start_date", "end_date"),
}


def read_tracks_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw track records into typed rows, with durations in seconds."""
    tracks = _read_typed_records(spark, data_dir, TRACKS).withColumn(
        "duration", duration_seconds("duration")
    )
    return tracks.withColumnRenamed("duration", "duration_seconds")


def read_payments_csv_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw payment records into typed rows, matching columns by name rather than position."""
    return _read_typed_records(spark, data_dir, PAYMENTS, by_name=True)


def check_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CSV values that violate their column's type, range or length."""
    return audits.check_domains(
        Snapshot(spark, data_dir).read(CSV_RECORDS), DELIVERED_TABLES
    )


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null and duplicate values in the intended keys of plays, likes and subscriptions."""
    return audits.check_primary_keys(Snapshot(spark, data_dir), INTENDED_KEYS)


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user, artist, album, track and plan IDs that are referenced but do not exist."""
    return audits.check_foreign_keys(
        Snapshot(spark, data_dir), (*SNAPSHOT_TABLES, SUBSCRIPTIONS, PLAYS)
    )


def check_plausibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each unenforced data quality rule, such as plays dated before their track's release."""
    return plausibility.check_plausibility(Snapshot(spark, data_dir))


def _read_typed_records(
    spark: SparkSession, data_dir: str, table: Table, by_name: bool = False
) -> DataFrame:
    records = filter_table_records(Snapshot(spark, data_dir).read(CSV_RECORDS), table)
    return parse_records(records, table, by_name).drop("file_name", "record_text")
