"""Batch jobs that run on the snapshot in `data_dir`, write to temporary stores and report the results."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from soundmart.defaults import AS_OF
from soundmart.operators.joins import flag_matches
from soundmart.plans import etl, increments, ingest, publish, refresh
from soundmart.quality.records import split_by_table, filter_table_records
from soundmart.schema import BIGINT, TEXT, Table
from soundmart.scratch import create_scratch_folder
from soundmart.sources.base import count_rows_by_table
from soundmart.sources.csv_files import CsvExport
from soundmart.sources.snapshot import Snapshot, read_tables
from soundmart.sources.store import clone_to_temp_store, create_temp_store
from soundmart.star import facts
from soundmart.tables import (
    ALBUMS,
    ARTISTS,
    CSV_RECORDS,
    FACT_STREAMING,
    PLANS,
    PLAYS,
    ROUTINE_CALLS,
    SNAPSHOT_TABLES,
    STAR_TABLES,
    TRACKS,
    USERS,
)

_CATALOGUE = (ARTISTS, ALBUMS, TRACKS, PLANS)
_GROWTH = Table(
    "growth",
    {"table_name": TEXT, "rows_inserted": BIGINT, "rows_inserted_again": BIGINT},
)


def ingest_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw CSV records into the operational tables and return outcome counts per table."""
    snapshot = Snapshot(spark, data_dir)
    return ingest.ingest(
        split_by_table(snapshot.read(CSV_RECORDS)),
        clone_to_temp_store(snapshot, *SNAPSHOT_TABLES),
    )


def read_csv_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage only fully valid CSV files, and count the valid and invalid records in each file."""
    return ingest.stage_valid_files(
        split_by_table(Snapshot(spark, data_dir).read(CSV_RECORDS)),
        create_temp_store(spark),
    )


def upsert_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the incoming user records and return the action taken for each user."""
    snapshot = Snapshot(spark, data_dir)
    records = filter_table_records(snapshot.read(CSV_RECORDS), USERS)
    return ingest.upsert(records, clone_to_temp_store(snapshot, USERS), USERS).drop(
        "password"
    )


def run_etl(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Load an empty star schema twice and report, per table, the rows built, quarantined and inserted by each load."""
    snapshot = Snapshot(spark, data_dir)
    star = create_temp_store(spark)
    log = etl.load_star(snapshot, star, as_of)
    first_counts = count_rows_by_table(star, STAR_TABLES)
    etl.load_star(snapshot, star, as_of)
    second_counts = count_rows_by_table(star, STAR_TABLES)
    inserted = [
        (
            table.name,
            first_counts[table.name],
            second_counts[table.name] - first_counts[table.name],
        )
        for table in STAR_TABLES
    ]
    return log.select("table_name", "rows_built", "rows_quarantined").join(
        _GROWTH.of(spark, inserted), "table_name"
    )


def load_report(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Load an empty star schema and report the rows read, built, already stored, quarantined and inserted per table."""
    star = create_temp_store(spark)
    etl.load_star(Snapshot(spark, data_dir), star, as_of)
    return star.read(etl.LOAD_LOG).drop("load_id", "as_of")


def refresh_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the incoming catalogue and plan records and list the dimension rows that changed."""
    snapshot = Snapshot(spark, data_dir)
    star = create_temp_store(spark)
    increments.refresh_dimensions(snapshot, star)
    operational = clone_to_temp_store(snapshot, *_CATALOGUE)
    for table in _CATALOGUE:
        ingest.upsert(
            filter_table_records(snapshot.read(CSV_RECORDS), table), operational, table
        )
    return increments.refresh_dimensions(operational, star)


def fact_streaming_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the per-track fact table, merge all plays into it, and flag the updated tracks."""
    plays, tracks = read_tables(spark, data_dir, PLAYS, TRACKS)
    star = create_temp_store(spark)
    star.append(FACT_STREAMING, facts.fact_streaming(tracks))
    increments.merge_plays_into_track_totals(star, plays, tracks)
    updated_tracks = star.read(increments.MERGED_PLAYS).select("trackid").distinct()
    return flag_matches(
        star.read(FACT_STREAMING), updated_tracks, ["trackid"], "updated"
    )


def dim_user_close_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's SCD Type 2 email history, with exactly one current version per user."""
    users, calls = read_tables(spark, data_dir, USERS, ROUTINE_CALLS)
    return increments.merge_email_changes(create_temp_store(spark), users, calls).drop(
        "opened_by"
    )


def publish_reports(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Load the star schema, publish the eight reports, and return their control totals."""
    warehouse = refresh.Warehouse(spark, create_scratch_folder(spark))
    etl.load_star(Snapshot(spark, data_dir), warehouse.star, as_of)
    publish.publish_reports(warehouse.star, warehouse.reports)
    return publish.control_totals(warehouse.reports)


def refresh_warehouse(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Run the pipeline from raw records to reports and return the published plan performance report."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = refresh.Warehouse(spark, create_scratch_folder(spark))
    warehouse.operational.attach(snapshot, *SNAPSHOT_TABLES, PLAYS)
    refresh.refresh_warehouse(
        split_by_table(snapshot.read(CSV_RECORDS)), warehouse, as_of
    )
    return warehouse.reports.read(publish.PLAN_PERFORMANCE)
