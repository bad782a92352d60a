"""Ingest incoming CSV records into the operational tables."""

from __future__ import annotations

import logging
from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    every,
    inline,
    lit,
    max_by,
    octet_length,
    struct,
    when,
    zeroifnull,
)

from soundmart.functions.aggregates import sum_or_zero
from soundmart.operators.joins import lookup, union_all
from soundmart.operators.loading import (
    ALREADY_STORED,
    INSERTED,
    NULL_KEY,
    ORPHAN,
    REPEATED_KEY,
    classify_rows,
    load_checked,
    get_rejection_counts,
    screened,
    set_aside,
)
from soundmart.operators.merging import UNCHANGED, merge
from soundmart.operators.sizing import ROW_BYTES, estimate_num_tasks
from soundmart.quality.records import Deliveries, parse_records
from soundmart.schema import BIGINT, BOOLEAN, TEXT, Table
from soundmart.scratch import staged
from soundmart.session import run_concurrently
from soundmart.sources.base import Target, read_parents, count_rows_by_table
from soundmart.sources.store import TableStore, Transaction
from soundmart.tables import (
    ALBUMS,
    ARTISTS,
    DELIVERED_TABLES,
    LIKES,
    PAYMENTS,
    PLANS,
    PLAYLISTS,
    PREMIUM_FEATURES,
    TRACKS,
    USERS,
)

log = logging.getLogger(__name__)

MALFORMED = "malformed"
OUTCOMES = (MALFORMED, NULL_KEY, ALREADY_STORED, REPEATED_KEY, ORPHAN, INSERTED)

# Tables in each step only reference tables from earlier steps, so they can be loaded concurrently.
LOAD_STEPS = (
    (USERS, ARTISTS, PREMIUM_FEATURES, PLANS),
    (ALBUMS, PLAYLISTS, PAYMENTS),
    (TRACKS,),
    (LIKES,),
)

INGEST_REPORT = Table(
    "ingest_report",
    {"table_name": TEXT, **dict.fromkeys(("records", *OUTCOMES, "rows_after"), BIGINT)},
)
FILE_REPORT = Table(
    "file_report",
    {
        "table_name": TEXT,
        "file_name": TEXT,
        **dict.fromkeys(
            ("records", "bad_records", "first_bad_record_id", "rows_staged"), BIGINT
        ),
    },
)
BAD_VALUES = Table(
    "bad_values",
    {
        "table_name": TEXT,
        "file_name": TEXT,
        "record_id": BIGINT,
        "column_name": TEXT,
        "problem": TEXT,
        "value": TEXT,
    },
)
_VALIDATED_RECORDS = Table(
    "records",
    {"file_name": TEXT, "record_id": BIGINT, "record_text": TEXT, "valid": BOOLEAN},
)


def record_quarantine(table: Table) -> Table:
    """Return the quarantine table that stores the table's rejected records in raw form."""
    return table.quarantine(
        {"record_id": BIGINT, "file_name": TEXT, "record_text": TEXT}
    )


def staging_table(table: Table) -> Table:
    """Return a staging table with the same columns and no primary or foreign key constraints."""
    return replace(table, name=f"staged_{table.name}", key=(), foreign_keys=())


def parse_incoming_records(
    records: DataFrame, table: Table, by_name: bool = False
) -> DataFrame:
    """Parse records into typed rows, setting `outcome` to `MALFORMED` for invalid ones."""
    return (
        parse_records(records, table, by_name)
        .withColumn("outcome", when(~col("valid"), MALFORMED))
        .drop("valid")
    )


def ingest(
    deliveries: Deliveries, target: Target, strict: bool = False, by_name: bool = False
) -> DataFrame:
    """Insert records with new keys into the nine operational tables in dependency order and return a per-table report.

    Existing rows take precedence, so a rerun inserts nothing. Records are quarantined if they are malformed, have a
    null key, duplicate another record's new key or reference a missing parent. If `strict`, any such record also fails
    the run and leaves its table and all dependent tables unchanged.
    """

    def load_table(table: Table) -> Counter[str]:
        df = parse_incoming_records(deliveries[table], table, by_name)
        num_tasks = _estimate_join_tasks(deliveries[table], target, table)
        counts = load_checked(
            target,
            table,
            df,
            record_quarantine(table),
            strict,
            row_id="record_id",
            tasks=num_tasks,
        )
        log.info("Ingested %s: %s", table.name, dict(counts))
        return counts

    target.create_missing(*DELIVERED_TABLES)
    outcomes = defaultdict(Counter)
    for step in LOAD_STEPS:
        load_jobs = {
            table: partial(load_table, table) for table in step if table in deliveries
        }
        outcomes |= run_concurrently(target.spark, load_jobs)

    rows_after = count_rows_by_table(target, DELIVERED_TABLES)
    report_rows = [
        (
            table.name,
            outcomes[table].total(),
            *(outcomes[table][name] for name in OUTCOMES),
            rows_after[table.name],
        )
        for table in DELIVERED_TABLES
    ]
    return INGEST_REPORT.of(target.spark, report_rows)


def _estimate_join_tasks(records: DataFrame, target: Target, table: Table) -> int:
    """Estimate the number of tasks for joining the records to the existing keys of their table or its parents.

    Each record is sorted with its file name, raw text and parsed values, which are far larger in memory than in a shuffle.
    """
    text_bytes = zeroifnull(octet_length("file_name")) + 2 * zeroifnull(
        octet_length("record_text").cast("bigint")
    )
    join_tables = (table, *(foreign_key.parent for foreign_key in table.foreign_keys))
    key_sizes = (
        target.read(join_table).select(lit(ROW_BYTES).alias("bytes"))
        for join_table in join_tables
    )
    (total_bytes,) = (
        union_all([records.select((text_bytes + ROW_BYTES).alias("bytes")), *key_sizes])
        .agg(sum_or_zero("bytes"))
        .first()
    )
    return estimate_num_tasks(target.spark, total_bytes / ROW_BYTES)


def stage_valid_files(
    deliveries: Deliveries, staging: TableStore, by_name: bool = False
) -> DataFrame:
    """Load typed rows from files with no invalid records into the staging tables and return a per-file report.

    Values that violate their column's type, range or length are listed in `bad_values`. Primary and foreign keys are
    not checked. Tables and reports from the previous delivery are overwritten.
    """
    with staging.transaction() as tables:
        tables.truncate(FILE_REPORT, BAD_VALUES, *map(staging_table, DELIVERED_TABLES))
        jobs = {
            table: partial(_stage_files, tables, table, records, by_name)
            for table, records in deliveries.items()
        }
        run_concurrently(staging.spark, jobs)
    return staging.read(FILE_REPORT)


def staging_outcomes(
    deliveries: Deliveries, file_report: DataFrame, by_name: bool = False
) -> DataFrame:
    """Return each record with its file name, raw text, `valid` flag and a `staged` flag derived from `file_report`."""
    parsed_dfs = [
        _VALIDATED_RECORDS.conform(parse_records(records, table, by_name))
        for table, records in deliveries.items()
    ]
    records = union_all(
        [_VALIDATED_RECORDS.empty(file_report.sparkSession), *parsed_dfs]
    )
    file_statuses = file_report.selectExpr("file_name", "bad_records = 0 AS staged")
    return lookup(records, file_statuses, ["file_name"], spread_by="record_id")


def _stage_files(
    tables: Transaction, table: Table, records: DataFrame, by_name: bool
) -> None:
    is_invalid = ~col("valid")
    parsed_df = parse_records(records, table, by_name, with_problems=True)
    with staged(parsed_df.drop("record_text")) as df:
        bad_values = df.select(
            lit(table.name).alias("table_name"),
            "file_name",
            "record_id",
            inline("problems"),
        )
        tables.append(BAD_VALUES, bad_values)
        file_report = df.groupBy(lit(table.name).alias("table_name"), "file_name").agg(
            count("*").alias("records"),
            count_if(is_invalid).alias("bad_records"),
            F.min(when(is_invalid, col("record_id"))).alias("first_bad_record_id"),
            when(every("valid"), count("*")).otherwise(0).alias("rows_staged"),
        )
        failed_files = tables.append(FILE_REPORT, file_report).filter("bad_records > 0")
        tables.append(
            staging_table(table),
            lookup(df, failed_files, ["file_name"], "anti", spread_by="record_id"),
        )


def upsert(
    records: DataFrame,
    store: TableStore,
    table: Table,
    by_name: bool = False,
    order_by: Sequence[str] = ("record_id",),
) -> DataFrame:
    """Upsert incoming records into a table and return the full table with each row's `action`.

    For each key, the last record by `order_by` overwrites all values, even with nulls. No rows are deleted.
    Records that are malformed, have a null key or reference a missing parent are quarantined.
    """
    key_cols = list(table.key)
    with store.transaction() as tables:
        df = parse_incoming_records(records, table, by_name)
        with screened(
            classify_rows(
                df,
                table,
                table.empty(store.spark),
                read_parents(tables, table),
                "record_id",
            )
        ) as batch:
            if get_rejection_counts(batch.outcomes):
                set_aside(tables, record_quarantine(table), batch.refused)
            last_record = max_by(struct(*table.columns), struct(*order_by)).alias(
                "last"
            )
            changes = merge(
                tables,
                table,
                batch.accepted.groupBy(key_cols).agg(last_record).select("last.*"),
            )
    return (
        store.read(table)
        .join(changes.select(*key_cols, "action"), key_cols, "left")
        .fillna({"action": UNCHANGED})
    )
