"""Registry of queries and tables by name, used by the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from soundmart import tables
from soundmart.analytics import queries as analytics_queries
from soundmart.models import queries as model_queries
from soundmart.plans import changes, etl, increments, ingest, play_fact, publish
from soundmart.plans import queries as plan_queries
from soundmart.quality import queries as quality_queries
from soundmart.quality.keys import KEY_FINDINGS
from soundmart.reports import queries as report_queries
from soundmart.routines import queries as routine_queries
from soundmart.routines.batch import CALL_OUTCOMES
from soundmart.sketches import queries as sketch_queries
from soundmart.star import queries as star_queries
from soundmart.star.email_versions import EMAIL_VERSIONS
from soundmart.streaming import payments, plays
from soundmart.streaming import queries as stream_queries

# A query takes a SparkSession and a snapshot directory.
Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    report_queries,
    star_queries,
    quality_queries,
    plan_queries,
    routine_queries,
    analytics_queries,
    stream_queries,
    sketch_queries,
    model_queries,
)


def discover_queries(module: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in a package's `queries` module, keyed by name."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


QUERIES = {
    name: query
    for module in QUERY_MODULES
    for name, query in discover_queries(module).items()
}

TABLES = {
    table.name: table
    for table in (
        *tables.DELIVERED_TABLES,
        *map(ingest.record_quarantine, tables.DELIVERED_TABLES),
        *map(ingest.staging_table, tables.DELIVERED_TABLES),
        *map(changes.change_table, tables.DELIVERED_TABLES),
        ingest.FILE_REPORT,
        ingest.BAD_VALUES,
        KEY_FINDINGS,
        tables.SUBSCRIPTIONS,
        tables.PLAYS,
        CALL_OUTCOMES,
        *tables.STAR_TABLES,
        *(
            table.quarantine()
            for table in tables.STAR_TABLES
            if table is not tables.FACT_PLAYS
        ),
        play_fact.PLAY_QUARANTINE,
        increments.MERGED_PLAYS,
        EMAIL_VERSIONS,
        etl.LOAD_LOG,
        *publish.REPORTS,
        plays.get_received_plays_table(),
        plays.LOADED_PLAYS,
        plays.REJECTED_PLAYS,
        plays.MONTH_LISTENERS,
        plays.ENGAGEMENT,
        plays.TRACK_DAY_PLAYS,
        plays.DAILY_CHART,
        plays.LATE_PLAYS,
        plays.DAY_TOTALS,
        payments.STREAMED_PAYMENTS,
        payments.REJECTED_PAYMENTS,
        payments.SEEN_PAYMENTS,
        payments.SEEN_PLAYS,
        payments.PERIOD_PLAYS,
    )
}

CHANGELOGS = {
    changelog.table.name: changelog
    for changelog in (
        plays.STREAKS,
        payments.PAID_PERIODS,
    )
}
