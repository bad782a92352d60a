"""End-to-end pipeline from raw records, through the operational tables and star schema, to published reports."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from soundmart.defaults import REPORT_END, REPORT_START
from soundmart.plans.etl import load_star
from soundmart.plans.ingest import ingest
from soundmart.plans.publish import publish_reports
from soundmart.quality.records import Deliveries
from soundmart.schema import Table
from soundmart.sources.publication import ParquetPublisher
from soundmart.sources.store import TableStore


class Warehouse:
    """The operational tables, star schema and reports under one warehouse root."""

    def __init__(self, spark: SparkSession, root: str):
        self.operational = TableStore(spark, f"{root}/operational")
        self.star = TableStore(spark, f"{root}/star")
        self.reports = ParquetPublisher(spark, f"{root}/reports")

    def stored(self, tables: Iterable[Table]) -> dict[Table, DataFrame]:
        """Return the current snapshot of each given table that exists in the operational or star store."""
        stores = (self.operational.begin(), self.star.begin())
        return {
            table: store.read(table)
            for table in tables
            for store in stores
            if store.has(table)
        }


def refresh_warehouse(
    deliveries: Deliveries,
    warehouse: Warehouse,
    as_of: date,
    start: date = REPORT_START,
    end: date = REPORT_END,
    strict: bool = False,
    by_name: bool = False,
) -> None:
    """Run the ingest, load and publish stages. Each stage reads only the previous stage's output.

    A failed stage raises, so later stages do not run. Every stage is idempotent, so rerun the pipeline to recover.
    """
    ingest(deliveries, warehouse.operational, strict, by_name)
    load_star(warehouse.operational.begin(), warehouse.star, as_of)
    publish_reports(warehouse.star.begin(), warehouse.reports, start, end)
