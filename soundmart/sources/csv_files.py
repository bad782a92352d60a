"""Read and write CSV files in the service's dialect.

Files are comma-separated UTF-8 with a header row. A double-quoted field may contain commas, line breaks and doubled
quotes. An unquoted empty field is null and `""` is an empty string. There is no trimming or backslash escaping.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, lit, translate

from soundmart.operators.joins import lookup, union_all
from soundmart.schema import Table
from soundmart.sources.csv_lines import assemble_records, read_lines
from soundmart.sources.files import HadoopPath
from soundmart.sources.publication import ParquetPublisher
from soundmart.tables import DELIVERED_TABLES

# Spark reads values equal to `nullValue` as null, which by default includes `""`. Use U+FFFF as a sentinel instead,
# since Unicode reserves it for internal use. An unquoted empty field is still read as null.
_READ_OPTIONS = {"header": True, "escape": '"', "nullValue": chr(0xFFFF) * 3}

# Spark's built-in reader cannot split multiline CSV files, so cap each file at a size that one task can handle.
_WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "maxRecordsPerFile": 2_000_000,
}


class CsvExport(ParquetPublisher):
    """A publisher that writes CSV files. Reads use the declared schemas and fail on malformed records."""

    def _load(self, reader: DataFrameReader, path: str) -> DataFrame:
        return reader.options(**_READ_OPTIONS).csv(
            path, multiLine=True, mode="FAILFAST"
        )

    def _save(self, writer: DataFrameWriter, path: str) -> None:
        writer.options(**_WRITE_OPTIONS).csv(path)


def read_deliveries(
    spark: SparkSession, folder: str, with_headers: bool = False
) -> dict[Table, DataFrame]:
    """Read the raw records of each table with files in `folder`. Mapping fields by name requires `with_headers`.

    Each record has a `table_name`, a `file_name`, its verbatim `record_text` and a `record_id`, its 1-based position
    in the file. Spark's built-in CSV reader is avoided because it silently repairs misplaced quotes and lets an
    unclosed quote consume the rest of the file.
    """
    paths_by_table = find_deliveries(spark, folder)
    if not paths_by_table:
        return {}
    lines = (
        read_lines(spark, paths).withColumn("table_name", lit(table.name))
        for table, paths in paths_by_table.items()
    )
    all_records = assemble_records(union_all(lines), "table_name")
    data_records = all_records.filter("record_id > 0")
    if with_headers:
        header_text = translate("record_text", '"', "").alias("header_text")
        headers = all_records.filter("record_id = 0").select("file_name", header_text)
        data_records = lookup(
            data_records, headers, ["file_name"], spread_by="record_id"
        )
    return {
        table: data_records.filter(col("table_name") == table.name)
        for table in paths_by_table
    }


def find_deliveries(spark: SparkSession, folder: str) -> dict[Table, list[str]]:
    """Return the paths of each table's CSV files and folders in a delivery folder or an export.

    Files and subfolders are matched to tables by name, ignoring case, underscores, a numeric or date suffix and a
    partition column prefix. For example, `PremiumFeatures.csv`, `premium_features_0007.csv.gz` and
    `table=premium_features` all match the premium features table.
    """
    root = HadoopPath(spark, str(folder))
    names = root.names()
    matches_by_table = {
        table: [name for name in names if _is_named_after(name, table)]
        for table in DELIVERED_TABLES
    }
    return {
        table: [f"{root.uri}/{name}" for name in matches]
        for table, matches in matches_by_table.items()
        if matches
    }


def _is_named_after(name: str, table: Table) -> bool:
    pattern = rf"(\w+=)?{table.name.replace('_', '_?')}[-_0-9]*(\.csv(\.gz|\.bz2)?)?"
    return bool(re.fullmatch(pattern, name, re.IGNORECASE))
