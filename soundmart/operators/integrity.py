"""Table-level checks for primary key and foreign key constraints."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, when

from soundmart.functions.nulls import any_null, all_not_null
from soundmart.operators.joins import SkewHint, flag_matches, lookup, drop_nulls
from soundmart.operators.skew import HotKeys
from soundmart.schema import ForeignKey


def find_key_violations(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return keys that contain a null or are duplicated, with their `problem` and `row_count`."""
    violation = when(any_null(key), "null").when(col("row_count") > 1, "repeated")
    return drop_nulls(_count_by(df, key).withColumn("problem", violation), "problem")


def find_orphan_keys(
    child: DataFrame, parent: DataFrame, on: Mapping[str, str]
) -> DataFrame:
    """Return foreign key values missing from `parent`, with their `row_count`. Keys containing a null are ignored."""
    return lookup(_count_by(drop_nulls(child, *on), list(on)), parent, on, "anti")


def flag_orphans(
    df: DataFrame,
    parents: Mapping[ForeignKey, DataFrame],
    flag: str,
    spread_by: SkewHint,
) -> DataFrame:
    """Add a boolean column `flag` that is true if any of the row's foreign keys references a missing parent."""
    if isinstance(spread_by, str):
        spread_by = HotKeys(
            df, *(foreign_key.columns for foreign_key in parents), spread_by=spread_by
        )
    df = df.withColumn(flag, lit(False))
    for foreign_key, parent in parents.items():
        is_orphan = all_not_null(foreign_key.columns) & ~col("_has_parent")
        df = flag_matches(df, parent, foreign_key.on, "_has_parent", spread_by)
        df = df.withColumn(flag, col(flag) | is_orphan).drop("_has_parent")
    return df


def _count_by(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.groupBy(*columns).agg(count("*").alias("row_count"))
