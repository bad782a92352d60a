"""Joins that handle key skew on the large side."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import and_, eq

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, equal_null, isnotnull, lit

from soundmart.functions.nulls import all_not_null
from soundmart.operators.skew import SALT, HotKeys, is_broadcastable

# Join key columns, or a mapping from left to right column names.
JoinColumns = Sequence[str] | Mapping[str, str]

# How to salt hot keys: a column that varies within each key, or a precomputed `HotKeys` reused across joins.
SkewHint = str | HotKeys | None


def lookup(
    left: DataFrame,
    right: DataFrame,
    on: JoinColumns,
    how: str = "left",
    where: Column | None = None,
    nulls_match: bool = False,
    spread_by: SkewHint = None,
) -> DataFrame:
    """Run a skew-aware join of `left` to the lookup table `right`, which has one or a few rows per key.

    `how` is left, inner, semi or anti, and `where` is an additional join condition.

    Spark broadcasts `right` if it is small enough. Otherwise, hot keys are salted if `spread_by` is set.

    The fallback is adaptive query execution (AQE), which splits skewed partitions only if both sides are shuffled
    solely for this join. It does not apply when `right` is aggregated on the key or the next step groups by the key.
    Null-safe equality partitions by different expressions, so neither side shares a shuffle with adjacent operators.
    """
    keys = _normalize_join_columns(on)
    if how in ("semi", "anti") and where is None:
        right = right.select(*keys.values())
    if not nulls_match:
        right = drop_nulls(right, *keys.values())
        if how in ("inner", "semi"):
            left = drop_nulls(left, *keys)
    equal = equal_null
    if spread_by and not is_broadcastable(right):
        skew = (
            HotKeys(left, list(keys), spread_by=spread_by)
            if isinstance(spread_by, str)
            else spread_by
        )
        left, right, keys = skew.salted(left, right, keys)
        if skew.tasks and not nulls_match:
            # The join can reuse this partitioning only with plain equality, not null-safe equality.
            left, right, equal = (
                left.repartition(skew.tasks, *keys),
                right.repartition(skew.tasks, *keys.values()),
                eq,
            )

    aliases = {right_key: f"_lookup_{right_key}" for right_key in keys.values()}
    conditions = [
        equal(col(left_key), col(aliases[right_key]))
        for left_key, right_key in keys.items()
    ]
    if where is not None:
        conditions.append(where)
    return left.join(
        right.withColumnsRenamed(aliases), reduce(and_, conditions), how
    ).drop(SALT, *aliases.values())


def flag_matches(
    left: DataFrame,
    right: DataFrame,
    on: JoinColumns,
    flag: str,
    spread_by: SkewHint = None,
) -> DataFrame:
    """Add a boolean column `flag` that is true if the join key exists in `right`, which must have unique keys."""
    flagged_keys = right.select(
        *_normalize_join_columns(on).values(), lit(True).alias(flag)
    )
    return lookup(left, flagged_keys, on, spread_by=spread_by).withColumn(
        flag, isnotnull(flag)
    )


def drop_nulls(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of `columns`. Unlike `dropna`, this filter is pushed down to the Parquet reader."""
    return df.filter(all_not_null(columns))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def _normalize_join_columns(on: JoinColumns) -> dict[str, str]:
    return dict(on) if isinstance(on, Mapping) else {name: name for name in on}
