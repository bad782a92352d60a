"""Detect hot join keys and salt them to distribute each across multiple tasks."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import cached_property, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    desc,
    equal_null,
    explode,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from soundmart.session import shuffle_partitions

SALT = "_salt"
ROWS_PER_SALT = 10_000

# Sample one in this many rows to detect hot keys. Sampling affects how balanced a join is, never its result.
PROBE_RATE = 100

# Any key outside the top 10,000 accounts for at most 0.01% of the rows.
MAX_HOT_KEYS = 10_000

_MAX_SALTS_PER_PARTITION = 16


def is_broadcastable(table: DataFrame) -> bool:
    """Return whether Spark's size estimate for the table is within the auto-broadcast join threshold."""
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


class HotKeys:
    """Hot values of a DataFrame's join `keys`, detected lazily in a single pass.

    An instance can be reused for any join on data derived from `df`. Each key is a column or a sequence of columns.
    `spread_by` is a column that varies within a hot key, ideally the row id. It is also used for sampling, and Spark
    pushes that filter below any aggregation grouped by the column, so detection costs little more than a scan.

    `tasks` sets the parallelism of those joins, for data whose compressed size would mislead Spark.
    """

    def __init__(
        self,
        df: DataFrame,
        *keys: str | Sequence[str],
        spread_by: str,
        tasks: int | None = None,
    ):
        self.tasks = tasks
        self._rows = df
        self._keys = [(key,) if isinstance(key, str) else tuple(key) for key in keys]
        self._spread_by = spread_by

    def salted(
        self, df: DataFrame, table: DataFrame, on: Mapping[str, str]
    ) -> tuple[DataFrame, DataFrame, Mapping[str, str]]:
        """Return both join sides and the join key mapping, adding `SALT` to all three if the key has hot values.

        For each hot value, rows in `df` are assigned one salt and rows in `table` are replicated across all its salts.
        """
        hot = self._hot_values.get(self._keys.index(tuple(on)))
        if hot is None:
            return df, table, on
        row_salt = pmod(F.hash(self._spread_by), "_salts")
        all_salts = explode(sequence(lit(0), col("_salts") - 1))
        return (
            _with_salt(df, on, hot, row_salt),
            _with_salt(table, on.values(), hot, all_salts),
            {**on, SALT: SALT},
        )

    @cached_property
    def _hot_values(self) -> dict[int, DataFrame]:
        """Map the index of each skewed key to its hot values and their salt counts (`_salts`)."""
        spark = self._rows.sparkSession
        columns = sorted({name for key in self._keys for name in key})
        sample_df = self._rows.filter(xxhash64(self._spread_by) % PROBE_RATE == 0)
        exploded_df = sample_df.withColumn(
            "_key", explode(lit(list(range(len(self._keys)))))
        )

        def mask_key_column(name: str) -> Column:
            key_indices = [index for index, key in enumerate(self._keys) if name in key]
            return when(col("_key").isin(key_indices), col(name)).alias(f"_hot_{name}")

        max_salts = _MAX_SALTS_PER_PARTITION * shuffle_partitions(spark)
        num_salts = least(
            ceil(col("count") * PROBE_RATE / ROWS_PER_SALT), lit(max_salts)
        )
        counts = (
            exploded_df.groupBy("_key", *map(mask_key_column, columns))
            .count()
            .withColumn("_salts", num_salts)
        )
        hot_values = (
            counts.filter("_salts > 1")
            .orderBy(desc("count"))
            .limit(MAX_HOT_KEYS * len(self._keys))
            .toArrow()
        )

        def broadcast_hot_values(index: int) -> DataFrame:
            values_df = spark.createDataFrame(hot_values).filter(col("_key") == index)
            return broadcast(
                values_df.select(
                    *(f"_hot_{name}" for name in self._keys[index]), "_salts"
                )
            )

        return {
            index: broadcast_hot_values(index)
            for index in hot_values["_key"].unique().to_pylist()
        }


def _with_salt(
    df: DataFrame, keys: Iterable[str], hot: DataFrame, salt: Column
) -> DataFrame:
    joined_df = df.join(
        hot, reduce(and_, map(equal_null, keys, hot.columns)), "left"
    ).fillna({"_salts": 1})
    return joined_df.select(*df.columns, salt.alias(SALT))
