"""Order-dependent operations that avoid sorting an entire group in a single task."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    lit,
    row_number,
    sequence,
    zeroifnull,
)

from soundmart.session import shuffle_partitions

_BLOCKS_PER_PARTITION = 4
_MAX_BLOCKS = 4096
_SEQUENCE_CHUNK_SIZE = 10_000


def top_k(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first `k` rows of each group, with a 1-based `position`.

    Spark applies the row-number limit within each input partition before the shuffle, so a skewed group shuffles at
    most `k` rows per partition.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= k)


class OrderedScan:
    """Running aggregates over groups of any size.

    Rows are sorted by the `order_by` columns, which together must be unique within a group. The last must be numeric
    and is bucketed by quantile into blocks of similar size. The others must have low cardinality, such as a date. One
    window runs within each group and block, and a second accumulates the block totals, so a window partition holds at
    most one block of a group, or one row per block.

    Block boundaries are computed once from `df` and can be reused for any DataFrame derived from it. They affect only
    load balancing, never the result. Results are undefined for rows with a null key.
    """

    def __init__(self, df: DataFrame, *order_by: str):
        *leading_cols, self._fine = order_by
        self._block = [*leading_cols, "_block"]
        num_blocks = min(
            _MAX_BLOCKS, _BLOCKS_PER_PARTITION * shuffle_partitions(df.sparkSession)
        )
        quantiles = df.approxQuantile(
            self._fine,
            [i / num_blocks for i in range(1, num_blocks)],
            0.25 / num_blocks,
        )
        splits = [-math.inf, *sorted(set(quantiles or [0.0])), math.inf]
        self._cutter = Bucketizer(
            splits=splits, inputCol=self._fine, outputCol="_block"
        )

    def sum_before(
        self, df: DataFrame, keys: Sequence[str], **exprs: Column
    ) -> DataFrame:
        """Add a column per named expression with its sum over the group's preceding rows (0 for the first row)."""
        return self._scan(
            df,
            keys,
            exprs,
            F.sum,
            lambda local, prefix: zeroifnull(local) + zeroifnull(prefix),
        )

    def max_before(
        self, df: DataFrame, keys: Sequence[str], **exprs: Column
    ) -> DataFrame:
        """Add a column per named expression with its maximum over the group's preceding rows (null for the first row).

        To emulate `lag`, pass a struct that starts with the ordering columns.
        """
        return self._scan(df, keys, exprs, F.max, greatest)

    def number(self, df: DataFrame, keys: Sequence[str], output_col: str) -> DataFrame:
        """Add `output_col` with the 1-based row number within each group."""
        return self.sum_before(df, keys, **{output_col: lit(1)}).withColumn(
            output_col, col(output_col) + 1
        )

    def _scan(
        self,
        df: DataFrame,
        keys: Sequence[str],
        exprs: dict[str, Column],
        agg_fn: Callable[[Column | str], Column],
        combine: Callable[[str, str], Column],
    ) -> DataFrame:
        frame = (Window.unboundedPreceding, -1)
        prior_rows = (
            Window.partitionBy(*keys, *self._block)
            .orderBy(self._fine)
            .rowsBetween(*frame)
        )
        prior_blocks = (
            Window.partitionBy(*keys).orderBy(*self._block).rowsBetween(*frame)
        )
        prefix_cols = {name: f"_carried_{name}" for name in exprs}

        bucketed = self._cutter.transform(df).withColumn(
            "_block", col("_block").cast("int")
        )
        totals = bucketed.groupBy(*keys, *self._block).agg(
            *(agg_fn(expr).alias(name) for name, expr in exprs.items())
        )
        running = totals.withColumns(
            {prefix_cols[name]: agg_fn(name).over(prior_blocks) for name in exprs}
        ).drop(*exprs)
        return (
            bucketed.join(running, [*keys, *self._block], "left")
            .withColumns(
                {name: agg_fn(expr).over(prior_rows) for name, expr in exprs.items()}
            )
            .withColumns({name: combine(name, prefix_cols[name]) for name in exprs})
            .drop("_block", *prefix_cols.values())
        )


def explode_sequence(df: DataFrame, end_col: str, output_col: str) -> DataFrame:
    """Repeat each row with `output_col` from 1 to `end_col` (must be positive), splitting long ranges across tasks."""
    chunks = df.withColumn(
        "_first", explode(sequence(lit(1), end_col, lit(_SEQUENCE_CHUNK_SIZE)))
    )
    numbers = sequence(
        "_first", least(end_col, col("_first") + (_SEQUENCE_CHUNK_SIZE - 1))
    )
    repartitioned = chunks.repartition(
        shuffle_partitions(df.sparkSession), *chunks.columns
    )
    return repartitioned.withColumn(output_col, explode(numbers)).drop("_first")
