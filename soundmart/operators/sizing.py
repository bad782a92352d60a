"""Size shuffles by row count to keep per-task memory bounded.

Spark sizes tasks by compressed bytes, but narrow or repetitive rows use many times that in a sort or hash table.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

# Target number of narrow rows per task. Each row takes about `ROW_BYTES` in memory.
ROWS_PER_TASK = 400_000
ROW_BYTES = 128

_MIN_ROWS_PER_TASK = 5_000
_PARTS_PER_GROUP = 64


def estimate_num_tasks(spark: SparkSession, num_rows: float) -> int:
    """Estimate the task count for `num_rows` narrow rows, using all cores unless the input is very small."""
    min_tasks = min(
        spark.sparkContext.defaultParallelism, math.ceil(num_rows / _MIN_ROWS_PER_TASK)
    )
    return max(1, min_tasks, math.ceil(num_rows / ROWS_PER_TASK))


def aggregate_in_tasks(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    num_tasks: int,
    spread_by: str,
) -> DataFrame:
    """Aggregate by `keys` in `num_tasks` tasks, partitioning the result by the first key for a later window or join.

    To handle skew, rows are salted by the `spread_by` column and partially aggregated first. Each aggregate must
    therefore be applicable to its own output, such as a sum or maximum aliased to its input column name.
    """
    salted = df.withColumn("_part", pmod(F.hash(spread_by), lit(_PARTS_PER_GROUP)))
    partials = (
        salted.repartition(num_tasks, *keys, "_part")
        .groupBy(*keys, "_part")
        .agg(*aggregates)
    )
    return partials.repartition(num_tasks, keys[0]).groupBy(*keys).agg(*aggregates)
