"""Stage intermediate results in the cluster's shared checkpoint directory so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from soundmart.sources.files import HadoopPath

# Parquet codec for large datasets, where Spark's default codec compresses ids and dates poorly.
COMPACT_CODEC = "zstd"


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a unique temporary folder and return its URI. It is deleted when the application exits."""
    folder = _new_folder(spark)
    folder.create_temporary()
    return folder.uri


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to Parquet and read them back, to truncate lineage and give the optimizer accurate sizes."""
    return _write_and_read(
        rows, create_scratch_folder(rows.sparkSession), rows.sparkSession
    )


@contextmanager
def staged(
    rows: DataFrame,
    *partition_by: str,
    spark: SparkSession | None = None,
    compression: str | None = None,
) -> Iterator[DataFrame]:
    """Write `rows` to a staging table that is dropped when the context exits.

    `spark` is the session used to read it back, and `compression` overrides the session's codec.
    """
    spark = spark or rows.sparkSession
    folder = _new_folder(spark)
    with folder.temporary():
        yield _write_and_read(
            rows, folder.uri, spark, *partition_by, compression=compression
        )


@contextmanager
def successive_stages() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that stages a DataFrame and then drops the previous one, so a loop retains only one version."""
    with ExitStack() as stack:

        def stage(rows: DataFrame) -> DataFrame:
            with stack.pop_all():
                return stack.enter_context(staged(rows))

        yield stage


def _write_and_read(
    rows: DataFrame,
    folder: str,
    spark: SparkSession,
    *partition_by: str,
    compression: str | None = None,
) -> DataFrame:
    rows.write.parquet(
        f"{folder}/rows", partitionBy=list(partition_by), compression=compression
    )
    return spark.read.schema(rows.schema).parquet(f"{folder}/rows")


def _new_folder(spark: SparkSession) -> HadoopPath:
    return HadoopPath(spark, f"{_shared_root(spark)}/soundmart-{uuid.uuid4().hex}")


def _shared_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a local temporary directory only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="soundmart-"))
    return sc.getCheckpointDir()
