"""Select, flag, filter and sample documents while shuffling as little text as possible."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, isnotnull, lit, xxhash64

from soundmart.llm.batches import configure_arrow_batch_size

# Broadcast up to this many ids (32 MB). Larger sets use a shuffle join, which also shuffles the texts.
MAX_BROADCAST_IDS = 4_000_000


def filter_non_null_ids(documents: DataFrame) -> DataFrame:
    """Drop rows with a null `doc_id`. Every operator calls this first, so it also sizes Arrow batches for long texts."""
    configure_arrow_batch_size(documents.sparkSession)
    return documents.filter(isnotnull("doc_id"))


def select_texts(documents: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, dropping null ids and replacing null texts with empty strings."""
    return filter_non_null_ids(documents).select(
        col("doc_id").cast("long"), coalesce("text", lit("")).alias("text")
    )


def keep_ids(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the documents whose `doc_id` is in `ids`. `ids` is evaluated twice, so it should be cheap to compute."""
    return documents.join(
        _broadcast_if_small(ids.select("doc_id")), "doc_id", "semi"
    ).to(documents.schema)


def drop_ids(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the documents whose `doc_id` is non-null and not in `ids`."""
    return (
        filter_non_null_ids(documents)
        .join(_broadcast_if_small(ids.select("doc_id")), "doc_id", "anti")
        .to(documents.schema)
    )


def flag_ids(texts: DataFrame, ids: DataFrame, flag_col: str) -> DataFrame:
    """Add a boolean column named `flag_col` indicating whether `doc_id` is in `ids`."""
    flagged_ids = _broadcast_if_small(
        ids.select("doc_id").distinct().withColumn(flag_col, lit(True))
    )
    return texts.join(flagged_ids, "doc_id", "left").withColumn(
        flag_col, isnotnull(flag_col)
    )


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, size: int
) -> DataFrame:
    """Return a deterministic sample of at most `size` labelled documents, with `doc_id`, `text` and a boolean `label`.

    `labels` must have `doc_id` and `label` columns. Null labels are ignored, and conflicting labels resolve to true.
    """
    valid_labels = labels.select("doc_id", col("label").cast("boolean")).dropna()
    matched_labels = valid_labels.join(documents.select("doc_id"), "doc_id", "semi")
    sampled_labels = (
        matched_labels.groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(xxhash64("doc_id"))
        .limit(size)
    )
    return (
        select_texts(documents)
        .join(broadcast(sampled_labels), "doc_id")
        .dropDuplicates(["doc_id"])
    )


def _broadcast_if_small(ids: DataFrame) -> DataFrame:
    return broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids
