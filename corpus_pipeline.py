"""Corpus pipeline: filter by quality, remove exact and near duplicates, decontaminate, then pack training sequences.

Each stage takes the session, the previous stage's output, and the snapshot directory. The four filter stages preserve
the input schema and drop rows with a null `doc_id`. Null text is treated as an empty string, and empty input produces
empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from soundmart.llm import settings
from soundmart.llm.corpus import filter_non_null_ids
from soundmart.llm.decontamination import drop_contaminated
from soundmart.llm.exact_dedup import drop_exact_duplicates
from soundmart.llm.near_dedup import drop_near_duplicates
from soundmart.llm.packing import pack_documents
from soundmart.llm.quality import drop_low_quality, train_quality_model
from soundmart.llm.tables import BENCHMARK, DOCUMENTS, LABELS
from soundmart.scratch import materialize, successive_stages
from soundmart.sources.snapshot import Snapshot


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Skip classification if no documents are labelled."""
    labels = settings.QUALITY.training_labels(Snapshot(spark, sf_dir).read(LABELS))
    model = train_quality_model(docs, labels)
    return (
        drop_low_quality(docs, model, settings.QUALITY.threshold)
        if model.tables
        else filter_non_null_ids(docs)
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace differences."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the snapshot's benchmark."""
    return drop_contaminated(docs, Snapshot(spark, sf_dir).read(BENCHMARK))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences and return each chunk's token `ids`, checksum and sequence position."""
    return pack_documents(docs, settings.load_word_tokenizer_config()).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality", keep_good_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the snapshot's documents. Each output is materialized, then deleted once the next is written."""
    *filter_stages, (_, final_stage) = STAGES
    docs = Snapshot(spark, sf_dir).read(DOCUMENTS)
    with successive_stages() as write:
        for _, stage in filter_stages:
            docs = write(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
