"""Queries that run each text operator over a snapshot's full corpus with the production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from soundmart.llm import settings
from soundmart.llm.cross_entropy import cross_entropy_difference
from soundmart.llm.decontamination import flag_contamination
from soundmart.llm.exact_dedup import exact_duplicates
from soundmart.llm.licenses import scan_licenses
from soundmart.llm.near_dedup import near_duplicate_classes
from soundmart.llm.packing import chunk_documents, assign_chunks_to_sequences
from soundmart.llm.pii import find_personal_data
from soundmart.llm.quality import score_quality, train_quality_model
from soundmart.llm.tables import BENCHMARK, DOCUMENTS, LABELS, PAGES
from soundmart.llm.toxicity import score_toxicity, train_toxicity_model
from soundmart.llm.url_filter import filter_urls, keyword_weak_label
from soundmart.sources.snapshot import Snapshot, read_tables

# PII kinds that can be detected by format alone, without a context keyword.
_BASE_PII_KINDS = ("email", "ip", "card", "phone")


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster and flag the one to keep."""
    return near_duplicate_classes(Snapshot(spark, sf_dir).read(DOCUMENTS))


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace, and identify the document to keep in each group."""
    return exact_duplicates(Snapshot(spark, sf_dir).read(DOCUMENTS))


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage."""
    return flag_contamination(*read_tables(spark, sf_dir, DOCUMENTS, BENCHMARK))


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score documents by cross-entropy difference between high-quality and full-corpus models. Lower is better."""
    documents, labels = read_tables(spark, sf_dir, DOCUMENTS, LABELS)
    return cross_entropy_difference(documents, labels.filter("quality = 1"))


def license_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect the licences mentioned in each document."""
    return scan_licenses(Snapshot(spark, sf_dir).read(DOCUMENTS))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic, training on four fifths of the labels."""
    documents, labels = read_tables(spark, sf_dir, DOCUMENTS, LABELS)
    model = train_toxicity_model(documents, settings.TOXICITY.training_labels(labels))
    return settings.TOXICITY.decisions(score_toxicity(documents, model))


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's email, IP, card and phone counts, a hash of those spans, and all of its PII spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    return find_personal_data(Snapshot(spark, sf_dir).read(DOCUMENTS)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in _BASE_PII_KINDS
        ),
        sha2(format_spans(filter_spans(*_BASE_PII_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked. Rule verdicts and URL spam keywords are weak labels for the tree."""
    return filter_urls(
        Snapshot(spark, sf_dir).read(PAGES),
        settings.URL_RULES,
        keyword_weak_label("url", settings.SPAM_WORDS),
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, training on three quarters of the labels."""
    documents, labels = read_tables(spark, sf_dir, DOCUMENTS, LABELS)
    model = train_quality_model(documents, settings.QUALITY.training_labels(labels))
    return settings.QUALITY.decisions(score_quality(documents, model))


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document chunk's position in the training sequences, with a checksum in place of its token ids."""
    chunks = chunk_documents(
        Snapshot(spark, sf_dir).read(DOCUMENTS), settings.load_word_tokenizer_config()
    )
    return assign_chunks_to_sequences(
        chunks.select(
            "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )
