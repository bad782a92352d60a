"""Document quality classification using an additive model over structural text features."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from soundmart.llm.additive_model import AdditiveModel, BoostingConfig
from soundmart.llm.arrays import RaggedArray
from soundmart.llm.batches import map_texts
from soundmart.llm.corpus import (
    filter_non_null_ids,
    sample_labelled_documents,
    select_texts,
)
from soundmart.llm.text_features import FEATURES, extract_text_features

MIN_QUALITY = 0.7


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    boosting: BoostingConfig = BoostingConfig(),
) -> AdditiveModel:
    """Train on at most `max_examples` labelled documents, collecting their features but not their text to the driver.

    `labels` has columns `doc_id` and `label` (1 for high quality). The model's tables are keyed by index into
    `FEATURES`. If there are no labelled documents, the model scores every text 0.5.
    """
    features = map_texts("text", _extract_feature_lists, "array<double>").alias(
        "features"
    )
    sample = sample_labelled_documents(documents, labels, max_examples).select(
        "doc_id", "label", features
    )
    examples = sample.toArrow().sort_by("doc_id")
    feature_matrix = (
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return boosting.fit(feature_matrix, examples["label"].to_numpy())


def quality_score(text: Column | str, model: AdditiveModel) -> Column:
    """Return the probability that the text is high quality."""
    return map_texts(
        text,
        lambda texts: pa.array(model.probabilities(extract_text_features(texts))),
        "double",
    )


def score_quality(documents: DataFrame, model: AdditiveModel) -> DataFrame:
    """Return `doc_id` and `score` for each row, keeping duplicates. Empty texts are scored with all-zero features."""
    return select_texts(documents).select(
        "doc_id", quality_score("text", model).alias("score")
    )


def drop_low_quality(
    documents: DataFrame, model: AdditiveModel, min_score: float = MIN_QUALITY
) -> DataFrame:
    """Keep documents that score at least `min_score`, preserving all columns. Requires no shuffle."""
    return filter_non_null_ids(documents).filter(
        quality_score("text", model) >= min_score
    )


def _extract_feature_lists(texts: pa.Array) -> pa.ListArray:
    return RaggedArray(
        extract_text_features(texts).ravel(), np.full(len(texts), len(FEATURES))
    ).to_arrow()
