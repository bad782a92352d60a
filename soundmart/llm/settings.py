"""Production settings shared by the queries and the corpus pipeline."""

from __future__ import annotations

import os
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, crc32

from soundmart.llm.quality import MIN_QUALITY
from soundmart.llm.tokenizing import TokenizerConfig
from soundmart.llm.url_filter import Rule

URL_RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)

# URL keywords that indicate advertising, adult, gambling or drug spam.
SPAM_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "escort",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)


@dataclass(frozen=True)
class ClassifierConfig:
    """A classifier's label column, fold-based train/holdout split and decision threshold."""

    label: str
    folds: int
    held_out_fold: int
    threshold: float

    def training_labels(self, labels: DataFrame) -> DataFrame:
        """Return `doc_id` and `label` for rows outside the held-out fold."""
        return labels.filter(~self._held_out()).select(
            "doc_id", col(self.label).alias("label")
        )

    def decisions(self, scores: DataFrame) -> DataFrame:
        """Apply the threshold and return `doc_id`, `held_out`, `score` and the `predicted` label."""
        predicted = (col("score") >= self.threshold).cast("int")
        return scores.select(
            "doc_id",
            self._held_out().alias("held_out"),
            "score",
            predicted.alias("predicted"),
        )

    def _held_out(self) -> Column:
        return (
            crc32(col("doc_id").cast("string").cast("binary")) % self.folds
            == self.held_out_fold
        )


TOXICITY = ClassifierConfig("toxic", folds=5, held_out_fold=0, threshold=0.5)
QUALITY = ClassifierConfig("quality", folds=4, held_out_fold=2, threshold=MIN_QUALITY)


def load_word_tokenizer_config(directory: str | None = None) -> TokenizerConfig:
    """Load the word-level BPE tokenizer from `directory` (default `$TOKENIZER_DIR`). Executors do not need the file."""
    definition = Path(
        directory or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    ).read_text(encoding="utf-8")
    return TokenizerConfig(definition, end_id=1, by_word=True)
