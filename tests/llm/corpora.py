"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from tests.support.tables import create_dataframe

_SYLLABLES = [
    "ka",
    "mi",
    "ren",
    "zu",
    "the",
    "ven",
    "är",
    "ño",
    "ba",
    "wex",
    "ju",
    "ham",
]


class TextGenerator(random.Random):
    """Generate random text in a synthetic language."""

    def words(self, count: int) -> list[str]:
        return [
            "".join(self.choices(_SYLLABLES, k=self.randint(1, 3)))
            for _ in range(count)
        ]

    def prose(self, count: int) -> str:
        words = self.words(count)
        return " ".join(
            f"{' '.join(words[start : start + 9]).capitalize()}."
            for start in range(0, count, 9)
        )

    def edited(self, words: list[str], indices: Iterable[int]) -> list[str]:
        """Return a copy of `words` with the entries at `indices` replaced by unique random tokens."""
        indices = set(indices)
        return [
            f"x{self.getrandbits(40)}" if index in indices else word
            for index, word in enumerate(words)
        ]


def documents(
    spark: SparkSession, texts: Mapping[int, str | None] | Iterable[str | None]
) -> DataFrame:
    rows = texts.items() if isinstance(texts, Mapping) else enumerate(texts)
    return create_dataframe(spark, list(rows), "doc_id bigint, text string")


def labels(spark: SparkSession, values: Iterable[int | None]) -> DataFrame:
    return create_dataframe(spark, list(enumerate(values)), "doc_id bigint, label int")


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())
