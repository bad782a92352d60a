"""Language-agnostic structural text features for quality classification."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from soundmart.llm.arrays import RaggedArray, run_start_mask
from soundmart.llm.words import (
    build_character_table,
    code_points,
    hash_tokens,
    shingles,
)

FEATURES = (
    "characters",
    "words",
    "word_length",
    "words_per_line",
    "words_per_sentence",
    "capital_share",
    "digit_share",
    "punctuation_share",
    "symbol_share",
    "doubled_mark_share",
    "wordless_token_share",
    "stutter_share",
    "distinct_word_share",
    "top_word_share",
    "repeated_trigram_share",
    "repeated_line_share",
)

_LETTER, _CAPITAL, _DIGIT, _SPACE, _STOP, _PAUSE, _SYMBOL = _CLASSES = range(7)
_SENTENCE_TERMINATORS = list(".!?。！？")
_INNER_PUNCTUATION = list(",;:'\"()-’“”«»、，")


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Compute one row of `FEATURES` per text, without truncation. Shares with a zero denominator are 0."""
    characters = code_points(texts.to_pylist())
    char_table = build_character_table(characters)
    classes = _classify_characters(char_table)
    letters, uppercase, digits, _, terminators, inner_punct, symbols = (
        _count_character_classes(characters, classes.take(characters.values)).T
    )
    non_whitespace = letters + uppercase + digits + terminators + inner_punct + symbols
    repeat_indices = np.flatnonzero(~run_start_mask(characters.values))
    repeated_marks = np.diff(
        repeat_indices[
            classes[characters.values[repeat_indices]] >= _STOP
        ].searchsorted(characters.offsets())
    )

    token_counts = hash_tokens(characters, classes != _SPACE).lengths
    words = hash_tokens(characters, classes <= _DIGIT)
    lines = hash_tokens(characters, char_table != "\n")
    distinct_words, word_freqs = words.sorted().runs()
    features = {
        "characters": characters.lengths - 1,
        "words": words.lengths,
        "word_length": _safe_ratio(letters + uppercase + digits, words.lengths),
        "words_per_line": _safe_ratio(words.lengths, lines.lengths),
        "words_per_sentence": _safe_ratio(words.lengths, terminators),
        "capital_share": _safe_ratio(uppercase, letters + uppercase),
        "digit_share": _safe_ratio(digits, non_whitespace),
        "punctuation_share": _safe_ratio(terminators + inner_punct, non_whitespace),
        "symbol_share": _safe_ratio(symbols, non_whitespace),
        "doubled_mark_share": _safe_ratio(repeated_marks, non_whitespace),
        "wordless_token_share": _safe_ratio(
            np.maximum(token_counts - words.lengths, 0), token_counts
        ),
        "stutter_share": _adjacent_repeat_ratio(words),
        "distinct_word_share": _safe_ratio(distinct_words.lengths, words.lengths),
        "top_word_share": _safe_ratio(
            RaggedArray(word_freqs, distinct_words.lengths).reduce(np.maximum),
            words.lengths,
        ),
        "repeated_trigram_share": _adjacent_repeat_ratio(shingles(words, 3).sorted()),
        "repeated_line_share": _adjacent_repeat_ratio(lines.sorted()),
    }
    return np.column_stack([features[name] for name in FEATURES])


def _classify_characters(char_table: np.ndarray) -> np.ndarray:
    class_masks = {
        _CAPITAL: np.char.isupper(char_table),
        _LETTER: np.char.isalpha(char_table),
        _DIGIT: np.char.isalnum(char_table),
        _SPACE: np.char.isspace(char_table),
        _STOP: np.isin(char_table, _SENTENCE_TERMINATORS),
        _PAUSE: np.isin(char_table, _INNER_PUNCTUATION),
    }
    return np.select(list(class_masks.values()), list(class_masks), _SYMBOL).astype(
        np.uint8
    )


def _count_character_classes(
    characters: RaggedArray, classes: np.ndarray
) -> np.ndarray:
    """Count the characters of each class in each text."""
    bin_indices = (
        np.repeat(np.arange(len(characters)) * len(_CLASSES), characters.lengths)
        + classes
    )
    return np.bincount(bin_indices, minlength=len(characters) * len(_CLASSES)).reshape(
        -1, len(_CLASSES)
    )


def _adjacent_repeat_ratio(rows: RaggedArray) -> np.ndarray:
    """Return the fraction of each row's values that equal the previous value."""
    return _safe_ratio(rows.lengths - rows.runs()[0].lengths, rows.lengths)


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
