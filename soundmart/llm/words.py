"""Vectorized tokenization and hashing of text batches, without creating a Python object per word."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from soundmart.llm.arrays import RaggedArray, concat_ranges, splitmix64
from soundmart.llm.batches import iter_text_slices

# An odd base is invertible modulo 2^64, so a word's offset in the batch can be divided out of its polynomial hash.
_HASH_BASE = 0xD6E8FEB86659FD93


def code_points(texts: Sequence[str]) -> RaggedArray:
    """Return the Unicode code points of each text, followed by one line feed."""
    encoded = "\n".join([*texts, ""]).encode("utf-32-le")
    return RaggedArray(
        np.frombuffer(encoded, np.uint32),
        np.array([len(text) + 1 for text in texts], np.int64),
    )


def build_character_table(chars: RaggedArray) -> np.ndarray:
    """Return every character up to the highest in `chars`, for building lookup tables indexed by code point."""
    return np.arange(chars.values.max(initial=0) + 1, dtype=np.uint32).view("U1")


def hash_words(texts: pa.Array, with_punctuation: bool = False) -> RaggedArray:
    """Return a case-insensitive 64-bit hash of every word in one or more texts.

    A word is a run of alphanumeric characters or, if `with_punctuation` is set, a run of non-whitespace characters.
    """
    parts = []
    for row_slice in iter_text_slices(texts):
        chars = code_points([text.lower() for text in texts[row_slice].to_pylist()])
        char_table = build_character_table(chars)
        parts.append(
            hash_tokens(
                chars,
                (
                    ~np.char.isspace(char_table)
                    if with_punctuation
                    else np.char.isalnum(char_table)
                ),
            )
        )
    return RaggedArray(
        np.concatenate([part.values for part in parts]),
        np.concatenate([part.lengths for part in parts]),
    )


def hash_tokens(chars: RaggedArray, is_token_char: np.ndarray) -> RaggedArray:
    """Hash each run of characters flagged in the lookup table `is_token_char`, which must exclude the line feed."""
    terms = (
        (splitmix64(np.arange(len(is_token_char), dtype=np.uint64)) | np.uint64(1))
        * is_token_char
    ).take(chars.values)
    token_mask = terms != 0
    starts = np.flatnonzero(token_mask & ~np.roll(token_mask, 1))
    powers = np.cumprod(np.full(len(terms), _HASH_BASE, np.uint64))
    terms *= powers
    inverse_powers = powers[len(terms) - 1 - starts] * np.uint64(
        pow(_HASH_BASE, -len(terms), 2**64)
    )
    return RaggedArray(
        splitmix64(np.add.reduceat(terms, starts) * inverse_powers),
        np.diff(starts.searchsorted(chars.offsets())),
    )


def hash_windows(words: np.ndarray, offsets: Sequence[int]) -> np.ndarray:
    """Return one hash per complete sliding window, combining the words at the given ascending `offsets`."""
    num_windows = max(len(words) - offsets[-1], 0)
    hashes = np.zeros(num_windows, np.uint64)
    for offset, multiplier in zip(
        offsets, splitmix64(np.array(offsets, np.uint64)) | np.uint64(1)
    ):
        hashes += words[offset : offset + num_windows] * multiplier
    return hashes


def shingles(words: RaggedArray, size: int) -> RaggedArray:
    """Hash every `size` consecutive words of each text. A shorter text, even an empty one, yields one shingle."""
    padded = np.zeros(len(words.values) + size * len(words), np.uint64)
    padded[np.arange(len(words.values)) + size * words.rows()] = words.values
    counts = np.maximum(words.lengths - size + 1, 1)
    starts = np.repeat(
        words.offsets()[:-1] + size * np.arange(len(words)), counts
    ) + concat_ranges(counts)
    return RaggedArray(hash_windows(padded, range(size))[starts], counts)
