"""Turning texts into the token ids of a ready-made tokenizer."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from soundmart.llm.arrays import RaggedArray
from soundmart.llm.batches import WordCache

_WORDS_PER_CALL = 256


@dataclass(frozen=True)
class TokenizerConfig:
    """A tokenizer's JSON `definition`, and the `end_id` that follows every document.

    Set `by_word` if the tokenizer drops white space, and merges neither across it nor from a letter into a comma or
    full stop. Each distinct word is then encoded only once, which gives the same ids several times faster.
    """

    definition: str
    end_id: int
    by_word: bool = False


class Encoder:
    """A loaded tokenizer, for use within one task."""

    def __init__(self, tokenization: TokenizerConfig):
        tokenizer = Tokenizer.from_str(tokenization.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        # A bound method would tie the memo and the encoder in a cycle, which outlives its task in a reused worker.
        self._encode_each = partial(_encode_each, tokenizer)
        self._end_id = tokenization.end_id
        self._memo = None
        if tokenization.by_word:
            self._memo = WordCache(
                partial(_encode_words, tokenizer, _word_end_mask(tokenizer))
            )

    def encode(self, texts: pa.Array) -> RaggedArray:
        """The ids of each text, followed by the end id."""
        if self._memo:
            words = pc.ascii_split_whitespace(_separate_punctuation(texts))
            encoded = self._memo(words.flatten())
            offsets = encoded.offsets.to_numpy()[words.offsets.to_numpy()]
        else:
            encoded = self._encode_each(texts.to_pylist())
            offsets = encoded.offsets.to_numpy()
        return RaggedArray(
            np.insert(encoded.flatten().to_numpy(), offsets[1:], self._end_id),
            np.diff(offsets) + 1,
        )


def _encode_each(tokenizer: Tokenizer, texts: list[str]) -> pa.ListArray:
    return pa.array(
        [tokenizer.encode(text, add_special_tokens=False).ids for text in texts],
        pa.list_(pa.uint32()),
    )


def _word_end_mask(tokenizer: Tokenizer) -> np.ndarray:
    """Whether each id is marked as the last of a word."""
    vocabulary = tokenizer.get_vocab()
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    ends = np.zeros(max(vocabulary.values()) + 1, bool)
    ends[
        [
            number
            for token, number in vocabulary.items()
            if suffix and token.endswith(suffix)
        ]
    ] = True
    return ends


def _encode_words(
    tokenizer: Tokenizer, word_ends: np.ndarray, words: list[str]
) -> pa.ListArray:
    """Like `_encode_each`. Words of letters alone share a call, if its ids then have exactly one end for each."""

    def together(some: list[str]) -> pa.ListArray:
        ids = np.array(
            tokenizer.encode_batch_fast([" ".join(some)], add_special_tokens=False)[
                0
            ].ids,
            np.uint32,
        )
        lengths = np.diff(np.flatnonzero(word_ends[ids]), prepend=-1)
        return (
            RaggedArray(ids, lengths).to_arrow()
            if len(lengths) == len(some)
            else _encode_each(tokenizer, some)
        )

    is_plain = np.fromiter(map(str.isalpha, words), bool, len(words))
    plain = list(compress(words, is_plain))
    others = list(compress(words, ~is_plain))
    parts = [
        together(plain[start : start + _WORDS_PER_CALL])
        for start in range(0, len(plain), _WORDS_PER_CALL)
    ]
    places = np.argsort(np.argsort(~is_plain, kind="stable"))
    return pa.concat_arrays([*parts, _encode_each(tokenizer, others)]).take(places)


def _separate_punctuation(texts: pa.Array) -> pa.StringArray:
    """The texts with a space between each ASCII letter and a comma or full stop after it."""
    encoded = texts.cast(pa.binary()).to_pylist()
    content = RaggedArray(
        np.frombuffer(b"".join(encoded), np.uint8),
        np.array([len(text) for text in encoded]),
    )
    marks = (
        np.flatnonzero(
            (content.values[1:] == ord(",")) | (content.values[1:] == ord("."))
        )
        + 1
    )
    marks = marks[np.char.isalpha(content.values[marks - 1].view("S1"))]
    offsets = (content.offsets() + marks.searchsorted(content.offsets())).astype(
        np.int32
    )
    spaced = np.insert(content.values, marks, ord(" "))
    return pa.StringArray.from_buffers(
        len(texts), pa.py_buffer(offsets), pa.py_buffer(spaced)
    )
