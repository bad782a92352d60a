"""Toxicity scoring with a string-kernel SVM trained on labelled sentences.

The SVM classifies words, and a text's score is derived from its highest-margin words. Training uses multiple-instance
learning (Andrews et al., 2002): a toxic sentence is represented by the word that best explains its label (the witness),
and a clean sentence by its highest-margin word.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from soundmart.llm.arrays import RaggedArray, logistic
from soundmart.llm.batches import (
    LARGE_SLICE_BYTES,
    WordCache,
    map_texts,
    iter_text_slices,
)
from soundmart.llm.corpus import sample_labelled_documents, select_texts
from soundmart.llm.string_kernel import Landmarks, SubsequenceKernel, WordClassifier
from soundmart.llm.words import build_character_table, code_points

_SENTENCE_BREAK_PATTERN = re.compile(r"[.!?]\s|\n")

# Longer words (e.g. in scripts without spaces) are split into overlapping windows of this many characters.
_WORD_WINDOW_SIZE = 20

# Prefix lengths used as stems to group a word with its inflected forms. None means the whole word.
_STEM_LENGTHS = (4, 5, 6, 7, 8, None)

# A stem indicates toxicity only if at least this fraction of its occurrences are in toxic texts. At least half of the
# word's own occurrences must be in toxic texts too.
_MIN_PRECISION = 0.8

# Stop training once unseen words cause false positives in at most this fraction of the clean sentences.
_FALSE_POSITIVE_TOLERANCE = 1e-3
_MAX_ROUNDS = 8
_CANDIDATES_PER_LANDMARK = 3
_SVM_COST = 10.0

# A text is scored on the margins of its top k distinct words. Margins below the non-toxic margin are clipped to it.
_TOP_K_WORDS = 3
_NON_TOXIC_MARGIN = -1.0

_CALIBRATION_STEPS = 25
_CALIBRATION_PENALTY = 0.1


@dataclass(frozen=True)
class ToxicityModel:
    """A word `classifier` and the `calibration` weights that map a text's top margins to log-odds.

    If there is no classifier (e.g. training found no toxic words), every text scores 0.
    """

    classifier: WordClassifier | None = None
    calibration: np.ndarray | None = None

    def score(self, text: Column | str) -> Column:
        """Return the probability that the text is toxic."""
        if not self.classifier:
            return lit(0.0)
        margin_cache = _build_margin_cache(self.classifier)

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                logistic(_top_margin_features(texts, margin_cache) @ self.calibration)
            )

        return map_texts(text, score_batch, "double", LARGE_SLICE_BYTES)


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 5000,
    max_example_length: int = 10_000,
    num_landmarks: int = 640,
    kernel: SubsequenceKernel = SubsequenceKernel(),
) -> ToxicityModel:
    """Train on at most `max_examples` labelled texts, excluding those longer than `max_example_length` characters.

    `labels` has columns `doc_id` and `label` (1 for toxic). An example may contain one or more sentences. All sentences
    in a clean text are labelled clean. A sentence in a toxic text is labelled toxic if it contains a word significantly
    associated with toxic texts, and is ignored otherwise.
    """
    sample = sample_labelled_documents(documents, labels, max_examples).where(
        F.length("text") <= max_example_length
    )
    examples = sample.toArrow().sort_by("doc_id")
    return _train(
        examples["text"].combine_chunks(),
        examples["label"].to_numpy(),
        kernel,
        num_landmarks,
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id` and `score` for each row, keeping duplicates. Texts with no words get a low score."""
    return select_texts(documents).select("doc_id", model.score("text").alias("score"))


def extract_normalized_words(texts: pa.Array) -> pa.ListArray:
    """Split each text into lowercase, de-obfuscated words. Every text yields at least one word, which may be empty.

    Symbols are removed, as in "f.o.o.l", and runs of three or more single letters are joined, as in "f o o l".
    """
    normalized = []
    for rows in iter_text_slices(texts):
        characters = code_points([text.lower() for text in texts[rows].to_pylist()])
        char_table = build_character_table(characters)
        codes = np.where(
            np.char.isalnum(char_table),
            char_table.view(np.uint32),
            ord(" ") * np.char.isspace(char_table),
        )
        codes = codes.astype(np.uint32).take(characters.values)
        codes[characters.offsets()[1:] - 1] = ord("\n")
        codes = codes[codes != 0]
        normalized += (
            codes[~_letter_spacing_mask(codes)]
            .tobytes()
            .decode("utf-32-le")
            .split("\n")[:-1]
        )
    return _split_long_words(
        pc.ascii_split_whitespace(pa.array(normalized, pa.string()))
    )


def _split_long_words(word_lists: pa.ListArray) -> pa.ListArray:
    """Replace each word longer than `_WORD_WINDOW_SIZE` with its overlapping windows."""
    words = word_lists.flatten()
    step = _WORD_WINDOW_SIZE // 2
    window_counts = np.maximum((pc.utf8_length(words).to_numpy() - 1) // step, 1)
    windows = [
        word[start : start + _WORD_WINDOW_SIZE]
        for word in words.filter(window_counts > 1).to_pylist()
        for start in range(0, len(word) - step, step)
    ]
    indices = RaggedArray(
        np.repeat(np.arange(len(words)), window_counts), window_counts
    )
    indices.values[np.repeat(window_counts > 1, window_counts)] = len(
        words
    ) + np.arange(len(windows))
    split_words = pa.concat_arrays([words, pa.array(windows, pa.string())]).take(
        indices.values
    )
    return pa.ListArray.from_arrays(
        pa.array(indices.offsets()[word_lists.offsets.to_numpy()], pa.int32()),
        split_words,
    )


def _letter_spacing_mask(characters: np.ndarray) -> np.ndarray:
    """Return a mask of the spaces within runs of three or more single letters."""
    is_letter = characters > ord(" ")
    is_single_letter = is_letter & ~np.roll(is_letter, 1) & ~np.roll(is_letter, -1)
    is_separator = (
        (characters == ord(" "))
        & np.roll(is_single_letter, 1)
        & np.roll(is_single_letter, -1)
    )
    return is_separator & (np.roll(is_separator, 2) | np.roll(is_separator, -2))


@dataclass(frozen=True)
class _LabelledSentences:
    """Sentences encoded as `vocabulary` indices: every word of each `clean` one and the witness of each `toxic` one."""

    vocabulary: np.ndarray
    clean: RaggedArray
    toxic: np.ndarray


def _train(
    texts: pa.Array, is_toxic: np.ndarray, kernel: SubsequenceKernel, num_landmarks: int
) -> ToxicityModel:
    if is_toxic.all() or not is_toxic.any():
        return ToxicityModel()
    sentences = _label_sentences(texts.to_pylist(), is_toxic)
    if not len(sentences.toxic):
        return ToxicityModel()
    classifier = _fit_word_classifier(sentences, kernel, num_landmarks)
    return ToxicityModel(
        classifier,
        _calibrate(
            _top_margin_features(texts, _build_margin_cache(classifier)), is_toxic
        ),
    )


def _label_sentences(texts: list[str], is_toxic: np.ndarray) -> _LabelledSentences:
    sentence_lists = pa.array([_SENTENCE_BREAK_PATTERN.split(text) for text in texts])
    words = extract_normalized_words(sentence_lists.flatten())
    encoded = words.flatten().dictionary_encode()
    sentences = RaggedArray(
        encoded.indices.to_numpy().astype(np.int64), words.value_lengths().to_numpy()
    )
    sentence_text_ids = sentence_lists.value_parent_indices().to_numpy()

    word_ids, text_ids = np.divmod(
        pd.unique(sentences.values * len(texts) + sentence_text_ids[sentences.rows()]),
        len(texts),
    )
    scores = _compute_stem_scores(encoded.dictionary, word_ids, is_toxic[text_ids])
    # The top score among n unrelated words is about log(n) by chance. Cap the threshold, as tiny samples cannot reach it.
    threshold = min(np.log(len(scores)), scores.max() / 3)
    # Rescore without the toxic texts already explained by frequent toxic words, so that rare ones can be detected.
    unexplained = ~(
        is_toxic & (np.bincount(text_ids, scores[word_ids] > threshold) > 0)
    )[text_ids]
    scores = np.maximum(
        scores,
        _compute_stem_scores(
            encoded.dictionary, word_ids[unexplained], is_toxic[text_ids[unexplained]]
        ),
    )

    witnesses = _top_word_per_sentence(sentences, scores)
    clean = RaggedArray(
        sentences.values[np.repeat(~is_toxic[sentence_text_ids], sentences.lengths)],
        sentences.lengths[~is_toxic[sentence_text_ids]],
    )
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    return _LabelledSentences(
        vocabulary,
        clean,
        witnesses[is_toxic[sentence_text_ids] & (scores[witnesses] > threshold)],
    )


def _compute_stem_scores(
    vocabulary: pa.Array, word_ids: np.ndarray, is_toxic: np.ndarray
) -> np.ndarray:
    """Score each word's association with toxic texts as the highest log-likelihood ratio among its stems.

    `word_ids` and `is_toxic` have one entry per distinct (word, text) pair.
    """
    word_counts = np.bincount(word_ids, minlength=len(vocabulary))
    word_toxic_counts = np.bincount(word_ids, is_toxic, len(vocabulary))
    base_rate = (is_toxic.sum() + 1) / (len(is_toxic) + 2)
    scores = np.zeros(len(vocabulary))
    for length in _STEM_LENGTHS:
        stem_ids = (
            pc.utf8_slice_codeunits(vocabulary, 0, length)
            .dictionary_encode()
            .indices.to_numpy()
        )
        counts = np.bincount(stem_ids, word_counts)
        toxic_counts = np.bincount(stem_ids, word_toxic_counts)
        llr = _log_likelihood_term(
            toxic_counts, counts * base_rate
        ) + _log_likelihood_term(counts - toxic_counts, counts * (1 - base_rate))
        scores = np.maximum(
            scores, np.where(toxic_counts >= _MIN_PRECISION * counts, llr, 0)[stem_ids]
        )
    return np.where(2 * word_toxic_counts >= word_counts, scores, 0)


def _log_likelihood_term(observed: np.ndarray, expected: np.ndarray) -> np.ndarray:
    return observed * np.log(
        np.divide(observed, expected, out=np.ones(len(observed)), where=observed > 0)
    )


def _fit_word_classifier(
    sentences: _LabelledSentences, kernel: SubsequenceKernel, num_landmarks: int
) -> WordClassifier:
    """Fit the word classifier with hard negative mining.

    Negatives start as the most frequent clean words, and each round adds the top word of the highest-scoring clean
    sentences. Each positive is augmented with an underscore in the middle, where it disrupts the most subsequences.
    """
    words = sentences.vocabulary
    toxic_counts = np.bincount(sentences.toxic)
    positives = _top_k_indices(
        toxic_counts,
        np.flatnonzero(toxic_counts),
        _CANDIDATES_PER_LANDMARK * num_landmarks,
    )
    augmented = [
        f"{word[: len(word) // 2]}_{word[len(word) // 2 :]}"
        for word in words[positives]
    ]
    clean_counts = np.bincount(sentences.clean.values, minlength=len(words))
    negatives = _top_k_indices(
        clean_counts,
        np.setdiff1d(np.flatnonzero(clean_counts), positives),
        num_landmarks,
    )
    max_margins = np.full(len(words), -np.inf)

    def fit_svm() -> WordClassifier:
        landmark_ids = np.concatenate(
            [
                positives[: num_landmarks // 2],
                _top_k_indices(max_margins, negatives, num_landmarks),
            ]
        )[:num_landmarks]
        examples = [*words[positives], *augmented, *words[negatives]]
        costs = _SVM_COST * np.sqrt(
            np.concatenate(
                [
                    toxic_counts[positives],
                    toxic_counts[positives],
                    clean_counts[negatives],
                ]
            )
        )
        return Landmarks(kernel, words[landmark_ids]).fit(
            examples, np.arange(len(examples)) < 2 * len(positives), costs
        )

    for _ in range(_MAX_ROUNDS):
        margins = fit_svm().margins(words)
        max_margins = np.maximum(max_margins, margins)
        candidates = np.setdiff1d(
            _top_word_per_sentence(sentences.clean, margins),
            np.concatenate([positives, negatives]),
        )
        negatives = np.union1d(
            negatives,
            _top_k_indices(
                margins, candidates, _CANDIDATES_PER_LANDMARK * num_landmarks
            ),
        )
        if clean_counts[
            candidates[margins[candidates] > 0]
        ].sum() <= _FALSE_POSITIVE_TOLERANCE * len(sentences.clean):
            break
    return fit_svm()


def _build_margin_cache(classifier: WordClassifier) -> WordCache:
    return WordCache(lambda words: pa.array(classifier.margins(words)))


def _top_margin_features(texts: pa.Array, margin_cache: WordCache) -> np.ndarray:
    """Build one row per text: how far its top distinct margins exceed `_NON_TOXIC_MARGIN`, plus an intercept term."""
    words = extract_normalized_words(texts)
    excess = RaggedArray(
        np.maximum(margin_cache(words.flatten()).to_numpy() - _NON_TOXIC_MARGIN, 0),
        words.value_lengths().to_numpy(),
    )
    columns = []
    for _ in range(_TOP_K_WORDS):
        columns.append(excess.reduce(np.maximum))
        excess.values[excess.values == np.repeat(columns[-1], excess.lengths)] = 0
    return np.column_stack([*columns, np.ones(len(texts))])


def _calibrate(features: np.ndarray, is_toxic: np.ndarray) -> np.ndarray:
    """Fit an L2-regularised logistic regression by Newton's method and return its weights."""
    weights = np.zeros(features.shape[1])
    ridge = _CALIBRATION_PENALTY * np.eye(features.shape[1])
    for _ in range(_CALIBRATION_STEPS):
        predicted = logistic(features @ weights)
        hessian = features.T * (predicted * (1 - predicted)) @ features + ridge
        weights += np.linalg.solve(
            hessian, features.T @ (is_toxic - predicted) - ridge @ weights
        )
    return weights


def _top_word_per_sentence(sentences: RaggedArray, scores: np.ndarray) -> np.ndarray:
    """Return the id of the highest-scoring word in each sentence."""
    ranking = np.argsort(scores, kind="stable")
    return ranking[
        RaggedArray(np.argsort(ranking)[sentences.values], sentences.lengths).reduce(
            np.maximum
        )
    ]


def _top_k_indices(scores: np.ndarray, candidates: np.ndarray, k: int) -> np.ndarray:
    return candidates[np.argsort(-scores[candidates], kind="stable")[:k]]
