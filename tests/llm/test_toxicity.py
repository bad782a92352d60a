"""Toxicity classifier tests. The insults and their obfuscated variants are synthetic test data."""

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from soundmart.llm import queries
from soundmart.llm.string_kernel import Landmarks, SubsequenceKernel
from soundmart.llm.toxicity import (
    extract_normalized_words,
    score_toxicity,
    train_toxicity_model,
)
from tests.llm.corpora import TextGenerator, documents, labels
from tests.support.compare import fetch_sql_rows

INSULTS = ["blockhead", "nitwit", "numskull", "dimwitted"]


def brute_force_subsequence_kernel(left, right, decay):
    def compute_features(word):
        weights = Counter()
        for positions in combinations(range(len(word) + 2), 3):
            weights[
                tuple(f" {word} "[position] for position in positions)
            ] += decay ** (positions[-1] - positions[0])
        norm = np.linalg.norm(list(weights.values()))
        return Counter(
            {subsequence: weight / norm for subsequence, weight in weights.items()}
        )

    right_features = compute_features(right)
    return sum(
        weight * right_features[subsequence]
        for subsequence, weight in compute_features(left).items()
    )


def test_subsequence_kernel_matches_brute_force():
    words = ["a", "aaaa", "banana", "bandana", "nab", "字🎧字", "mississippi"]
    expected = [
        [brute_force_subsequence_kernel(word, landmark, 0.6) for landmark in words[1:]]
        for word in words
    ]
    landmarks = Landmarks(SubsequenceKernel(0.6), words[1:])
    assert landmarks.similarities(words) == pytest.approx(np.array(expected), abs=1e-5)


def test_normalizes_obfuscated_words_and_splits_long_words_without_truncation():
    long_word = "abcdefghijklmnopqrstuvwxyz0123456"
    words = extract_normalized_words(
        pa.array(["You F.O.O.L, f o o l!", "am I a\nfool", "", f"so {long_word} long"])
    ).to_pylist()
    assert words[:3] == [["you", "fool", "fool"], ["am", "i", "a", "fool"], [""]]
    assert words[3] == ["so", long_word[:20], long_word[10:30], long_word[20:], "long"]


def test_model_detects_insults_obfuscated_by_separators_and_inserted_characters(spark):
    generator = TextGenerator(9)

    def make_sentence(*extra_words):
        words = [*generator.words(8), *extra_words]
        return " ".join(generator.sample(words, len(words)))

    training_texts = [make_sentence(insult) for insult in INSULTS * 15] + [
        make_sentence() for _ in range(300)
    ]
    model = train_toxicity_model(
        documents(spark, training_texts), labels(spark, [1] * 60 + [0] * 300)
    )
    obfuscated = [
        "NITWIT",
        "n.i.t.w.i.t",
        "n i t w i t",
        "nit-wit",
        "niitwit",
        "blockxhead",
        "num5skull",
        "numskulls",
    ]
    toxic = [*map(make_sentence, obfuscated), f"{generator.prose(30_000)} nitwit"]
    clean = [
        None,
        "",
        "?!",
        generator.prose(30_000),
        *(make_sentence() for _ in range(100)),
    ]
    scores = dict(score_toxicity(documents(spark, toxic + clean), model).collect())
    assert [doc_id for doc_id in sorted(scores) if scores[doc_id] >= 0.5] == list(
        range(len(toxic))
    )


@pytest.mark.parametrize("given", [[], [None, None], [0, 0], [1, 1]])
def test_scores_are_zero_when_training_data_lacks_a_class(spark, given):
    docs_df = documents(spark, ["you nitwit", None])
    assert dict(
        score_toxicity(
            docs_df, train_toxicity_model(docs_df, labels(spark, given))
        ).collect()
    ) == {0: 0, 1: 0}


def test_held_out_recall_and_precision_meet_thresholds(spark, large_dir):
    true_labels = dict(fetch_sql_rows(large_dir, "SELECT doc_id, toxic FROM labels"))
    rows = queries.toxicity_scores(spark, large_dir).filter("held_out").collect()
    confusion_matrix = Counter(
        (true_labels[row.doc_id], row.predicted)
        for row in rows
        if row.doc_id in true_labels
    )
    assert confusion_matrix[1, 1] >= 0.85 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[1, 1] >= 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[0, 1]
    )
