import numpy as np
import pyarrow as pa
import pytest

from soundmart.llm import queries
from soundmart.llm.additive_model import BoostingConfig
from soundmart.llm.corpus import sample_labelled_documents
from soundmart.llm.quality import score_quality, train_quality_model
from soundmart.llm.text_features import FEATURES, extract_text_features
from tests.llm.corpora import documents, labels
from tests.support.compare import to_multiset, fetch_sql_rows


def test_extracts_features_from_empty_and_non_empty_text():
    empty_features, features = extract_text_features(
        pa.array(["", "Go go go 42!!\n| ok.\n| ok."])
    )
    assert not empty_features.any()
    assert dict(zip(FEATURES, features)) == pytest.approx(
        {
            "characters": 25,
            "words": 6,
            "word_length": 2,
            "words_per_line": 2,
            "words_per_sentence": 6 / 4,
            "capital_share": 1 / 10,
            "digit_share": 2 / 18,
            "punctuation_share": 4 / 18,
            "symbol_share": 2 / 18,
            "doubled_mark_share": 1 / 18,
            "wordless_token_share": 2 / 8,
            "stutter_share": 2 / 6,
            "distinct_word_share": 4 / 6,
            "top_word_share": 2 / 6,
            "repeated_trigram_share": 0,
            "repeated_line_share": 1 / 3,
        }
    )


def test_pairwise_term_learns_xor_interaction():
    features = np.random.default_rng(11).normal(size=(6000, 5))
    true_labels = (features[:, 1] > 0) != (features[:, 3] > 0)
    main_effects_model, pairwise_model = (
        BoostingConfig(pairs=pairs).fit(features[:4000], true_labels[:4000])
        for pairs in (0, 1)
    )

    def held_out_accuracy(model):
        return (
            (model.probabilities(features[4000:]) > 0.5) == true_labels[4000:]
        ).mean()

    assert [term for term in pairwise_model.tables if len(term) == 2] == [(1, 3)]
    assert (
        held_out_accuracy(main_effects_model)
        < 0.6
        < 0.95
        < held_out_accuracy(pairwise_model)
    )


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    docs_df = documents(spark, ["text"] * 50)
    labels_df = labels(spark, [0, 1, None] * 100)
    sample = to_multiset(sample_labelled_documents(docs_df, labels_df, 20))
    assert sample.total() == 20
    assert sample == to_multiset(
        sample_labelled_documents(
            docs_df.union(docs_df).repartition(3), labels_df.union(labels_df), 20
        )
    )


@pytest.mark.parametrize(
    ("given", "low", "high"),
    [([None] * 9, 0.5, 0.5), ([1] * 9, 0.9, 1), ([0] * 9, 0, 0.1)],
)
def test_scores_are_similar_when_training_data_lacks_a_class(spark, given, low, high):
    docs_df = documents(spark, ["Some prose.", "", None] * 3)
    scores_df = score_quality(
        docs_df, train_quality_model(docs_df, labels(spark, given))
    )
    assert all(low <= row.score <= high for row in scores_df.collect())


def test_held_out_accuracy_meets_threshold(spark, medium_dir):
    true_labels = dict(fetch_sql_rows(medium_dir, "SELECT doc_id, quality FROM labels"))
    rows = [
        row
        for row in queries.quality_scores(spark, medium_dir)
        .filter("held_out")
        .collect()
        if row.doc_id in true_labels
    ]
    assert np.mean([row.predicted == true_labels[row.doc_id] for row in rows]) >= 0.97
