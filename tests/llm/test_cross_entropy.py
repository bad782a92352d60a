import math
from collections import Counter
from itertools import pairwise

import pytest

from soundmart.llm import queries, vocabulary
from soundmart.llm.batches import iter_single_rows
from soundmart.llm.cross_entropy import cross_entropy_difference
from tests.llm.corpora import TextGenerator, documents
from tests.support.compare import fetch_sql_rows


def reference_cross_entropy(tokens, training_docs, vocabulary_size, prior_weight):
    unigram_counts = Counter(token for doc in training_docs for token in doc[1:])
    bigram_counts = Counter(pair for doc in training_docs for pair in pairwise(doc))

    def bigram_probability(context, word):
        unigram_prob = (unigram_counts[word] + 1) / (
            unigram_counts.total() + vocabulary_size
        )
        return (bigram_counts[context, word] + prior_weight * unigram_prob) / (
            unigram_counts[context] + prior_weight
        )

    return -sum(math.log2(bigram_probability(*pair)) for pair in pairwise(tokens)) / (
        len(tokens) - 1
    )


@pytest.mark.parametrize(("targets", "min_count"), [(25, 2), (25, 5), (64, 1), (0, 2)])
def test_cross_entropy_matches_leave_one_out_reference(
    spark, monkeypatch, configure, targets, min_count
):
    configure({"spark.sql.execution.arrow.maxBytesPerBatch": "500"})
    monkeypatch.setattr(vocabulary, "_TOKENS_PER_SHARD", 50)
    generator = TextGenerator(6)
    texts = [
        None,
        "",
        *(generator.prose(generator.randint(1, 60)) for _ in range(60)),
    ] + ["ka ka ka"] * 2
    doc_words = [(text or "").lower().split() for text in texts]
    word_counts = Counter(word for words in doc_words[:targets] for word in words)
    vocab = {word for word, count in word_counts.items() if count >= min_count}
    tokens = [
        ["</s>", *(word if word in vocab else "<unk>" for word in words), "</s>"]
        for words in doc_words
    ]

    target_ids = spark.range(targets).toDF("doc_id")
    scored_rows = cross_entropy_difference(
        documents(spark, texts), target_ids, min_count, prior_weight=5
    ).collect()
    assert sorted(row[:2] for row in scored_rows) == [
        (doc_id, len(words) + 1) for doc_id, words in enumerate(doc_words)
    ]
    for row in scored_rows:
        target_loss, background_loss = (
            reference_cross_entropy(
                tokens[row.doc_id],
                [tokens[doc_id] for doc_id in range(num_docs) if doc_id != row.doc_id],
                len(vocab) + 2,
                5,
            )
            for num_docs in (targets, len(texts))
        )
        assert row[2:] == pytest.approx(
            (target_loss, background_loss, target_loss - background_loss)
        )


def test_large_vocabulary_assigns_unique_token_ids(spark):
    text_expr = "array_join(sequence(id div 2 * 1000, id div 2 * 1000 + 999), ' ')"
    docs_df = (
        spark.range(1200)
        .selectExpr("id AS doc_id", "true AS in_target", f"{text_expr} AS text")
        .repartition(5)
    )
    blocks_df, corpus_stats = vocabulary.encode_corpus(docs_df, min_count=2)
    rows = iter_single_rows(blocks_df.toArrow().to_batches())
    token_counts = Counter(
        token
        for row in rows
        for token in vocabulary.TokenBlock.from_arrow(row).tokens.values.tolist()
    )
    assert Counter(token_counts.values()) == {2: 600_000, 1200: 1}
    assert (corpus_stats.tokens, corpus_stats.distinct_ids) == (1_201_200, 600_002)
    assert max(token_counts) < corpus_stats.id_limit


def test_high_quality_documents_score_lower_than_low_quality(spark, medium_dir):
    scores = {
        row.doc_id: row.score
        for row in queries.language_model_scores(spark, medium_dir).collect()
    }
    bad_scores, good_scores = (
        [
            scores[doc_id]
            for (doc_id,) in fetch_sql_rows(
                medium_dir, f"SELECT doc_id FROM labels WHERE quality = {label}"
            )
        ]
        for label in (0, 1)
    )
    assert sum(good < bad for good in good_scores for bad in bad_scores) > 0.8 * len(
        good_scores
    ) * len(bad_scores)
