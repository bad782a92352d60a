from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from soundmart.llm import corpus
from soundmart.llm.arrays import RaggedArray, splitmix64
from soundmart.llm.bag_minhash import exact_similarities, compute_signatures
from soundmart.llm.near_dedup import drop_near_duplicates, near_duplicate_classes
from tests.llm.corpora import TextGenerator, documents, words_of
from tests.support.compare import to_multiset


def to_ragged_multisets(*weights):
    rows = [
        np.repeat(splitmix64(np.arange(len(counts), dtype=np.uint64)), counts)
        for counts in weights
    ]
    return RaggedArray(
        np.concatenate(rows), np.array([len(row) for row in rows])
    ).sorted()


def brute_force_duplicate_classes(texts):
    doc_words = map(words_of, texts)
    shingle_counts = [
        Counter(
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        )
        for words in doc_words
    ]
    class_ids = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        overlap = (shingle_counts[a] & shingle_counts[b]).total()
        if 5 * overlap >= 4 * (
            shingle_counts[a].total() + shingle_counts[b].total() - overlap
        ):
            min_id, max_id = sorted((class_ids[a], class_ids[b]))
            class_ids = [
                min_id if class_id == max_id else class_id for class_id in class_ids
            ]
    return [
        (doc_id, class_id, doc_id == class_id)
        for doc_id, class_id in enumerate(class_ids)
    ]


@pytest.mark.parametrize(
    ("first", "second"),
    [
        ([1], [10]),
        ([5], [6]),
        ([3, 30], [20, 7]),
        ([1000, 1, 0], [777, 0, 5]),
        ([1] * 90 + [0] * 10, [0] * 10 + [1] * 90),
    ],
)
def test_signature_match_rate_approximates_weighted_jaccard(first, second):
    num_hashes = 20_000
    multisets = to_ragged_multisets(first, second)
    jaccard = np.minimum(first, second).sum() / np.maximum(first, second).sum()
    match_rate = np.equal(*compute_signatures(multisets, num_hashes)).mean()
    assert match_rate == pytest.approx(
        jaccard, abs=4 * np.sqrt(jaccard * (1 - jaccard) / num_hashes)
    )
    assert exact_similarities(multisets)[0, 1] == jaccard


def test_signatures_are_independent_of_batching():
    weights = [[count, 1, 2 * count] for count in range(1, 60)]
    batched = compute_signatures(to_ragged_multisets(*weights), 64)
    assert (
        batched
        == np.concatenate(
            [compute_signatures(to_ragged_multisets(counts), 64) for counts in weights]
        )
    ).all()


@pytest.mark.parametrize(
    ("block_size", "broadcast_ids"), [(128, corpus.MAX_BROADCAST_IDS), (3, 0)]
)
def test_duplicate_classes_match_brute_force(
    spark, configure, monkeypatch, block_size, broadcast_ids
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(corpus, "MAX_BROADCAST_IDS", broadcast_ids)
    generator = TextGenerator(1)
    original = generator.words(120)
    boilerplate = generator.words(60)
    edit_chain = [generator.words(100)]
    variants = [
        generator.edited(
            original, generator.sample(range(120), generator.randint(1, 4))
        )
        for _ in range(120)
    ]
    for position in range(5, 95, 6):
        edit_chain.append(generator.edited(edit_chain[-1], [position]))
    with_boilerplate = [
        boilerplate + generator.words(generator.randint(5, 25)) for _ in range(60)
    ]
    texts = [
        " ".join(words)
        for words in [*variants, *variants[:9], *edit_chain, *with_boilerplate]
    ]
    generator.shuffle(texts)

    expected = brute_force_duplicate_classes(texts)
    assert 30 < sum(is_kept for _, _, is_kept in expected) < 170
    assert to_multiset(
        near_duplicate_classes(documents(spark, texts), block_size=block_size)
    ) == to_multiset(expected)


@pytest.mark.parametrize("stored_again", [str, str.upper])
def test_duplicate_ids_keep_their_matches_in_oversized_bucket(spark, stored_again):
    generator = TextGenerator(2)
    boilerplate = generator.words(150)
    prefixes = [boilerplate + generator.words(40) for _ in range(24)]
    # The two texts sharing a prefix are near duplicates, although just over 10% of each text's shingles are unique to it.
    texts = [
        " ".join(prefix + generator.words(22)) for prefix in prefixes for _ in range(2)
    ]

    expected = brute_force_duplicate_classes(texts)
    assert sum(is_kept for _, _, is_kept in expected) == len(prefixes)
    docs_df = documents(spark, texts).union(documents(spark, map(stored_again, texts)))
    assert to_multiset(near_duplicate_classes(docs_df, block_size=3)) == to_multiset(
        expected * 2
    )


def test_counts_repeated_shingles_with_inclusive_threshold_and_exact_match_for_short_texts(
    spark,
):
    words = [f"w{i}" for i in range(104)]
    phrase = "la di da di dum "
    texts = [
        *(" ".join(words[:count]) for count in (104, 84, 67)),
        phrase * 10,
        phrase * 9,
        phrase * 3,
    ]
    texts += ["Two words", "two, WORDS!", "two words more", None, "", "?!"]
    deduplicated_df = drop_near_duplicates(documents(spark, texts))
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [
        0,
        2,
        3,
        5,
        6,
        8,
        9,
    ]
