from itertools import combinations

import pytest

from soundmart.llm import decontamination
from soundmart.llm.decontamination import (
    OverlapRule,
    find_benchmark_overlaps,
    flag_contamination,
)
from tests.llm.corpora import TextGenerator, documents, words_of
from tests.support.compare import to_multiset
from tests.support.tables import create_dataframe

RULE = OverlapRule()


def benchmark(spark, items):
    return create_dataframe(spark, list(items), "item_id bigint, text string")


def brute_force_overlaps(words, item):
    min_matches = min(RULE.matches, len(item))
    for offset in (
        range(-len(item), len(words)) if len(item) >= RULE.min_item_words else ()
    ):
        match_positions = [
            i
            for i in range(max(offset, 0), min(offset + len(item), len(words)))
            if words[i] == item[i - offset]
        ]
        if any(
            last - first < RULE.window
            for first, last in zip(match_positions, match_positions[min_matches - 1 :])
        ):
            yield match_positions[0], match_positions[-1], len(match_positions)


def test_masks_cover_all_allowed_substitution_patterns():
    placements = [
        {start + offset for offset, bit in enumerate(mask) if bit == "1"}
        for mask in RULE.masks
        for start in range(RULE.window - len(mask) + 1)
    ]
    for substitutions in combinations(range(RULE.window), RULE.window - RULE.matches):
        assert any(positions.isdisjoint(substitutions) for positions in placements)


@pytest.mark.parametrize("sieve_bits", [23, 1])
def test_overlaps_match_brute_force_regardless_of_prefilter_saturation(
    spark, monkeypatch, sieve_bits
):
    monkeypatch.setattr(decontamination, "_MAX_SIEVE_BITS", sieve_bits)
    generator = TextGenerator(3)
    items = [generator.words(count) for count in (3, 6, 7, 12, 13, 16, 20, 45)]
    texts = []
    for item in items * 25:
        edited_item = generator.edited(
            item,
            generator.sample(range(len(item)), generator.randint(0, len(item) // 3)),
        )
        context = [generator.words(generator.choice([0, 20])) for _ in range(2)]
        words = [*context[0], *edited_item[generator.choice([0, 0, 3]) :], *context[1]]
        texts.append(generator.choice([" ", ",\n"]).join(words).upper())

    expected = [
        (doc_id, item_id, *overlap)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        for overlap in brute_force_overlaps(words_of(text), item)
    ]
    assert 30 < len(expected) < 150
    overlaps_df = find_benchmark_overlaps(
        documents(spark, texts), benchmark(spark, enumerate(map(" ".join, items)))
    )
    assert to_multiset(overlaps_df) == to_multiset(expected)


def test_contamination_respects_document_boundaries_and_handles_edge_case_items(spark):
    words = TextGenerator(4).words(20)
    item_text = " ".join(words)
    null_id_text = TextGenerator(5).prose(15)
    docs_df = documents(
        spark,
        [
            " ".join(words[:10]),
            " ".join(words[10:]),
            f"{item_text} {item_text} {null_id_text}",
            None,
        ],
    )
    items_df = benchmark(
        spark,
        [(1, item_text), (2, item_text), (None, null_id_text), (3, None), (4, "")],
    )
    expected = [(0, False, 0, 0), (1, False, 0, 0), (2, True, 2, 20), (3, False, 0, 0)]
    assert to_multiset(
        flag_contamination(docs_df.coalesce(1), items_df)
    ) == to_multiset(expected)
    assert (
        flag_contamination(docs_df, items_df.limit(0)).filter("contaminated").isEmpty()
    )
