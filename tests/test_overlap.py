import random
from collections import defaultdict
from itertools import combinations

import pytest

from soundmart.operators import overlap, similarity
from tests.support.compare import to_multiset
from tests.support.tables import create_dataframe

LINKS_SCHEMA = "item bigint, member bigint"


def group_members_by_item(links):
    members_by_item = defaultdict(set)
    for item, member in links:
        members_by_item[item].add(member)
    return dict(sorted(members_by_item.items()))


def brute_force_top_k_overlaps(links, k, min_shared):
    members_by_item = group_members_by_item(links)
    for item, members in members_by_item.items():
        ranked = sorted(
            (-len(members & other_members), other)
            for other, other_members in members_by_item.items()
            if other != item
        )
        for rank, (negated_overlap, other) in enumerate(ranked[:k], 1):
            if -negated_overlap >= min_shared:
                yield item, other, -negated_overlap, rank


@pytest.fixture(scope="module")
def links_with_heavy_members():
    rng = random.Random(5)
    degrees = [60, 45, 30, 30, 20, 12, *(rng.randint(1, 6) for _ in range(50))]
    return [
        (item, member)
        for member, degree in enumerate(degrees)
        for item in rng.sample(range(60), degree)
    ]


def test_tiled_cooccurrence_counts_each_pair_once(
    spark, monkeypatch, links_with_heavy_members
):
    monkeypatch.setattr(overlap, "TILE_SIDE", 2)
    pairs = combinations(group_members_by_item(links_with_heavy_members).items(), 2)
    expected = [
        (item, other, len(members & other_members))
        for (item, members), (other, other_members) in pairs
        if members & other_members
    ]
    assert to_multiset(
        overlap.count_cooccurrences(
            create_dataframe(spark, links_with_heavy_members, LINKS_SCHEMA)
        )
    ) == to_multiset(expected)


@pytest.mark.parametrize(
    ("min_shared", "signature_limit"), [(1, 1024), (2, 1024), (3, 2)]
)
def test_top_k_cooccurrences_are_exact_when_pair_generation_skips_heavy_members(
    spark, monkeypatch, links_with_heavy_members, min_shared, signature_limit
):
    monkeypatch.setattr(overlap, "SIGNATURE_LIMIT", signature_limit)
    result = overlap.top_k_cooccurrences(
        create_dataframe(spark, links_with_heavy_members, LINKS_SCHEMA),
        3,
        min_shared,
        light_limit=10,
    )
    assert to_multiset(result) == to_multiset(
        brute_force_top_k_overlaps(links_with_heavy_members, 3, min_shared)
    )


def test_jaccard_search_handles_sets_much_larger_than_sketches_and_slices(
    spark, monkeypatch
):
    monkeypatch.setattr(similarity, "MEMBERS_PER_SLICE", 100)
    rng = random.Random(6)
    links = [(item, -1) for item in range(90)]
    for item in range(90):
        cluster_members = range(item % 3 * 2000, item % 3 * 2000 + 2000)
        links += [
            (item, member)
            for member in rng.sample(cluster_members, rng.choice([5, 250, 600, 1500]))
        ]
    sets = {
        item: members
        for item, members in group_members_by_item(links).items()
        if len(members) >= 10
    }
    exact_jaccard = {
        (a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        for a, b in combinations(sets, 2)
    }

    search = similarity.JaccardSearch(10, min_similarity=0.1, sure_similarity=0.15)
    matches = {
        (row.item, row.other): row.similarity
        for row in search.pairs(create_dataframe(spark, links, LINKS_SCHEMA)).collect()
    }
    assert matches == pytest.approx({pair: exact_jaccard[pair] for pair in matches})
    assert min(matches.values()) >= 0.1
    expected_pairs = {pair for pair, value in exact_jaccard.items() if value >= 0.15}
    assert len(expected_pairs) > 100
    assert len(expected_pairs & matches.keys()) >= 0.97 * len(expected_pairs)


def test_jaccard_search_finds_large_subsets_at_high_recall_threshold(spark):
    num_pairs = 300
    subset_size = 300
    superset_size = 2000
    supersets = spark.range(num_pairs * superset_size).selectExpr(
        f"2 * (id DIV {superset_size}) AS item", "id AS member"
    )
    links = supersets.union(
        supersets.filter(f"member % {superset_size} < {subset_size}").selectExpr(
            "item + 1", "member"
        )
    )

    matches = (
        similarity.JaccardSearch(10, min_similarity=0.1, sure_similarity=0.15)
        .pairs(links)
        .collect()
    )
    assert set(matches) <= {(2 * pair, 2 * pair + 1, 0.15) for pair in range(num_pairs)}
    assert len(matches) >= 0.99 * num_pairs


def test_jaccard_search_finds_small_sets_sharing_only_heavy_members(spark):
    links = [
        (item, member)
        for item in range(8)
        for member in [-1, -2, -3, *range(10 * item, 10 * item + 7)]
    ]
    search = similarity.JaccardSearch(10, min_similarity=0.1, sure_similarity=0.15)
    assert to_multiset(
        search.pairs(create_dataframe(spark, links, LINKS_SCHEMA))
    ) == to_multiset((*pair, 3 / 17) for pair in combinations(range(8), 2))
