import random
import string
from collections import Counter, defaultdict
from itertools import pairwise

import pytest

from soundmart.analytics import network, queries
from soundmart.operators.graphs import bipartite_pagerank, connected_components
from soundmart.tables import USERS
from tests.support.compare import to_multiset, fetch_sql_rows
from tests.support.tables import create_dataframe


def reference_connected_components(users):
    ascii_lower = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    labels = {user[0]: user[0] for user in users}
    users_by_login = defaultdict(list)
    for user_id, *logins in users:
        for login_type, login in enumerate(logins):
            if login and login.strip(" "):
                users_by_login[
                    login_type, login.strip(" ").translate(ascii_lower)
                ].append(user_id)
    while unmerged := [
        group
        for group in users_by_login.values()
        if len({labels[user_id] for user_id in group}) > 1
    ]:
        for group in unmerged:
            labels.update(
                dict.fromkeys(group, min(labels[user_id] for user_id in group))
            )
    component_sizes = Counter(labels.values())
    return [
        (user_id, label, component_sizes[label]) for user_id, label in labels.items()
    ]


def reference_pagerank(edges):
    artist_degrees = Counter(artist for artist, _ in edges)
    fan_degrees = Counter(fan for _, fan in edges)
    scores = dict.fromkeys(artist_degrees, 1 / len(artist_degrees))
    for _ in range(200):
        fan_scores, contributions = Counter(), Counter()
        for artist, fan in edges:
            fan_scores[fan] += scores[artist] / artist_degrees[artist]
        for artist, fan in edges:
            contributions[artist] += fan_scores[fan] / fan_degrees[fan]
        scores = {
            artist: 0.15 / len(artist_degrees) + 0.85 * contributions[artist]
            for artist in artist_degrees
        }
    return artist_degrees, scores


@pytest.mark.parametrize("snapshot", ["medium_dir", "awkward_dir"])
def test_duplicate_accounts_match_reference_connected_components(
    spark, request, snapshot
):
    snapshot_dir = request.getfixturevalue(snapshot)
    expected = reference_connected_components(
        fetch_sql_rows(snapshot_dir, "SELECT userid, username, email FROM users")
    )
    assert to_multiset(queries.duplicate_accounts(spark, snapshot_dir)) == to_multiset(
        expected
    )


def test_duplicate_accounts_ignore_blank_logins_and_cross_column_matches(spark):
    users = [
        (1, "x", " ", None),
        (2, "", "x", None),
        (3, None, None, None),
        (4, " ", "", None),
        (5, " X", None, None),
    ]
    groups_df = network.duplicate_accounts(USERS.of(spark, users))
    assert to_multiset(groups_df) == to_multiset(
        [(1, 1, 2), (5, 1, 2), (2, 2, 1), (3, 3, 1), (4, 4, 1)]
    )


def test_each_long_chain_forms_one_component(spark):
    nodes = random.Random(4).sample(range(10_000), 1000)
    edges = [*pairwise(nodes[:900]), *pairwise(nodes[900:])]
    components = dict(
        connected_components(
            create_dataframe(spark, edges, "a bigint, b bigint")
        ).collect()
    )
    assert (
        len({components[node] for node in nodes[:900]})
        == len({components[node] for node in nodes[900:]})
        == 1
    )
    assert components[nodes[0]] != components[nodes[-1]]


@pytest.mark.parametrize("snapshot", ["small_dir", "awkward_dir"])
def test_artist_influence_matches_reference_pagerank(spark, request, snapshot):
    snapshot_dir = request.getfixturevalue(snapshot)
    likes_sql = "SELECT DISTINCT artistid, userid FROM likes JOIN tracks USING (trackid) JOIN artists USING (artistid)"
    fan_counts, scores = reference_pagerank(
        fetch_sql_rows(snapshot_dir, f"{likes_sql} WHERE userid IS NOT NULL")
    )
    ranks = queries.artist_influence_rank(spark, snapshot_dir).collect()
    assert {row.artistid: row.fans for row in ranks} == fan_counts
    assert {row.artistid: row.score for row in ranks} == pytest.approx(scores, rel=1e-7)


@pytest.mark.parametrize(
    ("links", "expected"),
    [([], {}), ([(1, 1)], {1: 1}), ([(1, 1), (2, 2)], {1: 0.5, 2: 0.5})],
)
def test_pagerank_on_trivial_graphs(spark, links, expected):
    ranks_df = bipartite_pagerank(
        create_dataframe(spark, links, "item bigint, member bigint")
    )
    assert dict(ranks_df.select("item", "score").collect()) == pytest.approx(expected)
