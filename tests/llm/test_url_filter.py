"""URL filter tests. The sites and their labels are synthetic test data."""

import pytest
from pyspark.sql.functions import col, isnotnull, when

from soundmart.llm import queries, sql
from soundmart.llm.tables import PAGES
from soundmart.llm.url_filter import Rule, filter_urls
from tests.support.compare import assert_matches_sql
from tests.support.tables import create_dataframe, write_snapshot

EDGE_CASE_URLS = [
    None,
    "",
    "example.net/en/",
    "://",
    "http://a.net",
    "http://NET/",
    "http://internet/",
    "http://É.Example.NET/en/1?next=http://b.org/fr/",
    "http://badexample.net/en/",
    "http://example.net/EN/",
    "http://example.com:80/de/",
    "http://example.com/de/a\nb#/c",
    "x?y://a.org/fr/*",
    "http://a.org?/fr/",
    "http://a.org" + "/deep" * 2000,
]
USERS = "ann bob cy dee eve flo gus hal ida jo kit lee max ned".split()


@pytest.fixture
def odd_dir(tmp_path):
    return write_snapshot(
        tmp_path,
        {
            PAGES: [
                (page_id or None, url, None)
                for page_id, url in enumerate(EDGE_CASE_URLS)
            ]
            * 2
        },
    )


@pytest.fixture
def empty_dir(tmp_path):
    return write_snapshot(tmp_path, {PAGES: []})


def run_url_filter(spark, labelled_urls, rules=()):
    rows = [(page_id, *row, "clash") for page_id, row in enumerate(labelled_urls)]
    pages_df = create_dataframe(
        spark, rows, "page_id bigint, url string, unwanted boolean, host string"
    )
    return {
        row.host + row.path: row
        for row in filter_urls(pages_df, rules, col("unwanted")).collect()
    }


@pytest.mark.parametrize("snapshot", ["medium_dir", "odd_dir", "empty_dir"])
def test_hosts_paths_and_rules_match_reference_sql(spark, request, snapshot):
    snapshot_dir = request.getfixturevalue(snapshot)
    verdicts_df = queries.url_verdicts(spark, snapshot_dir)
    assert {row.verdict for row in verdicts_df.collect()} <= {"allow", "block"}
    rule_verdicts_df = verdicts_df.withColumn(
        "verdict", when(isnotnull("rule"), col("verdict"))
    ).drop("template", "purity")
    assert_matches_sql(rule_verdicts_df, snapshot_dir, sql.URL_RULE_VERDICTS)


def test_labels_propagate_to_unlabelled_pages_via_wildcard_segments(spark):
    pages = [
        (f"http://a/u/{user}/promo/{i}", True if i < 4 else None)
        for i, user in enumerate(USERS)
    ]
    pages += [
        (f"http://a/u/{user}/posts/{i}", False if i < 4 else None)
        for i, user in enumerate(USERS)
    ]
    rows = run_url_filter(
        spark,
        [*pages, ("http://b/u/ned/promo/1", None)],
        [Rule("allow", "a", "/u/max/")],
    )
    assert rows["a/u/ned/promo/13"][3:] == (
        None,
        "allow",
        "/u/*/promo/{n}",
        pytest.approx(5 / 7),
    )

    rows = run_url_filter(spark, [*pages, ("http://b/u/ned/promo/1", None)])
    assert rows["a/u/ned/promo/13"][3:] == (
        None,
        "block",
        "/u/*/promo/{n}",
        pytest.approx(5 / 6),
    )
    assert rows["a/u/ned/posts/13"][3:] == (
        None,
        "allow",
        "/u/*/posts/{n}",
        pytest.approx(1 / 6),
    )
    assert rows["b/u/ned/promo/1"][3:] == (None, "allow", "/u/ned/promo/{n}", 0.5)


def test_branches_merge_only_when_label_distributions_are_similar(spark):
    unwanted_counts = {"a/red": 19, "a/blue": 18, "b/red": 19, "b/blue": 2}
    pages = [
        (f"http://{branch}/{i}.html", i < count)
        for branch, count in unwanted_counts.items()
        for i in range(20)
    ]
    pages += [
        (f"http://c/{user}/{i}", user == "eve") for user in USERS for i in range(5)
    ]
    rows = run_url_filter(spark, pages)
    outcomes = {url: (row.template, row.verdict) for url, row in rows.items()}
    assert (
        outcomes["a/red/0.html"]
        == outcomes["a/blue/19.html"]
        == ("/*/{n}.html", "block")
    )
    assert outcomes["b/red/0.html"] == ("/red/{n}.html", "block")
    assert outcomes["b/blue/0.html"] == ("/blue/{n}.html", "allow")
    assert (outcomes["c/eve/0"], outcomes["c/ann/0"]) == (
        ("/eve/{n}", "block"),
        ("/*/{n}", "allow"),
    )
