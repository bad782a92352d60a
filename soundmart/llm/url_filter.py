"""Classify URLs by rules, falling back to a per-host tree of path templates, using only built-in Spark functions.

A path such as /user/ann/posts/17 becomes the template /user/*/posts/{n}. All URLs with the same host and template share
one verdict, so a few labelled pages are enough to classify many pages with the same URL structure.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    coalesce,
    col,
    count,
    count_if,
    lit,
    lower,
    posexplode,
    regexp_extract,
    regexp_replace,
    split,
    sqrt,
    struct,
    transform,
    translate,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from soundmart.operators.joins import lookup
from soundmart.scratch import materialize, staged

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_IDENTIFIER_PATTERN = (
    r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}|[0-9a-fA-F]{16,}"
)
_NUMBER_PATTERN = r"[0-9]+"
_WILDCARD = "*"
_COUNT_COLUMNS = ("urls", "labelled", "unwanted")


class Rule(NamedTuple):
    """An allow or block rule for a `host` and all its subdomains, limited to paths with the prefix `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = ""

    @property
    def name(self) -> str:
        """The host concatenated with the path prefix."""
        return self.host + self.path


@dataclass(frozen=True)
class TreeConfig:
    """Thresholds for merging sibling branches into a wildcard and for blocking a template.

    A branch is eligible to merge if its rate of unwanted pages is within `max_deviation` standard deviations of its
    siblings' rate. It merges if it has at least `min_labels` labels, or if it looks like a path parameter value: one of
    at least `min_fanout` siblings, holding at most the fraction `max_value_share` of their URLs.

    A template's purity is its fraction of unwanted labels, after adding `smoothing` pseudocounts to each class. It is
    blocked at `min_purity` or above, which by default takes three unwanted pages and no wanted ones.
    """

    max_deviation: float = 2.0
    min_labels: int = 10
    min_fanout: int = 12
    max_value_share: float = 0.2
    smoothing: float = 1.0
    min_purity: float = 0.8


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    unwanted: Column | None = None,
    config: TreeConfig = TreeConfig(),
) -> DataFrame:
    """Return each row's `page_id`, `host`, `path`, `rule`, `verdict`, `template` and template `purity`.

    The longest rule matching the `url` sets the verdict, with ties going to the first one listed. If no rule matches,
    a page is blocked when its template is. The tree is trained on the nullable boolean label `unwanted` and on the
    rule verdicts, which take precedence.

    A URL that is null or has no "://" gets an empty host and path. Every row is classified and counts as a separate
    label, including duplicates and rows with a null id. Other columns are read only by `unwanted`.
    """
    host, path = (
        coalesce(regexp_extract("url", _HOST_AND_PATH_PATTERN, group), lit(""))
        for group in (1, 2)
    )
    urls = pages.select(
        "page_id",
        translate(host, string.ascii_uppercase, string.ascii_lowercase).alias("host"),
        path.alias("path"),
        (lit(None) if unwanted is None else unwanted).cast("boolean").alias("label"),
    )
    urls = materialize(urls).withColumns(
        {"rule": _longest_matching_rule(rules), "shape": _normalize_path(col("path"))}
    )

    label = coalesce(col("rule.verdict") == "block", "label")
    counts = (
        count("*").alias("urls"),
        count(label).alias("labelled"),
        count_if(label).alias("unwanted"),
    )
    leaves = _assign_templates(urls.groupBy("host", "shape").agg(*counts), config)
    purity = (F.sum("unwanted") + config.smoothing) / (
        F.sum("labelled") + 2 * config.smoothing
    )
    purities = leaves.groupBy("host", "template").agg(purity.alias("purity"))
    scored_leaves = lookup(
        leaves.drop(*_COUNT_COLUMNS), purities, ["host", "template"], spread_by="shape"
    )

    template_verdict = when(col("purity") >= config.min_purity, "block").otherwise(
        "allow"
    )
    return lookup(urls, scored_leaves, ["host", "shape"], spread_by="page_id").select(
        "page_id",
        "host",
        "path",
        col("rule.name").alias("rule"),
        coalesce("rule.verdict", template_verdict).alias("verdict"),
        "template",
        "purity",
    )


def keyword_weak_label(url: Column | str, keywords: Sequence[str]) -> Column:
    """Return a weak label for `filter_urls`: true if a lowercase keyword is a whole word in the URL, else null."""
    return when(arrays_overlap(split(lower(url), "[^a-z]+"), lit(list(keywords))), True)


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    def match_rule(rule: Rule) -> Column:
        host_matches = (col("host") == rule.host) | col("host").endswith(
            f".{rule.host}"
        )
        rule_struct = struct(
            lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")
        )
        return when(host_matches & col("path").startswith(rule.path), rule_struct)

    longest_first = sorted(rules, key=lambda rule: -len(rule.name))
    return coalesce(
        *map(match_rule, longest_first),
        lit(None).cast("struct<name: string, verdict: string>"),
    )


def _normalize_path(path: Column) -> Column:
    """Replace UUIDs, long hex ids and numbers in the path with placeholders."""
    return regexp_replace(
        regexp_replace(path, _IDENTIFIER_PATTERN, "{id}"), _NUMBER_PATTERN, "{n}"
    )


def _assign_templates(leaves: DataFrame, config: TreeConfig) -> DataFrame:
    """Assign a `template` to each `host` and normalized path (`shape`).

    Each iteration replaces the shallowest mergeable segment of every path with the wildcard. The children of merged
    siblings then share a parent, and the next iteration evaluates them on their pooled counts.
    """
    segments = split("template", "/")
    depth = col("depth")
    leaves = materialize(leaves.withColumn("template", col("shape")))
    while True:
        nodes = leaves.select("*", posexplode(segments).alias("depth", "segment"))
        nodes = nodes.withColumn(
            "parent", xxhash64("host", depth, F.slice(segments, 1, depth))
        ).drop("template")
        with staged(_find_mergeable_branches(nodes, config)) as mergeable_branches:
            if mergeable_branches.isEmpty():
                return leaves
            mergeable_nodes = lookup(
                nodes,
                mergeable_branches,
                ["parent", "segment"],
                "semi",
                spread_by="shape",
            )
            min_depths = mergeable_nodes.groupBy("host", "shape").agg(
                F.min(depth).alias("depth")
            )
            new_segments = transform(
                segments,
                lambda segment, i: when(i == depth, _WILDCARD).otherwise(segment),
            )
            with_depth = leaves.join(min_depths, ["host", "shape"], "left")
            leaves = materialize(
                with_depth.withColumn("template", array_join(new_segments, "/")).drop(
                    "depth"
                )
            )


def _find_mergeable_branches(nodes: DataFrame, config: TreeConfig) -> DataFrame:
    """Return the `parent` and `segment` of each branch that can merge with a sibling into a wildcard."""
    branches = nodes.groupBy("parent", "segment").agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )
    parent_stats = branches.groupBy("parent").agg(
        count("*").alias("fanout"),
        F.sum("urls").alias("family_urls"),
        zeroifnull(try_divide(F.sum("unwanted"), F.sum("labelled"))).alias("rate"),
    )
    labelled = col("labelled")
    rate = col("rate")
    is_wildcard = col("segment") == _WILDCARD
    # The 0.5 is a continuity correction, since label counts are integers.
    tolerance = 0.5 + config.max_deviation * sqrt(labelled * rate * (1 - rate))
    within_tolerance = F.abs(col("unwanted") - labelled * rate) <= tolerance
    has_low_share = col("urls") <= config.max_value_share * col("family_urls")
    is_path_param = has_low_share & (col("fanout") >= config.min_fanout)

    siblings = lookup(
        branches,
        parent_stats.filter("fanout > 1"),
        ["parent"],
        "inner",
        spread_by="segment",
    )
    candidates = siblings.filter(
        is_wildcard
        | within_tolerance & (is_path_param | (labelled >= config.min_labels))
    )
    eligible_parents = candidates.groupBy("parent").count().filter("count > 1")
    return lookup(
        candidates.filter(~is_wildcard), eligible_parents, ["parent"], "semi"
    ).select("parent", "segment")
