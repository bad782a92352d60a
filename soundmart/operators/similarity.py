"""Set similarity search over items, given distinct (`item`, `member`) links."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    log2,
    pmod,
    row_number,
    sequence,
    sqrt,
    xxhash64,
)

from soundmart.operators.joins import lookup
from soundmart.operators.overlap import count_cooccurrences
from soundmart.scratch import materialize

MEMBERS_PER_SLICE = 4096

# Allowed shortfall in sketch overlap, in standard deviations. Fewer than 1% of pairs at `sure_similarity` are missed.
_MARGIN = 2.5


@dataclass(frozen=True)
class JaccardSearch:
    """Find item pairs with at least `min_size` members each and a Jaccard similarity of at least `min_similarity`.

    Candidates are generated from sketches of about `sketch_size` members, so a popular item costs no more to pair than
    a small one. They are then verified against the full member sets, so reported similarities are exact. Pairs near the
    threshold may be missed, while those at or above `sure_similarity` are found with high probability.
    """

    min_size: int
    min_similarity: float
    sure_similarity: float
    sketch_size: int = 64

    def pairs(self, links: DataFrame) -> DataFrame:
        """Return similar pairs and their `similarity`, where `item` < `other`."""
        links = materialize(links)
        sizes = (
            links.groupBy("item")
            .agg(count("*").alias("size"))
            .filter(col("size") >= self.min_size)
        )
        sized_links = lookup(
            links, materialize(sizes), ["item"], "inner", spread_by="member"
        )
        candidates = materialize(
            self._candidates(materialize(self._sketches(sized_links)))
        )
        return _compute_exact_similarity(candidates, sized_links).filter(
            col("similarity") >= self.min_similarity
        )

    def _sketches(self, links: DataFrame) -> DataFrame:
        """Sample links by member hash, at a rate based on item size, so that all sketches favour the same members.

        Each item's most frequent members are flagged `skip`, since they generate the most pairs (prefix filtering).
        The number skipped is below the overlap needed for `min_similarity`, so a pair is still found if neither item is
        downsampled. It is also below the expected sketch overlap at `sure_similarity` minus `_MARGIN` standard
        deviations. That bound is lowest when the item is a subset of its largest possible match.
        """
        sketches = links.filter(
            pmod(xxhash64("member"), lit(2**53)) / 2**53 < self._seen_share(col("size"))
        )
        sample_size = least("size", lit(self.sketch_size))
        min_other_size = greatest(lit(self.min_size), sample_size * self.min_similarity)
        frequency_rank = row_number().over(
            Window.partitionBy("item").orderBy(desc("count"), "member")
        )
        subset_bound = _sampled_overlap_lower_bound(
            col("size"), self._seen_share(col("size") / self.sure_similarity)
        )
        skip = frequency_rank < least(
            _min_overlap(self.min_similarity, sample_size + min_other_size),
            subset_bound,
        )
        with_frequency = lookup(
            sketches, sketches.groupBy("member").count(), ["member"], spread_by="item"
        )
        return with_frequency.select("item", "member", "size", skip.alias("skip"))

    def _candidates(self, sketches: DataFrame) -> DataFrame:
        """Return pairs with sufficient sketch overlap, assuming all skipped members are also shared."""
        items = sketches.groupBy("item", "size").agg(count_if("skip").alias("skipped"))
        pairs = lookup(
            count_cooccurrences(sketches.filter("NOT skip").select("item", "member")),
            items,
            ["item"],
        )
        pairs = lookup(
            pairs, items.toDF("other", "other_size", "other_skipped"), ["other"]
        )

        total = col("size") + col("other_size")
        sample_rate = self._seen_share(greatest("size", "other_size"))
        min_overlap = _min_overlap(self.min_similarity, total)
        sure_overlap = _min_overlap(self.sure_similarity, total)
        threshold = least(
            min_overlap * sample_rate,
            _sampled_overlap_lower_bound(sure_overlap, sample_rate),
        )
        max_shared = col("shared") + greatest("skipped", "other_skipped")
        candidates = pairs.filter(
            (max_shared >= threshold) & (least("size", "other_size") >= min_overlap)
        )
        return candidates.select("item", "other", "size", "other_size")

    def _seen_share(self, size: Column) -> Column:
        return least(lit(1.0), self.sketch_size / size)


def _min_overlap(similarity: float, total_size: Column) -> Column:
    """Return the intersection size two sets need to reach `similarity`, minus a rounding tolerance."""
    return total_size * (similarity / (1 + similarity)) - 1e-6


def _sampled_overlap_lower_bound(overlap: Column, sample_rate: Column) -> Column:
    """Return a lower confidence bound on how many of `overlap` shared members are sampled at `sample_rate`."""
    return overlap * sample_rate - _MARGIN * sqrt(
        overlap * sample_rate * (1 - sample_rate)
    )


def _compute_exact_similarity(candidates: DataFrame, links: DataFrame) -> DataFrame:
    """Compute the exact Jaccard similarity of each candidate pair by summing intersections over hash slices.

    Slice counts are powers of two, so each slice of the larger item maps to exactly one slice of the smaller.
    """
    by_slice = links.groupBy(
        "item", pmod(xxhash64("member"), _num_slices(col("size"))).alias("slice")
    )
    members = by_slice.agg(collect_list("member").alias("members"))

    slice_ids = sequence(lit(0), _num_slices(greatest("size", "other_size")) - 1)
    slices = candidates.withColumn("step", explode(slice_ids)).withColumns(
        {
            "slice": col("step") % _num_slices(col("size")),
            "other_slice": col("step") % _num_slices(col("other_size")),
        }
    )
    slices = lookup(slices, members, ["item", "slice"], "inner")
    slices = lookup(
        slices,
        members.toDF("other", "other_slice", "other_members"),
        ["other", "other_slice"],
        "inner",
    )
    intersection_size = F.sum(
        array_size(array_intersect("members", "other_members"))
    ).alias("common")
    overlaps = slices.groupBy("item", "other", "size", "other_size").agg(
        intersection_size
    )
    return overlaps.selectExpr(
        "item", "other", "common / (size + other_size - common) AS similarity"
    )


def _num_slices(size: Column) -> Column:
    return F.pow(lit(2), ceil(log2(ceil(size / MEMBERS_PER_SLICE)))).cast("bigint")
