"""Detect licence notices by the Dice coefficient of their word bigrams, using only built-in Spark functions."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_remove,
    array_union,
    bool_and,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    create_map,
    element_at,
    explode,
    flatten,
    floor,
    get,
    greatest,
    inline,
    lit,
    lower,
    named_struct,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from soundmart.llm.corpus import select_texts
from soundmart.llm.license_templates import TEMPLATES

Templates = Mapping[str, Sequence[str]]

_PARAGRAPH_BREAK_PATTERN = r"\n[^\p{L}\p{N}\n]*\n"
_SENTENCE_BREAK_PATTERN = r"[.!?]\s|\n"
_WORD_SEPARATOR_PATTERN = r"[^\p{L}\p{N}]+"

# Prevents floating-point error from pruning a template that scores exactly at the threshold.
_EPSILON = 1e-9


def find_license_matches(
    documents: DataFrame, templates: Templates = TEMPLATES, threshold: float = 0.8
) -> DataFrame:
    """Return each distinct `doc_id` and `passage` that matches a template, with its best `license` and `dice` score.

    Candidate passages are the full text, its paragraphs, and all spans of consecutive sentences, where a line break
    also ends a sentence. Among overlapping spans only the best is kept, so a fragment of one notice is not mistaken for
    another. Passages are compared as sets of word bigrams, ignoring case and punctuation, so a passage with fewer than
    two words never matches. Ties go to the first licence by name. `templates` maps each licence to its reference texts.
    """
    texts = select_texts(documents)
    template_df = _build_template_bigrams(documents.sparkSession, templates)
    # Sets whose sizes differ by more than this ratio cannot reach the threshold.
    min_ratio = threshold / (2 - threshold) - _EPSILON
    sizes = sequence(
        ceil(size("template") * min_ratio), floor(size("template") / min_ratio)
    )
    templates_by_size = broadcast(template_df.withColumn("size", explode(sizes)))
    bigram_sets = [row.template for row in template_df.collect()]
    vocabulary = sorted(set().union(*bigram_sets))
    max_bigrams = max(map(len, bigram_sets), default=0) / min_ratio

    def match_templates(passages: DataFrame) -> DataFrame:
        pairs = _filter_candidate_passages(passages, vocabulary, min_ratio).join(
            templates_by_size, size("bigrams") == col("size")
        )
        overlap = size(array_intersect("bigrams", "template"))
        dice = 2 * overlap / (col("size") + size("template"))
        scores = {
            "wording": xxhash64("template"),
            "dice": dice,
            "evidence": overlap * dice,
        }
        return (
            pairs.filter(dice >= threshold)
            .withColumns(scores)
            .drop("bigrams", "template", "size")
        )

    paragraphs = array_distinct(
        concat(array("text"), split("text", _PARAGRAPH_BREAK_PATTERN))
    )
    paragraph_matches = match_templates(
        texts.select("doc_id", explode(paragraphs).alias("passage"))
    )
    spans = _evaluate_once(
        _split_sentences(col("text")),
        lambda sentences: _candidate_spans(
            sentences, vocabulary, min_ratio, max_bigrams
        ),
    )
    span_matches = match_templates(
        texts.withColumn("text_hash", xxhash64("text")).select(
            "doc_id", "text_hash", inline(spans)
        )
    )
    matches = paragraph_matches.unionByName(
        _select_best_spans(span_matches), allowMissingColumns=True
    )
    return matches.groupBy("doc_id", "passage").agg(*_best_match_aggregates())


def scan_licenses(
    documents: DataFrame, templates: Templates = TEMPLATES, threshold: float = 0.8
) -> DataFrame:
    """Return each row's `doc_id`, its best `license` and `dice` score, and all matched `licenses` sorted by name.

    A text with no match, such as an empty one, gets two nulls and an empty array. Duplicate rows are preserved.
    """
    matches = find_license_matches(documents, templates, threshold).groupBy("doc_id")
    doc_licenses = matches.agg(
        *_best_match_aggregates(), sort_array(collect_set("license")).alias("licenses")
    )
    scanned = (
        select_texts(documents).select("doc_id").join(doc_licenses, "doc_id", "left")
    )
    return scanned.withColumn("licenses", coalesce("licenses", array()))


def _build_template_bigrams(spark: SparkSession, templates: Templates) -> DataFrame:
    template_map = create_map(
        *(
            lit(part)
            for name, texts in templates.items()
            for part in (name, list(texts))
        )
    )
    rows = spark.range(1, numPartitions=1).select(
        explode(template_map).alias("license", "texts")
    )
    words = rows.select("license", explode(transform("texts", _words)).alias("words"))
    return words.select(
        "license", _distinct_bigrams(col("words")).alias("template")
    ).filter(size("template") > 0)


def _filter_candidate_passages(
    passages: DataFrame, vocabulary: list[int], min_ratio: float
) -> DataFrame:
    """Add `bigrams` and keep passages with more than `min_ratio` of them in the vocabulary, as a match requires."""

    def is_candidate(bigrams: Column) -> Column:
        return size(_known(bigrams, vocabulary)) > size(bigrams) * min_ratio

    # Wrap the words and bigrams in a single-element array so that each is evaluated only once.
    bigrams = F.filter(
        transform(array(_words(col("passage"))), _distinct_bigrams), is_candidate
    )
    return passages.withColumn("bigrams", explode(bigrams))


def _split_sentences(text: Column) -> Column:
    """Split on sentence and line breaks into structs of `text` and `words`, dropping those with no words."""
    parts = split(text, _SENTENCE_BREAK_PATTERN)
    sentences = transform(
        parts, lambda part: _named_struct(text=part, words=_words(part))
    )
    return F.filter(sentences, lambda sentence: size(sentence["words"]) > 0)


def _find_anchors(sentences: Column, vocabulary: list[int]) -> Column:
    """Return the sentences in which a template bigram starts or ends.

    Adding any other sentence to either end of a span cannot improve its score. Each anchor has its index (`place`), its
    `own` bigrams, its `bigrams` including the one that crosses from the previous sentence, and the subset of those in
    the vocabulary (`known`).
    """

    def extract_bigrams(sentence: Column, index: Column) -> Column:
        previous_word = element_at(get(sentences, index - 1)["words"], -1)
        bigrams = _evaluate_once(
            array_compact(concat(array(previous_word), sentence["words"])),
            _distinct_bigrams,
        )
        return _evaluate_once(
            bigrams,
            lambda hashes: _named_struct(
                place=index, bigrams=hashes, known=_known(hashes, vocabulary)
            ),
        )

    def filter_anchors(rows: Column) -> Column:
        return F.filter(
            rows,
            lambda row, i: (size(row["known"]) > 0)
            | (size(get(rows, i + 1)["known"]) > 0),
        )

    anchors = _evaluate_once(transform(sentences, extract_bigrams), filter_anchors)
    return transform(
        anchors,
        lambda anchor: anchor.withField(
            "own", _distinct_bigrams(sentences[anchor["place"]]["words"])
        ),
    )


def _candidate_spans(
    sentences: Column, vocabulary: list[int], min_ratio: float, max_bigrams: float
) -> Column:
    """Return the `first` and `last` sentence index and the `passage` of each span that might outscore its subspans.

    A span is extended one anchor at a time until it exceeds `max_bigrams`, the most a match can have. It may end at any
    anchor that adds a new vocabulary bigram, if more than `min_ratio` of its anchors' bigrams are in the vocabulary.
    """

    def extend_span(span: Column, anchor: Column) -> Column:
        def update_ends(extended: Column) -> Column:
            is_valid_end = size(extended["known"]) > greatest(
                size(span["known"]), size(extended["bigrams"]) * min_ratio
            )
            ends = when(
                is_valid_end, array_append(span["ends"], anchor["place"])
            ).otherwise(span["ends"])
            return _named_struct(
                bigrams=extended["bigrams"], known=extended["known"], ends=ends
            )

        merged = _named_struct(
            **{
                name: array_union(span[name], anchor[name])
                for name in ("bigrams", "known")
            }
        )
        return when(size(span["bigrams"]) > max_bigrams, span).otherwise(
            _evaluate_once(merged, update_ends)
        )

    def build_span(first: Column, last: Column) -> Column:
        passage = array_join(
            F.slice(sentences, first + 1, last - first + 1)["text"], " "
        )
        return _named_struct(first=first, last=last, passage=passage)

    def enumerate_spans(anchors: Column) -> Column:
        def build_spans_from(anchor: Column, index: Column) -> Column:
            known = array_intersect(anchor["known"], anchor["own"])
            initial_span = _named_struct(
                bigrams=anchor["own"], known=known, ends=array(anchor["place"])
            )
            ends = aggregate(
                F.slice(anchors, index + 2, size(anchors)), initial_span, extend_span
            )["ends"]
            return transform(ends, lambda last: build_span(anchor["place"], last))

        return flatten(transform(anchors, build_spans_from))

    return _evaluate_once(_find_anchors(sentences, vocabulary), enumerate_spans)


def _select_best_spans(matches: DataFrame) -> DataFrame:
    """Resolve overlapping spans by highest `dice` within each template, then by highest `evidence` across templates."""
    best_spans = _suppress_overlaps(matches, "dice", "wording").groupBy(
        "doc_id", "text_hash", "first", "last", "passage"
    )
    return _suppress_overlaps(
        best_spans.agg(*_best_match_aggregates(), F.max("evidence").alias("evidence")),
        "evidence",
    )


def _suppress_overlaps(
    spans: DataFrame, score_col: str, *partition_cols: str
) -> DataFrame:
    """Drop spans that overlap a higher-scoring span with the same `partition_cols`. Ties go to the shorter span."""
    rank = _named_struct(score=col(score_col), brevity=col("first") - col("last"))
    is_best = rank == F.max(rank).over(
        Window.partitionBy("doc_id", "text_hash", "place", *partition_cols)
    )
    exploded = spans.withColumn("place", explode(sequence("first", "last"))).withColumn(
        "leads", is_best
    )
    return (
        exploded.groupBy(spans.columns)
        .agg(bool_and("leads").alias("leads"))
        .filter("leads")
        .drop("leads")
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` only once however often `func` references it."""
    return transform(array(value), func)[0]


def _named_struct(**fields: Column) -> Column:
    return named_struct(
        *(part for name, value in fields.items() for part in (lit(name), value))
    )


def _known(bigrams: Column, vocabulary: list[int]) -> Column:
    return F.filter(bigrams, lambda bigram: bigram.isin(vocabulary))


def _words(text: Column) -> Column:
    normalized = replace(lower(text), lit("licenc"), lit("licens"))
    return array_remove(split(normalized, _WORD_SEPARATOR_PATTERN), "")


def _distinct_bigrams(words: Column) -> Column:
    count = greatest(size(words) - 1, lit(0))
    pairs = zip_with(
        F.slice(words, 1, count),
        F.slice(words, 2, count),
        lambda left, right: xxhash64(left, right),
    )
    return array_distinct(pairs)


def _best_match_aggregates() -> tuple[Column, Column]:
    return F.min(struct(-col("dice"), "license"))["license"].alias("license"), F.max(
        "dice"
    ).alias("dice")
