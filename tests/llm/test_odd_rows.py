"""Test every operator and stage on nulls, empty and very long texts, duplicate rows, column name conflicts and empty tables."""

import pytest
from pyspark.sql.functions import expr, lit

import corpus_pipeline
from soundmart.llm.cross_entropy import cross_entropy_difference
from soundmart.llm.decontamination import flag_contamination
from soundmart.llm.exact_dedup import exact_duplicates
from soundmart.llm.licenses import scan_licenses
from soundmart.llm.near_dedup import near_duplicate_classes
from soundmart.llm.pii import find_personal_data
from soundmart.llm.quality import score_quality, train_quality_model
from soundmart.llm.tables import BENCHMARK, LABELS
from soundmart.llm.toxicity import score_toxicity, train_toxicity_model
from tests.llm.corpora import TextGenerator, labels
from tests.support.compare import to_multiset
from tests.support.tables import create_dataframe, write_snapshot

LEAK = TextGenerator(14).prose(20)
LONG = TextGenerator(15).prose(150_000)

# The content to detect is at the very end of the long text. The email address is synthetic.
TEXT_SUFFIX = f"\n{LEAK}\nAll rights reserved.\nann@mail.example"
ROWS = [
    (0, None),
    (1, ""),
    (2, " \n"),
    (3, LONG),
    (4, LONG + TEXT_SUFFIX),
    (5, "Twice."),
    (5, "Twice."),
    (6, "x" * 300_000),
]
IDS = [doc_id for doc_id, _ in ROWS]
CONFLICTING_COLUMNS = """
label score kept class_id keep_id count group key run seed words item_id spans license size ids offset _piece
"""


def given(docs):
    return labels(docs.sparkSession, [0, None, 0, 0, 0, 1, 0])


def benchmark(docs):
    return BENCHMARK.of(docs.sparkSession, [(1, LEAK), (None, None)])


def first_pieces(docs):
    return corpus_pipeline.pack(docs.sparkSession, docs, "").filter("start = 0")


# Each entry is (operator, SQL predicate on its output, doc IDs expected to satisfy the predicate).
OPERATORS = {
    "near": (near_duplicate_classes, "NOT kept", [1, 2, 4]),
    "exact": (exact_duplicates, "group_size > 1", [0, 1, 2, 5, 5]),
    "benchmark": (
        lambda docs: flag_contamination(docs, benchmark(docs)),
        "contaminated",
        [4],
    ),
    "entropy": (
        lambda docs: cross_entropy_difference(docs, docs),
        "n_tokens = 1 AND score IS NOT NULL",
        [0, 1, 2],
    ),
    "licenses": (scan_licenses, "license IS NOT NULL", [4]),
    "toxicity": (
        lambda docs: score_toxicity(docs, train_toxicity_model(docs, given(docs))),
        "score <= 1",
        IDS,
    ),
    "personal": (find_personal_data, "size(spans) > 0", [4]),
    "quality": (
        lambda docs: score_quality(docs, train_quality_model(docs, given(docs))),
        "score <= 1",
        IDS,
    ),
    "packing": (first_pieces, "length = 1", [0, 1, 2]),
}


@pytest.fixture(scope="module")
def odd(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("odd") / "documents")
    docs_df = create_dataframe(
        spark, [*ROWS, (None, LEAK), (None, None)], "doc_id bigint, text string"
    )
    docs_df.withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS.split(), lit("clash"))
    ).coalesce(2).write.parquet(path)
    return spark.read.parquet(path)


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_returns_result_for_each_row_with_non_null_id(odd, name):
    operator, predicate, expected_ids = OPERATORS[name]
    result_df = operator(odd)
    outcomes_df = result_df.select("doc_id", expr(predicate))
    assert to_multiset(outcomes_df) == to_multiset(
        (doc_id, doc_id in expected_ids) for doc_id in IDS
    )
    empty_result_df = operator(odd.filter("doc_id < 0"))
    assert (empty_result_df.dtypes, empty_result_df.collect()) == (result_df.dtypes, [])


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("quality", IDS),
        ("exact_dedup", [2, 3, 4, 5, 6]),
        ("near_dedup", [0, 3, 5, 5, 6]),
        ("decontamination", [0, 1, 2, 3, 5, 5, 6]),
    ],
)
def test_stage_returns_retained_rows_unchanged(spark, odd, tmp_path, name, kept):
    positive_labels = [(doc_id, 1, None) for doc_id in [*IDS, None]]
    snapshot_dir = write_snapshot(
        tmp_path,
        {
            LABELS: [*positive_labels, (1, None, None)],
            BENCHMARK: [(1, LEAK), (None, None)],
        },
    )
    stage = dict(corpus_pipeline.STAGES)[name]
    result_df = stage(spark, odd, snapshot_dir)
    rows_by_id = {row.doc_id: row for row in odd.collect()}
    assert result_df.dtypes == odd.dtypes
    assert to_multiset(result_df) == to_multiset(rows_by_id[doc_id] for doc_id in kept)
    assert stage(spark, odd.limit(0), snapshot_dir).collect() == []
