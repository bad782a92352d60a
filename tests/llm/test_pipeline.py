"""Pipeline tests on a synthetic corpus with low-quality documents, duplicates and benchmark contamination."""

import zlib

import pytest

import corpus_pipeline
from soundmart.llm import queries
from soundmart.llm.tables import BENCHMARK, DOCUMENTS, LABELS
from tests.llm.corpora import TextGenerator
from tests.support.compare import to_multiset, fetch_sql_rows
from tests.support.tables import write_snapshot


def test_pipeline_applies_all_filters_and_packs_clean_documents(spark, tmp_path):
    generator = TextGenerator(16)
    clean = [generator.prose(generator.randint(100, 300)) for _ in range(120)]
    low_quality = [
        "!! ".join(generator.words(generator.randint(100, 300))).upper()
        for _ in range(60)
    ]
    benchmark_item = generator.words(30)
    contaminated = f"{generator.prose(90)} {' '.join(generator.edited(benchmark_item, [9, 19]))}. {generator.prose(90)}"
    duplicates = [clean[0], clean[1].replace(". ", ".", 1), clean[2] + " And more."]
    texts = [*clean, *low_quality, *duplicates, contaminated]
    tables = {
        DOCUMENTS: [
            (doc_id, text, None, None, len(text)) for doc_id, text in enumerate(texts)
        ],
        LABELS: [
            (doc_id, int(doc_id < len(clean)), 0)
            for doc_id in range(0, len(clean) + len(low_quality), 2)
        ],
        BENCHMARK: [(0, " ".join(benchmark_item))],
    }
    pieces = corpus_pipeline.run(spark, write_snapshot(tmp_path, tables)).collect()
    assert sorted(piece.doc_id for piece in pieces) == list(range(len(clean)))
    assert all(
        len(piece.ids) == 4 * piece.length and zlib.crc32(piece.ids) == piece.ids_crc32
        for piece in pieces
    )


@pytest.mark.parametrize("rows", [[], [(7, "Some prose.", None, None, None)]])
def test_packs_all_documents_when_labels_and_benchmark_are_empty(spark, tmp_path, rows):
    snapshot_dir = write_snapshot(
        tmp_path, {DOCUMENTS: rows, LABELS: [], BENCHMARK: []}
    )
    assert [
        piece.doc_id for piece in corpus_pipeline.run(spark, snapshot_dir).collect()
    ] == [row[0] for row in rows]


@pytest.mark.parametrize(
    ("query", "folds", "fold"),
    [(queries.toxicity_scores, 5, 0), (queries.quality_scores, 4, 2)],
)
def test_scores_are_independent_of_held_out_labels_and_metadata_columns(
    spark, small_dir, tmp_path, query, folds, fold
):
    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % folds == fold

    labels = fetch_sql_rows(small_dir, "FROM labels")
    tables = {
        DOCUMENTS: [
            (*row, None, None, None)
            for row in fetch_sql_rows(small_dir, "SELECT doc_id, text FROM documents")
        ],
        LABELS: [
            (doc_id, quality ^ is_held_out(doc_id), toxic ^ is_held_out(doc_id))
            for doc_id, quality, toxic in labels
        ],
    }
    rows = query(spark, small_dir).collect()
    assert all(row.held_out == is_held_out(row.doc_id) for row in rows)
    assert to_multiset(query(spark, write_snapshot(tmp_path, tables))) == to_multiset(
        rows
    )
