import hashlib

import numpy as np
import pytest
from pyspark import TaskContext

from soundmart.llm import exact_dedup, queries, sql
from soundmart.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from tests.llm.corpora import TextGenerator, documents
from tests.support.compare import assert_matches_sql, to_multiset


def test_query_matches_reference_sql(spark, medium_dir):
    assert_matches_sql(
        queries.exact_copies(spark, medium_dir), medium_dir, sql.EXACT_COPIES
    )


@pytest.mark.parametrize(("partitions", "fan_in"), [(1, 8), (8, 2), (9, 2), (10, 3)])
def test_groups_are_independent_of_merge_tree_shape_and_task_retries(
    spark, tmp_path, monkeypatch, partitions, fan_in
):
    generator = TextGenerator(2)
    original_merge = exact_dedup._merge
    texts = [
        generator.choice([" ", "", "\r\n"]).join(
            generator.words(generator.choice([0, 1, 2]))
        )
        for _ in range(3000)
    ]
    docs_df = documents(
        spark, {(-1) ** i * i * 2**50: text for i, text in enumerate(texts)}
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))

    def flaky_merge(entries):
        if (
            TaskContext.get().partitionId() == 0
            and TaskContext.get().attemptNumber() == 0
        ):
            raise OSError("simulated loss")
        return original_merge(entries)

    monkeypatch.setattr(exact_dedup, "_merge", flaky_merge)
    assert_matches_sql(
        exact_duplicates(docs_df.repartition(partitions), fan_in),
        str(tmp_path),
        sql.EXACT_COPIES,
    )


def test_keeps_longest_text_and_breaks_ties_by_lowest_id(spark):
    texts = {
        5: "a b",
        4: "ab",
        7: "a\tb",
        1: None,
        2: "",
        3: " \x0b",
        8: "a\xa0b",
        9: "A b",
    }
    ab_hash, empty_hash = (hashlib.sha256(text).hexdigest() for text in (b"ab", b""))
    rows = {
        row.doc_id: row[1:]
        for row in exact_duplicates(documents(spark, texts)).collect()
    }
    assert [rows[doc_id] for doc_id in (4, 5, 7)] == [
        (5, 3, False, ab_hash),
        (5, 3, True, ab_hash),
        (5, 3, False, ab_hash),
    ]
    assert [rows[doc_id] for doc_id in (1, 2, 3)] == [
        (3, 3, False, empty_hash),
        (3, 3, False, empty_hash),
        (3, 3, True, empty_hash),
    ]
    assert rows[8][:3] == (8, 1, True) and rows[9][:3] == (9, 1, True)


def test_equal_digests_merge_only_when_secondary_hashes_match():
    digest = bytes(range(32))
    entries = [
        (digest + bytes([check_byte] * 16), 1, doc_id, 1)
        for doc_id, check_byte in enumerate([1, 0, 1])
    ]
    merged = exact_dedup._merge(np.array(entries, exact_dedup._ENTRY))
    assert merged[["doc_id", "copies"]].tolist() == [(1, 1), (0, 2)]


def test_deduplicates_identical_rows(spark):
    docs_df = documents(spark, ["a", "a ", "b"])
    assert to_multiset(drop_exact_duplicates(docs_df.union(docs_df))) == to_multiset(
        [(1, "a "), (2, "b")]
    )
