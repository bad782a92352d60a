import pytest

from soundmart.operators.loading import (
    ConstraintViolation,
    append_new_keys,
    load_checked,
)
from soundmart.operators.merging import merge
from soundmart.schema import BIGINT, TEXT, ForeignKey, Table
from soundmart.sources.store import TableStore
from tests.support.compare import to_multiset
from tests.support.tables import create_store

SHELVES = Table("shelves", {"room": BIGINT, "number": BIGINT}, key=("room", "number"))
BOOKS = Table(
    "books",
    {"id": BIGINT, "title": TEXT, "room": BIGINT, "shelf": BIGINT},
    key=("id",),
    required=("title",),
    foreign_keys=(ForeignKey(("room", "shelf"), SHELVES),),
)
EXISTING_ROW = (1, "stored", 1, 1)
INCOMING_ROW_CASES = [
    ((None, "no key", 1, 1), "null_key"),
    ((1, None, 9, 9), "already_stored"),
    ((1, "changed", 1, 1), "already_stored"),
    ((2, None, 1, 1), "missing_value"),
    ((2, "its refused twin does not compete", 1, 1), "inserted"),
    ((3, "twin", 1, 1), "repeated_key"),
    ((3, "twin and orphan", 9, 9), "repeated_key"),
    ((4, "orphan", 1, 2), "orphan"),
    ((5, "half a foreign key passes", 9, None), "inserted"),
]


@pytest.fixture
def store(spark, tmp_path):
    return create_store(spark, tmp_path, {SHELVES: [(1, 1)], BOOKS: [EXISTING_ROW]})


@pytest.fixture
def offered(spark):
    return BOOKS.of(spark, [row for row, _ in INCOMING_ROW_CASES])


def test_load_assigns_first_matching_outcome_and_is_idempotent(store, offered):
    assert dict(load_checked(store, BOOKS, offered)) == {
        outcome: count
        for (outcome,), count in to_multiset(
            (outcome,) for _, outcome in INCOMING_ROW_CASES
        ).items()
    }
    assert (
        load_checked(store, BOOKS, offered.filter("id IS DISTINCT FROM 2"))["inserted"]
        == 0
    )
    assert to_multiset(store.read(BOOKS)) == to_multiset(
        [
            EXISTING_ROW,
            *(row for row, outcome in INCOMING_ROW_CASES if outcome == "inserted"),
        ]
    )
    rejected_rows = [
        (*row, outcome)
        for row, outcome in INCOMING_ROW_CASES
        if outcome not in ("inserted", "already_stored")
    ]
    assert to_multiset(store.read(BOOKS.quarantine())) == to_multiset(rejected_rows)


def test_failed_strict_load_leaves_table_unchanged_and_quarantines_invalid_rows(
    store, offered
):
    with pytest.raises(ConstraintViolation, match="books"):
        load_checked(store, BOOKS, offered, strict=True)
    assert store.read(BOOKS).collect() == [EXISTING_ROW]
    assert store.read(BOOKS.quarantine()).count() == 5


def test_append_new_keys_is_null_safe_and_keeps_duplicates_within_batch(
    spark, tmp_path
):
    store = TableStore(spark, str(tmp_path))
    assert (
        append_new_keys(store, SHELVES, SHELVES.of(spark, [(1, None)]), SHELVES.key)
        == 1
    )
    batch = SHELVES.of(spark, [(1, None), (1, 0), (None, None), (None, None)])
    assert append_new_keys(store, SHELVES, batch, SHELVES.key) == 3
    version_before = store.latest()
    assert append_new_keys(store, SHELVES, batch, SHELVES.key) == 0
    assert store.latest() == version_before
    assert to_multiset(store.read(SHELVES)) == to_multiset(batch)


def test_merge_rewrites_table_only_when_rows_are_updated(spark, store):
    def upsert(*rows):
        with store.transaction() as txn:
            return dict(
                merge(txn, BOOKS, BOOKS.of(spark, rows))
                .select("id", "action")
                .collect()
            )

    (original_path,) = store.paths(BOOKS)
    assert upsert(EXISTING_ROW) == {}
    assert upsert(EXISTING_ROW, (2, None, 1, 1)) == {2: "inserted"}
    assert original_path in store.paths(BOOKS)
    assert upsert((1, None, 1, 1), (2, None, 1, 1)) == {1: "updated"}
    assert to_multiset(store.read(BOOKS)) == to_multiset(
        [(1, None, 1, 1), (2, None, 1, 1)]
    )
