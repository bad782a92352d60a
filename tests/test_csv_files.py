"""Tests for reading and writing CSV files on disk. All data, including malformed records, is synthetic."""

import gzip
import random
from datetime import date
from decimal import Decimal
from itertools import product
from pathlib import Path

import pytest

from soundmart.operators.loading import ConstraintViolation
from soundmart.plans.changes import change_table, publish_changes
from soundmart.plans.ingest import (
    BAD_VALUES,
    ingest,
    record_quarantine,
    stage_valid_files,
    staging_table,
)
from soundmart.sources.csv_files import read_deliveries
from soundmart.sources.csv_lines import assemble_records, read_lines
from soundmart.sources.publication import ParquetPublisher
from soundmart.sources.store import TableStore
from soundmart.tables import ALBUMS, ARTISTS, PAYMENTS, PREMIUM_FEATURES, TRACKS
from tests.support.awkward import TEXTS
from tests.support.compare import to_multiset
from tests.support.csv_by_character import split_records
from tests.support.faults import crash_while_writing
from tests.support.tables import create_store

EDGE_CASE_TEXTS = [
    *TEXTS,
    None,
    '"',
    '""',
    "\n",
    "\r",
    "\n\n",
    "#hash",
    "\ttab",
    '\\"',
    "\0",
    "true",
]
EDGE_CASE_ARTISTS = [
    (index, text, EDGE_CASE_TEXTS[-index]) for index, text in enumerate(EDGE_CASE_TEXTS)
]


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "target"))


@pytest.fixture
def deliver(spark, tmp_path):
    def create_deliveries(files, **options):
        delivery_dir = tmp_path / "delivery"
        delivery_dir.mkdir()
        for name, text in files.items():
            (delivery_dir / name).write_bytes(
                gzip.compress(text.encode()) if name.endswith(".gz") else text.encode()
            )
        return read_deliveries(spark, str(delivery_dir), **options)

    return create_deliveries


def test_ingest_discovers_files_by_name_and_preserves_quoted_newlines(store, deliver):
    byte_order_mark = chr(0xFEFF)
    files = {
        "PremiumFeatures.csv": f'{byte_order_mark}Premium_Feature_ID,Name\r\n1,"a\r\nb"\r\n2,"c\nd"\r\n',
        "premium_features_2024-02-29.csv.gz": "id,name\n3,zipped",
        "premium_features_notes.txt": "id,name\n4,ignored\n",
    }
    ingest(deliver(files), store, strict=True)
    assert to_multiset(store.read(PREMIUM_FEATURES)) == to_multiset(
        [(1, "a\r\nb"), (2, "c\nd"), (3, "zipped")]
    )


def test_malformed_records_are_quarantined_without_affecting_valid_records(
    store, deliver
):
    with_embedded_record = '7,"line one\n99,ghost,pop\nend",a"b'
    malformed = [
        '1,"unclosed',
        '4,stray"quote,pop',
        '5,"text"after,pop',
        "6,short",
        "true",
        "",
    ]
    malformed += [with_embedded_record, "," * 21_000, '8,"unclosed at the end']
    lines = [
        "artistid,name,genre",
        malformed[0],
        "2,b,pop",
        '3,"two\nlines",pop',
        *malformed[1:],
        "9,d,pop",
    ]
    ingest(deliver({"artists.csv": "\n".join(lines) + "\n"}), store)
    assert to_multiset(store.read(ARTISTS)) == to_multiset(
        [(2, "b", "pop"), (3, "two\nlines", "pop"), (9, "d", "pop")]
    )
    quarantined_df = store.read(record_quarantine(ARTISTS)).filter(
        "file_name LIKE '%/artists.csv'"
    )
    assert to_multiset(quarantined_df.select("record_text", "reason")) == to_multiset(
        (text, "malformed") for text in malformed
    )


@pytest.mark.parametrize("block_bytes", ["61", "1m"])
def test_record_splitting_matches_sequential_reference(
    spark, tmp_path, configure, block_bytes
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": block_bytes,
            "spark.sql.files.maxPartitionNum": "8",
        }
    )
    rng = random.Random(3)
    tokens = [
        '"',
        '"',
        '""',
        ",",
        ",",
        "\n",
        "\n",
        "\r\n",
        "\r",
        "a",
        "é",
        '"\n',
        '\n",',
        "b\n" * 20,
    ]
    contents = [
        "".join(rng.choices(tokens, k=rng.choice([0, 3, 12, 150]))) for _ in range(60)
    ]
    contents += map(
        '{}h\n"a{}b"{}'.format,
        *zip(*product(("", chr(0xFEFF)), ("\n", "\n" * 90), ("\r", "\r\n"))),
    )
    for index, content in enumerate(contents):
        (tmp_path / str(index)).write_bytes(content.encode())
    records = assemble_records(read_lines(spark, [str(tmp_path)])).collect()
    expected = [
        (index, *record)
        for index, text in enumerate(contents)
        for record in enumerate(split_records(text))
    ]
    assert (
        sorted(
            (int(Path(file_name).name), record_id, text)
            for file_name, record_id, text in records
        )
        == expected
    )


def test_large_file_is_split_into_partitions_and_tolerates_unclosed_quote(
    spark, tmp_path, configure, deliver
):
    configure({"spark.sql.files.maxPartitionBytes": "64k"})
    records_df = deliver(
        {"artists.csv": 'h\n0,"unclosed\n' + "1,name,genre\n" * 30_000}
    )[ARTISTS]
    assert read_lines(spark, [str(tmp_path)]).rdd.getNumPartitions() > 4
    assert records_df.selectExpr(
        "count(*)", "max(record_id)", "max(length(record_text))"
    ).first() == (30_001, 30_001, 12)


def test_rerun_with_new_files_does_not_duplicate_quarantined_records(
    spark, tmp_path, store, deliver
):
    ingest(deliver({"artists_2.csv": "h\n1,a,pop\nbroken\n"}), store)
    (tmp_path / "delivery" / "artists_1.csv").write_text(
        "h\n" + "".join(f"{key},b,pop\n" for key in range(2, 99))
    )
    ingest(read_deliveries(spark, str(tmp_path / "delivery")), store)
    assert store.read(record_quarantine(ARTISTS)).select(
        "record_id", "record_text"
    ).collect() == [(2, "broken")]


def test_changes_since_export_ignore_formatting_and_are_overwritten_on_rerun(
    spark, tmp_path, deliver
):
    files = {
        "tracks_1.csv": 'h\n"+1","same",,,,1900-01-01 00:01:00.5,\n2,overwritten,,,,,\n3,gone,,,,,\n',
        "tracks_2.csv": 'h\nbroken\n,no key,,,,,\n2,"",,,7,00:01:00,\n',
    }
    tracks = [
        (*row, None, None, None, "00:01:00", None)
        for row in ((1, "same"), (2, None), (4, "new"))
    ]
    source = create_store(spark, tmp_path, {TRACKS: tracks})
    export = deliver(files)
    publisher = ParquetPublisher(spark, str(tmp_path / "changes"))
    for _ in range(2):
        change_feed = publish_changes(export, source, publisher, [TRACKS, ARTISTS])
    expected = [
        (2, "updated", "title,playcount"),
        (3, "deleted", None),
        (4, "inserted", None),
    ]
    assert to_multiset(change_feed) == to_multiset(("tracks", *row) for row in expected)
    published_df = spark.read.parquet(publisher.path(change_table(TRACKS))).select(
        "trackid", "old_title", "new_title"
    )
    assert to_multiset(published_df) == to_multiset(
        [(2, "", None), (3, "gone", None), (4, None, "new")]
    )


def test_ingest_maps_columns_by_header_across_file_layouts(store, deliver):
    files = {
        "Payments.csv": "Payment_ID,User_ID,Amount,Date,Method\n1,,20.5,2024-01-31,Visa\n",
        "payments_2.csv": '"method","payment_id","note"\r\nCash,2,x\r\n',
    }
    ingest(deliver(files, with_headers=True), store, strict=True, by_name=True)
    expected = [
        (1, None, Decimal("20.50"), date(2024, 1, 31), None, "Visa"),
        (2, None, None, None, None, "Cash"),
    ]
    assert to_multiset(store.read(PAYMENTS)) == to_multiset(expected)


CATALOGUE = {
    "artists.csv": "h\n1,a,pop\n",
    "albums.csv": "h\n1,kept,1,pop,2020-01-01\n2,orphan,7,pop,2020-01-01\n",
    "tracks.csv": "h\n1,kept,1,1,5,00:01:00,2020-01-01\n2,child of an orphan,1,2,5,00:01:00,2020-01-01\n",
}


def test_rerun_completes_interrupted_ingest(store, deliver):
    deliveries = deliver(CATALOGUE)
    with crash_while_writing(ALBUMS):
        ingest(deliveries, store)
    report_df = ingest(deliveries, store).filter("records > 0")
    counts_df = report_df.select(
        "table_name", "already_stored", "orphan", "inserted", "rows_after"
    )
    assert to_multiset(counts_df) == to_multiset(
        [("artists", 1, 0, 0, 1), ("albums", 0, 1, 1, 1), ("tracks", 0, 1, 1, 1)]
    )
    assert store.read(record_quarantine(ALBUMS)).count() == 1


def test_strict_ingest_stops_at_first_table_with_invalid_record(store, deliver):
    with pytest.raises(ConstraintViolation, match="albums"):
        ingest(deliver(CATALOGUE), store, strict=True)
    assert [store.read(table).count() for table in (ARTISTS, ALBUMS, TRACKS)] == [
        1,
        0,
        0,
    ]


def test_staging_rejects_entire_file_with_invalid_record(store, deliver):
    report_df = stage_valid_files(
        deliver(
            {"artists_1.csv": "h\n1,a,\n1,a,\n", "artists_2.csv": "h\n2,b,\nx,c,\n"}
        ),
        store,
    )
    assert to_multiset(
        report_df.select("records", "bad_records", "rows_staged")
    ) == to_multiset([(2, 0, 2), (2, 1, 0)])
    assert store.read(staging_table(ARTISTS)).collect() == [(1, "a", None)] * 2
    assert store.read(BAD_VALUES).drop("file_name").collect() == [
        ("artists", 2, "artistid", "type", "x")
    ]


def test_missing_delivery_directory_raises(spark, tmp_path):
    with pytest.raises(Exception, match="does not exist"):
        read_deliveries(spark, str(tmp_path / "absent"))
