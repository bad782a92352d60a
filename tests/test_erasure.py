"""Tests for erasing user accounts from a stored warehouse. The accounts and malformed records are synthetic."""

from datetime import date
from decimal import Decimal

import pyarrow.parquet
import pytest

from soundmart import cli, registry
from soundmart.operators import skew
from soundmart.plans.erasure import RULES, KeepRule, erase_users
from soundmart.plans.ingest import record_quarantine
from soundmart.plans.refresh import Warehouse
from soundmart.routines.batch import CALL_OUTCOMES
from soundmart.streaming.plays import MONTH_LISTENERS
from soundmart.tables import ARTISTS, DIM_USER, FACT_PLAYS, LIKES, PAYMENTS, USERS
from tests.support.compare import to_multiset
from tests.support.faults import crash_while_writing
from tests.support.tables import create_dataframe

ANN, BOB = 7001, 7002
DAY, FEE = date(2023, 5, 1), Decimal("9.99")
REFUSED_USERS = record_quarantine(USERS)
REFUSED_VERSIONS = DIM_USER.quarantine()


def make_email_call(user_id, email):
    values = {
        "seq": 1,
        "routine": "update_user_email",
        "userid": user_id,
        "email": email,
    }
    return tuple(map(values.get, CALL_OUTCOMES.columns))


# Per table: (Ann's rows, their anonymized form after erasure, rows that must not change).
ROWS = {
    USERS: ([(ANN, "ann", "ann@example", "x")], [], [(BOB, "bob", "bob@example", "y")]),
    ARTISTS: ([], [], [(1, "Trio", "jazz")]),
    LIKES: ([(1, ANN, 1), (2, ANN, 1), (3, ANN, 2)], [], [(4, BOB, 1), (5, None, 1)]),
    PAYMENTS: (
        [(key, ANN, FEE, DAY, 1, "card") for key in range(3)],
        [(key, None, FEE, DAY, 1, "card") for key in range(3)],
        [(3, BOB, FEE, DAY, 1, "card"), (4, None, FEE, DAY, 1, None)],
    ),
    CALL_OUTCOMES: (
        [make_email_call(ANN, "ann@example")],
        [make_email_call(None, None)],
        [],
    ),
    REFUSED_USERS: (
        [
            (1, "a.csv", f'"{ANN}",ann,"ann@example', "malformed"),
            (2, "b.csv", f"ann@example, +0{ANN}", "malformed"),
        ],
        [],
        [(1, "b.csv", f"{BOB},bob", "malformed"), (3, "b.csv", None, "malformed")],
    ),
    REFUSED_VERSIONS: (
        [(ANN, "ann", "ann@example", None, None, False, "null_key")],
        [],
        [],
    ),
    FACT_PLAYS: (
        [(1, ANN, DAY, 1, 5, 2, 60, DAY)],
        [(1, None, DAY, 1, 5, 2, 60, DAY)],
        [],
    ),
}


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    warehouse_dir = str(tmp_path_factory.mktemp("warehouse"))
    warehouse = Warehouse(spark, warehouse_dir)
    for table, (affected_rows, _, unaffected_rows) in ROWS.items():
        store = (
            warehouse.star
            if table in (REFUSED_VERSIONS, FACT_PLAYS)
            else warehouse.operational
        )
        store.append(
            table,
            spark.createDataFrame(affected_rows + unaffected_rows, table.ddl).coalesce(
                1
            ),
        )
    return warehouse_dir


def assert_erased(spark, warehouse_dir):
    stored_tables = Warehouse(spark, str(warehouse_dir)).stored(ROWS)
    for table, (_, anonymized_rows, unaffected_rows) in ROWS.items():
        assert to_multiset(stored_tables[table]) == to_multiset(
            anonymized_rows + unaffected_rows
        ), table.name
    file_contents = str(
        [
            pyarrow.parquet.ParquetFile(file).read().to_pylist()
            for file in warehouse_dir.rglob("*.parquet")
        ]
    )
    assert "bob@example" in file_contents
    assert "ann@example" not in file_contents and str(ANN) not in file_contents


def test_rerun_after_crash_erases_user_from_all_output_files(spark, root, tmp_path):
    erase_args = (
        Warehouse(spark, root),
        create_dataframe(spark, [(ANN,), (ANN,), (None,)], "userid long"),
        Warehouse(spark, tmp_path),
    )
    with crash_while_writing(FACT_PLAYS):
        erase_users(*erase_args)
    assert sorted(erase_users(*erase_args).collect()) == [
        ("call_outcomes", 1, 0, 1, 1, 1),
        ("dim_user_quarantine", 1, 1, 0, 0, 0),
        ("fact_plays", 1, 0, 1, 1, 1),
        ("likes", 5, 3, 0, 2, 1),
        ("payments", 5, 0, 3, 5, 4),
        ("users", 2, 1, 0, 1, 0),
    ]
    assert_erased(spark, tmp_path)


def test_erase_command_works_with_salted_joins(
    spark, root, tmp_path, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(skew, "PROBE_RATE", 1)
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 2)
    user_ids_dir = tmp_path / "listed"
    output_dir = tmp_path / "erased"
    create_dataframe(spark, [(ANN,)], "userid int").write.parquet(str(user_ids_dir))
    cli.main(
        [
            "erase",
            "--warehouse",
            root,
            "--users",
            str(user_ids_dir),
            "--output",
            str(output_dir),
        ],
        spark,
    )
    assert_erased(spark, output_dir)


def test_nothing_is_written_if_erasure_could_be_incomplete(spark, tmp_path):
    source = Warehouse(spark, tmp_path / "old")
    target = Warehouse(spark, tmp_path / "new")
    user_ids_df = create_dataframe(spark, [(ANN,)], "userid long")
    with pytest.raises(FileNotFoundError):
        erase_users(source, user_ids_df, target)
    source.star.create_missing(DIM_USER, MONTH_LISTENERS)
    with pytest.raises(ValueError, match="root of its own"):
        erase_users(source, user_ids_df, source)
    with pytest.raises(ValueError, match="month_listeners"):
        erase_users(source, user_ids_df, target)
    assert not (tmp_path / "new").exists()


def test_rules_preserve_schemas_and_never_copy_tables_with_user_identifiers():
    for rule in RULES:
        assert rule.table.domains == registry.TABLES[rule.table.name].domains
        assert not isinstance(rule, KeepRule) or {
            "userid",
            "user_id",
            "email",
        }.isdisjoint(rule.table.columns)
