"""Tests that every query with reference SQL matches DuckDB's columns, types and rows, regardless of execution plan."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from soundmart import registry
from soundmart.operators import skew
from tests.support.compare import assert_matches_sql, to_multiset


def _get_reference_sql(module):
    sql_module = f"{module.__package__}.sql"
    statements = (
        vars(importlib.import_module(sql_module))
        if importlib.util.find_spec(sql_module)
        else {}
    )
    return {
        name: statements[name.upper()]
        for name in registry.discover_queries(module)
        if name.upper() in statements
    }


SQL = {
    name: sql
    for module in registry.QUERY_MODULES
    for name, sql in _get_reference_sql(module).items()
}


@pytest.fixture(scope="module")
def as_if_large(spark):
    """Yield a session that forces large-input code paths: no broadcast joins, and keys with 3+ rows are salted."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(skew, "PROBE_RATE", 1)
        patch.setattr(skew, "ROWS_PER_SALT", 2)
        yield session


@pytest.fixture(scope="module")
def checks(spark, request):
    """Run this module's selected cases concurrently, since running small jobs serially leaves most cores idle."""

    def check_query(name, folder, session):
        result = registry.QUERIES[name](session, folder)
        if name in SQL:
            assert_matches_sql(result, folder, SQL[name])
        else:
            assert _get_comparable_rows(result) == _get_comparable_rows(
                registry.QUERIES[name](spark, folder)
            )

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    cases = [(case["name"], case["snapshot"], case["session"]) for case in cases]
    fixtures = {
        name: request.getfixturevalue(name) for case in cases for name in case[1:]
    }
    pool = ThreadPoolExecutor(6)
    yield {
        case: pool.submit(check_query, case[0], *map(fixtures.get, case[1:]))
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


def _get_comparable_rows(df):
    """Return the rows as a multiset, excluding double columns and the arbitrary segment labels."""
    return to_multiset(
        df.drop("segment", *(name for name, dtype in df.dtypes if dtype == "double"))
    )


@pytest.mark.parametrize(
    ("snapshot", "session"),
    [("small_dir", "spark"), ("awkward_dir", "spark"), ("awkward_dir", "as_if_large")],
)
@pytest.mark.parametrize("name", SQL)
def test_query_matches_sql(checks, name, snapshot, session):
    checks[name, snapshot, session].result()


@pytest.mark.parametrize(("snapshot", "session"), [("awkward_dir", "as_if_large")])
@pytest.mark.parametrize("name", [name for name in registry.QUERIES if name not in SQL])
def test_query_without_sql_returns_same_rows_on_large_input_code_paths(
    checks, name, snapshot, session
):
    checks[name, snapshot, session].result()
