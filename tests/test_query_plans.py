"""Tests that physical plans stay scalable, even when no table is small enough to broadcast."""

import re

import pytest

from soundmart import registry
from soundmart.analytics import queries as analytics
from soundmart.quality import queries as quality
from soundmart.reports import queries as reports
from soundmart.sources.snapshot import read_tables
from soundmart.star import queries as star
from soundmart.star.listening import get_distinct_activity
from soundmart.tables import PLAYS

ITERATIVE_QUERIES = ("duplicate_accounts", "artist_influence_rank")
QUERIES = {
    name: query
    for module in (reports, star, quality, analytics)
    for name, query in registry.discover_queries(module).items()
    if name not in ITERATIVE_QUERIES
}


@pytest.fixture
def plan_of(spark, awkward_dir, configure, capsys):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "10000",
        }
    )

    def explain(query):
        query(spark, awkward_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", QUERIES)
def test_plan_has_no_python_udfs_cross_joins_or_unbounded_broadcasts(plan_of, name):
    plan = plan_of(QUERIES[name])
    assert not re.findall(r"Python|Pandas|Cartesian|NestedLoop", plan)
    # Only the list of declared columns is always broadcast, since its size does not depend on the data.
    assert ("Broadcast" in plan) == (name == "check_domains")


def test_top_tracks_pushes_year_filter_down_to_parquet_scan(plan_of):
    plan = plan_of(reports.top_tracks)
    assert (
        "GreaterThanOrEqual(playdate,2023-01-01), LessThanOrEqual(playdate,2023-12-31)"
        in plan
    )
    assert (
        "ReadSchema: struct<playid:bigint,trackid:bigint,playdate:date,playcount:int>"
        in plan
    )


def test_monthly_active_users_prunes_playid_and_duration_columns(plan_of):
    read_schemas = " ".join(
        re.findall("ReadSchema: .*", plan_of(reports.monthly_active_users))
    )
    assert "playid" not in read_schemas and "duration" not in read_schemas


@pytest.mark.parametrize("broadcast_threshold", ["10m", "-1"])
def test_activity_is_deduplicated_with_and_without_broadcast(
    spark, awkward_dir, configure, broadcast_threshold
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_threshold})
    (plays,) = read_tables(spark, awkward_dir, PLAYS)
    assert (
        get_distinct_activity(plays).count()
        == plays.select("userid", "trackid").distinct().count()
    )


def test_dim_user_prunes_password_column(plan_of):
    assert "password" not in plan_of(star.dim_user)
