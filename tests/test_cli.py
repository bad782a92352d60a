"""End-to-end tests for the CLI commands, chained as in the README."""

import shlex

import pytest

from soundmart import cli
from soundmart.operators.loading import ConstraintViolation
from soundmart.plans.increments import MERGED_PLAYS
from soundmart.plans.publish import TOP_TRACKS, control_totals
from soundmart.plans.refresh import Warehouse
from soundmart.routines import names
from soundmart.sources.sample import SampleSource
from soundmart.star.email_versions import EMAIL_VERSIONS
from soundmart.tables import DELIVERED_TABLES, DIM_ARTIST, FACT_PLAYS, ROUTINE_CALLS
from tests.support.awkward import call
from tests.support.compare import to_multiset
from tests.support.faults import crash_while_writing
from tests.support.tables import add_file


@pytest.fixture
def run(spark, capsys):
    def run_command(command_line):
        cli.main(shlex.split(command_line), spark)
        return capsys.readouterr().out

    return run_command


def test_end_to_end_refresh_and_incremental_updates(spark, run, tmp_path):
    input_dir = tmp_path / "files"
    warehouse_dir = tmp_path / "warehouse"
    warehouse = Warehouse(spark, str(warehouse_dir))
    sample = SampleSource(spark, scale=0.2)
    refresh_command = f"refresh --delivery {input_dir} --warehouse {warehouse_dir} --as-of 2024-03-01 --strict"
    run(f"generate --output {input_dir} --scale 0.2")
    run(f"attach --snapshot {input_dir} --target {warehouse_dir}/operational")
    with crash_while_writing(FACT_PLAYS):
        run(refresh_command)
    assert not warehouse.reports.exists()

    assert "artist_trend" in run(refresh_command)
    for table in DELIVERED_TABLES:
        assert to_multiset(warehouse.operational.read(table)) == to_multiset(
            sample.read(table)
        )
    totals = {row.report: row for row in control_totals(warehouse.reports).collect()}
    assert totals["monthly_revenue"].total == totals["plan_performance"].total > 0
    assert totals["top_tracks"].row_count == 10
    assert warehouse.reports.read(TOP_TRACKS).first().title in run(
        f"show top_tracks --source {warehouse_dir}/reports"
    )
    join_sql = "SELECT count(*) FROM fact_plays JOIN dim_time USING (dateid) JOIN dim_track USING (trackid)"
    assert "|800 " in run(f"sql '{join_sql}' --source {warehouse_dir}/star")
    assert (
        run(
            f"top-tracks --source {warehouse_dir}/star --start 2023-03-15 --end 2023-11-02 --limit 3"
        ).count("\n|")
        == 4
    )
    assert "|fact_subscription |foreign|" in run(
        f"audit --warehouse {warehouse_dir} --output {tmp_path}/audit"
    )

    assert "|already_stored|800" in run(
        f"load-plays --batch {input_dir}/plays.parquet --target {warehouse_dir}/star"
    )
    run(f"merge-plays --batch {input_dir}/plays.parquet --target {warehouse_dir}/star")
    assert warehouse.star.read(MERGED_PLAYS).count() == 800

    calls = [
        call(1, names.CREATE_ARTIST, name="Newcomer"),
        call(2, names.UPDATE_EMAIL, userid=1),
    ]
    add_file(tmp_path, ROUTINE_CALLS, calls)
    run(
        f"merge-emails --calls {tmp_path}/routine_calls.parquet --source {warehouse_dir}/operational --target {warehouse_dir}/star"
    )
    assert warehouse.star.read(EMAIL_VERSIONS).filter("userid = 1").count() == 2
    assert "inserted" in run(
        f"replay --calls {tmp_path}/routine_calls.parquet --target {warehouse_dir}/operational"
    )
    changes_output = run(
        f"changes --since {input_dir} --source {warehouse_dir}/operational --output {tmp_path}/feed"
    )
    assert "|artists   |inserted|1 " in changes_output
    run(
        f"refresh-dimensions --source {warehouse_dir}/operational --target {warehouse_dir}/star"
    )
    assert (
        run(f"compact dim_artist --target {warehouse_dir}/star").count(
            "/dim_artist/write="
        )
        == 2
    )
    assert warehouse.star.read(DIM_ARTIST).filter("name = 'Newcomer'").count() == 1


def test_failed_ingest_stops_downstream_stages(spark, run, tmp_path):
    (tmp_path / "artists.csv").write_text("artistid,name,genre\nnot a number,a,b\n")
    with pytest.raises(ConstraintViolation):
        run(
            f"refresh --delivery {tmp_path} --warehouse {tmp_path}/warehouse --as-of 2024-03-01 --strict"
        )
    assert not Warehouse(spark, f"{tmp_path}/warehouse").star.exists()


def test_upsert_keeps_last_record_of_last_file(run, tmp_path):
    (tmp_path / "artists_1.csv").write_text("h\n1,first,\n")
    (tmp_path / "artists_2.csv").write_text("h\n1,second and longer,\n1,third,\n")
    run(f"upsert --delivery {tmp_path} --target {tmp_path}/store")
    assert "third" in run(f"show artists --source {tmp_path}/store")


def test_stage_reports_files_and_invalid_values(run, tmp_path):
    (tmp_path / "artists.csv").write_text("h\nseven,a,b\n")
    assert "artists.csv" in run(
        f"stage --delivery {tmp_path} --target {tmp_path}/staging"
    )
    assert "|type   |seven" in run(f"show bad_values --source {tmp_path}/staging")


def test_export_and_ingest_selected_tables(run, small_dir, tmp_path):
    run(
        f"export --source {small_dir} --output {tmp_path}/export --tables subscription_plans"
    )
    assert "|subscription_plans|9 " in run(
        f"ingest --delivery {tmp_path}/export --target {tmp_path}/store"
    )


def test_query_saves_result_as_parquet(spark, run, small_dir, tmp_path):
    assert (
        run(f"query top_tracks --snapshot {small_dir} --save-to {tmp_path}/top") == ""
    )
    assert spark.read.parquet(f"{tmp_path}/top").count() == 10


def test_stream_writes_table_readable_by_show(run, small_dir, tmp_path):
    run(
        f"stream paid-periods --snapshot {small_dir} --target {tmp_path} --as-of 2024-03-01"
    )
    assert "|true " in run(f"show paid_periods --source {tmp_path}")


def test_missing_source_raises_instead_of_reading_empty_star_schema(run, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        run(f"publish-reports --source {tmp_path}/nowhere --output {tmp_path}/reports")
