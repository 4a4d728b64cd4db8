"""Tests for batch job outputs and for their handling of reruns, interruptions and missing input."""

import csv
import logging
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from lanewise.errors import ControlTotalsError, MissingInputError
from lanewise.jobs import (
    catalog,
    cleaning,
    dashboards,
    exports,
    refresh,
    star_schema,
    strict_load,
)
from lanewise.plans.dimensions import CALENDAR_END_SETTING
from lanewise.plans.star import StoredStar
from lanewise.plans.views import KPI_VIEWS, kpi_sql_views, run_sql
from lanewise.schemas import FACT_ORDERS, STAR_TABLES
from lanewise.sources.tables import read_csv
from tests.building import append_raw_file, order, write_source
from tests.comparing import assert_matches_sql, assert_same_rows, query_sql_model


def get_commit_times(output_dir: Path) -> dict[str, int]:
    return {
        marker.parent.name: marker.stat().st_mtime_ns
        for marker in output_dir.rglob("_SUCCESS")
    }


@pytest.mark.parametrize(
    "job",
    [
        cleaning.run_cleaning_job,
        star_schema.run_star_schema_job,
        catalog.run_catalog_load_job,
        exports.run_kpi_export_job,
        exports.export_and_import_bi_files,
        refresh.run_full_refresh,
    ],
)
def test_missing_input_error_includes_path(spark, tmp_path, job):
    with pytest.raises(MissingInputError, match="nowhere"):
        job(spark, str(tmp_path / "nowhere"))


def test_rejects_table_without_success_marker(spark, messy_star, tmp_path):
    shutil.copytree(
        Path(messy_star, "fact_orders"),
        tmp_path / "fact_orders",
        ignore=shutil.ignore_patterns("*_SUCC*"),
    )
    with pytest.raises(MissingInputError, match="not written to its end"):
        exports.run_kpi_export_job(spark, str(tmp_path))


def test_cleaning_overwrites_only_its_tables_and_reports_remaining_nulls(
    spark, messy, small, tmp_path, caplog
):
    (tmp_path / "notes.txt").write_text("keep me")
    cleaning.run_cleaning_job(spark, small, str(tmp_path))
    with caplog.at_level(logging.INFO, "lanewise"):
        report_df = cleaning.run_cleaning_job(spark, messy, str(tmp_path))
    assert_matches_sql(report_df, "run_cleaning_job", messy)
    assert "clean_orders.warehouse_id still holds" in caplog.text
    assert (tmp_path / "notes.txt").read_text() == "keep me"
    order_dates = pq.read_table(tmp_path / "clean_orders")["order_date"].to_pylist()
    assert order_dates == sorted(order_dates)
    for path in (tmp_path / "quality_report").glob("*.csv"):
        assert (
            next(csv.reader(path.read_text(encoding="utf-8").splitlines()))
            == report_df.columns
        )


def test_published_views_match_temp_views_and_persist_across_sessions(
    spark, messy, messy_star
):
    writer_session = spark.newSession()
    reader_session = spark.newSession()
    for _ in range(2):
        counts_df = catalog.run_catalog_load_job(
            writer_session, messy_star, database="published"
        )
    assert_matches_sql(counts_df, "run_catalog_load_job", messy)
    assert_matches_sql(
        reader_session.table("published.v_powerbi_main"), "reporting_wide_view", messy
    )
    assert_matches_sql(
        reader_session.table("published.v_delay_distribution"),
        "delay_distribution",
        messy,
    )
    kpi_sql_views(reader_session, messy_star)
    for view in KPI_VIEWS:
        assert (
            reader_session.table(f"published.{view}").collect()
            == reader_session.table(view).collect()
        )
    sort_keys = {
        "by_carrier": "late_rate_pct",
        "by_warehouse": "-total_orders",
        "by_region": "-total_orders",
    }
    for view, sort_key in (sort_keys | {"monthly": "order_year_month"}).items():
        values = reader_session.sql(
            f"SELECT {sort_key} FROM published.v_kpi_{view}"
        ).collect()
        assert values == sorted(values) and len(set(values)) > 2


def test_tables_built_for_catalog_are_stored_in_database_location(spark, empty):
    catalog.run_catalog_load_job(spark, empty, database="lasting")
    database_location = spark.catalog.getDatabase("lasting").locationUri.removeprefix(
        "file:"
    )
    assert [
        database_location in path
        for path in spark.table("lasting.dim_date").inputFiles()
    ] == [True]


def test_publish_skips_missing_table_and_its_views_and_drops_stale_entries(
    spark, messy_star, tmp_path, caplog
):
    shutil.copytree(
        messy_star,
        tmp_path / "it's partial",
        ignore=shutil.ignore_patterns("dim_carrier"),
    )
    all_objects = catalog.publish(spark, messy_star, "partial")
    published = catalog.publish(spark, str(tmp_path / "it's partial"), "partial")
    assert all_objects.keys() - published.keys() == {
        "dim_carrier",
        "v_kpi_by_carrier",
        "v_powerbi_main",
    }
    assert {
        table.name
        for table in spark.catalog.listTables("partial")
        if not table.isTemporary
    } == set(published)
    assert spark.table("partial.v_kpi_global").first().total_orders > 0
    assert (
        "Skipping table dim_carrier" in caplog.text
        and "v_kpi_by_carrier" in caplog.text
    )


def test_run_sql_resolves_tables_and_views_without_catalog(spark, messy):
    statement = """SELECT w.city, count(*) / (SELECT total_orders FROM V_KPI_GLOBAL)
        FROM fact_orders f JOIN dim_warehouse w ON f.warehouse_id = w.warehouse_id GROUP BY w.city"""
    reference_sql = "SELECT city, count(*) / (SELECT count(*) FROM clean) FROM clean JOIN dim_warehouse USING (warehouse_id)"
    assert_same_rows(
        run_sql(spark.newSession(), messy, statement).collect(),
        query_sql_model(messy, f"{reference_sql} GROUP BY 1"),
    )


def test_exported_kpi_files_match_sql_model(spark, messy, messy_star, tmp_path):
    exports.run_kpi_export_job(spark, messy_star, str(tmp_path))
    star = StoredStar(spark, messy_star)
    for name, compute_kpi in exports.KPI_TABLES.items():
        assert_matches_sql(
            read_csv(spark, str(tmp_path), name, compute_kpi(star.fact(), star).schema),
            name,
            messy,
        )


def test_csv_round_trip_preserves_star_schema(spark, messy_star, tmp_path):
    exports.export_star_schema(spark, messy_star, str(tmp_path / "new" / "folder"))
    for table in STAR_TABLES:
        imported_df = exports.import_bi_table(
            spark, str(tmp_path / "new" / "folder"), table
        )
        assert_same_rows(
            imported_df.collect(), StoredStar(spark, messy_star).table(table).collect()
        )
    with pytest.raises(MissingInputError, match="dim_date"):
        exports.import_bi_table(spark, str(tmp_path), "dim_date")


def test_export_to_source_directory_preserves_star_schema(
    spark, messy, messy_star, tmp_path
):
    star_dir = str(shutil.copytree(messy_star, tmp_path / "model"))
    assert_matches_sql(
        exports.export_and_import_bi_files(spark, star_dir, star_dir),
        "export_and_import_bi_files",
        messy,
    )
    assert_same_rows(
        StoredStar(spark, star_dir).fact().collect(),
        StoredStar(spark, messy_star).fact().collect(),
    )


def test_strict_load_either_loads_or_quarantines_every_order(
    spark, messy_star, tmp_path
):
    for _ in range(2):
        strict_load.load_fact_with_constraints(spark, messy_star, str(tmp_path))
    loaded_df, quarantined_df = (
        spark.read.parquet(f"{tmp_path}/{name}_orders")
        for name in ("loaded", "quarantined")
    )
    assert loaded_df.schema == FACT_ORDERS and not loaded_df.isEmpty()
    combined_df = loaded_df.union(quarantined_df.drop("violations"))
    assert_same_rows(
        combined_df.collect(), StoredStar(spark, messy_star).fact().collect()
    )


@pytest.mark.parametrize("source", ["messy", "empty"], indirect=True)
def test_stored_dashboard_datasets_match_their_reports(spark, source, tmp_path):
    dataset_sizes = dashboards.refresh_dashboard_datasets(
        spark, source, str(tmp_path)
    ).collect()
    assert (len(dataset_sizes), len({row.page for row in dataset_sizes})) == (18, 4)
    for page, dataset, row_count, column_count in dataset_sizes:
        stored_df = spark.read.parquet(str(tmp_path / page / dataset))
        assert_matches_sql(stored_df, dataset, source)
        assert (row_count, column_count) == pq.read_table(
            tmp_path / page / dataset
        ).shape
    assert (
        pq.read_table(tmp_path / dashboards.REFRESH_LOG)["refreshed_at"].null_count == 0
    )


def test_refresh_resumes_after_failure_and_detects_new_input(
    spark, messy_star, tmp_path, monkeypatch
):
    source = write_source(tmp_path / "in", raw_orders=[order("A"), order("B", delay=2)])
    output_dir = tmp_path / "out"

    def run_refresh(**options):
        totals_df = refresh.run_full_refresh(
            spark, source, str(output_dir), database="resumed", **options
        )
        return [tuple(row)[1:] for row in totals_df.orderBy("stage_no").collect()]

    def get_tables_written_since(previous_commits):
        return {
            name
            for name, commit_time in get_commit_times(output_dir).items()
            if previous_commits.get(name) != commit_time
        } - {"control_totals"}

    def raise_connection_error(*_):
        raise ConnectionError("made-up outage")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(StoredStar, "derive_analytics", raise_connection_error)
        run_refresh()
    commits_after_failure = get_commit_times(output_dir)
    assert run_refresh() == [
        (stage, 2, 1, 200.0, 20.0) for stage in refresh.STAGE_NAMES
    ]
    assert get_tables_written_since(commits_after_failure) == {
        *STAR_TABLES,
        *exports.KPI_TABLES,
    }

    commits_after_success = get_commit_times(output_dir)
    catalog.publish(spark, messy_star, "resumed")
    run_refresh()
    assert get_tables_written_since(
        commits_after_success
    ) == set() and catalog.is_published(spark, str(output_dir), "resumed")

    append_raw_file(tmp_path / "in", "raw_orders", [order("C") | {"source_row": 3}])
    cleaning.clean_orders(spark, source, str(output_dir))
    with pytest.raises(ControlTotalsError):
        run_refresh(start_at="kpi")
    assert get_tables_written_since(commits_after_success) == {
        "clean_orders",
        *exports.KPI_TABLES,
    }
    assert run_refresh() == [
        (stage, 3, 1, 300.0, 30.0) for stage in refresh.STAGE_NAMES
    ]

    extended_calendar_session = spark.newSession()
    extended_calendar_session.conf.set(CALENDAR_END_SETTING, "2025-12-31")
    refresh.run_full_refresh(
        extended_calendar_session, source, str(output_dir), database="resumed"
    )
    assert pq.read_table(output_dir / "dim_date").num_rows == 1461


def test_start_at_requires_previous_stage_output(spark, messy, tmp_path):
    with pytest.raises(MissingInputError, match="clean_orders"):
        refresh.run_full_refresh(spark, messy, str(tmp_path), start_at="transform")
