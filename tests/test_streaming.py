"""Test that incremental jobs match the batch result regardless of input order, batching or interruptions."""

from datetime import date
from pathlib import Path

import pytest

from lanewise.errors import MissingColumnsError
from lanewise.sources import files
from lanewise.streaming import intake, monitors, updates
from lanewise.streaming.tables import KeyedTable, build_id_range_sql
from tests.building import (
    collect_column_by_key,
    append_raw_file,
    make_df,
    make_order_line,
    order,
    update,
    write_source,
)
from tests.comparing import assert_matches_sql, assert_same_rows

# Job -> (streaming input tables, output table whose write is interrupted).
JOBS = {
    intake.stream_order_intake: (["raw_orders"], "daily_bookings"),
    intake.stream_order_line_rollup: (
        ["raw_orders", "raw_order_lines"],
        "order_totals",
    ),
    monitors.stream_late_order_monitor: (["order_updates"], "open_orders"),
    monitors.stream_carrier_alerts: (["order_updates"], "weekly_deliveries"),
    monitors.stream_warehouse_load: (["order_updates"], "dispatch_windows"),
    updates.upsert_order_updates: (["order_updates"], "orders"),
    updates.refresh_monthly_kpis: (["order_updates"], "monthly_totals"),
}
QUARANTINE_QUERIES = {
    intake.stream_order_intake: "FROM parsed_orders WHERE order_id IS NULL OR order_date IS NULL",
    updates.upsert_order_updates: "FROM order_updates WHERE order_id ISNULL OR updated_at ISNULL OR order_date ISNULL",
}


def test_jobs_sharing_an_output_directory_each_read_all_input(spark, messy, tmp_path):
    for job in (monitors.stream_carrier_alerts, monitors.stream_warehouse_load):
        assert_matches_sql(job(spark, messy, str(tmp_path)), job.__name__, messy)


def test_stream_accepts_empty_source_but_fails_on_missing_columns(spark, tmp_path):
    (tmp_path / "raw_orders.parquet").mkdir()
    assert intake.stream_order_intake(spark, str(tmp_path)).collect() == []
    spark.range(1).write.parquet(str(tmp_path / "raw_orders.parquet"), mode="append")
    with pytest.raises(MissingColumnsError, match="order_id"):
        intake.stream_order_intake(spark, str(tmp_path))


def test_keyed_table_is_consistent_after_compaction_replays_and_partial_commit(
    spark, tmp_path
):
    table = KeyedTable(
        spark,
        str(tmp_path),
        "k string, n bigint",
        ["k"],
        live="n <> 0",
        slots_per_range=2,
    )
    batches = [
        [("a", 1), (None, 5)],
        [("a", 2), ("b", 1)],
        [("b", -1), (None, 1)],
        [],
        [("c", 1)],
        [("b", 4)],
    ]
    for batch_id, deltas in enumerate(batches):
        for _ in range(2 if batch_id in (1, 2) else 1):
            table.add(batch_id, make_df(spark, table.columns, deltas))
    assert collect_column_by_key(table.read(), "n", "k") == {
        "a": 3,
        None: 6,
        "b": 4,
        "c": 1,
    }
    assert collect_column_by_key(table.read(before_batch=5), "n", "k") == {
        "a": 3,
        None: 6,
        "c": 1,
    }
    files.write_text(spark, f"{tmp_path}/commit-1.json", '{"batch": 5, "tu')
    assert collect_column_by_key(table.read(), "n", "k") == {"a": 3, None: 6, "c": 1}


def test_upsert_bounds_directory_count_and_touches_only_affected_key_ranges(
    spark, tmp_path
):
    table = KeyedTable(
        spark,
        str(tmp_path),
        "id bigint, n bigint",
        ["id"],
        key_range=build_id_range_sql("id", digits=2),
    )

    def list_data_files():
        return set((tmp_path / "rows").rglob("*.parquet"))

    table.upsert(0, spark.range(100, 600).selectExpr("id", "0 AS n"))
    initial_files = list_data_files()
    for batch_id in range(1, 41):
        batch_df = make_df(
            spark, table.columns, [(100, batch_id), (600 + batch_id, batch_id)]
        )
        table.upsert(batch_id, batch_df)
    unchanged_files = initial_files & list_data_files()
    assert len({path.parent for path in unchanged_files}) == 4
    assert len({path.parent for path in list_data_files()}) <= 4 + 2 * (
        table.slots_per_range + 1
    )
    assert not unchanged_files & {
        Path(uri.removeprefix("file://"))
        for uri in table.read(keys_of=batch_df).inputFiles()
    }
    expected = (
        dict.fromkeys(range(101, 600), 0)
        | {100: 40}
        | {600 + n: n for n in range(1, 41)}
    )
    assert collect_column_by_key(table.read(), "n", "id") == expected


def test_order_line_is_buffered_until_order_arrives_and_superseded_by_earlier_source_row(
    spark, tmp_path
):
    input_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")
    source = write_source(
        input_dir, raw_order_lines=[make_order_line("L1", "A") | {"source_row": 9}]
    )
    assert intake.stream_order_line_rollup(spark, source, output_dir).isEmpty()
    append_raw_file(input_dir, "raw_orders", [order("A"), order("B")])
    assert collect_column_by_key(
        intake.stream_order_line_rollup(spark, source, output_dir), "total_items"
    ) == {"A": 1}
    append_raw_file(
        input_dir,
        "raw_order_lines",
        [make_order_line("L1", "B", quantity="3") | {"source_row": 2}],
    )
    assert collect_column_by_key(
        intake.stream_order_line_rollup(spark, source, output_dir), "total_items"
    ) == {"B": 3}


def test_order_becomes_overdue_without_update_and_only_newer_update_clears_alert(
    spark, tmp_path
):
    input_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")

    def run_monitor(*messages):
        append_raw_file(input_dir, "order_updates", messages)
        return collect_column_by_key(
            monitors.stream_late_order_monitor(spark, str(input_dir), output_dir),
            "days_late",
        )

    assert run_monitor(update(5, "A", "2024-01-12")) == {}
    stale_update = update(2, "A", "2024-01-11", order_status="Cancelled")
    assert run_monitor(
        stale_update, update(6, "B", "2024-01-18", order_status="Cancelled")
    ) == {"A": 3}
    assert (
        run_monitor(
            update(7, "A", "2024-01-13", actual_delivery_date=date(2024, 1, 13))
        )
        == {}
    )


def test_monthly_kpis_overwrite_only_affected_partitions_and_drop_empty_ones(
    spark, tmp_path
):
    input_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    orders = [
        order("A", "2024-01-10"),
        order("B", "2024-02-10"),
        order("C", "2024-03-10"),
    ]
    source = write_source(input_dir, raw_orders=orders)

    def run_refresh(*messages):
        append_raw_file(input_dir, "order_updates", messages)
        kpis_df = updates.refresh_monthly_kpis(spark, source, str(output_dir))
        assert (
            spark.read.parquet(
                str(output_dir / "monthly_refresh" / updates.MONTHLY_KPIS)
            ).count()
            == kpis_df.count()
        )
        return kpis_df.select("order_year_month", "total_orders", "refreshed").collect()

    def list_march_files():
        return sorted(
            (
                output_dir
                / "monthly_refresh"
                / updates.MONTHLY_KPIS
                / "order_year_month=2024-03"
            ).iterdir()
        )

    assert len(run_refresh()) == 3
    initial_march_files = list_march_files()
    after_first_update = run_refresh(
        update(1, "A", "2024-05-01", order_date=date(2024, 2, 1))
    )
    assert_same_rows(after_first_update, [("2024-02", 2, True), ("2024-03", 1, False)])
    after_second_update = run_refresh(
        update(2, "A", "2024-05-02", order_date=date(2024, 4, 1))
    )
    assert_same_rows(
        after_second_update,
        [("2024-02", 1, False), ("2024-03", 1, False), ("2024-04", 1, True)],
    )
    assert list_march_files() == initial_march_files
