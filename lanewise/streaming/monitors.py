"""Streaming monitors over the order system's change feed.

Messages may be duplicated, late or out of order, and a backfill may replay old ones, so none of these
jobs sets a watermark: their results do not depend on when a message arrives.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.domain import OPEN_STATUSES, ORDER_STATUSES
from lanewise.functions.arithmetic import cast_decimals_to_double, percent
from lanewise.functions.dates import week_start, utc_date
from lanewise.functions.labels import late_rate_status
from lanewise.functions.parsing import match_label, standardize_label
from lanewise.operators.combine import union_by_name
from lanewise.operators.dedupe import first_per_key
from lanewise.plans.facts import is_late
from lanewise.sources.raw import stream_raw
from lanewise.sources.tables import write_table
from lanewise.streaming.batches import process_available_batches, get_job_folder
from lanewise.streaming.tables import KeyedTable, build_id_range_sql, compute_deltas

LOAD_WINDOW_DAYS = 7
MAX_MESSAGE_DELAY_HOURS = 48

_STATE_COLUMNS = (
    "order_status string, carrier_id string, warehouse_id string, expected_delivery_date date,"
    " order_value decimal(12,2), update_id bigint"
)


def get_latest_states(updates_df: DataFrame) -> DataFrame:
    """Return the latest update for each order. On a stream, emit the orders affected by each batch."""
    detail_columns = [
        "order_status",
        "carrier_id",
        "warehouse_id",
        "expected_delivery_date",
        "actual_delivery_date",
    ]
    return (
        updates_df.dropna(subset=["order_id", "updated_at"])
        .withColumn("order_status", standardize_label("order_status", ORDER_STATUSES))
        .groupBy("order_id")
        .agg(
            F.max(
                F.struct("updated_at", "update_id", "order_value", *detail_columns)
            ).alias("latest")
        )
        .select("order_id", "latest.*")
    )


def with_alert(states_df: DataFrame, as_of_date: date | None) -> DataFrame:
    """Add the ``alert`` ('delivered_late', 'overdue' or null) and ``days_late`` columns."""
    is_delivered = F.isnotnull("actual_delivery_date")
    is_open = F.col("order_status").isin(*OPEN_STATUSES)
    days_late = F.datediff(
        F.coalesce("actual_delivery_date", F.lit(as_of_date)), "expected_delivery_date"
    )
    alert = F.when(is_delivered, "delivered_late").when(is_open, "overdue")
    return states_df.withColumns(
        {"alert": F.when(days_late > 0, alert), "days_late": days_late}
    )


def stream_late_order_monitor(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain a table of orders that are overdue or were delivered late.

    The as-of date is the UTC date of the latest update seen. An order can become overdue without a new
    message, so open orders are stored in a separate table that is scanned once each time the date advances.
    """
    job_dir = get_job_folder(spark, output_dir, "late_order_monitor")
    event_clock = KeyedTable(
        spark, f"{job_dir}/clock", "clock int, today date", keys=["clock"]
    )
    make_order_table = partial(
        KeyedTable, spark, keys=["order_id"], key_range=build_id_range_sql("order_id")
    )
    open_orders = make_order_table(
        f"{job_dir}/open_orders",
        f"order_id string, open boolean, {_STATE_COLUMNS}",
        live="open",
    )
    alerts = make_order_table(
        f"{job_dir}/alerts",
        f"order_id string, alert string, days_late int, {_STATE_COLUMNS}",
        live="alert IS NOT NULL",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        affected_df = write_table(batch_df, job_dir, "current_batch")
        (previous_date,) = event_clock.read(batch_id).agg(F.max("today")).first()
        latest_date = F.greatest(F.max(utc_date("updated_at")), F.lit(previous_date))
        as_of_date = (
            event_clock.upsert(
                batch_id,
                affected_df.agg(F.lit(0).alias("clock"), latest_date.alias("today")),
            )
            .first()
            .today
        )
        is_open = F.isnull("actual_delivery_date") & F.col("order_status").isin(
            *OPEN_STATUSES
        )
        open_orders.upsert(batch_id, affected_df.withColumn("open", is_open))
        if as_of_date != previous_date:
            overdue_df = open_orders.read(batch_id).where(
                F.col("expected_delivery_date") < as_of_date
            )
            affected_df = union_by_name(
                [
                    affected_df,
                    overdue_df.join(affected_df.select("order_id"), "order_id", "anti"),
                ]
            )
        alerts.upsert(batch_id, with_alert(affected_df, as_of_date))

    process_available_batches(
        get_latest_states(
            stream_raw(spark, source_dir, "order_updates", files_per_batch)
        ),
        job_dir,
        process_batch,
    )
    return cast_decimals_to_double(alerts.read())


def _compute_weekly_contribution(deliveries: DataFrame) -> DataFrame:
    return deliveries.select(
        "carrier_id",
        week_start(utc_date("updated_at")).alias("week_start"),
        F.lit(1).alias("deliveries"),
        F.col("is_late").alias("late_deliveries"),
    )


def stream_carrier_alerts(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain each carrier's late rate and alert status per UTC week.

    An order's delivery event is its earliest message with an actual delivery date, so corrections and returns
    are not double-counted. If an earlier message arrives, the delivery is reassigned to its carrier and week.
    """
    job_dir = get_job_folder(spark, output_dir, "carrier_alerts")
    delivered_orders = KeyedTable(
        spark,
        f"{job_dir}/deliveries",
        "order_id string, updated_at timestamp, update_id bigint, carrier_id string, is_late int",
        keys=["order_id"],
        key_range=build_id_range_sql("order_id"),
    )
    weekly_totals = KeyedTable(
        spark,
        f"{job_dir}/weekly_deliveries",
        "carrier_id string, week_start date, deliveries bigint, late_deliveries bigint",
        keys=["carrier_id", "week_start"],
        live="deliveries > 0",
    )
    deliveries_stream = (
        stream_raw(spark, source_dir, "order_updates", files_per_batch)
        .dropna(subset=["order_id", "updated_at", "actual_delivery_date"])
        .select(
            "order_id",
            "updated_at",
            "update_id",
            "carrier_id",
            is_late().alias("is_late"),
        )
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        keep_earliest = partial(
            first_per_key, keys=delivered_orders.keys, order=["updated_at", "update_id"]
        )
        weekly_totals.add(
            batch_id,
            compute_deltas(
                delivered_orders.merge(batch_id, batch_df, keep_earliest),
                _compute_weekly_contribution,
                weekly_totals.keys,
            ),
        )

    process_available_batches(deliveries_stream, job_dir, process_batch)
    late_rate = percent("late_deliveries", "deliveries")
    return weekly_totals.read().withColumns(
        {"late_rate_pct": late_rate, "late_rate_status": late_rate_status(late_rate)}
    )


def extract_dispatch_events(updates_df: DataFrame) -> DataFrame:
    """Return dispatch messages. Late ones, by ``received_at`` minus ``updated_at``, are flagged, not dropped."""
    too_late_sql = f"unix_micros(received_at) - unix_micros(updated_at) > {MAX_MESSAGE_DELAY_HOURS * 3_600_000_000}"
    return (
        updates_df.where(match_label("order_status", ORDER_STATUSES) == "In Transit")
        .dropna(subset=["warehouse_id", "updated_at"])
        .withColumn("day", utc_date("updated_at"))
        .selectExpr(
            "update_id",
            "warehouse_id",
            "day",
            "order_value",
            f"{too_late_sql} AS too_late",
        )
    )


def _compute_window_contributions(new_dispatches_df: DataFrame) -> DataFrame:
    """Return each dispatch's contribution to its sliding windows. A window starts at every UTC midnight."""
    return new_dispatches_df.selectExpr(
        "warehouse_id",
        f"explode(sequence(date_sub(day, {LOAD_WINDOW_DAYS - 1}), day)) AS window_start",
        "int(NOT too_late) AS dispatches",
        "if(too_late, 0, coalesce(order_value, 0)) AS dispatched_value",
        "int(too_late) AS too_late",
    )


def stream_warehouse_load(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain each warehouse's dispatch count and value over sliding seven-day windows."""
    job_dir = get_job_folder(spark, output_dir, "warehouse_load")
    seen_dispatches = KeyedTable(
        spark,
        f"{job_dir}/seen_dispatches",
        "update_id bigint, warehouse_id string, day date, order_value decimal(12,2), too_late boolean",
        keys=["update_id"],
        key_range=build_id_range_sql("update_id"),
    )
    window_totals = KeyedTable(
        spark,
        f"{job_dir}/dispatch_windows",
        "warehouse_id string, window_start date, dispatches bigint, dispatched_value decimal(38,2), too_late bigint",
        keys=["warehouse_id", "window_start"],
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Duplicate messages are identical, and partial aggregation drops them before the shuffle.
        before_df, after_df = seen_dispatches.merge(
            batch_id, batch_df, lambda df: df.dropDuplicates(seen_dispatches.keys)
        )
        window_totals.add(
            batch_id,
            _compute_window_contributions(
                after_df.join(before_df, "update_id", "anti")
            ),
        )

    process_available_batches(
        extract_dispatch_events(
            stream_raw(spark, source_dir, "order_updates", files_per_batch)
        ),
        job_dir,
        process_batch,
    )
    return cast_decimals_to_double(window_totals.read())
