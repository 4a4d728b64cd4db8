"""Streaming ingestion of raw orders and order lines.

Deduplication keeps the row with the lowest ``source_row`` per id regardless of arrival order, so a late
row can replace one that was already counted. Each job therefore stores the retained row for every id
and applies a delta to its totals when that row changes. No watermark is set, so no late data is dropped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.functions.arithmetic import cast_decimals_to_double
from lanewise.operators.combine import union_by_name
from lanewise.operators.dedupe import first_per_key
from lanewise.plans import order_lines, orders
from lanewise.schemas import LINE_DECIMAL, LINE_TOTAL, MONEY
from lanewise.sources.raw import stream_raw
from lanewise.streaming.batches import (
    process_available_batches,
    get_job_folder,
    write_quarantine,
)
from lanewise.streaming.tables import KeyedTable, build_id_range_sql, compute_deltas


def _deduplicate_with_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy("order_id").agg(
        F.min("source_row").alias("source_row"),
        F.min_by("order_date", "source_row").alias("order_date"),
        F.min_by("booked_value", "source_row").alias("booked_value"),
        F.sum("copies").alias("copies"),
    )


def _compute_booking_contribution(standing: DataFrame) -> DataFrame:
    return standing.selectExpr(
        "order_date", "1 AS order_count", "copies - 1 AS repeated_rows", "booked_value"
    )


def stream_order_intake(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain the daily order count, booked value and duplicate row count.

    Rows without an order id or a valid order date are quarantined. Rows without an id are excluded
    from all totals; orders whose retained row has no valid date are counted under a null date.
    """
    job_dir = get_job_folder(spark, output_dir, "order_intake")
    seen_orders = KeyedTable(
        spark,
        f"{job_dir}/seen_orders",
        f"order_id string, source_row bigint, order_date date, booked_value {MONEY.simpleString()}, copies bigint",
        keys=["order_id"],
        key_range=build_id_range_sql("order_id"),
    )
    daily_bookings = KeyedTable(
        spark,
        f"{job_dir}/daily_bookings",
        "order_date date, order_count bigint, repeated_rows bigint, booked_value decimal(38,2)",
        keys=["order_date"],
        live="order_count > 0",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = orders.parse_orders(
            batch_df.withColumn("as_stated", F.struct(*batch_df.columns))
        )
        write_quarantine(
            parsed_df.where(~orders.is_valid_order()).select("as_stated.*"),
            job_dir,
            batch_id,
        )
        incoming_df = parsed_df.dropna(subset="order_id").select(
            "order_id",
            "source_row",
            "order_date",
            orders.booked_value().alias("booked_value"),
            F.expr("1 AS copies"),
        )
        changes = seen_orders.merge(batch_id, incoming_df, _deduplicate_with_counts)
        daily_bookings.add(
            batch_id,
            compute_deltas(changes, _compute_booking_contribution, daily_bookings.keys),
        )

    process_available_batches(
        stream_raw(spark, source_dir, "raw_orders", files_per_batch),
        job_dir,
        process_batch,
    )
    return cast_decimals_to_double(daily_bookings.read())


def _compute_line_contribution(standing: DataFrame) -> DataFrame:
    return standing.where("usable").selectExpr(
        "order_id", "1 AS total_lines", "quantity", "line_total"
    )


def _merge_order_and_line_totals(rows: DataFrame) -> DataFrame:
    """Combine each order's header rows, which have a ``source_row``, with its line deltas, which have none."""
    return rows.groupBy("order_id").agg(
        F.min("source_row").alias("source_row"),
        F.min_by("order_date", "source_row").alias("order_date"),
        *[
            F.sum(name).alias(name)
            for name in ("total_lines", "quantity", "line_total")
        ],
    )


def stream_order_line_rollup(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain per-order line totals from the order and order line streams.

    Lines are aggregated by order id even if the order has not arrived; the totals are returned once
    it arrives with a valid date. A stream-stream join could not retract a line that was already counted.
    """
    job_dir = get_job_folder(spark, output_dir, "line_rollup")
    seen_lines = KeyedTable(
        spark,
        f"{job_dir}/seen_lines",
        "order_line_id string, source_row bigint, order_id string, usable boolean,"
        f" quantity {LINE_DECIMAL.simpleString()}, line_total {LINE_TOTAL.simpleString()}",
        keys=["order_line_id"],
        key_range=build_id_range_sql("order_line_id"),
    )
    order_totals = KeyedTable(
        spark,
        f"{job_dir}/order_totals",
        "order_id string, source_row bigint, order_date date, total_lines bigint,"
        f" quantity decimal(38,{LINE_DECIMAL.scale}), line_total decimal(38,2)",
        keys=["order_id"],
        key_range=build_id_range_sql("order_id"),
    )
    orders_stream = orders.parse_orders(
        stream_raw(spark, source_dir, "raw_orders", files_per_batch)
    )
    orders_stream = orders_stream.dropna(subset="order_id").select(
        "order_id", "source_row", "order_date"
    )
    lines_stream = stream_raw(
        spark, source_dir, "raw_order_lines", files_per_batch
    ).dropna(subset="order_line_id")
    lines_stream = order_lines.with_line_amounts(
        lines_stream.withColumn("usable", order_lines.is_valid_line()), F.col("usable")
    )
    lines_stream = lines_stream.select(
        "order_line_id", "source_row", "order_id", "usable", "quantity", "line_total"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        lines_df = batch_df.where("order_line_id IS NOT NULL").select(
            *lines_stream.columns
        )
        headers_df = batch_df.where("order_line_id IS NULL").select(
            *orders_stream.columns
        )
        changes = seen_lines.merge(
            batch_id, lines_df, lambda rows: first_per_key(rows, seen_lines.keys)
        )
        order_totals.merge(
            batch_id,
            union_by_name(
                [
                    headers_df,
                    compute_deltas(
                        changes, _compute_line_contribution, order_totals.keys
                    ),
                ]
            ),
            _merge_order_and_line_totals,
        )

    process_available_batches(
        union_by_name([orders_stream, lines_stream]), job_dir, process_batch
    )
    return (
        order_totals.read()
        .where("order_date IS NOT NULL AND total_lines > 0")
        .selectExpr(
            "order_id",
            "order_date",
            "total_lines",
            "bigint(quantity) AS total_items",
            "double(line_total) AS lines_total_value",
        )
    )
