"""Keep the orders table and its monthly KPIs in sync with the change feed."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lanewise.domain import ORDER_STATUSES, PRIORITY_LEVELS
from lanewise.functions.arithmetic import cast_decimals_to_double
from lanewise.functions.dates import year_month
from lanewise.functions.parsing import standardize_label
from lanewise.operators.combine import union_by_name
from lanewise.plans import orders
from lanewise.plans.facts import is_late
from lanewise.schemas import ORDERS
from lanewise.sources import files
from lanewise.sources.raw import read_raw, stream_raw
from lanewise.sources.scratch import temporary
from lanewise.sources.tables import read_table, replace_partitions, write_table
from lanewise.streaming.batches import (
    process_available_batches,
    get_job_folder,
    write_quarantine,
)
from lanewise.streaming.tables import (
    INITIAL_LOAD_BATCH_ID,
    ChangeSet,
    KeyedTable,
    build_id_range_sql,
    compute_deltas,
)

MONTHLY_KPIS = "monthly_kpis"
_MONTH = "order_year_month"


@temporary()
def open_order_table(spark: SparkSession, source_dir: str, folder: str) -> KeyedTable:
    """Open the orders table, initialising it from the cleaned orders if it does not exist.

    Each row also holds the timestamp and id of the update that produced it, and the order date
    from the initial load (``starting_date``), which is null for orders inserted by the feed.
    """
    schema_ddl = (
        f"{ORDERS.toDDL()}, updated_at timestamp, update_id bigint, starting_date date"
    )
    order_table = KeyedTable(
        spark,
        f"{folder}/orders",
        schema_ddl,
        keys=["order_id"],
        key_range=build_id_range_sql("order_id"),
    )
    if not order_table.exists():
        clean_df = orders.clean(read_raw(spark, source_dir, "raw_orders"))
        initial_df = clean_df.selectExpr(
            "*",
            "NULL AS updated_at",
            "NULL AS update_id",
            "order_date AS starting_date",
        )
        order_table.upsert(INITIAL_LOAD_BATCH_ID, initial_df)
    return order_table


def _get_latest_records(rows: DataFrame) -> DataFrame:
    """Return each order's latest row by update time, then id. Initial-load rows have neither and rank lowest."""
    state_columns = [name for name in ORDERS.names if name != "order_id"]
    return (
        rows.groupBy("order_id")
        .agg(
            F.max(F.struct("updated_at", "update_id", *state_columns)).alias("latest"),
            F.max("starting_date").alias("starting_date"),
        )
        .select("order_id", "latest.*", "starting_date")
    )


def merge_updates(
    order_table: KeyedTable, updates_df: DataFrame, folder: str, batch_id: int
) -> ChangeSet:
    """Merge one change feed batch, quarantining updates without an order id, a timestamp or an order date.

    Status and priority are standardised; all other values are applied unchanged.
    """
    is_valid = orders.is_valid_order() & F.isnotnull("updated_at")
    write_quarantine(updates_df.where(~is_valid), folder, batch_id)
    valid_df = updates_df.where(is_valid).withColumns(
        {
            "order_status": standardize_label("order_status", ORDER_STATUSES),
            "priority_level": standardize_label("priority_level", PRIORITY_LEVELS),
        }
    )
    return order_table.merge(batch_id, valid_df, _get_latest_records)


def upsert_order_updates(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert the change feed into the orders table, keeping the latest update regardless of arrival order.

    Returns the table with each order's ``origin``, which is 'unchanged', 'updated' or 'inserted'.
    """
    updates_stream = stream_raw(spark, source_dir, "order_updates", files_per_batch)
    job_dir = get_job_folder(spark, output_dir, "order_upsert")
    order_table = open_order_table(spark, source_dir, job_dir)
    process_available_batches(
        updates_stream,
        job_dir,
        lambda batch_df, batch_id: merge_updates(
            order_table, batch_df, job_dir, batch_id
        ),
    )
    origin = (
        F.when(F.isnull("update_id"), "unchanged")
        .when(F.isnull("starting_date"), "inserted")
        .otherwise("updated")
    )
    return cast_decimals_to_double(
        order_table.read().select(*ORDERS.names, origin.alias("origin"), "update_id")
    )


def _compute_monthly_contribution(stored_orders: DataFrame) -> DataFrame:
    """Return each order's contribution by month and carrier. A changed order also flags its original month."""
    current_df = stored_orders.select(
        year_month("order_date").alias(_MONTH),
        "carrier_id",
        F.lit(1).alias("total_orders"),
        is_late().alias("late_orders"),
        F.col("order_value").alias("total_revenue"),
        F.col("shipping_cost").alias("total_shipping_cost"),
        F.isnotnull("update_id").cast("int").alias("marks"),
    )
    updated_df = stored_orders.dropna(subset=["update_id", "starting_date"])
    return union_by_name(
        [
            current_df,
            updated_df.select(
                year_month("starting_date").alias(_MONTH), F.lit(1).alias("marks")
            ),
        ]
    )


def _compute_monthly_kpis(totals_df: DataFrame) -> DataFrame:
    """Compute KPI rows from totals that cover whole months, dropping groups with no remaining orders."""
    is_refreshed = F.sum("marks").over(Window.partitionBy(_MONTH)) > 0
    return cast_decimals_to_double(
        totals_df.fillna(0)
        .withColumn("refreshed", is_refreshed)
        .where("total_orders > 0")
        .drop("marks")
    )


def _overwrite_month_partitions(totals_df: DataFrame, folder: str) -> None:
    """Overwrite the month partitions covered by ``totals_df``. A month without orders gets an empty partition."""
    kpis_df = _compute_monthly_kpis(totals_df)
    replace_partitions(kpis_df, folder, MONTHLY_KPIS, _MONTH)
    for month, _ in (
        totals_df.groupBy(_MONTH)
        .agg(F.sum("total_orders").alias("left"))
        .where("left = 0")
        .collect()
    ):
        write_table(
            kpis_df.drop(_MONTH).limit(0),
            f"{folder}/{MONTHLY_KPIS}",
            f"{_MONTH}={month}",
        )


def refresh_monthly_kpis(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally refresh the KPIs per month and carrier, overwriting only the affected month partitions.

    Each batch applies the delta between its orders' old and new rows to the totals, so no month is ever
    fully recomputed. ``refreshed`` flags the original and current months of changed orders.
    """
    updates_stream = stream_raw(spark, source_dir, "order_updates", files_per_batch)
    job_dir = get_job_folder(spark, output_dir, "monthly_refresh")
    order_table = open_order_table(spark, source_dir, job_dir)
    monthly_totals = KeyedTable(
        spark,
        f"{job_dir}/monthly_totals",
        f"{_MONTH} string, carrier_id string, total_orders bigint, late_orders bigint,"
        " total_revenue decimal(38,2), total_shipping_cost decimal(38,4), marks bigint",
        keys=[_MONTH, "carrier_id"],
    )
    if not files.is_committed(spark, f"{job_dir}/{MONTHLY_KPIS}"):
        if not monthly_totals.exists():
            monthly_totals.add(
                INITIAL_LOAD_BATCH_ID, _compute_monthly_contribution(order_table.read())
            )
        write_table(
            _compute_monthly_kpis(monthly_totals.read()),
            job_dir,
            MONTHLY_KPIS,
            partition_by=_MONTH,
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        changes = merge_updates(order_table, batch_df, job_dir, batch_id)
        updated_totals_df = monthly_totals.add(
            batch_id,
            compute_deltas(changes, _compute_monthly_contribution, monthly_totals.keys),
        )
        _overwrite_month_partitions(
            monthly_totals.read(batch_id + 1).join(
                updated_totals_df.select(_MONTH), _MONTH, "semi"
            ),
            job_dir,
        )

    process_available_batches(updates_stream, job_dir, process_batch)
    return read_table(
        spark,
        job_dir,
        MONTHLY_KPIS,
        _compute_monthly_kpis(monthly_totals.read()).schema,
    )
