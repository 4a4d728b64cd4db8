"""Warehouse workload and on-time performance reports."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lanewise.functions import metrics
from lanewise.functions.arithmetic import (
    to_double,
    to_stable_decimal,
    is_outlier,
    or_zero,
    ratio,
    z_score,
)
from lanewise.functions.dates import month_label, month_number
from lanewise.measures.fields import Filters
from lanewise.measures.selection import open_filtered_star
from lanewise.operators.ranking import global_window
from lanewise.operators.totals import aggregate_totals, aggregate_by_attributes

MONTH_COLUMNS = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)


def lateness_by_site(
    orders: DataFrame, warehouses: DataFrame, more_orders_than: int = 100
) -> DataFrame:
    """Compute late rate and mean delay for known warehouses above the order threshold, highest late rate first."""
    group_cols = ["warehouse_name", "city", "country"]
    return (
        aggregate_by_attributes(orders, warehouses, "warehouse_id", group_cols)
        .where(F.col("total_orders") > more_orders_than)
        .select(
            *group_cols,
            "total_orders",
            metrics.late_rate(2).alias("late_rate_pct"),
            metrics.avg_delay(2).alias("avg_delay_days"),
        )
        .orderBy(F.desc("late_rate_pct"), *group_cols)
    )


def late_warehouses(
    spark: SparkSession, data_dir: str, filters: Filters | None = None
) -> DataFrame:
    """Report warehouses with more than 100 orders, sorted by descending late rate."""
    star = open_filtered_star(spark, data_dir, filters)
    return lateness_by_site(star.orders(), star.warehouses())


def monthly_load(fact: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Count orders and items for known warehouses by name and month. The item count is null if no order has lines."""
    return (
        aggregate_by_attributes(
            fact,
            warehouses,
            "warehouse_id",
            ["warehouse_name"],
            by=["order_year_month"],
        )
        .selectExpr(
            "warehouse_name",
            "order_year_month",
            "total_orders",
            "items AS total_items_shipped",
        )
        .orderBy("order_year_month", "warehouse_name")
    )


def warehouse_monthly_load(
    spark: SparkSession, data_dir: str, filters: Filters | None = None
) -> DataFrame:
    """Report monthly order and item volume per warehouse."""
    star = open_filtered_star(spark, data_dir, filters)
    return monthly_load(star.orders(lines=True), star.warehouses())


def site_cards(orders: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Build a scorecard for every warehouse in the dimension, including those with no orders.

    The overall mean lead time used for comparison covers all orders, including those from unknown warehouses.
    """
    overall_lead_time = ratio(
        *[
            F.sum(column).over(global_window())
            for column in ("lead_time_sum", "total_orders")
        ]
    )
    totals = aggregate_totals(orders, "warehouse_id").withColumn(
        "lead_time_vs_avg", metrics.avg_lead_time() - overall_lead_time
    )
    order_count = or_zero("total_orders")
    return (
        warehouses.dropna(subset="warehouse_id")
        .join(totals, "warehouse_id", "left")
        .select(
            "warehouse_id",
            "warehouse_name",
            "country",
            order_count.alias("total_orders"),
            to_double(or_zero("revenue")).alias("total_revenue"),
            or_zero(metrics.late_rate()).alias("late_rate_pct"),
            metrics.avg_cost().alias("avg_shipping_cost"),
            metrics.avg_lead_time().alias("avg_lead_time_days"),
            "lead_time_vs_avg",
            F.dense_rank()
            .over(global_window().orderBy(order_count.desc()))
            .alias("rank_by_volume"),
        )
        .orderBy("rank_by_volume", "warehouse_id")
    )


def warehouse_scorecard(
    spark: SparkSession, data_dir: str, filters: Filters | None = None
) -> DataFrame:
    """Report KPIs for every warehouse."""
    star = open_filtered_star(spark, data_dir, filters)
    return site_cards(star.orders(costs=True), star.warehouses())


def seasonal_late_rates(orders: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Compute late rates for known warehouses by name, pivoted by calendar month and pooled across years."""
    month_cols = {
        number: f"late_pct_{name}" for number, name in enumerate(MONTH_COLUMNS, start=1)
    }
    return (
        aggregate_by_attributes(
            orders, warehouses, "warehouse_id", ["warehouse_name"], by=["order_month"]
        )
        .groupBy("warehouse_name")
        .pivot("order_month", list(month_cols))
        .agg(F.max(metrics.late_rate()))
        .toDF("warehouse_name", *month_cols.values())
    )


def warehouse_season_heatmap(
    spark: SparkSession, data_dir: str, filters: Filters | None = None
) -> DataFrame:
    """Report each warehouse's late rate by calendar month."""
    star = open_filtered_star(spark, data_dir, filters)
    return seasonal_late_rates(star.orders(), star.warehouses())


def compute_recent_late_rates(
    orders: DataFrame, warehouses: DataFrame, months: int = 12
) -> DataFrame:
    """Compute late rates for known, named warehouses in the latest months with orders, rounded to one decimal.

    When several warehouse ids share a name, the result is the unweighted mean of their rates.
    """
    recency_rank = F.dense_rank().over(
        global_window().orderBy(F.desc("order_year_month"))
    )
    return (
        aggregate_totals(orders, "warehouse_id", "order_year_month")
        .join(warehouses, "warehouse_id")
        .withColumn("recency", recency_rank)
        .where((F.col("recency") <= months) & F.isnotnull("warehouse_name"))
        .groupBy("warehouse_name", "order_year_month")
        .agg(
            to_double(to_stable_decimal(F.avg(metrics.late_rate())), 1).alias(
                "late_rate_pct"
            )
        )
        .orderBy("warehouse_name", "order_year_month")
    )


def warehouse_recent_heatmap(
    spark: SparkSession, data_dir: str, filters: Filters | None = None
) -> DataFrame:
    """Report each warehouse's monthly late rate for the latest twelve months with orders."""
    star = open_filtered_star(spark, data_dir, filters)
    return compute_recent_late_rates(star.orders(), star.warehouses())


def rank_worst_warehouses_by_month(
    orders: DataFrame, warehouses: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the ``top_n`` warehouse ids by late rate for each month. Ties share a rank and are all included."""
    rank = F.rank().over(
        Window.partitionBy("order_year_month").orderBy(metrics.late_rate().desc())
    )
    return (
        aggregate_totals(
            orders.dropna(subset="warehouse_id"), "order_year_month", "warehouse_id"
        )
        .withColumn("late_rank", rank)
        .where(F.col("late_rank") <= top_n)
        .join(warehouses, "warehouse_id", "left")
        .select(
            "order_year_month",
            "warehouse_id",
            "warehouse_name",
            *metrics.late_order_columns(),
            "late_rank",
        )
    )


def monthly_worst_warehouses(
    spark: SparkSession, data_dir: str, filters: Filters | None = None
) -> DataFrame:
    """Report the five warehouses with the highest late rates in each month, including ties."""
    star = open_filtered_star(spark, data_dir, filters)
    return rank_worst_warehouses_by_month(star.orders(), star.warehouses())


def detect_monthly_anomalies(orders: DataFrame, baseline_months: int = 12) -> DataFrame:
    """Flag anomalous monthly late order counts, using each warehouse's preceding calendar months as its baseline.

    The z-score assumes a binomial distribution, so a low-volume month needs a larger rate change to be flagged.
    """

    def sum_over_baseline(column: str) -> Column:
        return F.sum(column).over(
            Window.partitionBy("warehouse_id")
            .orderBy("month")
            .rangeBetween(-baseline_months, -1)
        )

    baseline_rate = ratio(
        sum_over_baseline("late_orders"), sum_over_baseline("total_orders")
    )
    expected_late = F.col("total_orders") * baseline_rate
    score = F.round(
        z_score(
            "late_orders", expected_late, F.sqrt(expected_late * (1 - baseline_rate))
        ),
        6,
    )
    monthly_totals = aggregate_totals(
        orders.dropna(subset="warehouse_id"), "warehouse_id", month_number()
    )
    return monthly_totals.select(
        "warehouse_id",
        month_label("month").alias("order_year_month"),
        "total_orders",
        "late_orders",
        or_zero(sum_over_baseline("total_orders")).alias("baseline_orders"),
        (baseline_rate * 100).alias("baseline_late_pct"),
        score.alias("z_score"),
    ).withColumn("is_anomaly", is_outlier("z_score"))


def warehouse_anomaly_months(
    spark: SparkSession, data_dir: str, filters: Filters | None = None
) -> DataFrame:
    """Report monthly late orders per warehouse, flagging unusually high or low counts."""
    return detect_monthly_anomalies(
        open_filtered_star(spark, data_dir, filters).orders()
    )
