"""Core KPI tables: volume, revenue, cost and on-time performance, overall and by dimension."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.domain import GRADE_THRESHOLDS, PRIORITY_LEVELS
from lanewise.functions import metrics
from lanewise.functions.arithmetic import to_double, or_zero, percent_change, ratio
from lanewise.functions.labels import grade
from lanewise.measures.fields import Filters
from lanewise.measures.selection import open_filtered_star
from lanewise.operators.combine import union_by_name
from lanewise.operators.ranking import mean_rank, percent_of_total, global_window
from lanewise.operators.totals import roll_up_totals, aggregate_totals
from lanewise.plans.facts import with_main_category
from lanewise.sources.scratch import materialize


def _build_delivery_kpi_columns() -> list[Column]:
    return [
        metrics.avg_lead_time(2).alias("avg_lead_time"),
        metrics.avg_delay(2).alias("avg_delay"),
        F.col("late_orders"),
    ]


def compute_headline_kpis(fact: DataFrame) -> DataFrame:
    """Compute a single row of 14 KPIs over all orders. For empty input, sums are 0 and averages are null."""
    totals = aggregate_totals(fact).fillna(
        0, ["total_orders", "delivered_orders", "late_orders"]
    )
    return totals.select(
        "total_orders",
        F.col("delivered_orders").alias("total_delivered"),
        to_double(or_zero("revenue"), 2).alias("total_revenue"),
        to_double(or_zero("cost"), 2).alias("total_shipping_cost"),
        metrics.avg_order_value(2).alias("avg_order_value"),
        metrics.avg_cost(2).alias("avg_shipping_cost"),
        metrics.avg_lead_time(2).alias("avg_lead_time_days"),
        metrics.avg_delay(2).alias("avg_delay_days"),
        metrics.on_time_rate(2).alias("on_time_delivery_rate_pct"),
        F.col("late_orders").alias("late_orders_count"),
        metrics.late_rate(2).alias("late_orders_pct"),
        or_zero(metrics.avg_delay_when_late(2)).alias("avg_delay_when_late_days"),
        ratio("rounded_ratio_sum", "priced_orders", 4).alias("avg_shipping_cost_ratio"),
        or_zero("items").alias("total_items_shipped"),
    )


def kpi_global(
    spark: SparkSession, data_dir: str, filters: Filters | None = None
) -> DataFrame:
    """The headline KPIs of the whole business."""
    return compute_headline_kpis(open_filtered_star(spark, data_dir, filters).fact())


def compute_carrier_kpis(fact: DataFrame, carriers: DataFrame) -> DataFrame:
    """Compute KPIs, revenue share, and volume and late rate ranks per carrier, highest volume first.

    Covers every carrier ID with orders, including IDs missing from the carrier dimension.
    """
    return (
        aggregate_totals(fact, "carrier_id")
        .select(
            "carrier_id",
            "total_orders",
            to_double("revenue").alias("total_revenue"),
            to_double("cost", 2).alias("total_shipping_cost"),
            metrics.avg_cost(2).alias("avg_shipping_cost"),
            *_build_delivery_kpi_columns(),
            or_zero("items").alias("total_items"),
            metrics.late_rate(2).alias("late_rate_pct"),
            percent_of_total("revenue", 2).alias("revenue_share_pct"),
            mean_rank(F.desc("total_orders")).alias("rank_by_volume"),
            mean_rank(metrics.late_rate(2)).alias("rank_by_laterate"),
        )
        .join(carriers, "carrier_id", "left")
        .orderBy(F.desc("total_orders"), "carrier_id")
    )


def kpi_by_carrier(
    spark: SparkSession, data_dir: str, filters: Filters | None = None
) -> DataFrame:
    """Report volume, cost and on-time performance by carrier."""
    star = open_filtered_star(spark, data_dir, filters)
    return compute_carrier_kpis(star.fact(), star.carriers())


def compute_warehouse_kpis(fact: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Compute KPIs per warehouse ID with orders and join its location from the dimension, highest volume first."""
    return (
        aggregate_totals(fact.dropna(subset="warehouse_id"), "warehouse_id")
        .select(
            "warehouse_id",
            "total_orders",
            to_double("revenue").alias("total_revenue"),
            to_double("cost").alias("total_shipping_cost"),
            metrics.avg_cost(2).alias("avg_shipping_cost"),
            *_build_delivery_kpi_columns(),
            or_zero("items").alias("total_items"),
            metrics.late_rate(2).alias("late_rate_pct"),
        )
        .join(warehouses, "warehouse_id", "left")
        .orderBy(F.desc("total_orders"), "warehouse_id")
    )


def kpi_by_warehouse(
    spark: SparkSession, data_dir: str, filters: Filters | None = None
) -> DataFrame:
    """Report volume, cost and on-time performance by warehouse."""
    star = open_filtered_star(spark, data_dir, filters)
    return compute_warehouse_kpis(star.fact(), star.warehouses())


def compute_region_kpis(orders: DataFrame) -> DataFrame:
    """Compute KPIs per region and country.

    Orders with a null region or country are excluded, including from the revenue share denominator.
    """
    return (
        aggregate_totals(
            orders.dropna(subset=["region", "country"]), "region", "country"
        )
        .select(
            "region",
            "country",
            "total_orders",
            to_double("revenue").alias("total_revenue"),
            *_build_delivery_kpi_columns(),
            metrics.avg_cost(2).alias("avg_shipping"),
            metrics.late_rate(2).alias("late_rate_pct"),
            percent_of_total("revenue", 2).alias("revenue_share_pct"),
        )
        .orderBy(F.desc("total_orders"), "region", "country")
    )


def kpi_by_region(
    spark: SparkSession, data_dir: str, filters: Filters | None = None
) -> DataFrame:
    """Report KPIs by origin region and country."""
    return compute_region_kpis(
        open_filtered_star(spark, data_dir, filters).orders(costs=True)
    )


def monthly_kpis(fact: DataFrame) -> DataFrame:
    """Compute KPIs per order month. Growth is relative to the previous month with orders, skipping any gaps."""

    def mom_growth(col_name: str) -> Column:
        return percent_change(
            col_name,
            F.lag(col_name).over(global_window().orderBy("order_year_month")),
            2,
        )

    month_cols = ["order_year", "order_month", "order_year_month"]
    return (
        aggregate_totals(fact, *month_cols)
        .select(
            *month_cols,
            "total_orders",
            to_double("revenue").alias("total_revenue"),
            to_double("cost", 2).alias("total_shipping"),
            *_build_delivery_kpi_columns(),
            or_zero("items").alias("total_items"),
            metrics.late_rate(2).alias("late_rate_pct"),
            mom_growth("total_orders").alias("mom_orders_growth"),
            mom_growth("revenue").alias("mom_revenue_growth"),
        )
        .orderBy("order_year_month")
    )


def kpi_monthly_trends(
    spark: SparkSession, data_dir: str, filters: Filters | None = None
) -> DataFrame:
    """Report monthly KPIs with month-over-month growth."""
    return monthly_kpis(open_filtered_star(spark, data_dir, filters).fact())


def priority_kpis(orders: DataFrame) -> DataFrame:
    """Compute KPIs and volume share per priority level, sorted from least to most urgent."""
    priority_index = (
        F.array_position(F.lit(list(PRIORITY_LEVELS)), F.col("priority_level")) - 1
    )
    return (
        aggregate_totals(orders, "priority_level")
        .select(
            "priority_level",
            priority_index.cast("int").alias("priority_order"),
            "total_orders",
            to_double("revenue").alias("total_revenue"),
            *_build_delivery_kpi_columns(),
            metrics.avg_cost().alias("avg_shipping"),
            metrics.late_rate(2).alias("late_rate_pct"),
            percent_of_total("total_orders", 2).alias("share_pct"),
        )
        .orderBy("priority_order")
    )


def kpi_by_priority(
    spark: SparkSession, data_dir: str, filters: Filters | None = None
) -> DataFrame:
    """Report KPIs by priority level to compare service for urgent and standard orders."""
    return priority_kpis(
        open_filtered_star(spark, data_dir, filters).orders(costs=True)
    )


def category_kpis(analytics: DataFrame) -> DataFrame:
    """Compute KPIs by the category of each order's main product, highest late rate first.

    Each order is counted once at its full value. Orders with a null category are excluded.
    """
    return (
        aggregate_totals(analytics.dropna(subset="main_category"), "main_category")
        .select(
            "main_category",
            "total_orders",
            to_double("revenue").alias("total_revenue"),
            *_build_delivery_kpi_columns(),
            metrics.avg_cost().alias("avg_shipping"),
            metrics.late_rate(2).alias("late_rate_pct"),
            F.avg(metrics.late_rate())
            .over(global_window())
            .alias("mean_late_rate_pct"),
        )
        .orderBy(F.desc("late_rate_pct"), "main_category")
    )


def kpi_by_category(
    spark: SparkSession, data_dir: str, filters: Filters | None = None
) -> DataFrame:
    """Report delivery performance by product category."""
    star = open_filtered_star(spark, data_dir, filters)
    return category_kpis(with_main_category(star.fact(), star.products()))


def compute_benchmark_grades(orders: DataFrame) -> DataFrame:
    """Compute and grade five KPIs per carrier and overall. The overall rows have a null ``carrier_id``."""
    kpi_exprs = {
        "on_time_rate": metrics.on_time_rate(),
        "late_rate": metrics.late_rate(),
        "lead_time": metrics.avg_lead_time(),
        "cost_ratio": metrics.cost_ratio(),
        "delay_when_late": metrics.avg_delay_when_late(),
    }
    grade_structs = [
        F.struct(
            F.lit(kpi).alias("kpi"),
            value.alias("kpi_value"),
            grade(value, GRADE_THRESHOLDS[kpi]).alias("grade"),
        )
        for kpi, value in kpi_exprs.items()
    ]
    totals = materialize(aggregate_totals(orders, "carrier_id"), "carrier-totals")
    return union_by_name([totals, roll_up_totals(totals)]).select(
        "carrier_id", F.inline(F.array(*grade_structs))
    )


def kpi_benchmark_grades(
    spark: SparkSession, data_dir: str, filters: Filters | None = None
) -> DataFrame:
    """Grade company-wide and per-carrier KPIs against the benchmark thresholds."""
    return compute_benchmark_grades(
        open_filtered_star(spark, data_dir, filters).orders(costs=True)
    )
