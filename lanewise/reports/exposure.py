"""Reports on customer and product exposure to delivery delays."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.functions import metrics
from lanewise.functions.arithmetic import to_double
from lanewise.measures.fields import Filters
from lanewise.measures.selection import open_filtered_star
from lanewise.operators.profiling import build_distinct_sketch
from lanewise.operators.runs import longest_run
from lanewise.operators.totals import order_totals, aggregate_totals


def summarize_customer_experience(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute revenue, late revenue and the longest streak of late orders for each customer ID with orders."""
    orders = orders.dropna(subset="customer_id")
    late_streaks = longest_run(
        orders, "customer_id", ["order_date", "order_id"], F.col("is_late") == 1
    )
    return (
        aggregate_totals(orders, "customer_id")
        .join(late_streaks, "customer_id")
        .join(customers, "customer_id", "left")
        .select(
            "customer_id",
            "customer_segment",
            "total_orders",
            "late_orders",
            to_double("revenue").alias("total_revenue"),
            to_double("late_revenue").alias("late_revenue"),
            metrics.cost_ratio().alias("shipping_ratio_pct"),
            F.col("longest_run").alias("longest_late_run"),
            "last_order_date",
        )
    )


def customer_delivery_scorecard(
    spark: SparkSession, data_dir: str, filters: Filters | None = None
) -> DataFrame:
    """Report delivery performance per customer to help identify churn risk."""
    star = open_filtered_star(spark, data_dir, filters)
    return summarize_customer_experience(star.orders(costs=True), star.customers())


def compute_product_exposure(
    order_lines: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute the late order count and late line value for each product ID with order lines.

    Lines are pre-aggregated to one row per order and product, so each order counts once per
    product and very large orders contribute a bounded number of rows to the join.
    """
    order_products = (
        order_lines.groupBy("order_id", "product_id")
        .agg(
            F.count("*").alias("lines"),
            F.sum("line_total").alias("order_value"),
            F.sum("quantity").alias("units"),
        )
        .join(orders.select("order_id", "is_late"), "order_id")
    )
    return (
        order_products.groupBy("product_id")
        .agg(
            F.sum("lines").alias("line_count"),
            F.sum("units").alias("units"),
            *order_totals(order_products)
        )
        .join(products, "product_id", "left")
        .select(
            "product_id",
            "category",
            "line_count",
            F.col("total_orders").alias("order_count"),
            F.col("late_orders").alias("late_order_count"),
            metrics.late_rate().alias("late_rate_pct"),
            to_double("revenue").alias("line_value"),
            to_double("late_revenue").alias("late_line_value"),
            (to_double("units") * F.col("weight")).alias("shipped_weight"),
        )
    )


def product_delay_exposure(
    spark: SparkSession, data_dir: str, filters: Filters | None = None
) -> DataFrame:
    """Report late deliveries per product, whether or not it is the order's main product."""
    star = open_filtered_star(spark, data_dir, filters)
    return compute_product_exposure(star.order_lines(), star.orders(), star.products())


def estimate_distinct_customers(orders: DataFrame) -> DataFrame:
    """Estimate distinct customers, overall and with late orders, per warehouse and period (month, year or 'all').

    HyperLogLog sketches are built once per month and merged for longer periods to avoid rescanning orders.
    """
    customer_id = F.col("customer_id")
    sketches = orders.groupBy("warehouse_id", "order_year_month").agg(
        F.count("*").alias("total_orders"),
        build_distinct_sketch(customer_id).alias("customers"),
        build_distinct_sketch(F.when(F.col("is_late") == 1, customer_id)).alias(
            "late_customers"
        ),
    )
    return (
        sketches.withColumn(
            "period",
            F.expr(
                "explode(array(order_year_month, left(order_year_month, 4), 'all'))"
            ),
        )
        .groupBy("warehouse_id", "period")
        .agg(
            F.sum("total_orders").alias("total_orders"),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias(
                "approx_customers"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("late_customers")).alias(
                "approx_late_customers"
            ),
        )
    )


def approx_active_customers(
    spark: SparkSession, data_dir: str, filters: Filters | None = None
) -> DataFrame:
    """Report approximate counts of active customers and customers with late orders per warehouse."""
    return estimate_distinct_customers(
        open_filtered_star(spark, data_dir, filters).orders()
    )
