"""Reports on shipping cost relative to revenue, and on revenue at risk from delays."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.functions import metrics
from lanewise.functions.arithmetic import to_double, percent
from lanewise.measures.fields import Filters
from lanewise.measures.selection import open_filtered_star
from lanewise.operators.profiling import aggregate_by_label
from lanewise.operators.ranking import percent_of_total
from lanewise.operators.totals import aggregate_totals

MINIMUM_ORDER_VALUES = (0, 25, 50, 100, 250, 500)


def cost_ratio_by_region(orders: DataFrame) -> DataFrame:
    """Compute the ratio of shipping cost to order value per region, highest first.

    The mean of per-order ratios reflects the typical order; the ratio of sums reflects total spend.
    """
    return (
        aggregate_totals(orders, "region")
        .select(
            "region",
            percent("rounded_ratio_sum", "priced_orders", 2).alias(
                "avg_shipping_ratio_pct"
            ),
            to_double("cost", 2).alias("total_shipping_cost"),
            to_double("revenue").alias("total_order_value"),
            metrics.cost_ratio(2).alias("actual_ratio_pct"),
        )
        .orderBy(F.desc("actual_ratio_pct"), "region")
    )


def region_cost_ratio(
    spark: SparkSession, data_dir: str, filters: Filters | None = None
) -> DataFrame:
    """Report shipping cost as a percentage of order value by region."""
    return cost_ratio_by_region(
        open_filtered_star(spark, data_dir, filters).orders(costs=True)
    )


def revenue_and_cost_by_month(orders: DataFrame) -> DataFrame:
    """Compute revenue, shipping cost and the shipping cost ratio per order month."""
    return (
        aggregate_totals(orders, "order_year_month")
        .select(
            "order_year_month",
            to_double("revenue").alias("total_revenue"),
            to_double("cost", 2).alias("total_shipping_cost"),
            metrics.cost_ratio(2).alias("shipping_ratio_pct"),
        )
        .orderBy("order_year_month")
    )


def monthly_revenue_and_cost(
    spark: SparkSession, data_dir: str, filters: Filters | None = None
) -> DataFrame:
    """Report the monthly trend of shipping cost against revenue."""
    return revenue_and_cost_by_month(
        open_filtered_star(spark, data_dir, filters).orders(costs=True)
    )


def compute_cost_ratio_by_order_size(
    orders: DataFrame, threshold: int = 100
) -> DataFrame:
    """Compute shipping cost ratios for orders valued below ``threshold`` and for all other orders."""
    value_band = F.when(
        F.col("order_value") < threshold, f"under_{threshold}"
    ).otherwise(f"{threshold}_and_over")
    return aggregate_totals(orders, value_band.alias("value_band")).select(
        "value_band",
        "total_orders",
        to_double("revenue").alias("total_revenue"),
        to_double("cost").alias("total_shipping_cost"),
        percent("ratio_sum", "priced_orders").alias("avg_ratio_pct"),
        metrics.cost_ratio().alias("pooled_ratio_pct"),
    )


def small_order_cost_ratio(
    spark: SparkSession, data_dir: str, filters: Filters | None = None
) -> DataFrame:
    """Compare shipping cost ratios of small and larger orders to assess the need for a minimum order value."""
    return compute_cost_ratio_by_order_size(
        open_filtered_star(spark, data_dir, filters).orders(costs=True)
    )


def revenue_at_risk(orders: DataFrame) -> DataFrame:
    """Compute late revenue, delay statistics and shares of all orders and of late orders per priority level."""
    return (
        aggregate_totals(orders, "priority_level")
        .select(
            "priority_level",
            "total_orders",
            "late_orders",
            metrics.avg_delay_when_late(2).alias("avg_delay_days"),
            F.when(F.col("late_orders") > 0, F.col("max_delay")).alias(
                "max_delay_days"
            ),
            to_double("revenue").alias("total_revenue"),
            to_double("late_revenue").alias("late_revenue"),
            percent("late_revenue", "revenue", 2).alias("late_revenue_pct"),
            percent_of_total("total_orders", 2).alias("volume_share_pct"),
            percent_of_total("late_orders", 2).alias("late_share_pct"),
        )
        .orderBy(F.desc("late_revenue"), "priority_level")
    )


def revenue_at_risk_by_priority(
    spark: SparkSession, data_dir: str, filters: Filters | None = None
) -> DataFrame:
    """Report revenue from late orders by priority level."""
    return revenue_at_risk(open_filtered_star(spark, data_dir, filters).orders())


def simulate_minimum_order_values(
    orders: DataFrame, minimums: Sequence[int] = MINIMUM_ORDER_VALUES
) -> DataFrame:
    """Compute lost revenue, cost savings and remaining cost ratios if orders below each minimum were rejected.

    Orders are aggregated once into bands between consecutive minimums, which are then summed per minimum.
    """
    band_floor = F.greatest(
        *[F.when(F.col("order_value") >= minimum, minimum) for minimum in minimums],
        F.lit(0),
    )
    band_totals = aggregate_totals(orders, band_floor.alias("band_floor"))

    def build_impact_columns(minimum: int) -> list[Column]:
        def sum_bands(col_name: str, operator: str) -> Column:
            return F.expr(
                f"coalesce(sum({col_name}) FILTER (WHERE band_floor {operator} {minimum}), 0)"
            )

        return [
            sum_bands("total_orders", "<").alias("refused_orders"),
            to_double(sum_bands("revenue", "<")).alias("lost_revenue"),
            to_double(sum_bands("cost", "<")).alias("saved_shipping_cost"),
            percent(
                sum_bands("ratio_sum", ">="), sum_bands("priced_orders", ">=")
            ).alias("avg_ratio_pct"),
            percent(sum_bands("cost", ">="), sum_bands("revenue", ">=")).alias(
                "pooled_ratio_pct"
            ),
        ]

    return aggregate_by_label(
        band_totals,
        "minimum_value",
        {minimum: build_impact_columns(minimum) for minimum in minimums},
    )


def minimum_order_value_impact(
    spark: SparkSession, data_dir: str, filters: Filters | None = None
) -> DataFrame:
    """Report the revenue and shipping cost impact of each candidate minimum order value."""
    return simulate_minimum_order_values(
        open_filtered_star(spark, data_dir, filters).orders(costs=True)
    )
