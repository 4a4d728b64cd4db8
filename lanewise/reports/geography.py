"""Reports by shipping origin. A null region or country forms its own group."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.domain import PRIORITY_LEVELS
from lanewise.functions import metrics
from lanewise.functions.arithmetic import to_double
from lanewise.measures.fields import Filters
from lanewise.measures.selection import open_filtered_star
from lanewise.operators.ranking import take_top_n
from lanewise.operators.totals import (
    grain_name,
    build_merge_aggregates,
    aggregate_totals,
)

# Late rate thresholds in percent: 'warn' above the first, 'bad' above the second, otherwise 'good'.
REGION_BAND_THRESHOLDS = (15, 20)


def compare_regions(orders: DataFrame) -> DataFrame:
    """Compute lead time, cost, late rate, revenue and risk band per region, highest late rate first."""
    late_rate = metrics.late_rate(2)
    warn_above, bad_above = REGION_BAND_THRESHOLDS
    return (
        aggregate_totals(orders, "region")
        .select(
            "region",
            "total_orders",
            metrics.avg_lead_time(2).alias("avg_lead_time_days"),
            metrics.avg_cost(2).alias("avg_shipping_cost"),
            late_rate.alias("late_rate_pct"),
            to_double("revenue").alias("total_revenue"),
            F.when(late_rate > bad_above, "bad")
            .when(late_rate > warn_above, "warn")
            .otherwise("good")
            .alias("band"),
        )
        .orderBy(F.desc("late_rate_pct"), "region")
    )


def region_comparison(
    spark: SparkSession, data_dir: str, filters: Filters | None = None
) -> DataFrame:
    """Report delivery performance and risk by region."""
    return compare_regions(
        open_filtered_star(spark, data_dir, filters).orders(costs=True)
    )


def longest_lead_times(
    orders: DataFrame, count: int = 15, more_orders_than: int = 50
) -> DataFrame:
    """Return the top countries by rounded average lead time, among those with over ``more_orders_than`` orders."""
    country_metrics = (
        aggregate_totals(orders, "country", "region")
        .where(F.col("total_orders") > more_orders_than)
        .select(
            "country",
            "region",
            "total_orders",
            metrics.avg_lead_time(1).alias("avg_lead_time_days"),
            metrics.avg_delay(1).alias("avg_delay_days"),
            metrics.avg_cost(2).alias("avg_shipping_cost"),
        )
    )
    sort_order = [
        F.desc("avg_lead_time_days"),
        F.asc_nulls_last("country"),
        F.asc_nulls_last("region"),
    ]
    return take_top_n(country_metrics, count, sort_order)


def slowest_countries(
    spark: SparkSession, data_dir: str, filters: Filters | None = None
) -> DataFrame:
    """Report the 15 origin countries with the longest average lead time."""
    return longest_lead_times(
        open_filtered_star(spark, data_dir, filters).orders(costs=True)
    )


def drilldown(orders: DataFrame) -> DataFrame:
    """Roll up order metrics at the warehouse, country, region and grand total levels.

    ``grain`` distinguishes subtotal rows from null dimension values. The rollup runs on warehouse
    totals to avoid duplicating the order rows for each level.
    """
    levels = ["region", "country", "warehouse_id"]
    warehouse_totals = aggregate_totals(orders, *levels)
    grain = grain_name(
        {0b000: "warehouse", 0b001: "country", 0b011: "region", 0b111: "all"}
    )
    return (
        warehouse_totals.rollup(*levels)
        .agg(grain.alias("grain"), *build_merge_aggregates(warehouse_totals))
        .select(
            "grain",
            *levels,
            "total_orders",
            "late_orders",
            to_double("revenue").alias("total_revenue"),
            metrics.late_rate().alias("late_rate_pct"),
            metrics.avg_lead_time().alias("avg_lead_time_days"),
            metrics.avg_cost().alias("avg_shipping_cost"),
        )
    )


def geo_drilldown(
    spark: SparkSession, data_dir: str, filters: Filters | None = None
) -> DataFrame:
    """Report metrics from company-wide totals down to individual warehouses."""
    return drilldown(open_filtered_star(spark, data_dir, filters).orders(costs=True))


def priority_mix(orders: DataFrame) -> DataFrame:
    """Pivot each region's order counts into one column per priority level, plus a total."""
    count_cols = [f"{level.lower()}_orders" for level in PRIORITY_LEVELS]
    return (
        aggregate_totals(orders, "region", "priority_level")
        .groupBy("region")
        .pivot("priority_level", list(PRIORITY_LEVELS))
        .sum("total_orders")
        .toDF("region", *count_cols)
        .fillna(0)
        .withColumn("total_orders", sum(map(F.col, count_cols)))
    )


def region_priority_pivot(
    spark: SparkSession, data_dir: str, filters: Filters | None = None
) -> DataFrame:
    """Report order counts by region and priority level."""
    return priority_mix(open_filtered_star(spark, data_dir, filters).orders())
