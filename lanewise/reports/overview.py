"""Exploratory reports: order status breakdown and key findings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.functions import metrics
from lanewise.functions.arithmetic import to_double, or_zero, percent
from lanewise.measures.fields import Filters
from lanewise.measures.selection import open_filtered_star
from lanewise.operators.ranking import percent_of_total
from lanewise.operators.totals import roll_up_totals, aggregate_totals
from lanewise.sources.scratch import materialize


def status_split(orders: DataFrame) -> DataFrame:
    """Compute order count, volume share and revenue per status, highest volume first."""
    return (
        aggregate_totals(orders, "order_status")
        .select(
            "order_status",
            F.col("total_orders").alias("nb_orders"),
            percent_of_total("total_orders", 2).alias("share_pct"),
            to_double("revenue").alias("total_revenue"),
        )
        .orderBy(F.desc("nb_orders"), "order_status")
    )


def order_status_split(
    spark: SparkSession, data_dir: str, filters: Filters | None = None
) -> DataFrame:
    """Report the breakdown of delivered, open, cancelled and returned orders."""
    return status_split(open_filtered_star(spark, data_dir, filters).orders())


def summarize_key_findings(orders: DataFrame, carriers: DataFrame) -> DataFrame:
    """Summarize the date range, unrounded headline KPIs, revenue at risk, and best and worst performers in one row.

    Known carriers and non-null regions are ranked by late rate rounded to 2 decimals. Ties are
    broken by carrier ID or region, in ascending order.
    """
    carrier_region_totals = materialize(
        aggregate_totals(orders, "carrier_id", "region"), "carrier-region-totals"
    )
    carrier_totals = roll_up_totals(carrier_region_totals, "carrier_id").join(
        carriers, "carrier_id"
    )
    region_totals = roll_up_totals(
        carrier_region_totals.dropna(subset="region"), "region"
    )
    late_rate = metrics.late_rate(2)

    def select_top_value(
        totals: DataFrame, col_name: str, sort_order: Column, tiebreaker: str
    ) -> Column:
        return totals.orderBy(sort_order, tiebreaker).limit(1).select(col_name).scalar()

    return roll_up_totals(carrier_region_totals).select(
        or_zero("total_orders").alias("total_orders"),
        "first_order_date",
        "last_order_date",
        to_double(or_zero("revenue")).alias("total_revenue"),
        to_double(or_zero("cost")).alias("total_shipping_cost"),
        metrics.avg_order_value().alias("avg_order_value"),
        metrics.avg_lead_time().alias("avg_lead_time_days"),
        metrics.on_time_rate().alias("on_time_rate_pct"),
        metrics.late_rate().alias("late_rate_pct"),
        metrics.avg_delay_when_late().alias("avg_delay_when_late"),
        percent("ratio_sum", "priced_orders").alias("shipping_ratio_pct"),
        to_double(or_zero("late_revenue")).alias("revenue_at_risk"),
        percent("late_revenue", "revenue").alias("revenue_at_risk_pct"),
        select_top_value(
            carrier_totals, "carrier_name", late_rate.asc(), "carrier_id"
        ).alias("best_carrier"),
        select_top_value(
            carrier_totals, "carrier_name", late_rate.desc(), "carrier_id"
        ).alias("worst_carrier"),
        select_top_value(region_totals, "region", late_rate.desc(), "region").alias(
            "worst_region"
        ),
    )


def run_exploration_report(
    spark: SparkSession, data_dir: str, filters: Filters | None = None
) -> DataFrame:
    """Report key findings as a starting point for exploratory analysis."""
    star = open_filtered_star(spark, data_dir, filters)
    return summarize_key_findings(star.orders(costs=True), star.carriers())
