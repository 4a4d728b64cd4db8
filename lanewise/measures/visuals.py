"""Dashboard visuals defined only by named measures and grouping columns, so they support arbitrary filters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.measures.evaluation import evaluate_measures
from lanewise.measures.fields import DIMENSION_ROLES, Filters
from lanewise.plans.star import open_star


def country_order_map(
    spark: SparkSession, data_dir: str, filters: Filters | None = None
) -> DataFrame:
    """Return the order count, late rate and alert colour per country for the bubble map."""
    measures = ["total_orders", "late_rate_pct", "late_rate_color"]
    return evaluate_measures(open_star(spark, data_dir), measures, ["country"], filters)


def carrier_comparison(
    spark: SparkSession, data_dir: str, filters: Filters | None = None
) -> DataFrame:
    """Compare all carriers, sorted by rank. IDs missing from the carrier dimension are unranked and sort last.

    The rank and the gap to the average are computed over all carriers, regardless of carrier filters.
    """
    measures = [
        "total_orders",
        "late_rate_pct",
        "avg_lead_time_days",
        "avg_delay_when_late",
        "avg_shipping_cost",
        "revenue_share_pct",
        "carrier_late_rate_vs_avg",
        "carrier_rank_by_late_rate",
        "late_rate_color",
    ]
    comparison = evaluate_measures(
        open_star(spark, data_dir),
        measures,
        DIMENSION_ROLES["dim_carrier"].fields,
        filters,
        every="dim_carrier",
    )
    return comparison.orderBy(
        F.asc_nulls_last("carrier_rank_by_late_rate"), "carrier_id"
    )


def monthly_volume_and_lateness(
    spark: SparkSession, data_dir: str, filters: Filters | None = None
) -> DataFrame:
    """Return total orders, late orders, the late rate and the rolling three-month late rate per month."""
    measures = ["total_orders", "late_orders", "late_rate_pct", "late_rate_3m_pct"]
    return evaluate_measures(
        open_star(spark, data_dir), measures, ["year_month"], filters
    ).orderBy("year_month")
