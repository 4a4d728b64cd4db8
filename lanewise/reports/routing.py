"""Routing reports: transport mode and service level performance, and carrier recommendations per route."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.domain import FAST_SERVICE_LEVELS, URGENT_PRIORITIES
from lanewise.functions import metrics
from lanewise.functions.arithmetic import or_zero, percent
from lanewise.measures.fields import Filters
from lanewise.measures.selection import open_filtered_star
from lanewise.operators.ranking import global_window
from lanewise.operators.totals import (
    grain_name,
    build_merge_aggregates,
    roll_up_totals,
    aggregate_totals,
    aggregate_by_attributes,
)
from lanewise.sources.scratch import materialize

ROUTE = ("warehouse_id", "customer_region", "priority_level")


def _sum_where(condition: Column, column: str) -> Column:
    return F.sum(F.when(condition, F.col(column)).otherwise(0))


def mode_and_service(orders: DataFrame, carriers: DataFrame) -> DataFrame:
    """Aggregate cost, lead time and late rate by transport mode and service level, for known carriers only."""
    group_cols = ["carrier_type", "service_level"]
    return (
        aggregate_by_attributes(orders, carriers, "carrier_id", group_cols)
        .select(
            *group_cols,
            "total_orders",
            metrics.avg_cost(2).alias("avg_shipping_cost"),
            metrics.avg_lead_time(2).alias("avg_lead_time"),
            metrics.late_rate(2).alias("late_rate_pct"),
        )
        .orderBy(*group_cols)
    )


def carrier_type_service_matrix(
    spark: SparkSession, data_dir: str, filters: Filters | None = None
) -> DataFrame:
    """Report cost and delivery performance by carrier type and service level."""
    star = open_filtered_star(spark, data_dir, filters)
    return mode_and_service(star.orders(costs=True), star.carriers())


def compute_gap_to_fast_services(orders: DataFrame, carriers: DataFrame) -> DataFrame:
    """Compare each service level's late rate with the fast levels' pooled rate, and count its urgent orders."""
    is_urgent = F.col("priority_level").isin(*URGENT_PRIORITIES)
    is_fast = F.col("service_level").isin(*FAST_SERVICE_LEVELS)
    totals = aggregate_totals(orders, "carrier_id", "priority_level").join(
        carriers, "carrier_id"
    )
    level_totals = totals.groupBy("service_level").agg(
        _sum_where(is_urgent, "total_orders").alias("urgent_orders"),
        _sum_where(is_urgent, "late_orders").alias("urgent_late_orders"),
        *build_merge_aggregates(totals),
    )
    fast_rate = percent(
        *[
            _sum_where(is_fast, column).over(global_window())
            for column in ("late_orders", "total_orders")
        ]
    )
    return level_totals.select(
        "service_level",
        *metrics.late_order_columns(),
        (metrics.late_rate() - fast_rate).alias("gap_pts"),
        "urgent_orders",
        "urgent_late_orders",
    ).orderBy("late_rate_pct", "service_level")


def service_level_gap(
    spark: SparkSession, data_dir: str, filters: Filters | None = None
) -> DataFrame:
    """Report each service level's late rate gap to the fast levels, and its urgent order volume."""
    star = open_filtered_star(spark, data_dir, filters)
    return compute_gap_to_fast_services(star.orders(), star.carriers())


def compute_lateness_by_mode_and_region(
    orders: DataFrame, carriers: DataFrame
) -> DataFrame:
    """Compute late rates by transport mode and region for known carriers; ``grain`` identifies subtotal rows."""
    totals = aggregate_totals(orders, "carrier_id", "region").join(
        carriers, "carrier_id"
    )
    grain = grain_name({0b00: "type_region", 0b01: "type", 0b10: "region", 0b11: "all"})
    return (
        totals.cube("carrier_type", "region")
        .agg(grain.alias("grain"), *build_merge_aggregates(totals))
        .select("grain", "carrier_type", "region", *metrics.late_order_columns())
    )


def carrier_type_by_region(
    spark: SparkSession, data_dir: str, filters: Filters | None = None
) -> DataFrame:
    """Report the late rate of each transport mode by region."""
    star = open_filtered_star(spark, data_dir, filters)
    return compute_lateness_by_mode_and_region(star.orders(), star.carriers())


def recommend_route_carriers(
    orders: DataFrame, customers: DataFrame, carriers: DataFrame, min_orders: int = 10
) -> DataFrame:
    """Select the known carrier with the lowest late rate per route, requiring at least ``min_orders`` on that route.

    A route is a combination of warehouse, customer region and priority. Ties are broken by highest
    order count, then lowest carrier id. Orders are pre-aggregated by customer before joining the
    customer dimension, so a high-volume customer does not skew the join.
    """
    customer_regions = customers.selectExpr("customer_id", "region AS customer_region")
    customer_totals = aggregate_totals(
        orders, "customer_id", "warehouse_id", "priority_level", "carrier_id"
    )
    route_totals = roll_up_totals(
        customer_totals.join(customer_regions, "customer_id").dropna(subset=ROUTE),
        *ROUTE,
        "carrier_id",
    )
    is_eligible = F.col("known") & (F.col("total_orders") >= min_orders)
    ranking_key = F.struct(
        metrics.late_rate().alias("late_pct"),
        -F.col("total_orders"),
        "carrier_id",
        "total_orders",
        metrics.avg_cost().alias("avg_cost"),
    )
    return (
        route_totals.join(
            carriers.selectExpr("carrier_id", "true AS known"), "carrier_id", "left"
        )
        .groupBy(*ROUTE)
        .agg(
            F.count_if(is_eligible).alias("candidates"),
            F.min(F.when(is_eligible, ranking_key)).alias("best"),
            *build_merge_aggregates(route_totals),
        )
        .where("candidates > 0")
        .select(
            *ROUTE,
            "candidates",
            "best.carrier_id",
            F.col("best.total_orders").alias("carrier_orders"),
            F.col("best.late_pct").alias("carrier_late_pct"),
            F.col("best.avg_cost").alias("carrier_avg_cost"),
            F.col("total_orders").alias("route_orders"),
            metrics.late_rate().alias("route_late_pct"),
        )
    )


def best_carrier_per_route(
    spark: SparkSession, data_dir: str, filters: Filters | None = None
) -> DataFrame:
    """Report the carrier with the lowest late rate per route, among those meeting the minimum order count."""
    star = open_filtered_star(spark, data_dir, filters)
    return recommend_route_carriers(
        star.orders(costs=True), star.customers(), star.carriers()
    )


def estimate_reallocation_gain(
    orders: DataFrame, num_worst_carriers: int = 3, reliable_below_pct: float = 10
) -> DataFrame:
    """Estimate each region's late rate if the worst carriers' orders had the late rate of its reliable carriers.

    Carriers are classified across all regions. No orders are reallocated in a region without a reliable carrier.
    """
    totals = materialize(
        aggregate_totals(
            orders.select("carrier_id", "region", "is_late"), "carrier_id", "region"
        ),
        "lanes",
    )
    is_worst = (
        F.row_number().over(
            global_window().orderBy(metrics.late_rate().desc(), "carrier_id")
        )
        <= num_worst_carriers
    )
    carrier_flags = roll_up_totals(totals, "carrier_id").select(
        "carrier_id",
        is_worst.alias("worst"),
        (~is_worst & (metrics.late_rate() < reliable_below_pct)).alias("reliable"),
    )
    reliable_rate = percent(
        *[
            _sum_where(F.col("reliable"), column)
            for column in ("late_orders", "total_orders")
        ]
    )

    def sum_reallocated(column: str) -> Column:
        return F.when(
            reliable_rate.isNotNull(), _sum_where(F.col("worst"), column)
        ).otherwise(0)

    expected_late = (
        F.sum("late_orders")
        - sum_reallocated("late_orders")
        + sum_reallocated("total_orders") * or_zero(reliable_rate) / 100
    )
    return (
        totals.join(carrier_flags, "carrier_id")
        .groupBy("region")
        .agg(
            *build_merge_aggregates(totals),
            reliable_rate.alias("reliable_late_pct"),
            sum_reallocated("total_orders").alias("moved_orders"),
            expected_late.alias("expected_late_orders"),
        )
        .withColumns(
            {
                "late_rate_before_pct": metrics.late_rate(),
                "late_rate_after_pct": percent("expected_late_orders", "total_orders"),
            }
        )
    )


def carrier_reallocation_gain(
    spark: SparkSession, data_dir: str, filters: Filters | None = None
) -> DataFrame:
    """Report the estimated delays avoided by reallocating orders from the three worst carriers."""
    return estimate_reallocation_gain(
        open_filtered_star(spark, data_dir, filters).orders()
    )


def estimate_upgrade_gain(
    orders: DataFrame,
    carriers: DataFrame,
    from_level: str = "Economy",
    to_level: str = "Standard",
) -> DataFrame:
    """Estimate the impact of upgrading urgent orders from ``from_level`` to ``to_level``, per priority.

    Upgraded orders use the target service level's late rate and cost ratio for the same region and
    priority, so differences in regional mix do not bias the estimate. Orders with no comparable
    data at the target level are not upgraded.
    """
    urgent_orders = orders.where(F.col("priority_level").isin(*URGENT_PRIORITIES))
    level_totals = aggregate_by_attributes(
        urgent_orders,
        carriers,
        "carrier_id",
        ["service_level"],
        by=["priority_level", "region"],
    )

    def get_level_value(level: str, value: Column) -> Column:
        return F.max(F.when(F.col("service_level") == level, value))

    baseline = {
        column: get_level_value(from_level, F.col(column))
        for column in ("total_orders", "late_orders", "revenue", "cost")
    }
    regional_impact = level_totals.groupBy("priority_level", "region").agg(
        baseline["total_orders"].alias("upgraded_orders"),
        baseline["late_orders"].alias("late_orders"),
        (
            baseline["late_orders"]
            - baseline["total_orders"]
            * get_level_value(to_level, metrics.late_rate())
            / 100
        ).alias("delays_avoided"),
        (
            baseline["revenue"] * get_level_value(to_level, metrics.cost_ratio()) / 100
            - baseline["cost"]
        ).alias("extra_shipping_cost"),
    )
    impact_cols = regional_impact.columns[2:]
    return (
        regional_impact.dropna(subset=impact_cols)
        .groupBy("priority_level")
        .agg(*[F.sum(name).alias(name) for name in impact_cols])
    )


def urgent_order_upgrade_gain(
    spark: SparkSession, data_dir: str, filters: Filters | None = None
) -> DataFrame:
    """Report the estimated delays avoided and cost added by upgrading urgent orders from Economy to Standard."""
    star = open_filtered_star(spark, data_dir, filters)
    return estimate_upgrade_gain(star.orders(costs=True), star.carriers())
