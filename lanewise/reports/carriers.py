"""Carrier rankings and comparisons."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lanewise.functions import labels, metrics
from lanewise.functions.arithmetic import (
    to_double,
    decimal_ratio,
    to_stable_decimal,
    or_zero,
    percent,
    ratio,
)
from lanewise.measures.fields import Filters
from lanewise.measures.selection import open_filtered_star
from lanewise.operators.ranking import global_window
from lanewise.operators.totals import (
    roll_up_totals,
    aggregate_totals,
    aggregate_by_attributes,
)
from lanewise.sources.scratch import materialize

# Late rate thresholds in percent: 'good' below the first, 'warn' below the second, otherwise 'bad'.
CARRIER_BAND_THRESHOLDS = (15, 22)


def punctuality_extremes(
    orders: DataFrame, carriers: DataFrame, count: int = 3
) -> DataFrame:
    """Return the ``count`` best and worst carriers by rounded late rate, breaking ties by lowest carrier ID."""
    late_rate = metrics.late_rate(2)
    ranked = aggregate_totals(orders, "carrier_id").withColumns(
        {
            "best": F.row_number().over(
                global_window().orderBy(late_rate.asc(), "carrier_id")
            ),
            "worst": F.row_number().over(
                global_window().orderBy(late_rate.desc(), "carrier_id")
            ),
            "avg_carrier_late_rate": to_double(
                to_stable_decimal(F.avg(late_rate).over(global_window())), 2
            ),
        }
    )
    return (
        ranked.selectExpr(
            "*", "stack(2, 'best', best, 'worst', worst) AS (side, place)"
        )
        .where(F.col("place") <= count)
        .join(carriers, "carrier_id", "left")
        .select(
            "side",
            "place",
            "carrier_id",
            "carrier_name",
            "total_orders",
            late_rate.alias("late_rate_pct"),
            metrics.avg_lead_time(2).alias("avg_lead_time_days"),
            metrics.avg_delay_when_late(2).alias("avg_delay_when_late"),
            "avg_carrier_late_rate",
        )
        .orderBy("side", "place")
    )


def best_and_worst_carriers(
    spark: SparkSession, data_dir: str, filters: Filters | None = None
) -> DataFrame:
    """Report the three best and three worst carriers by late rate, with the average across carriers."""
    star = open_filtered_star(spark, data_dir, filters)
    return punctuality_extremes(star.orders(), star.carriers())


def compute_delay_concentration(orders: DataFrame) -> DataFrame:
    """Return carriers by descending late rate, with cumulative shares of late orders and of all orders."""
    late_rate = metrics.late_rate(2)
    worst_first_window = global_window().orderBy(late_rate.desc(), "carrier_id")

    def cumulative_share(col_name: str) -> Column:
        return percent(
            F.sum(col_name).over(worst_first_window),
            F.sum(col_name).over(global_window()),
            2,
        )

    return (
        aggregate_totals(orders, "carrier_id")
        .select(
            "carrier_id",
            "total_orders",
            "late_orders",
            late_rate.alias("late_rate_pct"),
            F.rank().over(global_window().orderBy(late_rate)).alias("late_rate_rank"),
            F.row_number().over(worst_first_window).alias("worst_position"),
            cumulative_share("late_orders").alias("cumulative_late_share_pct"),
            cumulative_share("total_orders").alias("cumulative_volume_share_pct"),
        )
        .orderBy("worst_position")
    )


def late_order_concentration(
    spark: SparkSession, data_dir: str, filters: Filters | None = None
) -> DataFrame:
    """Report how concentrated late orders are among carriers, relative to order volume."""
    return compute_delay_concentration(
        open_filtered_star(spark, data_dir, filters).orders()
    )


def cost_of_punctuality(orders: DataFrame, carriers: DataFrame) -> DataFrame:
    """Compute average cost per percentage point of rounded on-time rate for known carriers, by name and type."""
    on_time_pct = decimal_ratio(
        F.expr("100 * (total_orders - late_orders)"), "total_orders", 2
    )
    return (
        aggregate_by_attributes(
            orders, carriers, "carrier_id", ["carrier_name", "carrier_type"]
        )
        .select(
            "carrier_name",
            "carrier_type",
            metrics.avg_cost(2).alias("avg_shipping_cost"),
            metrics.avg_lead_time(2).alias("avg_lead_time_days"),
            metrics.late_rate(2).alias("late_rate_pct"),
            ratio("cost", F.col("total_orders") * on_time_pct, 4).alias(
                "cost_per_pct_on_time"
            ),
        )
        .orderBy("late_rate_pct", "carrier_name", "carrier_type")
    )


def carrier_cost_performance(
    spark: SparkSession, data_dir: str, filters: Filters | None = None
) -> DataFrame:
    """Report each carrier's shipping cost relative to its on-time rate."""
    star = open_filtered_star(spark, data_dir, filters)
    return cost_of_punctuality(star.orders(costs=True), star.carriers())


def yearly_scorecard(orders: DataFrame, carriers: DataFrame) -> DataFrame:
    """Build one row per carrier in the dimension and year with orders, including carriers with no orders.

    The yearly revenue and late rate used as baselines cover all orders, including those whose
    carrier is missing from the dimension.
    """
    totals = materialize(
        aggregate_totals(orders, "order_year", "carrier_id"), "carrier-year-totals"
    )
    yearly_baselines = roll_up_totals(totals, "order_year").select(
        "order_year",
        F.col("revenue").alias("year_revenue"),
        metrics.late_rate().alias("year_late_rate"),
    )
    # Years have four digits, so the size of this array is bounded.
    distinct_years = totals.agg(F.collect_set("order_year")).scalar()
    late_rate = or_zero(metrics.late_rate())
    return (
        carriers.dropna(subset="carrier_id")
        .withColumn("years", distinct_years)
        .withColumn("order_year", F.explode("years"))
        .join(totals, ["order_year", "carrier_id"], "left")
        .join(yearly_baselines, "order_year")
        .select(
            "order_year",
            *carriers.columns,
            or_zero("total_orders").alias("total_orders"),
            late_rate.alias("late_rate_pct"),
            metrics.avg_lead_time().alias("avg_lead_time_days"),
            metrics.avg_cost().alias("avg_shipping_cost"),
            metrics.avg_delay_when_late().alias("avg_delay_when_late"),
            or_zero(percent("revenue", "year_revenue")).alias("revenue_share_pct"),
            (late_rate - F.col("year_late_rate")).alias("late_rate_vs_avg"),
            F.dense_rank()
            .over(Window.partitionBy("order_year").orderBy(late_rate))
            .alias("late_rate_rank"),
            labels.late_rate_status(late_rate).alias("late_rate_status"),
            labels.late_rate_color(late_rate).alias("late_rate_color"),
            metrics.carrier_summary(F.col("carrier_name")).alias("summary"),
        )
        .orderBy("order_year", "late_rate_rank", "carrier_id")
    )


def carrier_scorecard(
    spark: SparkSession, data_dir: str, filters: Filters | None = None
) -> DataFrame:
    """Build the scorecard for the yearly carrier review."""
    star = open_filtered_star(spark, data_dir, filters)
    return yearly_scorecard(star.orders(costs=True), star.carriers())


def cost_reliability_quadrants(orders: DataFrame, carriers: DataFrame) -> DataFrame:
    """Flag whether each known carrier's cost and late rate exceed the median and the mean across carriers."""
    avg_cost = metrics.avg_cost()
    late_rate = metrics.late_rate(2)
    good_below, warn_below = CARRIER_BAND_THRESHOLDS

    def exceeds(value: Column, baseline: Column) -> Column:
        return to_stable_decimal(value - baseline.over(global_window())) > 0

    return (
        aggregate_totals(orders, "carrier_id")
        .join(carriers, "carrier_id")
        .select(
            "carrier_id",
            "carrier_name",
            "carrier_type",
            "total_orders",
            avg_cost.alias("avg_shipping_cost"),
            late_rate.alias("late_rate_pct"),
            exceeds(avg_cost, F.percentile(avg_cost, 0.5)).alias("cost_above_median"),
            exceeds(late_rate, F.percentile(late_rate, 0.5)).alias("late_above_median"),
            exceeds(avg_cost, F.avg(avg_cost)).alias("cost_above_mean"),
            exceeds(late_rate, F.avg(late_rate)).alias("late_above_mean"),
            F.when(late_rate < good_below, "good")
            .when(late_rate < warn_below, "warn")
            .otherwise("bad")
            .alias("band"),
        )
        .orderBy("carrier_id")
    )


def carrier_quadrants(
    spark: SparkSession, data_dir: str, filters: Filters | None = None
) -> DataFrame:
    """Classify carriers into cost and reliability quadrants."""
    star = open_filtered_star(spark, data_dir, filters)
    return cost_reliability_quadrants(star.orders(costs=True), star.carriers())


def monthly_late_rates(orders: DataFrame, carriers: DataFrame) -> DataFrame:
    """Compute the late rate of known carriers by carrier name and month."""
    return (
        aggregate_by_attributes(
            orders, carriers, "carrier_id", ["carrier_name"], by=["order_year_month"]
        )
        .select("carrier_name", "order_year_month", *metrics.late_order_columns())
        .orderBy("carrier_name", "order_year_month")
    )


def carrier_monthly_trend(
    spark: SparkSession, data_dir: str, filters: Filters | None = None
) -> DataFrame:
    """Report monthly late rates for comparing carriers over time."""
    star = open_filtered_star(spark, data_dir, filters)
    return monthly_late_rates(star.orders(), star.carriers())
