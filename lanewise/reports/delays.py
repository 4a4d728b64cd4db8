"""Reports on the distribution, trends and root causes of delivery delays."""

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lanewise.functions import metrics
from lanewise.functions.arithmetic import (
    to_double,
    decimal_ratio,
    to_stable_decimal,
    or_zero,
    percent,
    ratio,
)
from lanewise.functions.dates import month_label, month_number
from lanewise.measures.fields import Filters
from lanewise.measures.selection import open_filtered_star
from lanewise.operators.ranking import take_top_n, global_window
from lanewise.operators.totals import (
    build_merge_aggregates,
    roll_up_totals,
    aggregate_totals,
)
from lanewise.plans import views
from lanewise.plans.facts import with_main_category
from lanewise.sources.scratch import materialize

CAUSE_ATTRIBUTES = (
    "carrier_id",
    "warehouse_id",
    "priority_level",
    "main_category",
    "order_quarter",
)


def delay_buckets(orders: DataFrame) -> DataFrame:
    """Count late orders per delay bucket, with each bucket's share and cumulative share of all late orders."""
    return orders.sparkSession.sql(views.DELAY_DISTRIBUTION_SQL, fact_orders=orders)


def delay_distribution(
    spark: SparkSession, data_dir: str, filters: Filters | None = None
) -> DataFrame:
    """Report the distribution of late orders across delay buckets."""
    return delay_buckets(open_filtered_star(spark, data_dir, filters).orders())


def compute_delay_bins(orders: DataFrame, bins: int = 30) -> DataFrame:
    """Count late orders in equal-width bins from the minimum to the maximum delay, including empty bins.

    Each bin includes its lower edge, and the last also includes its upper edge. If all delays are
    equal, the bins span one day centered on that value. Bins are assigned with integer arithmetic,
    so rounding errors at the edges cannot put an order in the wrong bin.
    """
    delay_totals = aggregate_totals(
        orders.where("is_late = 1"), "delay_days"
    ).selectExpr(
        "delay_days",
        "total_orders",
        "delay_sum",
        "min(delay_days) OVER () AS shortest",
        "max(delay_days) OVER () - min(delay_days) OVER () AS span",
    )
    bin_no = F.expr(
        f"if(span = 0, {bins // 2}, least((delay_days - shortest) * {bins}L div span, {bins - 1})) + 1"
    )
    bin_totals = roll_up_totals(
        delay_totals, "shortest", "span", bin_no.cast("int").alias("bin_no")
    )
    histogram = bin_totals.groupBy("shortest", "span").agg(
        F.map_from_entries(F.collect_list(F.struct("bin_no", "total_orders"))).alias(
            "counts"
        ),
        ratio(F.sum("delay_sum"), F.sum("total_orders")).alias("mean_delay"),
    )

    def bin_edge(index: Column) -> Column:
        return (
            F.expr("shortest - if(span = 0, 0.5D, 0)")
            + F.expr("double(greatest(span, 1))") * index / bins
        )

    return histogram.withColumn(
        "bin_no", F.explode(F.sequence(F.lit(1), F.lit(bins)))
    ).select(
        "bin_no",
        bin_edge(F.col("bin_no") - 1).alias("lower_edge"),
        bin_edge(F.col("bin_no")).alias("upper_edge"),
        or_zero(F.try_element_at("counts", "bin_no")).alias("order_count"),
        "mean_delay",
    )


def delay_histogram(
    spark: SparkSession, data_dir: str, filters: Filters | None = None
) -> DataFrame:
    """Build a 30-bin histogram of delays for late orders."""
    return compute_delay_bins(open_filtered_star(spark, data_dir, filters).orders())


def longest_delays(orders: DataFrame, count: int = 20) -> DataFrame:
    """Return the ``count`` late orders with the longest delays, breaking ties by lowest order ID."""
    late_orders = orders.where("is_late = 1").select(
        "order_id",
        "order_date",
        "expected_delivery_date",
        "actual_delivery_date",
        "delay_days",
        "region",
        "country",
        "priority_level",
        to_double("order_value").alias("order_value"),
    )
    return take_top_n(late_orders, count, [F.desc("delay_days"), "order_id"])


def worst_delayed_orders(
    spark: SparkSession, data_dir: str, filters: Filters | None = None
) -> DataFrame:
    """Report the 20 most delayed orders for follow-up."""
    return longest_delays(open_filtered_star(spark, data_dir, filters).orders())


def late_rate_trend(orders: DataFrame) -> DataFrame:
    """Compute the monthly late rate and three variants of the rolling three-month rate.

    Two average the rounded and unrounded rates of the last three months with orders. The third
    pools the orders of the last three calendar months, so it is weighted by order volume.
    """
    month_window = global_window().orderBy("month")
    rows_window = month_window.rowsBetween(-2, 0)
    range_window = month_window.rangeBetween(-2, 0)
    pooled_rate = percent(
        F.sum("late_orders").over(range_window),
        F.sum("total_orders").over(range_window),
    )
    return (
        aggregate_totals(orders, month_number())
        .select(
            month_label("month").alias("order_year_month"),
            "total_orders",
            "late_orders",
            metrics.late_rate(2).alias("late_rate_pct"),
            to_double(
                to_stable_decimal(F.avg(metrics.late_rate(2)).over(rows_window)), 2
            ).alias("rolling_3m_late_rate"),
            F.avg(metrics.late_rate()).over(rows_window).alias("rolling_unrounded_pct"),
            pooled_rate.alias("pooled_3m_pct"),
            F.avg(metrics.late_rate()).over(global_window()).alias("mean_monthly_pct"),
        )
        .orderBy("order_year_month")
    )


def rolling_late_rate(
    spark: SparkSession, data_dir: str, filters: Filters | None = None
) -> DataFrame:
    """Report the monthly late rate and its rolling three-month trend."""
    return late_rate_trend(open_filtered_star(spark, data_dir, filters).orders())


def lateness_by_quarter(orders: DataFrame) -> DataFrame:
    """Compute each quarter's late rate and its percentage-point difference from the rest of the same year."""

    def sum_other_quarters(col_name: str) -> Column:
        return F.sum(col_name).over(Window.partitionBy("order_year")) - F.col(col_name)

    quarter_rate = decimal_ratio(F.col("late_orders") * 100, "total_orders", 14)
    rest_of_year_rate = decimal_ratio(
        sum_other_quarters("late_orders") * 100, sum_other_quarters("total_orders"), 14
    )
    return (
        aggregate_totals(orders, "order_year", "order_quarter")
        .select(
            "order_year",
            "order_quarter",
            "total_orders",
            "late_orders",
            metrics.late_rate(2).alias("late_rate_pct"),
            metrics.avg_delay_when_late(2).alias("avg_delay_when_late"),
            to_double(quarter_rate - rest_of_year_rate, 2).alias("uplift_pts"),
        )
        .orderBy("order_year", "order_quarter")
    )


def quarterly_lateness(
    spark: SparkSession, data_dir: str, filters: Filters | None = None
) -> DataFrame:
    """Report quarterly late rates to show the peak-season uplift."""
    return lateness_by_quarter(open_filtered_star(spark, data_dir, filters).orders())


def find_late_patterns(
    fact: DataFrame,
    products: DataFrame,
    max_attributes: int = 3,
    min_orders: int = 30,
    min_lift: float = 1.5,
) -> DataFrame:
    """Find combinations of attribute values whose late rate is at least ``min_lift`` times the overall rate.

    Attributes that are not part of a pattern are null. Orders are pre-aggregated by all attributes,
    so the many grouping sets expand the aggregated rows instead of individual orders.
    """
    categorized = with_main_category(fact, products)
    totals = aggregate_totals(
        categorized.select(*CAUSE_ATTRIBUTES, "is_late"), *CAUSE_ATTRIBUTES
    )
    totals = materialize(totals, "cause-cells")
    grouping_sets = [
        cols
        for size in range(max_attributes)
        for cols in combinations(CAUSE_ATTRIBUTES, size + 1)
    ]
    patterns = totals.groupingSets(grouping_sets, *CAUSE_ATTRIBUTES).agg(
        *build_merge_aggregates(totals),
        F.bit_count(F.grouping_id()).alias("open_attributes"),
    )
    has_no_null_keys = sum(
        F.isnull(name).cast("int") for name in CAUSE_ATTRIBUTES
    ) == F.col("open_attributes")
    overall_rate = roll_up_totals(totals).select(metrics.late_rate()).scalar()
    return (
        patterns.where(has_no_null_keys & (F.col("total_orders") >= min_orders))
        .select(
            *CAUSE_ATTRIBUTES,
            "total_orders",
            "late_orders",
            metrics.late_rate().alias("late_rate_pct"),
            ratio(metrics.late_rate(), overall_rate).alias("lift"),
        )
        .where(to_stable_decimal(F.col("lift")) >= min_lift)
    )


def delay_root_causes(
    spark: SparkSession, data_dir: str, filters: Filters | None = None
) -> DataFrame:
    """Report the combinations of carrier, warehouse, priority, category and quarter associated with delays."""
    star = open_filtered_star(spark, data_dir, filters)
    return find_late_patterns(star.orders(lines=True), star.products())
