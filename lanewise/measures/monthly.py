"""Gap-free monthly series of the time intelligence measures."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lanewise.functions.arithmetic import to_double, or_zero, percent
from lanewise.functions.dates import month_label, month_number, month_number_of
from lanewise.measures.definitions import BASE_MEASURES, growth
from lanewise.measures.evaluation import build_measure_columns
from lanewise.measures.selection import DATE_ROLES
from lanewise.operators.combine import join_null_safe
from lanewise.operators.totals import aggregate_totals
from lanewise.plans.dimensions import get_calendar_range
from lanewise.plans.star import open_star

_SERIES_TOTALS = ("total_orders", "late_orders", "revenue")


def _fill_missing_months(
    totals: DataFrame, key: str, start_date: date, end_date: date
) -> DataFrame:
    """Zero-fill months with no orders. The map collected per key has at most one entry per calendar month."""
    months = F.sequence(
        F.lit(month_number_of(start_date)), F.lit(month_number_of(end_date))
    )
    return (
        totals.groupBy(key)
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct("month", F.struct(*_SERIES_TOTALS)))
            ).alias("by_month")
        )
        .withColumn("month", F.explode(months))
        .select(
            key,
            "month",
            *[
                or_zero(F.try_element_at("by_month", "month")[name]).alias(name)
                for name in _SERIES_TOTALS
            ],
        )
    )


def build_monthly_series(
    orders: DataFrame, key: str, start_date: date, end_date: date
) -> DataFrame:
    """Compute growth, year-to-date totals and the rolling three-month late rate per ``key`` and calendar month.

    Only orders placed from ``start_date`` to ``end_date`` are included. Growth is 0 when the prior
    period is zero or missing, and -100 when a month drops to zero.
    """
    orders_in_range = orders.where(
        F.isnotnull(key) & F.col("order_date").between(start_date, end_date)
    )
    monthly_totals = _fill_missing_months(
        aggregate_totals(orders_in_range, key, month_number()),
        key,
        start_date,
        end_date,
    )
    revenue = to_double("revenue").alias("total_revenue")
    return monthly_totals.select(
        key,
        month_label("month").alias("year_month"),
        "total_orders",
        revenue,
        *_build_trend_columns(key),
    )


def _build_trend_columns(key: str) -> list[Column]:
    """Build the time intelligence columns over a gap-free series of totals. They are null where the month is null."""
    month_window = Window.partitionBy(key).orderBy(F.asc_nulls_last("month"))
    ytd_window = Window.partitionBy(key, F.floor(F.col("month") / 12)).orderBy("month")
    orders, late_orders, revenue = map(or_zero, _SERIES_TOTALS)
    late_3m, total_3m = (
        F.sum(count).over(month_window.rowsBetween(-2, 0))
        for count in (late_orders, orders)
    )
    trends = {
        "orders_mom_growth_pct": growth(orders, F.lag(orders).over(month_window)),
        "revenue_yoy_growth_pct": growth(
            revenue, F.lag(revenue, 12).over(month_window)
        ),
        "orders_ytd": F.sum(orders).over(ytd_window),
        "revenue_ytd": to_double(F.sum(revenue).over(ytd_window)),
        "late_rate_3m_pct": or_zero(percent(late_3m, total_3m)),
    }
    return [
        F.when(F.isnotnull("month"), trend).alias(name)
        for name, trend in trends.items()
    ]


def build_series_by_date_role(
    orders: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Compute all base and time intelligence measures per date role and month from ``start_date`` to ``end_date``.

    Each role also has a null-month row for orders whose date is null or out of range.
    """
    stack_args = ", ".join(f"'{role}', {column}" for role, column in DATE_ROLES.items())
    orders_by_role = orders.selectExpr(
        "*", f"stack({len(DATE_ROLES)}, {stack_args}) AS (date_role, day)"
    )
    month = F.when(
        F.col("day").between(start_date, end_date),
        F.expr("year(day) * 12 + month(day) - 1"),
    )
    months = F.expr(
        f"array_append(sequence({month_number_of(start_date)}, {month_number_of(end_date)}), int(NULL))"
    )
    roles = orders.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(DATE_ROLES))).alias("date_role")
    )
    totals = aggregate_totals(orders_by_role, "date_role", month.alias("month"))
    return join_null_safe(
        roles.withColumn("month", F.explode(months)),
        totals,
        ["date_role", "month"],
        "left",
    ).select(
        "date_role",
        F.when(F.isnotnull("month"), month_label("month")).alias("year_month"),
        *build_measure_columns(BASE_MEASURES),
        *_build_trend_columns("date_role"),
    )


def time_intelligence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time intelligence measures per warehouse for every calendar month."""
    return build_monthly_series(
        open_star(spark, data_dir).orders(), "warehouse_id", *get_calendar_range(spark)
    )


def measures_by_date_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the measures for every calendar month by order date, due date and delivery date."""
    return build_series_by_date_role(
        open_star(spark, data_dir).fact(), *get_calendar_range(spark)
    )
