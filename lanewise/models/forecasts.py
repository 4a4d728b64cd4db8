"""Seasonal forecasts of demand and late rates.

Both models are closed-form estimates over monthly totals, so a few aggregations fit any number of
series. They are fitted only on months before the forecast origin.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lanewise.functions import metrics
from lanewise.functions.arithmetic import to_double, or_zero, ratio
from lanewise.functions.dates import month_label, month_number, month_number_of
from lanewise.models.holdout import MID_YEAR, PEAK_SEASON
from lanewise.operators.combine import join_skewed_lookup
from lanewise.operators.totals import roll_up_totals, aggregate_totals
from lanewise.plans.star import open_star
from lanewise.sources.scratch import materialize

DEMAND_SERIES = ("warehouse_id", "category")

# Demand: the lookback window for a series' level, and the order line count at which a category's own
# seasonality has the same weight as the overall seasonality.
_BASELINE_MONTHS = 9
_CATEGORY_PRIOR_LINES = 100

# Late rates: the order counts at which a month's, quarter's or carrier's rate has the same weight as its prior.
_MONTH_PRIOR_ORDERS = 20_000
_QUARTER_PRIOR_ORDERS = 500
_CARRIER_PRIOR_ORDERS = 30


def _explode_forecast_months(origin: int, months: int) -> Column:
    return F.explode(F.sequence(F.lit(origin), F.lit(origin + months - 1)))


def _shrink_to_prior(
    observed: Column, weight: Column, prior: Column, prior_weight: float
) -> Column:
    """Return the weighted mean of the observed value and the prior."""
    return (or_zero(observed * weight) + prior * prior_weight) / (
        or_zero(weight) + prior_weight
    )


def monthly_demand(
    order_lines: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate units and line counts per warehouse, product category and order ``month``."""
    per_order = (
        join_skewed_lookup(
            order_lines,
            products.select("product_id", "category"),
            "product_id",
            "inner",
        )
        .groupBy("order_id", "category")
        .agg(F.sum("quantity").alias("units"), F.count("*").alias("lines"))
    )
    return (
        per_order.join(orders, "order_id")
        .dropna(subset=DEMAND_SERIES)
        .groupBy(*DEMAND_SERIES, month_number())
        .agg(to_double(F.sum("units")).alias("units"), F.sum("lines").alias("lines"))
    )


def _compute_demand_factors(history: DataFrame, origin: int, months: int) -> DataFrame:
    """Compute, per category and forecast month, the ratio of that month's demand in prior years to the preceding level.

    The ratio captures both seasonality and typical growth. Only years with demand in every month of
    the level window are used; if there are none, the level is carried forward.
    """
    category_totals = history.groupBy("category", "month").agg(
        F.sum("units").alias("units"), F.sum("lines").alias("lines")
    )
    level_months = category_totals.where(
        f"({origin} - 1 - month) % 12 < {_BASELINE_MONTHS}"
    )
    level_months = level_months.withColumn(
        "years_ago", F.expr(f"({origin} - 1 - month) div 12")
    ).where("years_ago > 0")
    month_counts = level_months.groupBy("years_ago").agg(
        F.count_distinct("month").alias("months")
    )
    levels = (
        level_months.join(
            month_counts.where(F.col("months") == _BASELINE_MONTHS), "years_ago", "semi"
        )
        .groupBy("category", "years_ago")
        .agg(F.sum("units").alias("level"), F.sum("lines").alias("evidence"))
    )
    outcomes = category_totals.selectExpr(
        "category", "month AS past_month", "units AS outcome"
    )
    observed = (
        levels.withColumn("month", _explode_forecast_months(origin, months))
        .withColumn("past_month", F.expr("month - 12 * years_ago"))
        .join(outcomes, ["category", "past_month"], "left")
        .groupBy("category", "month")
        .agg(
            *[
                or_zero(F.sum(name)).alias(name)
                for name in ("outcome", "level", "evidence")
            ]
        )
    )
    overall_factor = ratio(
        *[
            F.sum(name).over(Window.partitionBy("month"))
            for name in ("outcome", "level")
        ]
    )
    prior_factor = F.coalesce(overall_factor, F.lit(1 / _BASELINE_MONTHS))
    factor = _shrink_to_prior(
        ratio("outcome", "level"),
        F.col("evidence"),
        prior_factor,
        _CATEGORY_PRIOR_LINES,
    )
    forecast_grid = (
        history.select("category")
        .distinct()
        .withColumn("month", _explode_forecast_months(origin, months))
    )
    return forecast_grid.join(observed, ["category", "month"], "left").select(
        "category", "month", factor.alias("factor")
    )


def forecast_demand(demand: DataFrame, origin: date, months: int = 3) -> DataFrame:
    """Forecast up to twelve months of :func:`monthly_demand`, starting in the month of ``origin``.

    A series' recent level is scaled by its category's seasonal factor. The result also includes the
    actual units and, as a baseline, the mean of the last three months before the origin.
    """
    start_month = month_number_of(origin)
    history = demand.where(F.col("month") < start_month)
    series = history.groupBy(*DEMAND_SERIES).agg(
        F.expr(
            f"sum(if(month >= {start_month - _BASELINE_MONTHS}, units, 0)) AS level"
        ),
        F.expr(f"sum(if(month >= {start_month - 3}, units, 0)) / 3 AS baseline_units"),
    )
    return (
        series.join(_compute_demand_factors(history, start_month, months), "category")
        .join(demand, [*DEMAND_SERIES, "month"], "left")
        .select(
            *DEMAND_SERIES,
            month_label("month").alias("year_month"),
            or_zero("units").alias("actual_units"),
            "baseline_units",
            (F.col("level") * F.col("factor")).alias("forecast_units"),
        )
    )


def demand_forecast(
    spark: SparkSession, data_dir: str, origin: date = PEAK_SEASON, months: int = 3
) -> DataFrame:
    """Forecast peak season demand in units per warehouse and category."""
    star = open_star(spark, data_dir)
    demand = materialize(
        monthly_demand(star.order_lines(), star.orders(), star.products()),
        "monthly-demand",
    )
    return forecast_demand(demand, origin, months)


def _compute_seasonal_late_rates(history: DataFrame) -> DataFrame:
    """Compute the late fraction per ``season`` (month of year), shrunk towards the quarterly and overall rates."""
    seasons = history.sparkSession.range(12, numPartitions=1).toDF("season")
    seasons = seasons.join(roll_up_totals(history, "season"), "season", "left")
    rate = F.expr(
        "(coalesce(sum(late_orders) OVER (), 0) + 0.5D) / (coalesce(sum(total_orders) OVER (), 0) + 1)"
    )
    for period, prior_orders in (
        ("season div 3", _QUARTER_PRIOR_ORDERS),
        ("season", _MONTH_PRIOR_ORDERS),
    ):
        late, total = (
            F.expr(f"sum({name}) OVER (PARTITION BY {period})")
            for name in ("late_orders", "total_orders")
        )
        rate = _shrink_to_prior(ratio(late, total), total, rate, prior_orders)
    return seasons.select("season", rate.alias("season_rate"))


def _odds(rate: Column) -> Column:
    return rate / (1 - rate)


def forecast_late_rates(totals: DataFrame, origin: date, months: int = 6) -> DataFrame:
    """Forecast late rates from totals per carrier and ``month``, starting in the month of ``origin``.

    The seasonal odds of being late are multiplied by a per-carrier odds ratio, estimated against the
    seasons in which the carrier shipped. The baseline is its raw late rate before the origin.
    """
    start_month = month_number_of(origin)
    season = F.col("month") % 12
    history = totals.where(F.col("month") < start_month).withColumn("season", season)
    seasonal_rates = _compute_seasonal_late_rates(history)
    order_count = F.sum("total_orders")
    expected = F.sum(F.col("total_orders") * F.col("season_rate")) / order_count
    observed = F.sum("late_orders") / order_count
    carriers = (
        history.join(seasonal_rates, "season")
        .groupBy("carrier_id")
        .agg(
            (observed * 100).alias("baseline_late_pct"),
            (
                _odds(
                    _shrink_to_prior(
                        observed, order_count, expected, _CARRIER_PRIOR_ORDERS
                    )
                )
                / _odds(expected)
            ).alias("factor"),
        )
    )
    odds = F.col("factor") * _odds(F.col("season_rate"))
    return (
        carriers.withColumn("month", _explode_forecast_months(start_month, months))
        .withColumn("season", season)
        .join(seasonal_rates, "season")
        .join(totals, ["carrier_id", "month"], "left")
        .select(
            "carrier_id",
            month_label("month").alias("year_month"),
            or_zero("total_orders").alias("actual_orders"),
            metrics.late_rate().alias("actual_late_pct"),
            "baseline_late_pct",
            (100 * odds / (1 + odds)).alias("forecast_late_pct"),
        )
    )


def late_rate_forecast(
    spark: SparkSession, data_dir: str, origin: date = MID_YEAR, months: int = 6
) -> DataFrame:
    """Forecast each carrier's monthly late rate, six months ahead by default, to anticipate peaks."""
    orders = (
        open_star(spark, data_dir)
        .orders()
        .select("carrier_id", "order_year", "order_month", "is_late")
    )
    totals = aggregate_totals(orders, "carrier_id", month_number())
    return forecast_late_rates(materialize(totals, "monthly-lateness"), origin, months)
