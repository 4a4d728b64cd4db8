"""Compare each warehouse's forecast daily volume with its dock capacity."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.functions.arithmetic import to_double, or_zero
from lanewise.models.holdout import PEAK_SEASON
from lanewise.operators.dedupe import first_per_key
from lanewise.plans.star import open_star
from lanewise.sources.raw import read_raw
from lanewise.sources.scratch import materialize

# Lookback windows, in months before the forecast origin, for a warehouse's level and its baseline.
LEVEL_MONTHS, BASELINE_MONTHS = 9, 3


def compute_daily_capacity(capacity_plan: DataFrame) -> DataFrame:
    """Sum capacity per warehouse and day, keeping the first row per dock and day, then dropping nulls and negatives."""
    docks = first_per_key(
        capacity_plan, ["warehouse_id", "dock_id", "plan_date"]
    ).where("capacity_orders >= 0")
    return docks.groupBy("warehouse_id", "plan_date").agg(
        to_double(F.sum("capacity_orders")).alias("capacity_orders")
    )


def _month_start(origin: date, month_offset: int) -> date:
    year, month = divmod(origin.year * 12 + origin.month - 1 + month_offset, 12)
    return date(year, month + 1, 1)


def _list_days_in_months(
    origin: date, start_offset: int, end_offset: int
) -> list[date]:
    start_date = _month_start(origin, start_offset)
    end_date = _month_start(origin, end_offset)
    return [
        start_date + timedelta(offset) for offset in range((end_date - start_date).days)
    ]


def _compute_daily_factors(
    history: DataFrame, origin: date, months: int
) -> list[float]:
    """Compute each forecast day's expected network volume as a fraction of the level window's volume.

    A month's factor is its volume per weekday-weighted day in prior years divided by that of the
    preceding level window, which captures both seasonality and growth. Only years with orders in every
    month of the level window are used; if there are none, the level is carried forward.
    """
    month_offset = (
        (F.year("plan_date") - origin.year) * 12 + F.month("plan_date") - origin.month
    )
    orders_by_month = dict(history.groupBy(month_offset).sum("orders").collect())
    orders_by_weekday = dict(
        history.groupBy(F.weekday("plan_date")).sum("orders").collect()
    )

    def sum_weekday_weights(days: list[date]) -> int:
        return sum(orders_by_weekday.get(day.weekday(), 0) + 1 for day in days)

    def compute_order_rate(spans: list[tuple[int, int]]) -> float:
        orders = sum(
            orders_by_month.get(month, 0) for span in spans for month in range(*span)
        )
        return orders / sum(
            sum_weekday_weights(_list_days_in_months(origin, *span)) for span in spans
        )

    prior_origins = range(-12, min(orders_by_month, default=0), -12)
    valid_origins = [
        start
        for start in prior_origins
        if orders_by_month.keys() >= set(range(start - LEVEL_MONTHS, start))
    ]
    level_weight = sum_weekday_weights(_list_days_in_months(origin, -LEVEL_MONTHS, 0))
    factors = []
    for step in range(months):
        seasonal_factor = 1.0
        if valid_origins:
            same_month_spans = [
                (start + step % 12, start + step % 12 + 1) for start in valid_origins
            ]
            seasonal_factor = compute_order_rate(same_month_spans) / compute_order_rate(
                [(start - LEVEL_MONTHS, start) for start in valid_origins]
            )
        factors += [
            seasonal_factor * sum_weekday_weights([day]) / level_weight
            for day in _list_days_in_months(origin, step, step + 1)
        ]
    return factors


def forecast_capacity_gap(
    orders: DataFrame, capacity: DataFrame, origin: date, months: int
) -> DataFrame:
    """Compare daily forecasts with capacity for each warehouse with order history, starting in the month of ``origin``.

    The forecast is the warehouse's recent volume times the network's daily factor, and uses only orders
    before that month. The baseline is the warehouse's mean daily volume over the previous three months.
    """
    origin = _month_start(origin, 0)
    volumes = orders.dropna(subset="warehouse_id").groupBy(
        "warehouse_id", F.col("order_date").alias("plan_date")
    )
    volumes = materialize(volumes.agg(F.count("*").alias("orders")), "daily-volumes")
    history = volumes.where(F.col("plan_date") < origin)
    level, baseline_total = (
        or_zero(
            F.sum(
                F.when(
                    F.col("plan_date") >= _month_start(origin, -lookback),
                    F.col("orders"),
                )
            )
        )
        for lookback in (LEVEL_MONTHS, BASELINE_MONTHS)
    )
    forecast = F.col("level") * F.col("factor")
    return (
        history.groupBy("warehouse_id")
        .agg(
            level.alias("level"),
            (
                baseline_total / len(_list_days_in_months(origin, -BASELINE_MONTHS, 0))
            ).alias("baseline_orders"),
        )
        .select(
            "*",
            F.posexplode(F.lit(_compute_daily_factors(history, origin, months))).alias(
                "offset", "factor"
            ),
        )
        .withColumn("plan_date", F.date_add(F.lit(origin), "offset"))
        .join(volumes, ["warehouse_id", "plan_date"], "left")
        .join(
            capacity.where(F.col("plan_date") >= origin),
            ["warehouse_id", "plan_date"],
            "left",
        )
        .select(
            "warehouse_id",
            "plan_date",
            or_zero("orders").alias("actual_orders"),
            "baseline_orders",
            "capacity_orders",
            forecast.alias("forecast_orders"),
            (forecast - F.col("capacity_orders")).alias("gap_orders"),
        )
    )


def peak_capacity_gap(
    spark: SparkSession,
    data_dir: str,
    origin: date = PEAK_SEASON,
    months: int = 3,
    capacity_dir: str | None = None,
) -> DataFrame:
    """Forecast each warehouse's daily capacity gap in the peak season. ``capacity_dir`` defaults to ``data_dir``."""
    capacity = compute_daily_capacity(
        read_raw(spark, capacity_dir or data_dir, "warehouse_capacity")
    )
    return forecast_capacity_gap(
        open_star(spark, data_dir).orders(), capacity, origin, months
    )
