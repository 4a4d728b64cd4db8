"""Order cleaning: deduplication, parsing, imputation and repair of invalid values.

Repairs add flag columns, which the data quality reports count and all other plans prune.
"""

import math
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise import domain
from lanewise.functions.arithmetic import is_outlier, or_zero, z_score
from lanewise.functions.parsing import (
    match_label,
    parse_date,
    parse_decimal,
    parse_double,
)
from lanewise.operators.dedupe import first_per_key
from lanewise.operators.quantiles import (
    count_values,
    compute_exact_quantiles,
    weighted_stddev,
    weighted_mean,
)
from lanewise.schemas import COST, MONEY, ORDER_DATES, ORDERS, RAW_TABLES
from lanewise.session import run_together
from lanewise.sources.raw import require_columns
from lanewise.sources.scratch import materialize


@dataclass(frozen=True)
class CostStatistics:
    """Dataset-wide statistics used to impute missing shipping costs and replace outliers."""

    commonest_carrier: str
    carrier_medians: DataFrame
    overall_median: Decimal
    mean: float | None
    deviation: float | None
    replacement: Decimal | None


def _parse_dates(raw_orders: DataFrame) -> DataFrame:
    require_columns(raw_orders.columns, RAW_TABLES["raw_orders"].names, "raw_orders")
    return raw_orders.withColumns({name: parse_date(name) for name in ORDER_DATES})


def _parse_labels(orders: DataFrame) -> DataFrame:
    return orders.withColumns(
        {
            "order_status": match_label("order_status", domain.ORDER_STATUSES),
            "priority_level": match_label("priority_level", domain.PRIORITY_LEVELS),
        }
    )


def parse_orders(raw_orders: DataFrame) -> DataFrame:
    """Parse dates and normalize labels, setting unparseable or unknown values to null.

    Amounts remain strings until later steps determine which values are kept.
    """
    return _parse_labels(_parse_dates(raw_orders))


def distinct_orders(raw_orders: DataFrame) -> DataFrame:
    """Parse and deduplicate orders, keeping the first row per ``order_id``.

    Dates are parsed before the shuffle, which reduces them to a third of their size.
    """
    return _parse_labels(first_per_key(_parse_dates(raw_orders), ["order_id"]))


def materialize_distinct_orders(raw_orders: DataFrame) -> DataFrame:
    """Materialize :func:`distinct_orders` so that the statistics and repair steps share one shuffle."""
    return materialize(
        distinct_orders(raw_orders).drop("source_row"), "distinct-orders"
    )


def is_valid_order() -> Column:
    """Return whether a parsed order has the id and order date required for reporting."""
    return F.expr("order_id IS NOT NULL AND order_date IS NOT NULL")


def booked_value() -> Column:
    """Parse ``order_value``, defaulting to 0 if unknown and taking the absolute value to correct sign errors."""
    return F.abs(or_zero(parse_decimal("order_value", MONEY)))


def _most_frequent_carrier() -> Column:
    """Aggregate per-carrier order counts to the most frequent carrier, breaking ties by smallest id."""
    top_carrier = F.expr(
        "min(struct(-count, carrier_id)) FILTER (WHERE carrier_id IS NOT NULL)"
    )
    return F.coalesce(top_carrier["carrier_id"], F.lit(domain.FALLBACK_CARRIER))


def compute_cost_statistics(orders: DataFrame) -> CostStatistics:
    """Compute shipping cost statistics from the output of :func:`distinct_orders`.

    Each statistic depends on values imputed with the previous one. The orders are scanned once
    to build counts per carrier and cost, and all imputation is applied to those counts.
    """
    counts = materialize(
        count_values(orders, parse_double("shipping_cost"), by=["carrier_id"]),
        "cost-counts",
    )
    carrier_stats = counts.groupBy("carrier_id").agg(
        F.expr("sum(weight) AS count"),
        F.expr("count(*) AS costs"),
        F.expr("max(abs(value)) AS largest"),
    )
    top_carrier, row_bound, max_abs_cost = carrier_stats.agg(
        _most_frequent_carrier(), or_zero(F.sum("costs")), F.max("largest")
    ).first()

    counts = counts.fillna({"carrier_id": top_carrier})
    medians = compute_exact_quantiles(
        counts, {"carrier_median": 0.5}, by=["carrier_id"], row_bound=row_bound
    )
    medians = materialize(medians, "carrier-medians")

    imputed_counts = medians.where("null_count > 0").selectExpr(
        "carrier_median AS value", "null_count AS weight"
    )
    counts = (
        counts.where("value IS NOT NULL")
        .select("value", "weight")
        .union(imputed_counts)
    )
    median = compute_exact_quantiles(
        counts, {"median": 0.5}, row_bound=row_bound
    ).first().median or Decimal(0)

    rounded_costs = counts.withColumn(
        "value", F.round(F.coalesce("value", F.lit(float(median))), 2)
    )
    # Scale by a power of two near the largest cost so that squaring cannot overflow and no precision is lost.
    scale_factor = math.ldexp(0.5, math.frexp(max_abs_cost or 1.0)[1])
    scaled_costs = rounded_costs.withColumn("value", F.col("value") / scale_factor)
    moments = scaled_costs.agg(
        weighted_mean() * scale_factor,
        weighted_stddev(F.round(F.lit(float(median)), 2) / scale_factor) * scale_factor,
    )
    upper_quantile = compute_exact_quantiles(
        rounded_costs,
        {"cost": domain.OUTLIER_REPLACEMENT_QUANTILE},
        row_bound=row_bound,
    )
    (mean, stddev), replacement = run_together(
        orders.sparkSession, [moments.first, upper_quantile.first]
    )
    return CostStatistics(
        top_carrier, medians.drop("null_count"), median, mean, stddev, replacement.cost
    )


def _repair_deliveries(orders: DataFrame, default_carrier: Column) -> DataFrame:
    delivery_date = F.coalesce("actual_delivery_date", "expected_delivery_date")
    is_before_order_date = delivery_date < F.col("order_date")
    assumed_delivery_date = F.date_add("order_date", domain.ASSUMED_LEAD_DAYS)
    return orders.withColumns(
        {
            "carrier_imputed": F.isnull("carrier_id"),
            "delivery_imputed": F.isnull("actual_delivery_date"),
            "delivery_incoherent": is_before_order_date,
            "status_unknown": F.isnull("order_status"),
            "carrier_id": F.coalesce("carrier_id", default_carrier),
            "actual_delivery_date": F.when(
                is_before_order_date, assumed_delivery_date
            ).otherwise(delivery_date),
            "order_value": booked_value(),
            "order_status": F.coalesce("order_status", F.lit(domain.ORDER_STATUSES[0])),
            "priority_level": F.coalesce(
                "priority_level", F.lit(domain.PRIORITY_LEVELS[0])
            ),
        }
    )


def repair_without_costs(orders: DataFrame) -> DataFrame:
    """Apply all repairs except the shipping cost repair to the output of :func:`distinct_orders`.

    This plan is fully lazy; the most frequent carrier is only computed if ``carrier_id`` is used.
    """
    return _repair_deliveries(
        orders,
        orders.groupBy("carrier_id").count().agg(_most_frequent_carrier()).scalar(),
    )


def repair_orders(orders: DataFrame, statistics: CostStatistics) -> DataFrame:
    """Apply all repairs to the output of :func:`distinct_orders`, keeping invalid rows and the flag columns."""
    parsed_cost = parse_double("shipping_cost")
    median = F.coalesce("carrier_median", F.lit(statistics.overall_median))
    filled_cost = F.round(F.coalesce(parsed_cost, median.cast("double")), 2)
    cost_z_score = z_score(
        "cost_before", F.lit(statistics.mean), F.lit(statistics.deviation)
    )
    # Choose the cost as a string so that only the final value has to fit the target decimal type.
    final_cost = (
        F.when(F.col("cost_outlier"), str(max(statistics.replacement or 0, 0)))
        .when(F.col("cost_before") < 0, "0")
        .when(F.col("cost_imputed"), median.cast("string"))
        .otherwise(F.col("shipping_cost"))
    )
    unrounded, rounded = (
        parse_decimal("shipping_cost", dtype) for dtype in (COST, MONEY)
    )
    repaired = _repair_deliveries(orders, F.lit(statistics.commonest_carrier))
    return (
        repaired.join(statistics.carrier_medians, "carrier_id", "left")
        .withColumns({"cost_imputed": parsed_cost.isNull(), "cost_before": filled_cost})
        .withColumns(
            {"z_score": cost_z_score, "cost_outlier": is_outlier(cost_z_score)}
        )
        .withColumn("shipping_cost", final_cost)
        .withColumn(
            "shipping_cost", F.when(F.col("cost_outlier"), unrounded).otherwise(rounded)
        )
    )


def clean(raw_orders: DataFrame) -> DataFrame:
    """Return cleaned orders. Invalid rows are dropped last, so they still contribute to the statistics."""
    orders = materialize_distinct_orders(raw_orders)
    return (
        repair_orders(orders, compute_cost_statistics(orders))
        .where(is_valid_order())
        .selectExpr(*ORDERS.names)
    )


def clean_without_costs(raw_orders: DataFrame) -> DataFrame:
    """Return cleaned orders without ``shipping_cost``, which avoids computing the cost statistics."""
    columns = [name for name in ORDERS.names if name != "shipping_cost"]
    return (
        repair_without_costs(distinct_orders(raw_orders))
        .where(is_valid_order())
        .selectExpr(*columns)
    )
