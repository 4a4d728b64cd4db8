"""Delivery metric expressions over the output of :func:`lanewise.operators.totals.aggregate_totals`.

Each metric is a double, rounded if ``digits`` is given, and null if its denominator is zero or null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lanewise.functions.arithmetic import decimal_ratio, percent, ratio


def late_rate(digits: int | None = None) -> Column:
    return percent("late_orders", "total_orders", digits)


def late_order_columns() -> list[Column]:
    """Return the report columns ``total_orders``, ``late_orders`` and an unrounded ``late_rate_pct``."""
    return [
        F.col("total_orders"),
        F.col("late_orders"),
        late_rate().alias("late_rate_pct"),
    ]


def on_time_rate(digits: int | None = None) -> Column:
    return percent(F.col("total_orders") - F.col("late_orders"), "total_orders", digits)


def cost_ratio(digits: int | None = None) -> Column:
    """Return total shipping cost as a percentage of total order value."""
    return percent("cost", "revenue", digits)


def avg_order_value(digits: int | None = None) -> Column:
    return ratio("revenue", "total_orders", digits)


def avg_cost(digits: int | None = None) -> Column:
    return ratio("cost", "total_orders", digits)


def avg_lead_time(digits: int | None = None) -> Column:
    return ratio("lead_time_sum", "total_orders", digits)


def avg_delay(digits: int | None = None) -> Column:
    """Return the mean delay across all orders. Early deliveries count as negative delays."""
    return ratio("delay_sum", "total_orders", digits)


def avg_delay_when_late(digits: int | None = None) -> Column:
    return ratio("late_delay_sum", "late_orders", digits)


def carrier_summary(carrier_name: Column) -> Column:
    """Build a three-line carrier tooltip, or return null if the carrier has no name or no orders."""
    return F.concat(
        F.lit("Carrier: "),
        carrier_name,
        F.lit("\nLate Rate: "),
        decimal_ratio(F.col("late_orders") * 100, "total_orders", 1).cast("string"),
        F.lit("%\nAvg Lead Time: "),
        decimal_ratio("lead_time_sum", "total_orders", 1).cast("string"),
        F.lit(" days"),
    )
