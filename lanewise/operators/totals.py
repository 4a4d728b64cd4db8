"""The sums and counts from which every report is derived.

A report tallies the orders once, with partial aggregation absorbing any hot key, and computes its
rates and means from the totals. Totals can be merged into coarser groups without going back to the
orders, so dimensions are joined to the totals rather than to the orders.
"""

from collections.abc import Collection, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.functions.arithmetic import ColumnOrName
from lanewise.functions.labels import first_match


class MergeableAggregate(NamedTuple):
    """An aggregate in SQL, the fact column that it cannot do without, and the function that merges it."""

    aggregate: str
    needs: str = "is_late"
    merge: str = "sum"


TOTALS = {
    "total_orders": MergeableAggregate("count(*)"),
    "late_orders": MergeableAggregate("count_if(is_late = 1)"),
    "delivered_orders": MergeableAggregate(
        "count_if(order_status = 'Delivered')", "order_status"
    ),
    "cancelled_orders": MergeableAggregate(
        "count_if(order_status = 'Cancelled')", "order_status"
    ),
    "critical_late_orders": MergeableAggregate(
        "count_if(is_late = 1 AND priority_level = 'Critical')", "priority_level"
    ),
    "revenue": MergeableAggregate("sum(order_value)", "order_value"),
    "late_revenue": MergeableAggregate(
        "sum(if(is_late = 1, order_value, 0))", "order_value"
    ),
    "cost": MergeableAggregate("sum(shipping_cost)", "shipping_cost"),
    "priced_orders": MergeableAggregate("count_if(order_value <> 0)", "order_value"),
    "rounded_ratio_sum": MergeableAggregate(
        "sum(shipping_cost_ratio)", "shipping_cost_ratio"
    ),
    "ratio_sum": MergeableAggregate(
        "sum(try_divide(double(shipping_cost), double(order_value)))", "shipping_cost"
    ),
    "items": MergeableAggregate("sum(total_items)", "total_items"),
    "lead_time_sum": MergeableAggregate("sum(lead_time_days)", "lead_time_days"),
    "delay_sum": MergeableAggregate("sum(delay_days)", "delay_days"),
    "late_delay_sum": MergeableAggregate("sum(greatest(delay_days, 0))", "delay_days"),
    "max_delay": MergeableAggregate("max(delay_days)", "delay_days", merge="max"),
    "first_order_date": MergeableAggregate(
        "min(order_date)", "order_date", merge="min"
    ),
    "last_order_date": MergeableAggregate("max(order_date)", "order_date", merge="max"),
}


def build_totals_sql(columns: Collection[str]) -> list[str]:
    """Select-list items for every total that can be computed from the given fact columns."""
    return [
        f"{total.aggregate} AS {name}"
        for name, total in TOTALS.items()
        if total.needs in columns
    ]


def order_totals(orders: DataFrame) -> list[Column]:
    """The aggregates of :func:`tally`. Those that a report does not use are pruned from its plan."""
    return [F.expr(item) for item in build_totals_sql(orders.columns)]


def build_merge_aggregates(totals: DataFrame) -> list[Column]:
    """The aggregates of :func:`regroup`, for use with roll-ups and grouping sets."""
    return [
        F.expr(f"{TOTALS[name].merge}({name}) AS {name}")
        for name in totals.columns
        if name in TOTALS
    ]


def aggregate_totals(orders: DataFrame, *by: ColumnOrName) -> DataFrame:
    """Totals of fact rows per group; a single row without ``by``.

    Finer totals may stand in for the fact rows, which lets several reports share one pass over them.
    """
    if "total_orders" in orders.columns:
        return roll_up_totals(orders, *by)
    return orders.groupBy(*by).agg(*order_totals(orders))


def roll_up_totals(totals: DataFrame, *by: ColumnOrName) -> DataFrame:
    """Merge the result of :func:`tally` into coarser groups."""
    return totals.groupBy(*by).agg(*build_merge_aggregates(totals))


def aggregate_by_attributes(
    orders: DataFrame,
    dimension: DataFrame,
    key: str,
    attributes: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Totals by attributes of a dimension and by fact columns, without the orders of unknown members."""
    return roll_up_totals(
        aggregate_totals(orders, key, *by).join(
            dimension.select(key, *attributes), key
        ),
        *attributes,
        *by,
    )


def grain_name(names: Mapping[int, str]) -> Column:
    """Aggregate that names the levels of a roll-up or cube by their grouping id."""
    return first_match(
        (F.grouping_id() == grouping_id, name) for grouping_id, name in names.items()
    )
