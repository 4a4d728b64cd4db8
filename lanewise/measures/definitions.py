"""Measure definitions. Values are not rounded. On empty input, counts, sums and rates are 0 and averages are null."""

import operator
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from lanewise.domain import LATE_ALERT_RATE
from lanewise.functions import labels, metrics
from lanewise.functions.arithmetic import to_double, or_zero, percent, percent_change
from lanewise.measures.context import (
    AllRows,
    PriorPeriod,
    IgnoreFields,
    Scope,
    TrailingMonths,
    YearToDate,
)
from lanewise.measures.fields import DIMENSION_ROLES


@dataclass(frozen=True)
class Simple:
    """A formula over a group's totals, along with the expensive inputs and the fields it requires."""

    formula: Callable[[], Column]
    costs: bool = False
    lines: bool = False
    needs: tuple[str, ...] = ()

    @property
    def base(self) -> "Simple":
        return self


@dataclass(frozen=True)
class ScopedMeasure:
    """A simple measure evaluated in another scope. If set, ``compare`` combines the current and scoped values."""

    base: Simple
    scope: Scope
    compare: Callable[[Column, Column], Column] | None = None

    @property
    def needs(self) -> tuple[str, ...]:
        return (*self.base.needs, *self.scope.needs)


@dataclass(frozen=True)
class RankedMeasure:
    """The dense rank of a simple measure across a dimension's members.

    Members without orders are ranked with a value of 0. IDs missing from the dimension get a null rank.
    """

    base: Simple
    dimension: str
    ranks_before: Callable[[Column, Column], Column]

    @property
    def needs(self) -> tuple[str, ...]:
        return (*self.base.needs, DIMENSION_ROLES[self.dimension].key)

    @property
    def scope(self) -> Scope:
        return IgnoreFields(DIMENSION_ROLES[self.dimension].fields)


Measure = Simple | ScopedMeasure | RankedMeasure


def growth(current: Column, earlier: Column) -> Column:
    return or_zero(percent_change(current, earlier))


def share(part: Column, whole: Column) -> Column:
    return or_zero(percent(part, whole))


def _count_measure(column: str, lines: bool = False) -> Simple:
    return Simple(lambda: or_zero(column), lines=lines)


def _money_measure(column: str, costs: bool = False) -> Simple:
    return Simple(lambda: to_double(or_zero(column)), costs=costs)


def _selected_value_measure(field: str, default: str) -> Simple:
    return Simple(lambda: F.coalesce(f"only_{field}", F.lit(default)), needs=(field,))


TOTAL_ORDERS = _count_measure("total_orders")
TOTAL_REVENUE = _money_measure("revenue")
LATE_RATE = Simple(lambda: or_zero(metrics.late_rate()))
ON_TIME_RATE = Simple(lambda: or_zero(metrics.on_time_rate()))

BASE_MEASURES: Mapping[str, Simple] = {
    "total_orders": TOTAL_ORDERS,
    "delivered_orders": _count_measure("delivered_orders"),
    "cancelled_orders": _count_measure("cancelled_orders"),
    "total_items_shipped": _count_measure("items", lines=True),
    "total_revenue": TOTAL_REVENUE,
    "total_shipping_cost": _money_measure("cost", costs=True),
    "avg_order_value": Simple(metrics.avg_order_value),
    "avg_shipping_cost": Simple(metrics.avg_cost, costs=True),
    "shipping_cost_ratio_pct": Simple(
        lambda: or_zero(metrics.cost_ratio()), costs=True
    ),
    "late_revenue": _money_measure("late_revenue"),
    "avg_lead_time_days": Simple(metrics.avg_lead_time),
    "avg_delay_days": Simple(metrics.avg_delay),
    "avg_delay_when_late": Simple(metrics.avg_delay_when_late),
    "late_orders": _count_measure("late_orders"),
    "on_time_rate_pct": ON_TIME_RATE,
    "late_rate_pct": LATE_RATE,
    "max_delay_days": Simple(lambda: F.col("max_delay")),
}

CARD_MEASURES: Mapping[str, Simple] = {
    "critical_late_orders": _count_measure("critical_late_orders"),
    "filtered_orders_count": TOTAL_ORDERS,
    "late_rate_status": Simple(lambda: labels.late_rate_status(LATE_RATE.formula())),
    "late_rate_color": Simple(lambda: labels.late_rate_color(LATE_RATE.formula())),
    "late_alert": Simple(lambda: LATE_RATE.formula() > LATE_ALERT_RATE),
    "on_time_light": Simple(lambda: labels.on_time_light(ON_TIME_RATE.formula())),
    "revenue_text": Simple(lambda: labels.format_compact_euros(or_zero("revenue"))),
    "carrier_summary": Simple(
        lambda: metrics.carrier_summary(
            _selected_value_measure("carrier_name", "All").formula()
        ),
        needs=("carrier_name",),
    ),
    "selected_carrier": _selected_value_measure("carrier_name", "All Carriers"),
    "selected_warehouse": _selected_value_measure("warehouse_name", "All Warehouses"),
    "selected_region": _selected_value_measure("region", "All Regions"),
}

COMPARISONS: Mapping[str, Measure] = {
    "revenue_share_pct": ScopedMeasure(TOTAL_REVENUE, AllRows(), share),
    "carrier_late_rate_vs_avg": ScopedMeasure(
        LATE_RATE, IgnoreFields(DIMENSION_ROLES["dim_carrier"].fields), operator.sub
    ),
    "carrier_rank_by_late_rate": RankedMeasure(LATE_RATE, "dim_carrier", operator.lt),
    "warehouse_rank_by_volume": RankedMeasure(
        TOTAL_ORDERS, "dim_warehouse", operator.gt
    ),
    "orders_mom_growth_pct": ScopedMeasure(TOTAL_ORDERS, PriorPeriod(months=1), growth),
    "revenue_yoy_growth_pct": ScopedMeasure(
        TOTAL_REVENUE, PriorPeriod(months=12), growth
    ),
    "orders_ytd": ScopedMeasure(TOTAL_ORDERS, YearToDate()),
    "revenue_ytd": ScopedMeasure(TOTAL_REVENUE, YearToDate()),
    "late_rate_3m_pct": ScopedMeasure(LATE_RATE, TrailingMonths(months=3)),
}

MEASURES: Mapping[str, Measure] = {**BASE_MEASURES, **CARD_MEASURES, **COMPARISONS}
