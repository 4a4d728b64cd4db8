"""Compute the visuals of the four report pages for any number of filter sets in one aggregation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lanewise.functions.arithmetic import to_stable_decimal, percent
from lanewise.functions.labels import DELAY_BUCKET_SQL
from lanewise.measures.evaluation import build_measure_columns, resolve_measures
from lanewise.measures.fields import get_source_columns, with_fields
from lanewise.measures.saved_filters import (
    SELECTED_FILTER_SET,
    SLICER_FIELDS,
    match_filter_sets,
)
from lanewise.operators.totals import roll_up_totals, aggregate_totals
from lanewise.plans.facts import with_main_category
from lanewise.plans.star import Star

# Each visual is named after its grouping columns.
VISUALS = (
    (),
    ("order_year_month",),
    ("country",),
    ("order_status",),
    ("region", "priority_level"),
    ("carrier_name",),
    ("carrier_name", "order_year_month"),
    ("warehouse_name",),
    ("warehouse_name", "order_month"),
    ("warehouse_name", "order_year_month"),
    ("delay_bucket",),
    ("main_category",),
    ("priority_level",),
)
VISUAL_MEASURES = (
    "total_orders",
    "late_orders",
    "late_rate_pct",
    "total_revenue",
    "late_revenue",
    "avg_shipping_cost",
    "shipping_cost_ratio_pct",
    "avg_lead_time_days",
    "avg_delay_when_late",
    "max_delay_days",
    "critical_late_orders",
)
_KEYS = ("filter_set", "visual", "group_key", "sub_key")


def compute_page_visuals(star: Star, filter_sets: DataFrame | None = None) -> DataFrame:
    """Return one row per filter set, visual and non-empty group. Without ``filter_sets``, use all orders in ``star``.

    Delay buckets include only late orders. Carriers with a non-null name also get peer comparison columns.
    """
    orders = with_main_category(star.fact(), star.products()).withColumn(
        "delay_bucket", F.expr(DELAY_BUCKET_SQL)
    )
    base_totals = aggregate_totals(
        orders,
        *get_source_columns(SLICER_FIELDS),
        "order_month",
        "delay_bucket",
        "main_category",
    )
    base_totals = with_fields(base_totals, star, SLICER_FIELDS)
    selected = (
        base_totals.withColumn("filter_set", F.lit(SELECTED_FILTER_SET))
        if filter_sets is None
        else match_filter_sets(base_totals, filter_sets)
    )

    def build_stack_args(columns: tuple[str, ...]) -> str:
        group_key, sub_key, *_ = *columns, "NULL", "NULL"
        return f"'{'/'.join(columns) or 'all'}', string({group_key}), string({sub_key})"

    stack_expr = f"stack({len(VISUALS)}, {', '.join(map(build_stack_args, VISUALS))}) AS (visual, group_key, sub_key)"
    totals = roll_up_totals(
        selected.selectExpr("*", stack_expr).where(
            "visual != 'delay_bucket' OR late_orders > 0"
        ),
        *_KEYS,
    )
    share = percent(
        "total_orders",
        F.sum("total_orders").over(Window.partitionBy("filter_set", "visual")),
    )
    return _compare_carriers(
        totals.select(
            *_KEYS,
            *build_measure_columns(resolve_measures(VISUAL_MEASURES)),
            share.alias("order_share_pct"),
        )
    )


def _compare_carriers(visuals: DataFrame) -> DataFrame:
    is_carrier = F.expr("visual = 'carrier_name' AND group_key IS NOT NULL")
    cost, rate = (
        F.when(is_carrier, F.col(name))
        for name in ("avg_shipping_cost", "late_rate_pct")
    )
    peer_window = Window.partitionBy("filter_set", "visual")
    return visuals.withColumns(
        {
            "cost_above_median": to_stable_decimal(
                cost - F.median(cost).over(peer_window)
            )
            > 0,
            "late_above_median": rate > F.median(rate).over(peer_window),
            "is_best": rate == F.min(rate).over(peer_window),
            "is_worst": rate == F.max(rate).over(peer_window),
            "avg_carrier_late_rate": F.when(is_carrier, F.avg(rate).over(peer_window)),
        }
    )


def carrier_ranking(visuals: DataFrame) -> DataFrame:
    """Dense-rank named carriers by ascending late rate within each filter set of :func:`compute_page_visuals`."""
    rank = F.dense_rank().over(
        Window.partitionBy("filter_set").orderBy("late_rate_pct")
    )
    return visuals.where("is_best IS NOT NULL").select(
        "filter_set",
        F.col("group_key").alias("carrier_name"),
        "total_orders",
        "late_rate_pct",
        rank.alias("rank"),
    )


def late_rate_trend(visuals: DataFrame) -> DataFrame:
    """Compute the rolling three-month late rate within each filter set of :func:`compute_page_visuals`."""
    month = F.expr("int(left(group_key, 4)) * 12 + int(right(group_key, 2))")
    rolling_window = Window.partitionBy("filter_set").orderBy(month).rangeBetween(-2, 0)
    rolling_rate = percent(
        F.sum("late_orders").over(rolling_window),
        F.sum("total_orders").over(rolling_window),
    )
    return visuals.where("visual = 'order_year_month'").select(
        "filter_set",
        F.col("group_key").alias("year_month"),
        "late_rate_pct",
        rolling_rate.alias("late_rate_3m_pct"),
    )
