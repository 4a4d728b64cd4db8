"""Dashboard cards for saved filters, with drill-through to order details."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.functions.arithmetic import cast_decimals_to_double
from lanewise.measures.context import summarize
from lanewise.measures.definitions import MEASURES
from lanewise.measures.evaluation import (
    evaluate_views,
    build_measure_columns,
    resolve_measures,
    aggregate_base_totals,
)
from lanewise.measures.fields import SAVED_VIEWS, Filters, with_fields
from lanewise.measures.saved_filters import (
    SELECTED_FILTER_SET,
    SLICER_FIELDS,
    match_filter_sets,
    read_filter_sets,
)
from lanewise.measures.selection import FilteredStar, open_filtered_star
from lanewise.plans.star import Star, open_star

EXECUTIVE_CARDS = {
    **resolve_measures(
        ["total_orders", "late_orders", "total_revenue", "on_time_rate_pct"]
    ),
    "shipping_ratio_pct": MEASURES["shipping_cost_ratio_pct"],
    **resolve_measures(
        ["avg_lead_time_days", "on_time_light", "late_alert", "revenue_text"]
    ),
    **resolve_measures(["selected_carrier", "selected_warehouse", "selected_region"]),
}

ALERT_CARDS = (
    "total_orders",
    "critical_late_orders",
    "late_revenue",
    "late_rate_pct",
    "max_delay_days",
    "avg_delay_when_late",
    "late_rate_status",
)

DETAIL_COLUMNS = (
    "order_id",
    "order_date",
    "country",
    "region",
    "carrier_name",
    "warehouse_name",
    "priority_level",
    "delay_days",
    "order_value",
    "order_status",
)


def executive_cards(star: Star, sets: DataFrame) -> DataFrame:
    """Compute the executive cards for every saved filter set, including sets that match no orders."""
    cells_df = aggregate_base_totals(star, EXECUTIVE_CARDS.values(), (), SLICER_FIELDS)
    totals_df = summarize(match_filter_sets(cells_df, sets), ["filter_set"])
    return (
        sets.select("filter_set")
        .join(totals_df, "filter_set", "left")
        .select("filter_set", *build_measure_columns(EXECUTIVE_CARDS))
    )


def dashboard_cards_by_filter(
    spark: SparkSession, data_dir: str, filters_dir: str | None = None
) -> DataFrame:
    """Return the first page's header cards for each saved filter set. ``filters_dir`` defaults to ``data_dir``."""
    return executive_cards(
        open_star(spark, data_dir), read_filter_sets(spark, filters_dir or data_dir)
    )


def alert_cards(star: Star) -> DataFrame:
    """Compute the delay alert cards, both unfiltered and for each predefined view."""
    return evaluate_views(star, ALERT_CARDS, SAVED_VIEWS)


def saved_view_alerts(
    spark: SparkSession, data_dir: str, filters: Filters | None = None
) -> DataFrame:
    """Return the alert cards for each predefined view, with optional additional filters."""
    return alert_cards(open_filtered_star(spark, data_dir, filters))


def order_details(star: Star, filters: Filters) -> DataFrame:
    """Return the orders that match the filters, with their carrier and warehouse names."""
    orders_df = with_fields(
        FilteredStar(star, filters).orders(), star, ["carrier_name", "warehouse_name"]
    )
    return cast_decimals_to_double(orders_df.select(*DETAIL_COLUMNS))


def order_details_by_filter(
    spark: SparkSession,
    data_dir: str,
    filters: Filters | None = None,
    filters_dir: str | None = None,
) -> DataFrame:
    """Return order details for ``filters``, or for every saved filter set if ``filters`` is ``None``."""
    star = open_star(spark, data_dir)
    if filters is not None:
        return order_details(star, filters).select(
            F.lit(SELECTED_FILTER_SET).alias("filter_set"), "*"
        )
    filter_sets_df = read_filter_sets(spark, filters_dir or data_dir)
    matched_df = match_filter_sets(
        with_fields(star.orders(), star, SLICER_FIELDS), filter_sets_df
    )
    return cast_decimals_to_double(matched_df.select("filter_set", *DETAIL_COLUMNS))


def critical_late_order_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all late orders with critical priority for individual follow-up."""
    return order_details(open_star(spark, data_dir), SAVED_VIEWS["critical_late"])
