"""Open and overdue orders at the end of each day."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lanewise.functions.arithmetic import cast_decimals_to_double
from lanewise.measures.fields import Filters
from lanewise.measures.selection import open_filtered_star
from lanewise.plans.dimensions import get_calendar_range
from lanewise.schemas import MONEY

_BACKLOG_MEASURES = ("open_orders", "overdue_orders", "overdue_value")


def _build_backlog_delta(
    event_date: Column, open_delta: int, overdue_delta: Column
) -> Column:
    """Build a struct of the backlog changes caused by one order event, effective from ``event_date``."""
    return F.struct(
        event_date.alias("day"),
        F.lit(open_delta).alias("open_orders"),
        overdue_delta.alias("overdue_orders"),
        (overdue_delta * F.col("order_value")).cast(MONEY).alias("overdue_value"),
    )


def compute_daily_backlog(
    orders_df: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Compute each warehouse's backlog for every day with open orders from ``start_date`` through ``end_date``.

    An order is open from its order date through the day before delivery, and overdue while open on
    or after its expected delivery date. Each order produces three events regardless of how long it
    stays open. Their running totals are then forward-filled over the days between events.
    """
    order_date = F.col("order_date")
    delivery_date = F.col("actual_delivery_date")
    is_late = F.col("is_late")
    events = F.array(
        _build_backlog_delta(order_date, 1, F.lit(0)),
        _build_backlog_delta(
            F.greatest(order_date, "expected_delivery_date"), 0, is_late
        ),
        _build_backlog_delta(delivery_date, -1, -is_late),
    )
    deltas_df = (
        orders_df.where(delivery_date > order_date)
        .select("warehouse_id", F.inline(events))
        .groupBy("warehouse_id", F.greatest("day", F.lit(start_date)).alias("since"))
        .agg(*[F.sum(measure).alias(measure) for measure in _BACKLOG_MEASURES])
        .where(F.col("since") <= end_date)
    )
    warehouse_window = Window.partitionBy("warehouse_id").orderBy("since")
    running_totals_df = deltas_df.withColumns(
        {
            **{
                measure: F.sum(measure).over(warehouse_window)
                for measure in _BACKLOG_MEASURES
            },
            "until": F.coalesce(
                F.date_sub(F.lead("since").over(warehouse_window), 1), F.lit(end_date)
            ),
        }
    )
    backlog_date = F.explode(F.sequence("since", "until")).alias("backlog_date")
    return cast_decimals_to_double(
        running_totals_df.where("open_orders > 0").select(
            "warehouse_id", backlog_date, *_BACKLOG_MEASURES
        )
    )


def daily_order_backlog(
    spark: SparkSession, data_dir: str, filters: Filters | None = None
) -> DataFrame:
    """Report the daily order backlog per warehouse over the calendar range."""
    return compute_daily_backlog(
        open_filtered_star(spark, data_dir, filters).orders(),
        *get_calendar_range(spark)
    )
