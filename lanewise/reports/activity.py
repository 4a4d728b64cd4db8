"""Daily order counts over the date dimension."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.measures.fields import Filters
from lanewise.measures.selection import open_filtered_star

# The three roles of the date dimension: maps each count to the date column it is grouped by.
DATE_ROLES = {
    "orders_placed": "order_date",
    "orders_due": "expected_delivery_date",
    "orders_delivered": "actual_delivery_date",
}


def compute_daily_activity(orders_df: DataFrame, calendar_df: DataFrame) -> DataFrame:
    """Count the orders placed, due and delivered on every calendar date, in a single pass."""
    counts_df = (
        orders_df.unpivot([], list(DATE_ROLES.values()), "role", "date")
        .groupBy("date")
        .agg(
            *[
                F.count_if(F.col("role") == role).alias(name)
                for name, role in DATE_ROLES.items()
            ]
        )
    )
    return (
        calendar_df.join(counts_df, "date", "left")
        .select(*calendar_df.columns, *DATE_ROLES)
        .fillna(0, list(DATE_ROLES))
    )


def date_dimension_activity(
    spark: SparkSession, data_dir: str, filters: Filters | None = None
) -> DataFrame:
    """Report daily counts of orders placed, due and delivered."""
    star = open_filtered_star(spark, data_dir, filters)
    return compute_daily_activity(star.orders(), star.calendar())
