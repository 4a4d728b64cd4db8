"""Percent-of-total and ranking helpers for reports.

These windows are unpartitioned, so all rows go to a single task. Use them on aggregated DataFrames
(one row per carrier, warehouse, region or month), never on order-level data. :func:`take_top_n` is
safe on DataFrames of any size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lanewise.functions.arithmetic import ColumnOrName, percent


def global_window() -> WindowSpec:
    return Window.partitionBy()


def percent_of_total(value: ColumnOrName, digits: int | None = None) -> Column:
    """Return each row's value as a percentage of the column total."""
    return percent(value, F.sum(value).over(global_window()), digits)


def mean_rank(order: Column) -> Column:
    """Rank rows, giving ties the mean of their positions rounded down, e.g. 2, 2, 2, 4."""
    window = global_window().orderBy(order)
    min_rank = F.rank().over(window)
    max_rank = F.count("*").over(window)
    return ((min_rank + max_rank) / 2).cast("int")


def take_top_n(df: DataFrame, n: int, order: Sequence[ColumnOrName]) -> DataFrame:
    """Return the first ``n`` rows, numbered from 1 in a leading ``place`` column. ``order`` must be a total order."""
    row_number = F.row_number().over(global_window().orderBy(*order))
    return df.orderBy(*order).limit(n).select(row_number.alias("place"), "*")
