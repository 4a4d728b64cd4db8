"""Date expressions that are independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from lanewise.functions.arithmetic import ColumnOrName, as_column

_SECONDS_PER_DAY = 86_400


def date_key(date_col: str) -> Column:
    """Convert a date column to an integer key in ``yyyyMMdd`` format."""
    return F.expr(
        f"year({date_col}) * 10000 + month({date_col}) * 100 + day({date_col})"
    )


def year_month(date_col: str) -> Column:
    """Format a date column as year and month, e.g. ``2023-04``."""
    return F.expr(f"left(string({date_col}), 7)")


def year_quarter(date_col: str) -> Column:
    """Format a date column as year and quarter, e.g. ``2023-Q2``."""
    return F.expr(f"year({date_col}) || '-Q' || quarter({date_col})")


def month_number() -> Column:
    """Return a fact row's ``month`` index since year 0, so that range windows account for missing months."""
    return F.expr("order_year * 12 + order_month - 1 AS month")


def month_number_of(day: date) -> int:
    """Return the :func:`month_number` index of a Python date."""
    return day.year * 12 + day.month - 1


def month_label(month_index: ColumnOrName) -> Column:
    """Format a :func:`month_number` index as year and month, e.g. ``2023-04``."""
    month_index = as_column(month_index)
    return F.format_string("%04d-%02d", F.floor(month_index / 12), month_index % 12 + 1)


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def week_start(date_col: Column) -> Column:
    return F.date_sub(date_col, F.weekday(date_col))
