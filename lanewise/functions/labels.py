"""Map numeric values to categories, colours and display labels for reports."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from lanewise.domain import (
    DELAY_BUCKETS,
    GRADES,
    LATE_RATE_ALERTS,
    ON_TIME_STATUS_COLORS,
)
from lanewise.functions.arithmetic import (
    ColumnOrName,
    as_column,
    decimal_ratio,
    to_stable_decimal,
)


def _build_delay_case_sql(results: list[str]) -> str:
    branches = [
        f"WHEN delay_days <= {limit} THEN {result}"
        for (_, limit), result in zip(DELAY_BUCKETS[:-1], results)
    ]
    return f"CASE {' '.join(branches)} ELSE {results[-1]} END"


# Defined as SQL strings rather than Columns because catalog views reuse these expressions.
DELAY_BUCKET_SQL = _build_delay_case_sql([f"'{label}'" for label, _ in DELAY_BUCKETS])
DELAY_BUCKET_ORDER_SQL = _build_delay_case_sql(
    [str(position) for position in range(len(DELAY_BUCKETS))]
)


def first_match(cases: Iterable[tuple[Column, str]]) -> Column:
    """Return the label of the first matching condition, or null if none matches."""
    return F.coalesce(*[F.when(condition, label) for condition, label in cases])


def late_rate_status(late_rate: Column) -> Column:
    return first_match(
        (late_rate >= threshold, status) for threshold, status, _ in LATE_RATE_ALERTS
    )


def late_rate_color(late_rate: Column) -> Column:
    return first_match(
        (late_rate >= threshold, color) for threshold, _, color in LATE_RATE_ALERTS
    )


def on_time_light(on_time_rate: Column) -> Column:
    return first_match(
        (on_time_rate >= threshold, color) for threshold, color in ON_TIME_STATUS_COLORS
    )


def grade(value: Column, thresholds: tuple[float, float, float]) -> Column:
    """Return the benchmark grade of a KPI. Descending thresholds mean that higher values are better."""
    value = to_stable_decimal(value)
    excellent, good, acceptable = thresholds
    if excellent > acceptable:
        conditions = (
            value > excellent,
            value >= good,
            value >= acceptable,
            value < acceptable,
        )
    else:
        conditions = (
            value < excellent,
            value < good,
            value <= acceptable,
            value > acceptable,
        )
    return first_match(zip(conditions, GRADES))


def format_compact_euros(value: ColumnOrName) -> Column:
    """Format an exact amount for a KPI card: ``12 €``, ``12.0K €`` or ``1234.5M €``."""
    value = as_column(value)

    def format_scaled(divisor: int, digits: int, suffix: str) -> Column:
        return F.concat(
            decimal_ratio(value, F.lit(divisor), digits).cast("string"), F.lit(suffix)
        )

    return (
        F.when(value >= 1_000_000, format_scaled(1_000_000, 1, "M €"))
        .when(value >= 1_000, format_scaled(1_000, 1, "K €"))
        .otherwise(format_scaled(1, 0, " €"))
    )
