"""Division and rounding with deterministic results across clusters.

Rounded values use decimal arithmetic, so ties always round away from zero (HALF_UP). Division by
zero returns null.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from lanewise.domain import OUTLIER_Z_SCORE

ColumnOrName = Column | str

# Spark reduces the scale to 6 when dividing high-precision decimals. This dividend type keeps it at 14 or more.
DIVIDEND_TYPE = "decimal(38,16)"

# Add a floating-point tolerance so that a z-score exactly at the threshold is not flagged as an outlier.
OUTLIER_CUTOFF = OUTLIER_Z_SCORE + 1e-10


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def decimal_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, digits: int
) -> Column:
    """Divide two exact numeric values and return a decimal rounded to ``digits`` places."""
    return F.round(
        F.try_divide(as_column(numerator).cast(DIVIDEND_TYPE), denominator), digits
    )


def ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, digits: int | None = None
) -> Column:
    """Return the quotient as a double, rounded if ``digits`` is given."""
    if digits is None:
        return F.try_divide(as_column(numerator).cast("double"), denominator)
    return decimal_ratio(numerator, denominator, digits).cast("double")


def percent(
    part: ColumnOrName, total: ColumnOrName, digits: int | None = None
) -> Column:
    return ratio(as_column(part) * 100, total, digits)


def percent_change(
    current: ColumnOrName, previous: ColumnOrName, digits: int | None = None
) -> Column:
    return percent(as_column(current) - as_column(previous), previous, digits)


def to_double(value: ColumnOrName, digits: int | None = None) -> Column:
    """Cast an exact numeric value to double, rounding first if ``digits`` is given."""
    return (as_column(value) if digits is None else F.round(value, digits)).cast(
        "double"
    )


def or_zero(value: ColumnOrName) -> Column:
    return F.coalesce(value, F.lit(0))


def to_stable_decimal(value: Column) -> Column:
    """Cast a computed double to decimal to remove floating-point error before rounding or comparison."""
    return value.cast("decimal(38,10)")


def z_score(value: ColumnOrName, mean: Column, stddev: Column) -> Column:
    """Return the signed distance from the mean in standard deviations, or null if ``stddev`` is zero."""
    return F.try_divide(as_column(value).cast("double") - mean, stddev)


def is_outlier(score: ColumnOrName) -> Column:
    """Check whether the absolute z-score strictly exceeds the outlier threshold. Null scores return false."""
    return F.coalesce(F.abs(score) > OUTLIER_CUTOFF, F.lit(False))


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast all decimal columns to double, the type that reporting tools expect."""
    decimal_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: to_double(name) for name in decimal_columns})
