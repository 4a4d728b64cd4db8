"""Order line cleaning and per-order aggregation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.functions.arithmetic import decimal_ratio
from lanewise.functions.parsing import (
    is_positive_number,
    raise_out_of_range,
    parse_decimal,
    parse_double,
)
from lanewise.operators.combine import join_skewed_lookup
from lanewise.operators.dedupe import first_per_key
from lanewise.schemas import (
    DISCOUNT,
    FACT_ORDERS,
    LINE_DECIMAL,
    LINE_TOTAL,
    ORDER_LINES,
    RAW_TABLES,
)
from lanewise.sources.raw import require_columns

_SCALE = LINE_DECIMAL.scale
_SCALE_FACTOR = 10**_SCALE
# These types fit typical values and are narrow enough for Spark to multiply all three without rounding.
_NARROW_TYPES = {
    "quantity": "decimal(13,4)",
    "unit_price": "decimal(13,4)",
    "discount": "decimal(7,6)",
}


def distinct_lines(raw_lines: DataFrame) -> DataFrame:
    """Deduplicate raw lines by ``order_line_id``, keeping the first row even if it is invalid."""
    require_columns(
        raw_lines.columns, RAW_TABLES["raw_order_lines"].names, "raw_order_lines"
    )
    return first_per_key(raw_lines, ["order_line_id"])


def is_valid_line() -> Column:
    """Return whether a raw line has non-null ids and a positive quantity and unit price."""
    has_ids = F.expr(
        "order_line_id IS NOT NULL AND order_id IS NOT NULL AND product_id IS NOT NULL"
    )
    return has_ids & is_positive_number("quantity") & is_positive_number("unit_price")


def _parse_positive_decimal(col_name: str) -> Column:
    """Parse a positive number as a decimal, raising an error if it would round to 0."""
    rounds_to_zero = F.col(col_name).try_cast("double") <= 0.5 / _SCALE_FACTOR
    return F.when(
        rounds_to_zero, raise_out_of_range(col_name, LINE_DECIMAL.simpleString())
    ).otherwise(parse_decimal(col_name, LINE_DECIMAL))


def _multiply_wide_decimals(numbers: Column) -> Column:
    """Compute ``quantity * price * (1 - discount)`` from an array of the three values, rounding once to cents.

    Spark would round every intermediate product of decimals this wide. To avoid that, use long
    multiplication on integers, treating each operand's integer and fractional parts as separate limbs.
    """

    def to_integral(value: Column) -> Column:
        return value.cast("decimal(38,0)")

    def carry(value: Column, base: int = _SCALE_FACTOR) -> Column:
        return to_integral((value - value % base) / base)

    def split_decimal(number: Column) -> tuple[Column, Column]:
        return to_integral(F.floor(number)), to_integral(
            (number % 1).cast(DISCOUNT) * _SCALE_FACTOR
        )

    (quantity_int, quantity_frac), (price_int, price_frac) = split_decimal(
        numbers[0]
    ), split_decimal(numbers[1])
    net_factor = _SCALE_FACTOR - to_integral(numbers[2].cast(DISCOUNT) * _SCALE_FACTOR)
    low = quantity_frac * price_frac
    middle = quantity_int * price_frac + quantity_frac * price_int + carry(low)
    high = F.try_multiply(quantity_int * price_int + carry(middle), net_factor)
    scaled_total = F.try_add(
        high,
        carry(
            to_integral(middle % _SCALE_FACTOR) * net_factor
            + carry(to_integral(low % _SCALE_FACTOR) * net_factor)
        ),
    )
    line_total = F.concat(scaled_total.cast("string"), F.lit(f"e-{_SCALE}")).try_cast(
        LINE_TOTAL
    )
    error_message = F.format_string(
        f"The total of line %s does not fit {LINE_TOTAL.simpleString()}",
        "order_line_id",
    )
    return F.coalesce(line_total, F.raise_error(error_message))


def _compute_line_total() -> Column:
    """Compute the exact line total from the parsed quantity, price and discount, rounded to cents.

    Only values that do not fit the narrow types need long multiplication. Wrapping it in a lambda
    excludes it from codegen, where it would make the generated code too large to compile efficiently.
    """
    quantity, price, discount = (
        f"try_cast({name} AS {dtype})" for name, dtype in _NARROW_TYPES.items()
    )
    fits_narrow_types = F.expr(
        f"quantity <=> {quantity} AND unit_price <=> {price} AND discount <=> {discount}"
    )
    narrow_total = F.expr(f"{quantity} * {price} * (1BD - {discount})").cast(LINE_TOTAL)
    return F.when(fits_narrow_types, narrow_total).otherwise(
        F.transform(F.array(F.array(*_NARROW_TYPES)), _multiply_wide_decimals)[0]
    )


def with_line_amounts(lines: DataFrame, is_valid: Column | None = None) -> DataFrame:
    """Parse the numeric columns of valid raw lines, clamp the discount to [0, 1] and recompute the line total.

    If ``lines`` may contain invalid rows, pass an ``is_valid`` condition; rows that fail it get null amounts.
    """
    discount_rate = F.coalesce(
        parse_double("discount", allow_infinite=True), F.lit(0.0)
    )
    clamped_discount = F.when(discount_rate <= 0, 0).when(
        F.col("discount").try_cast("double") > 1, 1
    )
    discount = F.least(
        clamped_discount.otherwise(parse_decimal("discount", DISCOUNT)), F.lit(1)
    ).cast(DISCOUNT)
    numeric_cols = {
        "quantity": _parse_positive_decimal("quantity"),
        "unit_price": _parse_positive_decimal("unit_price"),
        "discount": discount,
    }
    if is_valid is not None:
        numeric_cols = {
            name: F.when(is_valid, column) for name, column in numeric_cols.items()
        }
    return lines.withColumns(numeric_cols).withColumn(
        "line_total", _compute_line_total()
    )


def get_valid_lines(raw_lines: DataFrame) -> DataFrame:
    """Return cleaned lines, including orphans, for plans that join them to orders downstream."""
    return with_line_amounts(
        distinct_lines(raw_lines).where(is_valid_line())
    ).selectExpr(*ORDER_LINES.names)


def clean(raw_lines: DataFrame, clean_orders: DataFrame) -> DataFrame:
    """Return the deduplicated, valid lines that belong to a clean order."""
    lines = join_skewed_lookup(
        distinct_lines(raw_lines).where(is_valid_line()),
        clean_orders.select("order_id"),
        "order_id",
        "semi",
    )
    return with_line_amounts(lines).selectExpr(*ORDER_LINES.names)


def aggregate_lines_by_order(lines: DataFrame) -> DataFrame:
    """Aggregate lines per order for the fact table. The main product comes from the line with the highest total."""

    def decimal_mean(input_col: str, output_col: str) -> Column:
        dtype = FACT_ORDERS[output_col].dataType
        return (
            decimal_ratio(F.sum(input_col), F.count("*"), dtype.scale)
            .cast(dtype)
            .alias(output_col)
        )

    return lines.groupBy("order_id").agg(
        F.expr(
            "min_by(product_id, struct(-line_total, order_line_id)) AS main_product_id"
        ),
        F.expr("bigint(sum(quantity)) AS total_items"),
        F.expr("count(*) AS total_lines"),
        decimal_mean("unit_price", "avg_unit_price"),
        decimal_mean("discount", "avg_discount"),
        F.expr("sum(line_total) AS lines_total_value"),
    )
