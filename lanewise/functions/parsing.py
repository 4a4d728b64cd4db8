"""Strict parsers for raw string columns. Unparseable values become null.

A valid number that overflows the target type raises an error instead of becoming null or 0.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Spark's casts are more lenient than the extract formats: they accept '2024-1-5', '1d' and 'NaN'.
_DATE = r"^(?!0000)\d{4}-\d\d-\d\d\z"
_UNSIGNED = r"(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+ *+\z"
_NUMBER = rf"^ *+[+-]?+{_UNSIGNED}"
_POSITIVE_NUMBER = rf"^ *+\+?+(?=[0.]*+[1-9]){_UNSIGNED}"
_SPACE = r"\p{IsWhite_Space}"
_BYTE_ORDER_MARK = "\ufeff"


def _cast_if_matches(name: str, pattern: str, dtype: str) -> Column:
    return F.expr(
        f"if(`{name}` RLIKE r'{pattern}', try_cast(`{name}` AS {dtype}), NULL)"
    )


def parse_date(name: str) -> Column:
    """Parse a string column as a date in strict ``yyyy-MM-dd`` format."""
    return _cast_if_matches(name, _DATE, "date")


def raise_out_of_range(name: str, dtype: str) -> Column:
    """Fail the query with an error identifying the column and the value that overflows ``dtype``."""
    return F.raise_error(
        F.concat(
            F.lit(f"{name} holds the number "),
            name,
            F.lit(f", which does not fit {dtype}"),
        )
    )


def parse_decimal(name: str, dtype: DecimalType) -> Column:
    """Parse a string column as ``dtype`` with no intermediate rounding."""
    ddl = dtype.simpleString()
    # The decimal cast cannot handle very large negative exponents, so detect those values with a double cast.
    parsed = F.expr(
        f"try_cast(if(abs(try_cast(`{name}` AS double)) < 1e-40, '0', `{name}`) AS {ddl})"
    )
    return F.when(
        F.col(name).rlike(_NUMBER), F.coalesce(parsed, raise_out_of_range(name, ddl))
    )


def parse_double(name: str, allow_infinite: bool = False) -> Column:
    """Parse a string column as a double. With ``allow_infinite``, overflow returns infinity instead of failing."""
    parsed = _cast_if_matches(name, _NUMBER, "double")
    if allow_infinite:
        return parsed
    is_overflow = F.expr(f"abs(try_cast(`{name}` AS double)) = double('inf')") & F.col(
        name
    ).rlike(_NUMBER)
    return F.when(is_overflow, raise_out_of_range(name, "double")).otherwise(parsed)


def is_positive_number(name: str) -> Column:
    """Check whether a string column contains a number greater than 0, regardless of magnitude."""
    return F.coalesce(F.col(name).rlike(_POSITIVE_NUMBER), F.lit(False))


def match_label(name: str, labels: Sequence[str]) -> Column:
    """Match a string column to a label, ignoring case and surrounding whitespace. Return null if none matches.

    Most values match exactly and skip regex evaluation.
    """
    exact_case = f"WHEN `{name}` IN ({', '.join(map(repr, labels))}) THEN `{name}`"
    regex_cases = [
        rf"WHEN `{name}` RLIKE r'^{_SPACE}*+(?i:{label}){_SPACE}*+\z' THEN '{label}'"
        for label in labels
    ]
    return F.expr(f"CASE {exact_case} {' '.join(regex_cases)} END")


def standardize_label(name: str, labels: Sequence[str]) -> Column:
    """Apply :func:`match_label`, defaulting to the first label for unknown values."""
    return F.coalesce(match_label(name, labels), F.lit(labels[0]))


def snake_case(header: str) -> str:
    """Normalize a column header to snake case: ``' Order-ID '`` becomes ``'order_id'``."""
    return re.sub(r"[\s-]+", "_", header.removeprefix(_BYTE_ORDER_MARK).strip()).lower()


def snake_case_column(header: Column) -> Column:
    """Apply :func:`snake_case` normalization to a column of headers, e.g. when reading many files at once."""
    trimmed = F.regexp_replace(
        header, rf"^{_BYTE_ORDER_MARK}?{_SPACE}*|{_SPACE}+\z", ""
    )
    return F.lower(F.regexp_replace(trimmed, rf"[{_SPACE}-]+", "_"))


def strip_byte_order_mark(text: Column) -> Column:
    return F.regexp_replace(text, f"^{_BYTE_ORDER_MARK}", "")
