"""Fields available for filtering and grouping reports, and filter predicates over them.

A filter maps a field to a single value or a list of allowed values, where ``None`` matches nulls.
``date_from`` and ``date_to`` are inclusive bounds on the order date. Filters are combined with AND.
"""

import operator
from collections.abc import Collection, Iterable, Mapping
from functools import reduce
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.errors import UnknownNameError
from lanewise.functions.labels import DELAY_BUCKET_SQL
from lanewise.operators.combine import join_skewed_lookup
from lanewise.plans.dimensions import build_calendar_columns
from lanewise.plans.star import Star
from lanewise.schemas import DIM_DATE, PRIMARY_KEYS

Filters = Mapping[str, Any]


class DimensionRole(NamedTuple):
    """A dimension's join key in the fact table and its mapping of report fields to dimension columns."""

    key: str
    columns: Mapping[str, str]

    @property
    def fields(self) -> tuple[str, ...]:
        return (self.key, *self.columns)


DIMENSION_ROLES = {
    "dim_carrier": DimensionRole(
        "carrier_id",
        {
            "carrier_name": "carrier_name",
            "carrier_type": "carrier_type",
            "service_level": "service_level",
        },
    ),
    "dim_warehouse": DimensionRole(
        "warehouse_id",
        {
            "warehouse_name": "warehouse_name",
            "warehouse_city": "city",
            "warehouse_region": "region",
            "warehouse_country": "country",
        },
    ),
    "dim_customer": DimensionRole(
        "customer_id",
        {
            "customer_segment": "customer_segment",
            "industry": "industry",
            "customer_country": "country",
            "customer_region": "region",
        },
    ),
    "dim_product": DimensionRole(
        "main_product_id",
        {
            "main_product_name": "product_name",
            "main_category": "category",
            "main_subcategory": "subcategory",
        },
    ),
}

DATE_FIELDS = tuple(DIM_DATE.names)
MONTH_FIELDS = (
    "year",
    "quarter",
    "month",
    "month_name",
    "month_abbr",
    "year_month",
    "year_quarter",
)
DATE_BOUND_OPERATORS = {"date_from": operator.ge, "date_to": operator.le}

# Maps each field to its source column in the fact table. Date fields at month grain or coarser are derived
# from the month partition column, so filters on them benefit from partition pruning.
FIELD_SOURCES = {
    **{
        name: name
        for name in ("region", "country", "order_status", "priority_level", "is_late")
    },
    "delay_bucket": "delay_days",
    **dict.fromkeys(DATE_FIELDS, "order_date"),
    **dict.fromkeys(MONTH_FIELDS, "order_year_month"),
    **{field: role.key for role in DIMENSION_ROLES.values() for field in role.fields},
}

SAVED_VIEWS: Mapping[str, Filters] = {
    "all": {},
    "europe_only": {"region": "Europe"},
    "critical_late": {"priority_level": "Critical", "is_late": 1},
    "year_2024": {"year": 2024},
}


def filtered_field(name: str) -> str:
    """Return the field that the named filter applies to."""
    return "date" if name in DATE_BOUND_OPERATORS else name


def get_source_columns(fields: Iterable[str]) -> list[str]:
    """Return the distinct fact columns that the fields are derived from."""
    try:
        return list(dict.fromkeys(FIELD_SOURCES[field] for field in fields))
    except KeyError as error:
        raise UnknownNameError("field", error.args[0], FIELD_SOURCES) from None


def with_fields(df: DataFrame, star: Star, fields: Collection[str]) -> DataFrame:
    """Add fields to orders or order totals, joining only the required dimensions."""
    source_columns = get_source_columns(fields)
    for source in {"order_date", "order_year_month"}.intersection(source_columns):
        calendar_columns = build_calendar_columns("_day")
        date_columns = {
            field: calendar_columns[field]
            for field in fields
            if FIELD_SOURCES[field] == source
        }
        df = (
            df.withColumn("_day", F.col(source).cast("date"))
            .withColumns(date_columns)
            .drop("_day")
        )
    if "delay_bucket" in fields:
        df = df.withColumn("delay_bucket", F.expr(DELAY_BUCKET_SQL))
    for table, role in DIMENSION_ROLES.items():
        select_exprs = [
            f"{column} AS {field}"
            for field, column in role.columns.items()
            if field in fields
        ]
        if select_exprs:
            dimension_df = star.dimension(table).selectExpr(
                f"{PRIMARY_KEYS[table]} AS {role.key}", *select_exprs
            )
            df = join_skewed_lookup(df, dimension_df, role.key)
    return df


def passes(filters: Filters) -> Column:
    """Build a predicate that combines all filters with AND. The filtered fields must be present as columns."""
    return reduce(
        operator.and_,
        (_build_filter_condition(name, value) for name, value in filters.items()),
        F.lit(True),
    )


def _build_filter_condition(name: str, filter_value: Any) -> Column:
    column = F.col(filtered_field(name))
    if name in DATE_BOUND_OPERATORS:
        return DATE_BOUND_OPERATORS[name](column, F.lit(filter_value).cast("date"))
    allowed_values = (
        list(filter_value)
        if isinstance(filter_value, list | tuple | set | frozenset)
        else [filter_value]
    )
    condition = column.isin([value for value in allowed_values if value is not None])
    return condition | column.isNull() if None in allowed_values else condition
