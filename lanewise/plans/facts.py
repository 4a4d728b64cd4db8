"""The order-grain fact table and the denormalized analysis table."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.domain import HIGH_VALUE_QUANTILE
from lanewise.functions.arithmetic import decimal_ratio, or_zero
from lanewise.functions.dates import date_key, year_month
from lanewise.functions.labels import DELAY_BUCKET_SQL
from lanewise.operators.combine import join_skewed_lookup
from lanewise.operators.quantiles import count_values, compute_exact_quantiles
from lanewise.operators.totals import aggregate_totals
from lanewise.plans.order_lines import aggregate_lines_by_order
from lanewise.schemas import ANALYTICS, COST_RATIO, FACT_ORDERS
from lanewise.sources.scratch import materialize

REPORT_GROUP_COLUMNS = (
    "order_year",
    "order_quarter",
    "order_month",
    "order_year_month",
    "carrier_id",
    "warehouse_id",
    "region",
    "country",
    "order_status",
    "priority_level",
)


def delay_days() -> Column:
    """Return the days from expected to actual delivery: negative if early, 0 if either date is null."""
    return or_zero(F.datediff("actual_delivery_date", "expected_delivery_date"))


def is_late() -> Column:
    """Return 1 if the order was delivered after its expected date, regardless of status, and 0 otherwise."""
    return (delay_days() > 0).cast("int")


def build_order_date_columns() -> dict[str, Column]:
    """Build the fact columns derived from ``order_date``."""
    return {
        "order_date_key": date_key("order_date"),
        "order_year": F.year("order_date"),
        "order_month": F.month("order_date"),
        "order_quarter": F.quarter("order_date"),
        "order_year_month": year_month("order_date"),
    }


def build_order_facts(
    clean_orders: DataFrame, lines: DataFrame | None = None
) -> DataFrame:
    """Build one fact row per clean order, with every fact column that can be derived from the inputs.

    Line totals are omitted if ``lines`` is not given, and the cost ratio if ``shipping_cost`` is absent.
    """
    derived_cols = {
        **build_order_date_columns(),
        "expected_date_key": date_key("expected_delivery_date"),
        "actual_date_key": date_key("actual_delivery_date"),
        "delay_days": delay_days(),
        "is_late": is_late(),
        "lead_time_days": or_zero(F.datediff("actual_delivery_date", "order_date")),
    }
    if "shipping_cost" in clean_orders.columns:
        derived_cols["shipping_cost_ratio"] = decimal_ratio(
            "shipping_cost", "order_value", 4
        ).cast(COST_RATIO)
    if lines is not None:
        clean_orders = clean_orders.join(
            aggregate_lines_by_order(lines), "order_id", "left"
        )
    fact_orders = clean_orders.withColumns(derived_cols)
    available_cols = set(fact_orders.columns)
    return fact_orders.selectExpr(
        *[name for name in FACT_ORDERS.names if name in available_cols]
    )


def shared_totals(fact_orders: DataFrame) -> DataFrame:
    """Pre-aggregate and materialize the facts by the common grouping columns, for jobs that run many reports.

    The result size depends on the number of months, carriers and warehouses, not on the number of orders.
    """
    return materialize(
        aggregate_totals(fact_orders, *REPORT_GROUP_COLUMNS), "shared-totals"
    )


def with_main_category(fact_orders: DataFrame, products: DataFrame) -> DataFrame:
    """Add the category and subcategory of each order's main product, or nulls if the product is unknown."""
    categories = products.selectExpr(
        "product_id AS main_product_id",
        "category AS main_category",
        "subcategory AS main_subcategory",
    )
    return join_skewed_lookup(fact_orders, categories, "main_product_id")


def compute_high_value_threshold(orders: DataFrame) -> Decimal | None:
    """Compute the threshold for high-value orders: the exact upper quartile of ``order_value``."""
    counts = materialize(count_values(orders, "order_value"), "value-counts")
    return compute_exact_quantiles(counts, {"value": HIGH_VALUE_QUANTILE}).first().value


def build_flat_analysis_table(
    fact_orders: DataFrame,
    carriers: DataFrame,
    warehouses: DataFrame,
    products: DataFrame,
    high_value_threshold: Decimal | None,
) -> DataFrame:
    """Denormalize the facts with carrier, warehouse and product attributes, and add flags and the delay bucket."""
    warehouse_lookup = warehouses.withColumnsRenamed(
        {"region": "warehouse_region", "country": "warehouse_country"}
    )
    return (
        with_main_category(
            join_skewed_lookup(
                join_skewed_lookup(fact_orders, carriers, "carrier_id"),
                warehouse_lookup,
                "warehouse_id",
            ),
            products,
        )
        .withColumns(
            {
                "is_on_time": 1 - F.col("is_late"),
                "is_critical": (F.col("priority_level") == "Critical").cast("int"),
                "is_high_value": (F.col("order_value") >= high_value_threshold).cast(
                    "int"
                ),
                "delay_bucket": F.expr(DELAY_BUCKET_SQL),
            }
        )
        .selectExpr(*ANALYTICS.names)
    )
