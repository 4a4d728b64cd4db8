"""SQL views over the star schema.

Views are defined as Spark SQL strings so they can be stored in a catalog. Tables are referenced through
placeholders such as ``{fact_orders}``, substituted with table names or, via ``spark.sql``, with DataFrames.
"""

from dataclasses import dataclass
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from lanewise.functions.arithmetic import DIVIDEND_TYPE
from lanewise.functions.labels import DELAY_BUCKET_ORDER_SQL, DELAY_BUCKET_SQL
from lanewise.operators.combine import union_by_name
from lanewise.operators.totals import roll_up_totals, build_totals_sql
from lanewise.plans.facts import shared_totals
from lanewise.plans.star import Star, open_star
from lanewise.schemas import DIMENSIONS, FACT_ORDERS, STAR_TABLES


def _build_ratio_sql(numerator: str, denominator: str) -> str:
    return f"double(round(try_divide(cast({numerator} AS {DIVIDEND_TYPE}), {denominator}), 2))"


# Measures exposed by every KPI view, as SQL expressions over the per-group totals.
VIEW_MEASURES = {
    "total_orders": "coalesce(t.total_orders, 0)",
    "total_delivered": "coalesce(t.delivered_orders, 0)",
    "late_orders": "coalesce(t.late_orders, 0)",
    "total_revenue": "double(t.revenue)",
    "total_shipping_cost": "double(round(t.cost, 2))",
    "total_items": "t.items",
    "avg_order_value": _build_ratio_sql("t.revenue", "t.total_orders"),
    "avg_shipping_cost": _build_ratio_sql("t.cost", "t.total_orders"),
    "avg_lead_time_days": _build_ratio_sql("t.lead_time_sum", "t.total_orders"),
    "avg_delay_days": _build_ratio_sql("t.delay_sum", "t.total_orders"),
    "avg_delay_when_late": _build_ratio_sql("t.late_delay_sum", "t.late_orders"),
    "late_rate_pct": _build_ratio_sql("100 * t.late_orders", "t.total_orders"),
    "on_time_rate_pct": _build_ratio_sql(
        "100 * (t.total_orders - t.late_orders)", "t.total_orders"
    ),
    "share_pct": _build_ratio_sql(
        "100 * t.total_orders", "sum(t.total_orders) OVER ()"
    ),
    "revenue_share_pct": _build_ratio_sql("100 * t.revenue", "sum(t.revenue) OVER ()"),
}

# Aliases used for three of these measures in the exported headline KPIs. Views expose both names.
MEASURE_ALIASES = {
    "late_orders_count": "late_orders",
    "avg_delay_when_late_days": "avg_delay_when_late",
    "total_items_shipped": "total_items",
}


@dataclass(frozen=True)
class KpiView:
    """Definition of a view with one row per group of orders, including groups with null or unmatched keys.

    Rows are sorted by ``ranking``, then by ``keys``.
    """

    keys: tuple[str, ...] = ()
    implied_keys: tuple[str, ...] = ()
    dimension: str | None = None
    ranking: tuple[str, ...] = ()

    @property
    def grouping(self) -> list[str]:
        return [*self.implied_keys, *self.keys]

    @property
    def attributes(self) -> list[str]:
        return STAR_TABLES[self.dimension].names[1:] if self.dimension else []

    def over_totals(self, totals_relation: str) -> str:
        """Build the view's SQL over a relation containing the per-group totals."""
        measures = VIEW_MEASURES | {
            alias: VIEW_MEASURES[measure] for alias, measure in MEASURE_ALIASES.items()
        }
        columns = [
            *self.grouping,
            *self.attributes,
            *[f"{expr} AS {name}" for name, expr in measures.items()],
        ]
        join_clause = (
            f"LEFT JOIN {{{self.dimension}}} USING ({self.keys[0]})"
            if self.dimension
            else ""
        )
        order_by_clause = (
            f"ORDER BY {', '.join(self.ranking + self.keys)}" if self.keys else ""
        )
        return f"SELECT {', '.join(columns)} FROM {totals_relation} AS t {join_clause} {order_by_clause}"

    def over_fact(self) -> str:
        return self.over_totals(
            f"(SELECT {', '.join(self.grouping + build_totals_sql(FACT_ORDERS.names))} FROM {{fact_orders}} GROUP BY ALL)"
        )


KPI_VIEWS = {
    "v_kpi_global": KpiView(),
    "v_kpi_by_carrier": KpiView(
        ("carrier_id",), dimension="dim_carrier", ranking=("late_rate_pct",)
    ),
    "v_kpi_by_warehouse": KpiView(
        ("warehouse_id",), dimension="dim_warehouse", ranking=("total_orders DESC",)
    ),
    "v_kpi_by_region": KpiView(("region", "country"), ranking=("total_orders DESC",)),
    "v_kpi_monthly": KpiView(
        ("order_year_month",), implied_keys=("order_year", "order_month")
    ),
    "v_kpi_by_priority": KpiView(("priority_level",)),
}

DELAY_VIEW_NAME = "v_delay_distribution"

DELAY_DISTRIBUTION_SQL = f"""
WITH buckets AS (
    SELECT {DELAY_BUCKET_SQL} AS delay_bucket, {DELAY_BUCKET_ORDER_SQL} AS bucket_order, count(*) AS order_count
    FROM {{fact_orders}}
    WHERE delay_days > 0
    GROUP BY ALL
)
SELECT *,
    {_build_ratio_sql("100 * order_count", "sum(order_count) OVER ()")} AS pct_of_late_orders,
    {_build_ratio_sql("100 * sum(order_count) OVER (ORDER BY bucket_order)", "sum(order_count) OVER ()")} AS cumulative_pct
FROM buckets
ORDER BY bucket_order
"""

WIDE_VIEW_NAME = "v_powerbi_main"

# The REBALANCE hints give each master dimension its own shuffle if it is too large to broadcast. Without it,
# Spark would not split the skewed partition of a hot customer, carrier, warehouse or product key.
WIDE_VIEW_SQL = f"""
WITH sites AS (
    SELECT /*+ REBALANCE */ warehouse_id, warehouse_name,
        city AS warehouse_city, region AS warehouse_region, country AS warehouse_country
    FROM {{dim_warehouse}}
), buyers AS (
    SELECT /*+ REBALANCE */ customer_id, customer_segment, industry FROM {{dim_customer}}
), fleet AS (
    SELECT /*+ REBALANCE */ * FROM {{dim_carrier}}
), main_products AS (
    SELECT /*+ REBALANCE */ product_id AS main_product_id, product_name AS main_product_name,
        category AS main_category, subcategory AS main_subcategory
    FROM {{dim_product}}
), due_days AS (
    SELECT date_key AS expected_date_key, year_month AS expected_year_month, year_quarter AS expected_year_quarter
    FROM {{dim_date}}
), delivery_days AS (
    SELECT date_key AS actual_date_key, year_month AS actual_year_month, year_quarter AS actual_year_quarter
    FROM {{dim_date}}
)
SELECT order_id, order_date, expected_delivery_date, actual_delivery_date,
    order_year, order_month, order_quarter, order_year_month, region, country, order_status, priority_level,
    double(order_value) AS order_value, double(shipping_cost) AS shipping_cost,
    double(shipping_cost_ratio) AS shipping_cost_ratio,
    total_items, total_lines, delay_days, is_late, lead_time_days,
    carrier_name, carrier_type, service_level, warehouse_name, warehouse_city, warehouse_region, warehouse_country,
    customer_segment, industry, main_product_id, main_product_name, main_category, main_subcategory,
    expected_year_month, expected_year_quarter, actual_year_month, actual_year_quarter,
    if(is_late = 1, 'Late', 'On Time') AS delivery_status, {DELAY_BUCKET_SQL} AS delay_bucket
FROM {{fact_orders}}
LEFT JOIN buyers USING (customer_id)
LEFT JOIN fleet USING (carrier_id)
LEFT JOIN sites USING (warehouse_id)
LEFT JOIN main_products USING (main_product_id)
LEFT JOIN due_days USING (expected_date_key)
LEFT JOIN delivery_days USING (actual_date_key)
"""

CATALOG_VIEWS = {
    **{name: view.over_fact() for name, view in KPI_VIEWS.items()},
    DELAY_VIEW_NAME: DELAY_DISTRIBUTION_SQL,
    WIDE_VIEW_NAME: WIDE_VIEW_SQL,
}


def register_kpi_views(
    fact_df: DataFrame, carriers_df: DataFrame, warehouses_df: DataFrame
) -> None:
    """Register the six KPI views as temporary views that share a single scan of the fact table."""
    totals_df = shared_totals(fact_df)
    dimensions = {"dim_carrier": carriers_df, "dim_warehouse": warehouses_df}
    for name, view in KPI_VIEWS.items():
        view_df = fact_df.sparkSession.sql(
            view.over_totals("{totals}"),
            totals=roll_up_totals(totals_df, *view.grouping),
            **dimensions,
        )
        view_df.createOrReplaceTempView(name)


def with_common_keys(df: DataFrame, view_name: str) -> DataFrame:
    """Project a KPI view onto a common schema so that all six views can be unioned."""
    group_key, sub_key, *_ = *KPI_VIEWS[view_name].keys, "NULL", "NULL"
    group_name, *_ = *KPI_VIEWS[view_name].attributes, "NULL"
    return df.selectExpr(
        f"'{view_name}' AS view_name",
        f"string({group_key}) AS group_key",
        f"string({sub_key}) AS sub_key",
        f"string({group_name}) AS group_name",
        *VIEW_MEASURES,
    )


def kpi_sql_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the six KPI views and return their union with common key columns."""
    star = open_star(spark, data_dir)
    register_kpi_views(star.fact(), star.carriers(), star.warehouses())
    return union_by_name(
        with_common_keys(spark.table(name), name) for name in KPI_VIEWS
    )


def build_wide_orders(star: Star) -> DataFrame:
    """Join orders to all dimensions, using the expected and actual delivery date roles, and add delivery labels."""
    return star.spark.sql(WIDE_VIEW_SQL, **star.dimensions(), fact_orders=star.fact())


def reporting_wide_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return the denormalized temporary view used by reporting tools."""
    build_wide_orders(open_star(spark, data_dir)).createOrReplaceTempView(
        WIDE_VIEW_NAME
    )
    return spark.table(WIDE_VIEW_NAME)


def run_sql(spark: SparkSession, data_dir: str, statement: str) -> DataFrame:
    """Run Spark SQL over the star tables and their eight views, without publishing them to a catalog.

    Only the tables and views whose names appear in the statement are registered, as temporary views.
    """
    star = open_star(spark, data_dir)
    loaders = {name: partial(star.dimension, name) for name in DIMENSIONS}
    loaders |= {"fact_orders": cache(star.fact), "analytics": star.analytics}
    definitions = {
        name: f"SELECT * FROM {{{name}}}" for name in loaders
    } | CATALOG_VIEWS
    for name, definition in definitions.items():
        if name in statement.lower():
            inputs = {
                table: load()
                for table, load in loaders.items()
                if f"{{{table}}}" in definition
            }
            spark.sql(definition, **inputs).createOrReplaceTempView(name)
    return spark.sql(statement)


def monthly_key_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the monthly KPI view for order volume, revenue, late rate and average lead time."""
    columns = "order_year_month, total_orders, total_revenue, late_rate_pct, avg_lead_time_days"
    return run_sql(spark, data_dir, f"SELECT {columns} FROM v_kpi_monthly ORDER BY 1")
