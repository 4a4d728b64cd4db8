"""CSV exports: KPI tables for business users and the star schema for BI tools."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.functions.arithmetic import cast_decimals_to_double
from lanewise.jobs.star_schema import load_or_build_star
from lanewise.operators.combine import union_by_name
from lanewise.operators.profiling import union_table_profiles
from lanewise.plans.facts import shared_totals
from lanewise.plans.star import Star, open_star
from lanewise.reports import kpis
from lanewise.schemas import STAR_TABLES
from lanewise.session import run_together
from lanewise.sources.scratch import create_scratch_folder
from lanewise.sources.tables import read_csv, write_csv

# KPI table builders. Each takes the fact table (or its shared pre-aggregated totals) and the star schema.
KPI_TABLES: Mapping[str, Callable[[DataFrame, Star], DataFrame]] = {
    "kpi_global": lambda fact_df, star: kpis.compute_headline_kpis(fact_df),
    "kpi_by_carrier": lambda fact_df, star: kpis.compute_carrier_kpis(
        fact_df, star.carriers()
    ),
    "kpi_by_warehouse": lambda fact_df, star: kpis.compute_warehouse_kpis(
        fact_df, star.warehouses()
    ),
    "kpi_by_region": lambda fact_df, star: kpis.compute_region_kpis(fact_df),
    "kpi_monthly_trends": lambda fact_df, star: kpis.monthly_kpis(fact_df),
    "kpi_by_priority": lambda fact_df, star: kpis.priority_kpis(fact_df),
    "kpi_by_category": lambda fact_df, star: kpis.category_kpis(star.analytics()),
}

SUMMARY_KPIS = (
    "total_orders",
    "total_revenue",
    "total_shipping_cost",
    "avg_order_value",
    "avg_lead_time_days",
    "on_time_delivery_rate_pct",
    "late_orders_count",
    "late_orders_pct",
    "avg_delay_when_late_days",
)


def export_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], output_dir: str
) -> dict[str, DataFrame]:
    """Write tables as CSV concurrently and return the DataFrames read back from them, keyed by name."""
    tasks = [partial(write_csv, df, output_dir, name) for name, df in tables.items()]
    return dict(zip(tables, run_together(spark, tasks)))


def build_executive_summary(kpi_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Build a one-row summary with nine headline KPIs, the best and worst carriers, and the total row count."""

    def first_carrier_id(sort_order: Column) -> Column:
        return (
            kpi_tables["kpi_by_carrier"]
            .orderBy(sort_order, "carrier_id")
            .limit(1)
            .select("carrier_id")
            .scalar()
        )

    all_rows_df = union_by_name(
        df.select(F.lit(1).alias("row")) for df in kpi_tables.values()
    )
    return kpi_tables["kpi_global"].select(
        *SUMMARY_KPIS,
        first_carrier_id(F.asc("late_rate_pct")).alias("best_carrier_id"),
        first_carrier_id(F.desc("late_rate_pct")).alias("worst_carrier_id"),
        all_rows_df.groupBy().count().scalar().alias("exported_rows"),
    )


def export_kpis(star: Star, output_dir: str) -> DataFrame:
    """Export the seven KPI tables and return their summary."""
    totals_df = shared_totals(star.fact())
    tables = {name: builder(totals_df, star) for name, builder in KPI_TABLES.items()}
    return build_executive_summary(export_tables(star.spark, tables, output_dir))


def run_kpi_export_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the KPI stage: export seven KPI tables from the stored star schema and return their summary.

    If ``data_dir`` contains raw extracts instead, the tables that the KPIs depend on are built first.
    """
    star = load_or_build_star(
        spark, data_dir, ["dim_carrier", "dim_warehouse", "dim_product", "analytics"]
    )
    return export_kpis(star, output_dir or create_scratch_folder(spark, "kpi"))


def _bi_folder(output_dir: str) -> str:
    """Return a separate directory for CSV exports, so they do not overwrite stored tables with the same names."""
    return f"{output_dir}/bi"


def export_star_schema(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all seven star schema tables as CSV and return the row counts read back from the files."""
    star = load_or_build_star(spark, data_dir, STAR_TABLES)
    tables = {table: star.table(table) for table in STAR_TABLES}
    exported = export_tables(
        spark, tables, _bi_folder(output_dir or create_scratch_folder(spark, "export"))
    )
    return union_table_profiles(
        {
            table: df.agg(F.count("*").alias("row_count"))
            for table, df in exported.items()
        }
    )


def import_bi_table(spark: SparkSession, export_dir: str, table: str) -> DataFrame:
    """Read a star schema table exported to ``export_dir``, using its declared schema."""
    return read_csv(spark, _bi_folder(export_dir), table, STAR_TABLES[table])


def export_and_import_bi_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Round-trip the fact and product tables through CSV and return the orders as a BI tool would read them."""
    star = open_star(spark, data_dir)
    output_dir = output_dir or create_scratch_folder(spark, "export")
    export_tables(
        spark,
        {"dim_product": star.products(), "fact_orders": star.fact()},
        _bi_folder(output_dir),
    )
    products_df = import_bi_table(spark, output_dir, "dim_product")
    product_names_df = products_df.selectExpr(
        "product_id AS main_product_id", "product_name AS main_product_name"
    )
    orders_df = import_bi_table(spark, output_dir, "fact_orders").join(
        product_names_df, "main_product_id", "left"
    )
    return cast_decimals_to_double(orders_df).select(
        "order_id",
        "order_date",
        "actual_delivery_date",
        "warehouse_id",
        "country",
        "order_value",
        "shipping_cost",
        "delay_days",
        "is_late",
        "total_items",
        *product_names_df.columns,
    )
