"""Cleaning stage: transform raw orders and order lines into clean tables and a data quality report."""

import logging

from pyspark.sql import DataFrame, SparkSession

from lanewise.functions.arithmetic import cast_decimals_to_double
from lanewise.plans import order_lines, orders
from lanewise.quality.profiles import compare_cleaning_profiles
from lanewise.sources.raw import read_raw
from lanewise.sources.scratch import create_scratch_folder, temporary
from lanewise.sources.tables import write_csv, write_table

log = logging.getLogger(__name__)


@temporary()
def store_clean_orders(raw_orders: DataFrame, output_dir: str) -> DataFrame:
    """Write clean orders sorted by date. The secondary sort on ID lets a high-volume date span multiple files."""
    return write_table(
        orders.clean(raw_orders).orderBy("order_date", "order_id"),
        output_dir,
        "clean_orders",
    )


def store_clean_lines(
    raw_lines: DataFrame, valid_orders: DataFrame, output_dir: str
) -> DataFrame:
    """Clean and write the lines that belong to ``valid_orders``, from which only the order IDs are read."""
    return write_table(
        order_lines.clean(raw_lines, valid_orders), output_dir, "clean_order_lines"
    )


def store_clean_tables(
    raw_orders: DataFrame, raw_lines: DataFrame, output_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Write the clean orders, then their order lines, and return both DataFrames."""
    stored_orders = store_clean_orders(raw_orders, output_dir)
    return stored_orders, store_clean_lines(raw_lines, stored_orders, output_dir)


def clean_orders(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return one row per order, with types cast, missing values imputed and invalid values corrected."""
    raw_orders = read_raw(spark, source_dir, "raw_orders")
    return cast_decimals_to_double(
        store_clean_orders(
            raw_orders, output_dir or create_scratch_folder(spark, "clean")
        )
    )


def clean_order_lines(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return repriced order lines, with duplicate, orphaned and invalid records removed."""
    raw_lines = read_raw(spark, source_dir, "raw_order_lines")
    valid_orders = orders.clean_without_costs(read_raw(spark, source_dir, "raw_orders"))
    return cast_decimals_to_double(
        store_clean_lines(
            raw_lines, valid_orders, output_dir or create_scratch_folder(spark, "clean")
        )
    )


def run_cleaning_job(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write clean orders, clean order lines and a CSV data quality report, and return the report.

    Columns that still contain nulls are logged but do not fail the job.
    """
    raw_orders = read_raw(spark, source_dir, "raw_orders")
    raw_lines = read_raw(spark, source_dir, "raw_order_lines")
    output_dir = output_dir or create_scratch_folder(spark, "clean")
    stored_orders, stored_lines = store_clean_tables(raw_orders, raw_lines, output_dir)
    report_df = compare_cleaning_profiles(
        raw_orders.drop("source_row"), stored_orders, "orders"
    ).withColumns(
        {
            "lines_before": raw_lines.groupBy().count().scalar(),
            "lines_after": stored_lines.groupBy().count().scalar(),
        }
    )
    report_df = write_csv(report_df, output_dir, "quality_report")
    for row in report_df.where("missing_after > 0").collect():
        log.info(
            "clean_orders.%s still holds %d nulls", row.column_name, row.missing_after
        )
    return report_df
