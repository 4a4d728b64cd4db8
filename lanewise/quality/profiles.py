"""Data profiling for the raw extracts and the modelled tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.functions.arithmetic import cast_decimals_to_double, percent
from lanewise.operators import profiling
from lanewise.plans.star import StoredStar, open_star
from lanewise.schemas import EXTRACT_KEYS, ORDERS
from lanewise.sources.raw import read_raw
from lanewise.sources.scratch import materialize

ORDER_MEASURES = (
    "order_value",
    "shipping_cost",
    "delay_days",
    "lead_time_days",
    "shipping_cost_ratio",
)


def _read_extracts(
    spark: SparkSession, source_dir: str, tables: Iterable[str] = EXTRACT_KEYS
) -> dict[str, DataFrame]:
    return {table: read_raw(spark, source_dir, table) for table in tables}


def missing_value_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the columns with nulls in the six extracts. Empty or unparseable strings do not count as null."""
    extracts = _read_extracts(spark, source_dir)
    return profiling.union_table_profiles(
        {table: profiling.profile_missing_values(df) for table, df in extracts.items()}
    )


def duplicate_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count duplicate IDs and exact duplicate rows in each extract."""
    extracts = _read_extracts(spark, source_dir)
    return profiling.union_table_profiles(
        {
            table: profiling.count_duplicates(df, EXTRACT_KEYS[table])
            for table, df in extracts.items()
        }
    )


def primary_key_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report null and duplicate IDs per extract. One version indicates exact duplicates; several indicate a conflict."""
    extracts = _read_extracts(spark, source_dir)
    key_profiles = {
        table: profiling.count_key_versions(df, EXTRACT_KEYS[table])
        for table, df in extracts.items()
    }
    return profiling.union_table_profiles(key_profiles).where(
        "copies > 1 OR key_value IS NULL"
    )


def approx_column_cardinality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile the two large extracts, using approximate distinct counts to reduce cost."""
    extracts = _read_extracts(spark, source_dir, ["raw_orders", "raw_order_lines"])
    return profiling.union_table_profiles(
        {
            table: profiling.approx_column_profile(df.drop("source_row"))
            for table, df in extracts.items()
        }
    )


def profile_incomplete_columns(df: DataFrame) -> DataFrame:
    """Return the data type, null statistics and distinct count of each column that contains nulls.

    A cheap first pass finds those columns, so only their values are shuffled for the distinct counts.
    The input is scanned twice, so it should be materialized.
    """
    null_counts_df = materialize(
        profiling.null_counts(df).where("null_count > 0"), "null-counts"
    )
    incomplete_columns = [row.column_name for row in null_counts_df.collect()]
    return profiling.with_distinct_counts(
        null_counts_df,
        df.select(*incomplete_columns) if incomplete_columns else df.limit(0),
    ).select(
        "column_name",
        "dtype",
        F.col("null_count").alias("n_null"),
        percent("null_count", "row_count", 2).alias("pct_null"),
        "n_unique",
    )


def analytics_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the columns of the flat analysis table that still contain nulls."""
    star = open_star(spark, data_dir)
    analytics_df = cast_decimals_to_double(star.analytics())
    return profile_incomplete_columns(
        analytics_df
        if isinstance(star, StoredStar)
        else materialize(analytics_df, "analytics")
    )


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for the five main measures of the clean orders."""
    return profiling.describe_numeric_columns(
        open_star(spark, data_dir).orders(costs=True).select(*ORDER_MEASURES)
    )


def clean_order_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the order columns that contain nulls after cleaning. The result is empty if no nulls remain."""
    return profiling.profile_missing_values(
        open_star(spark, data_dir).orders(costs=True).select(*ORDERS.names)
    )


def order_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the clean orders by status and by priority, most frequent value first."""
    counts_df = profiling.count_column_values(
        open_star(spark, data_dir).orders().select("order_status", "priority_level")
    )
    return counts_df.withColumnRenamed("count", "order_count").orderBy(
        "column_name", F.desc("order_count"), "value"
    )


def compare_cleaning_profiles(
    raw_df: DataFrame, clean_df: DataFrame, dataset: str
) -> DataFrame:
    """Return each raw column's null and distinct counts alongside its null count after cleaning.

    ``missing_after`` is null for columns dropped during cleaning.
    """
    clean_null_counts_df = profiling.null_counts(clean_df).selectExpr(
        "column_name", "null_count AS missing_after"
    )
    clean_row_count = clean_df.groupBy().count().scalar()
    return (
        profiling.with_distinct_counts(profiling.null_counts(raw_df), raw_df)
        .join(clean_null_counts_df, "column_name", "left")
        .select(
            F.lit(dataset).alias("dataset"),
            "column_name",
            "dtype",
            F.col("null_count").alias("missing_before"),
            percent("null_count", "row_count", 2).alias("missing_pct_before"),
            "missing_after",
            "n_unique",
            F.col("row_count").alias("rows_before"),
            clean_row_count.alias("rows_after"),
            (F.col("row_count") - clean_row_count).alias("rows_dropped"),
        )
    )
