"""Modelling stage: build and write the star schema from the clean tables and master data."""

from collections.abc import Callable, Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lanewise.functions.arithmetic import cast_decimals_to_double
from lanewise.jobs.cleaning import store_clean_tables
from lanewise.operators.profiling import union_table_profiles
from lanewise.plans.star import CleanStar, RawStar, Star, StoredStar, open_star
from lanewise.schemas import (
    DIMENSIONS,
    MASTER_EXTRACTS,
    PARTITION_COLUMNS,
    PRIMARY_KEYS,
    STAR_TABLES,
)
from lanewise.session import run_together
from lanewise.sources import files
from lanewise.sources.raw import raw_path, read_raw
from lanewise.sources.scratch import create_scratch_folder, temporary
from lanewise.sources.tables import write_table


def store_star_table(rows: DataFrame, folder: str, table: str) -> DataFrame:
    """Overwrite one star schema table using its declared partitioning."""
    return write_table(rows, folder, table, partition_by=PARTITION_COLUMNS.get(table))


@temporary()
def store_star(
    star: Star,
    folder: str,
    tables: Collection[str] = tuple(STAR_TABLES),
    store: Callable[[DataFrame, str, str], DataFrame] = store_star_table,
) -> StoredStar:
    """Write the fact table, plus each dimension and the analytics table if listed in ``tables``."""
    dim_writes = [
        partial(store, star.dimension(table), folder, table)
        for table in DIMENSIONS
        if table in tables
    ]
    run_together(
        star.spark, [lambda: store(star.fact(), folder, "fact_orders"), *dim_writes]
    )
    stored_star = StoredStar(star.spark, folder)
    if "analytics" in tables:
        store(stored_star.derive_analytics(), folder, "analytics")
    return stored_star


def load_or_build_star(
    spark: SparkSession, data_dir: str, tables: Collection[str]
) -> StoredStar:
    """Load the star schema from ``data_dir``, building it if necessary.

    If ``data_dir`` contains raw extracts, a working copy of ``tables`` is built in scratch space. The copy
    is only read with full scans, so partitioning it is not worth the shuffle.
    """
    star = open_star(spark, data_dir)
    if isinstance(star, StoredStar):
        return star
    return store_star(
        star, create_scratch_folder(spark, "star"), tables, store=write_table
    )


def build_dim_customer(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the customer dimension, deduplicated to the first master record per ID."""
    customers_df = RawStar(spark, source_dir).customers()
    return store_star_table(
        customers_df, output_dir or create_scratch_folder(spark, "star"), "dim_customer"
    )


@temporary()
def build_fact_orders(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return one row per clean order, with line totals, date keys and delivery measures."""
    fact_df = RawStar(spark, source_dir).fact()
    return cast_decimals_to_double(
        store_star_table(
            fact_df, output_dir or create_scratch_folder(spark, "star"), "fact_orders"
        )
    )


@temporary()
def build_analytics_dataset(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the denormalized analytics table: facts with dimension attributes, flags and buckets."""
    analytics_df = RawStar(spark, source_dir).analytics()
    return cast_decimals_to_double(
        store_star_table(
            analytics_df,
            output_dir or create_scratch_folder(spark, "star"),
            "analytics",
        )
    )


def _profile_table(rows: DataFrame, primary_key: str) -> DataFrame:
    null_count_expr = " + ".join(f"int(isnull({name}))" for name in rows.columns)
    return rows.selectExpr(
        "count(*) AS row_count",
        f"{len(rows.columns)} AS column_count",
        f"count(DISTINCT {primary_key}) AS distinct_keys",
        f"coalesce(sum({null_count_expr}), 0) AS null_cells",
    )


def run_star_schema_job(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    clean_dir: str | None = None,
) -> DataFrame:
    """Write the five dimensions, the fact table and the analytics table, and return a profile of each.

    Master data is read from ``source_dir``, and clean orders and order lines from ``clean_dir``. If
    ``clean_dir`` is not given, the raw orders and order lines are first cleaned into the output directory.
    """
    for extract in MASTER_EXTRACTS.values():
        files.require_path(spark, raw_path(source_dir, extract))
    output_dir = output_dir or create_scratch_folder(spark, "star")
    if clean_dir is None:
        raw_dfs = [
            read_raw(spark, source_dir, table)
            for table in ("raw_orders", "raw_order_lines")
        ]
        store_clean_tables(*raw_dfs, output_dir)
    stored_star = store_star(
        CleanStar(spark, source_dir, clean_dir or output_dir), output_dir
    )
    return union_table_profiles(
        {
            table: _profile_table(stored_star.table(table), key)
            for table, key in PRIMARY_KEYS.items()
        }
    )
