"""Validation of the star schema's declared not-null and foreign-key constraints."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.operators.combine import join_skewed_lookup, union_by_name
from lanewise.operators.profiling import (
    union_table_profiles,
    count_column_values,
    null_counts,
    aggregate_by_label,
)
from lanewise.plans.star import open_star
from lanewise.schemas import (
    FOREIGN_KEYS,
    MASTER_EXTRACTS,
    NOT_NULL_COLUMNS,
    PRIMARY_KEYS,
)


def count_null_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count, null count and pass/fail flag for each not-null column of the given star tables."""
    counts_df = union_table_profiles(
        {
            name: null_counts(df.select(*NOT_NULL_COLUMNS[name]))
            for name, df in tables.items()
        }
    )
    return counts_df.selectExpr(
        "table_name",
        "column_name",
        "row_count AS checked_rows",
        "null_count AS null_rows",
        "null_count = 0 AS passed",
    )


def not_null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the not-null constraints of the fact table and the master dimensions."""
    star = open_star(spark, data_dir)
    tables = {table: star.dimension(table) for table in MASTER_EXTRACTS}
    return count_null_violations({**tables, "fact_orders": star.orders(costs=True)})


def count_orphans(fact_df: DataFrame, dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Count the non-null references, orphan rows and distinct orphan keys for each foreign key.

    Orders are pre-aggregated by key value in a single pass, so only the counts are joined to the dimensions.
    """
    dim_keys_df = union_by_name(
        dimensions[table].selectExpr(
            f"'{key}' AS column_name",
            f"string({PRIMARY_KEYS[table]}) AS value",
            "1 AS found",
        )
        for key, table in FOREIGN_KEYS.items()
    )
    key_counts_df = count_column_values(fact_df.select(*FOREIGN_KEYS)).join(
        dim_keys_df, ["column_name", "value"], "left"
    )

    def build_count_exprs(key: str) -> list[Column]:
        key_filter = f"column_name = '{key}'"
        return [
            F.expr(
                f"coalesce(sum(count) FILTER (WHERE {key_filter}), 0) AS checked_rows"
            ),
            F.expr(
                f"coalesce(sum(count) FILTER (WHERE {key_filter} AND found IS NULL), 0) AS orphan_rows"
            ),
            F.expr(f"count_if({key_filter} AND found IS NULL) AS orphan_keys"),
        ]

    return aggregate_by_label(
        key_counts_df,
        "foreign_key",
        {key: build_count_exprs(key) for key in FOREIGN_KEYS},
    )


def referential_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders that reference nonexistent customers, carriers, warehouses, products or dates."""
    star = open_star(spark, data_dir)
    return count_orphans(star.orders(lines=True), star.dimensions())


def with_violations(
    fact_df: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Add ``violations``, a sorted, comma-separated list of the columns that violate a constraint (null if none)."""
    violation_conditions = {
        name: F.isnull(name) for name in NOT_NULL_COLUMNS["fact_orders"]
    }
    joined_df = fact_df
    for key, table in FOREIGN_KEYS.items():
        dim_keys_df = dimensions[table].selectExpr(
            f"{PRIMARY_KEYS[table]} AS {key}", f"1 AS {key}_found"
        )
        joined_df = join_skewed_lookup(joined_df, dim_keys_df, key)
        violation_conditions[key] = F.isnotnull(key) & F.isnull(f"{key}_found")
    violations = F.concat_ws(
        ",",
        *[
            F.when(violation_conditions[name], name)
            for name in sorted(violation_conditions)
        ],
    )
    return joined_df.select(
        *fact_df.columns, F.nullif(violations, F.lit("")).alias("violations")
    )
