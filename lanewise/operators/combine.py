"""Union and join helpers that complement the DataFrame API."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def attach_scalar_columns(df: DataFrame, single_row_df: DataFrame) -> DataFrame:
    """Add the columns of ``single_row_df`` (at most one row) to every row of ``df`` using a scalar subquery."""
    scalar_struct = single_row_df.select(F.struct(*single_row_df.columns)).scalar()
    return df.withColumn("_attached", scalar_struct).select(*df.columns, "_attached.*")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, so null keys match each other as they do in ``groupBy``."""
    aliases = {key: f"_other_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def join_skewed_lookup(
    df: DataFrame, lookup_df: DataFrame, join_key: str, how: str = "left"
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table that may be too large to broadcast.

    Spark broadcasts the lookup table if it is below the session's threshold. Otherwise, adaptive
    execution splits skewed partitions, but only if both sides come directly from a shuffle. The
    rebalance hint stops a deduplicated table from reusing its partitioning and preventing the split.
    """
    return df.join(lookup_df.hint("rebalance"), join_key, how)
