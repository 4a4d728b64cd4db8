"""Find the longest run of consecutive flagged rows per key (gaps and islands)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def longest_run(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    flag: Column,
    num_partitions: int | None = None,
) -> DataFrame:
    """Return the maximum number of consecutive flagged rows per key as ``longest_run``, or 0 if none is flagged.

    ``order`` must be a total order within a key. Rows are range-partitioned by key and order into
    evenly sized slices (``num_partitions``, or Spark's default), which spreads a hot key over many
    tasks. Each slice is reduced to its leading, longest and trailing run, and only these summaries
    are shuffled to merge runs that cross partition boundaries.
    """
    projected = df.select(key, *order, flag.alias("flagged"))
    partitioned = (
        projected.repartitionByRange(num_partitions, key, *order)
        if num_partitions
        else projected.repartitionByRange(key, *order)
    )
    return _merge_slice_summaries(
        _summarize_slices(
            partitioned.withColumn("slice", F.spark_partition_id()), key, order
        ),
        key,
    )


def _summarize_slices(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    cumulative_window = (
        Window.partitionBy(key, "slice")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        df.withColumn("breaks", F.count_if(~F.col("flagged")).over(cumulative_window))
        .groupBy(key, "slice", "breaks")
        .agg(F.count_if("flagged").alias("length"))
        .groupBy(key, "slice")
        .agg(
            F.expr("max(if(breaks = 0, length, 0)) AS opening"),
            F.expr("max(length) AS longest"),
            F.expr("if(max(breaks) > 0, max_by(length, breaks), NULL) AS closing"),
        )
    )


def _merge_slice_summaries(summaries: DataFrame, key: str) -> DataFrame:
    """Merge runs across slices. A null ``closing`` marks a fully flagged slice, whose run continues into the next."""
    preceding_window = (
        Window.partitionBy(key)
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        summaries.withColumn("broken_before", F.count("closing").over(preceding_window))
        .selectExpr(
            key,
            "longest",
            "stack(2, broken_before, opening, broken_before + 1, closing) AS (run, length)",
        )
        .groupBy(key, "run")
        .agg(F.greatest(F.sum("length"), F.max("longest")).alias("length"))
        .groupBy(key)
        .agg(F.max("length").alias("longest_run"))
    )
