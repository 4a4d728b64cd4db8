"""Exact, linearly interpolated quantiles with bounded memory per task.

Spark's exact percentile collects every distinct value of a group in one task, so its input is limited
to value counts of bounded size. While any group exceeds the limit, values are bucketed and each run
of consecutive buckets without a target rank is merged into a single row. This preserves the
requested quantiles, and each pass reduces the bucket width by a factor of 10,000.
"""

import operator
from collections.abc import Collection, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanewise.functions.arithmetic import ColumnOrName, as_column
from lanewise.operators.combine import join_null_safe, union_by_name
from lanewise.sources.scratch import materialize, release, tracking

MAX_VALUES_PER_TASK = 2_000_000
_BUCKETS_PER_PASS = 10_000


def count_values(
    df: DataFrame, value: ColumnOrName, by: Sequence[str] = ()
) -> DataFrame:
    """Count rows per ``by`` group and ``value``, returning the count as ``weight``."""
    return df.groupBy(*by, as_column(value).cast("double").alias("value")).agg(
        F.count("*").alias("weight")
    )


def compute_exact_quantiles(
    counts: DataFrame,
    probabilities: Mapping[str, float],
    by: Sequence[str] = (),
    row_bound: int | None = None,
) -> DataFrame:
    """Return one row per group with a decimal column per named quantile and the ``null_count`` of skipped nulls.

    ``counts`` has the schema returned by :func:`count_values` and may contain repeated values. It is
    read more than once, so it should be materialized or cached. Pass an upper bound on its row count
    as ``row_bound`` to avoid a count action.
    """
    if (counts.count() if row_bound is None else row_bound) > MAX_VALUES_PER_TASK:
        compacted_counts = _compact_value_counts(
            counts.where("value IS NOT NULL"), probabilities.values(), by
        )
        counts = union_by_name([compacted_counts, counts.where("value IS NULL")])
    quantiles = [
        _quantile(probability).alias(name)
        for name, probability in probabilities.items()
    ]
    return counts.groupBy(*by).agg(
        *quantiles, F.expr("sum(if(value IS NULL, weight, 0)) AS null_count")
    )


def weighted_mean() -> Column:
    """Return an aggregate expression for the weighted mean of value counts, as a double."""
    return F.expr("try_divide(double(sum(value * weight)), sum(weight))")


def weighted_stddev(centre: Column, sample: bool = False) -> Column:
    """Return a single-pass aggregate expression for the weighted standard deviation of value counts.

    ``centre`` is any central value, such as the median. Subtracting it keeps the sums small, which
    avoids precision loss and gives exactly 0 for constant values.
    """
    offset = (F.col("value") - centre).cast("double")
    weight = F.col("weight")
    count = F.sum("weight")
    sum_of_squares = (
        F.sum(weight * offset * offset) - F.pow(F.sum(weight * offset), 2) / count
    )
    return F.sqrt(F.try_divide(F.abs(sum_of_squares), count - int(sample)))


def _quantile(probability: float) -> Column:
    """Return an aggregate expression for one quantile, as a decimal.

    The result is rounded to 15 significant digits to remove floating-point error, provided that leaves
    at least four decimal places. The median of 10.01 and 10.02 is therefore exactly 10.015, while very
    large quantiles keep all their digits.
    """
    percentile_sql = f"percentile(value, {probability}D, weight)"
    formatted_sql = f"if(abs({percentile_sql}) < 1e11, format_string('%.14e', {percentile_sql}), string({percentile_sql}))"
    overflow_error_sql = f"raise_error('The quantile ' || {percentile_sql} || ' does not fit decimal(38,10)')"
    return F.expr(
        f"if(abs({percentile_sql}) >= 1e28, {overflow_error_sql}, cast({formatted_sql} AS decimal(38,10)))"
    )


def _compact_value_counts(
    counts: DataFrame, probabilities: Collection[float], by: Sequence[str]
) -> DataFrame:
    """Compact value counts until each group fits in one task, preserving the requested quantiles."""
    irreducible_size = 3 * len(probabilities) + 1
    width = counts.agg(F.max(F.abs("value"))).first()[0] or 1.0
    superseded: list[DataFrame] = []
    while True:
        width /= _BUCKETS_PER_PASS
        with tracking() as intermediates:
            merged_counts = _merge_non_target_buckets(counts, probabilities, by, width)
        counts = materialize(merged_counts, "narrowed-values")
        release(*intermediates, *superseded)
        superseded = [counts]
        max_group_size = counts.groupBy(*by).count().agg(F.max("count")).first()[0] or 0
        if max_group_size <= max(MAX_VALUES_PER_TASK, irreducible_size):
            return counts


def _merge_non_target_buckets(
    counts: DataFrame, probabilities: Collection[float], by: Sequence[str], width: float
) -> DataFrame:
    merge_aggregates = [F.min("value").alias("value"), F.sum("weight").alias("weight")]
    cumulative_window = Window.partitionBy(*by).orderBy("value")
    cumulative_weight = F.sum("weight").over(cumulative_window)
    last_rank = F.sum("weight").over(Window.partitionBy(*by)) - 1
    target_ranks = [last_rank * probability for probability in probabilities]
    target_conditions = [
        (cumulative_weight - F.col("weight") - 1 < rank) & (rank < cumulative_weight)
        for rank in target_ranks
    ]

    bucketed = counts.withColumn("bucket", F.rint(F.col("value") / width))
    buckets = (
        bucketed.groupBy(*by, "bucket")
        .agg(*merge_aggregates)
        .withColumn("wanted", reduce(operator.or_, target_conditions))
    )
    buckets = materialize(
        buckets.withColumn("stretch", F.count_if("wanted").over(cumulative_window)),
        "buckets",
    )
    target_counts = join_null_safe(
        bucketed, buckets.where("wanted").select(*by, "bucket"), [*by, "bucket"], "semi"
    )
    merged_counts = (
        buckets.where("NOT wanted")
        .groupBy(*by, "stretch")
        .agg(*merge_aggregates)
        .drop("stretch")
    )
    return union_by_name(
        [
            target_counts.groupBy(*by, "value").agg(F.sum("weight").alias("weight")),
            merged_counts,
        ]
    )
