"""Data profiling: null counts, distinct counts, duplicate keys and numeric distributions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.functions.arithmetic import (
    to_double,
    to_stable_decimal,
    or_zero,
    percent,
    ratio,
)
from lanewise.operators.combine import union_by_name
from lanewise.operators.quantiles import (
    count_values,
    compute_exact_quantiles,
    weighted_stddev,
)
from lanewise.sources.scratch import materialize

# 2^14 registers keep the HyperLogLog standard error below 1%.
_SKETCH_BITS = 14

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def aggregate_by_label(
    df: DataFrame, label_col: str, aggregates: Mapping[str | int, Sequence[Column]]
) -> DataFrame:
    """Compute several sets of aggregates with the same schema in one pass, returning one labelled row per set.

    Every set produces a row even if ``df`` is empty.
    """
    summaries = [
        F.struct(F.lit(name).alias(label_col), *columns)
        for name, columns in aggregates.items()
    ]
    return df.agg(F.array(*summaries).alias("summaries")).select(F.inline("summaries"))


def build_distinct_sketch(value: Column) -> Column:
    """Aggregate non-null values into a mergeable HyperLogLog sketch. Hashing ensures empty strings are counted."""
    return F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), _SKETCH_BITS)


def _build_null_count_aggregates(col_name: str) -> list[Column]:
    return [
        F.expr("count(*) AS row_count"),
        F.expr(f"count(*) - count(`{col_name}`) AS null_count"),
    ]


def null_counts(df: DataFrame) -> DataFrame:
    """Return one row per ``column_name`` with its ``dtype``, its ``null_count`` and the table's ``row_count``."""
    aggregates = {
        name: [F.lit(dtype).alias("dtype"), *_build_null_count_aggregates(name)]
        for name, dtype in df.dtypes
    }
    return aggregate_by_label(df, "column_name", aggregates)


def profile_missing_values(df: DataFrame) -> DataFrame:
    """Return the null count and percentage for each column that contains nulls."""
    return (
        null_counts(df)
        .where("null_count > 0")
        .select(
            "column_name",
            F.col("null_count").alias("missing_count"),
            percent("null_count", "row_count", 2).alias("missing_pct"),
        )
    )


def count_column_values(df: DataFrame) -> DataFrame:
    """Count the occurrences of each non-null ``value``, cast to string, per ``column_name``."""
    string_df = df.selectExpr(*[f"string(`{name}`) AS `{name}`" for name in df.columns])
    return (
        string_df.unpivot([], df.columns, "column_name", "value")
        .dropna()
        .groupBy("column_name", "value")
        .count()
    )


def with_distinct_counts(profile: DataFrame, df: DataFrame) -> DataFrame:
    """Add ``n_unique``, the exact number of distinct non-null values, to a column profile of ``df``."""
    distinct_counts = (
        count_column_values(df)
        .groupBy("column_name")
        .agg(F.count("*").alias("n_unique"))
    )
    return profile.join(distinct_counts, "column_name", "left").fillna({"n_unique": 0})


def approx_column_profile(df: DataFrame) -> DataFrame:
    """Compute exact row and null counts plus ``approx_unique`` in one pass, shuffling sketches rather than values."""

    def estimate_distinct(name: str) -> Column:
        return F.least(
            F.hll_sketch_estimate(build_distinct_sketch(F.col(name))), F.count(name)
        ).alias("approx_unique")

    return aggregate_by_label(
        df,
        "column_name",
        {
            name: [*_build_null_count_aggregates(name), estimate_distinct(name)]
            for name in df.columns
        },
    )


def count_key_versions(extract: DataFrame, key: str) -> DataFrame:
    """Return the row count (``copies``), distinct record count (``versions``) and first source row per ``key_value``."""
    record_cols = [name for name in extract.columns if name != "source_row"]
    return (
        extract.groupBy(*record_cols)
        .agg(
            F.count("*").alias("copies"), F.min("source_row").alias("first_source_row")
        )
        .groupBy(F.col(key).alias("key_value"))
        .agg(
            F.sum("copies").alias("copies"),
            F.count("*").alias("versions"),
            F.min("first_source_row").alias("first_source_row"),
        )
    )


def count_duplicates(extract: DataFrame, key: str) -> DataFrame:
    """Count duplicates after the first occurrence, by key (``basis`` 'id') and by full record (``basis`` 'record')."""
    total_rows = or_zero(F.sum("copies"))

    def build_duplicate_metrics(distinct_count: Column) -> list[Column]:
        duplicate_count = total_rows - distinct_count
        duplicate_pct = percent(duplicate_count, total_rows, 3)
        return [
            total_rows.alias("total_rows"),
            duplicate_count.alias("duplicates"),
            duplicate_pct.alias("duplicate_pct"),
        ]

    metrics_by_basis = {
        "id": build_duplicate_metrics(F.count("*")),
        "record": build_duplicate_metrics(or_zero(F.sum("versions"))),
    }
    return aggregate_by_label(
        count_key_versions(extract, key), "basis", metrics_by_basis
    )


def describe_numeric_columns(df: DataFrame) -> DataFrame:
    """Return the count, mean, sample standard deviation, min, max and quartiles per numeric column (``measure``).

    Statistics are rounded to 2 decimals. Unlike ``DataFrame.summary``, the quartiles are exact and interpolated.
    """
    unpivoted = df.unpivot([], df.columns, "measure", "number")
    counts = materialize(
        count_values(unpivoted, "number", by=["measure"]), "value-counts"
    ).dropna(subset="value")
    quartiles = materialize(
        compute_exact_quantiles(counts, QUARTILES, by=["measure"]), "quartiles"
    )
    statistics = (
        counts.join(quartiles, "measure")
        .groupBy("measure")
        .agg(
            F.sum("weight").alias("value_count"),
            ratio(
                F.expr("sum(cast(value AS decimal(26,6)) * weight)"), F.sum("weight"), 2
            ).alias("mean_value"),
            to_double(
                to_stable_decimal(weighted_stddev(to_double("p50"), sample=True)), 2
            ).alias("std_value"),
            to_double(F.min("value"), 2).alias("min_value"),
            *[to_double(F.max(name), 2).alias(name) for name in QUARTILES],
            to_double(F.max("value"), 2).alias("max_value"),
        )
    )
    measures = df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(df.columns)).alias("measure")
    )
    return measures.join(statistics, "measure", "left").fillna({"value_count": 0})


def union_table_profiles(profiles: Mapping[str, DataFrame]) -> DataFrame:
    """Union table profiles that share a schema, adding a leading ``table_name`` column."""
    return union_by_name(
        profile.select(F.lit(table_name).alias("table_name"), "*")
        for table_name, profile in profiles.items()
    )
