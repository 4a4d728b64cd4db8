"""Helpers for adding result columns to DataFrames with arbitrary column names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def wrap_row(df: DataFrame) -> DataFrame:
    """Nest all columns in a ``row`` struct to avoid name collisions with temporary columns."""
    return df.select(F.struct("*").alias("row"))


def unwrap_with_results(df: DataFrame, results: Column) -> DataFrame:
    """Flatten the ``row`` and ``results`` structs into columns. Results overwrite fields with the same name."""
    nested_df = df.select("row", results.alias("results"))
    columns = {
        name.lower(): F.col(struct.name)[name].alias(name)
        for struct in nested_df.schema
        for name in struct.dataType.names
    }
    return nested_df.select(*columns.values())
