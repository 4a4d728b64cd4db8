"""Readers for raw source tables. Each table is a Parquet file or folder named ``<table>.parquet``."""

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lanewise.errors import MissingColumnsError
from lanewise.functions.parsing import snake_case
from lanewise.schemas import RAW_TABLES
from lanewise.sources import files


def raw_name(table: str) -> str:
    return f"{table}.parquet"


def raw_path(source_dir: str, table: str) -> str:
    return f"{source_dir}/{raw_name(table)}"


def require_columns(
    actual_cols: Sequence[str], required_cols: Sequence[str], table: str
) -> None:
    missing = [name for name in required_cols if name not in actual_cols]
    if missing:
        raise MissingColumnsError(
            f"{table} lacks the declared columns: {', '.join(missing)}"
        )


def conform_to_schema(df: DataFrame, schema: StructType, table: str) -> DataFrame:
    """Normalize column names to snake_case, then select and cast the columns declared in ``schema``."""
    df = df.toDF(*map(snake_case, df.columns))
    require_columns(df.columns, schema.names, table)
    return df.selectExpr(
        *[
            f"try_cast({field.name} AS {field.dataType.simpleString()}) AS {field.name}"
            for field in schema
        ]
    )


def read_raw(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read a raw table, failing with a clear error if it or one of its columns is missing."""
    raw_df = spark.read.parquet(files.require_path(spark, raw_path(source_dir, table)))
    return conform_to_schema(raw_df, RAW_TABLES[table], table)


def stream_raw(
    spark: SparkSession, source_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a raw table as a file stream with its declared schema.

    Existing files are validated first, because a stream would silently read missing columns as nulls.
    """
    path = files.require_path(spark, raw_path(source_dir, table))
    try:
        require_columns(
            spark.read.parquet(path).columns, RAW_TABLES[table].names, table
        )
    except AnalysisException as error:
        is_source_empty = error.getCondition() == "UNABLE_TO_INFER_SCHEMA"
        if not is_source_empty:
            raise
    reader = spark.readStream.schema(RAW_TABLES[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file stream source rejects a single-file path, but accepts a glob that matches one file.
    return reader.parquet(raw_path(source_dir, f"{{{table}}}"))
