"""Table I/O: Parquet between pipeline stages, CSV for end users and reporting tools.

Each table is stored at ``<folder>/<name>``. A write overwrites only that table.
"""

import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lanewise.errors import MissingInputError
from lanewise.sources import files

log = logging.getLogger(__name__)

# RFC 4180 quoting without whitespace trimming, so that strings round-trip unchanged.
_CSV_FORMAT_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Unquoted empty fields are always null. A sentinel nullValue keeps quoted empty strings from being read as null.
_CSV_READ_OPTIONS = {
    "multiLine": True,
    "enforceSchema": False,
    "mode": "FAILFAST",
    "nullValue": "\uffffnull",
}

# Multiline CSV files cannot be split across tasks, so keep them small.
_CSV_ROWS_PER_FILE = 1_000_000


def _require_committed_path(spark: SparkSession, folder: str, name: str) -> str:
    path = files.require_path(spark, f"{folder}/{name}")
    if not files.is_committed(spark, path):
        raise MissingInputError(f"Input was not written to its end: {path}")
    return path


def read_table(
    spark: SparkSession, folder: str, name: str, schema: StructType
) -> DataFrame:
    """Read a Parquet table with its declared schema, raising an error if it is missing or uncommitted."""
    return (
        spark.read.schema(schema)
        .parquet(_require_committed_path(spark, folder, name))
        .selectExpr(*schema.names)
    )


def write_table(
    rows: DataFrame, folder: str, name: str, partition_by: str | None = None
) -> DataFrame:
    """Overwrite a Parquet table and read it back.

    A partitioned table is rebalanced first, so that each partition has few files while large
    partitions are still written in parallel.
    """
    if partition_by:
        rows = rows.hint("rebalance", partition_by)
    rows.write.option("partitionOverwriteMode", "static").parquet(
        f"{folder}/{name}", mode="overwrite", partitionBy=partition_by
    )
    return read_table(rows.sparkSession, folder, name, rows.schema)


def replace_partitions(
    rows: DataFrame, folder: str, name: str, partition_by: str
) -> None:
    """Overwrite only the Parquet table partitions present in ``rows``, using dynamic partition overwrite."""
    rows.write.option("partitionOverwriteMode", "dynamic").parquet(
        f"{folder}/{name}", mode="overwrite", partitionBy=partition_by
    )


def read_csv(
    spark: SparkSession, folder: str, name: str, schema: StructType
) -> DataFrame:
    """Read a table written by :func:`write_csv`, failing on header or data type mismatches."""
    return (
        spark.read.schema(schema)
        .options(**_CSV_FORMAT_OPTIONS, **_CSV_READ_OPTIONS)
        .csv(_require_committed_path(spark, folder, name))
    )


def _format_without_exponent(name: str) -> Column:
    """Format a double column in plain decimal notation. Spark defaults to scientific notation from 1e7 up."""
    decimal_expr = rf"regexp_replace(string(cast(`{name}` AS decimal(38,10))), r'(\.\d+?)0*$', '$1')"
    return F.expr(
        f"if(abs(`{name}`) BETWEEN 1e7 AND 1e27, {decimal_expr}, string(`{name}`))"
    )


def write_csv(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Overwrite a table as UTF-8 CSV files with headers and read it back."""
    observation = Observation()
    formatted_df = rows.withColumns(
        {
            column: _format_without_exponent(column)
            for column, dtype in rows.dtypes
            if dtype == "double"
        }
    )
    writer = formatted_df.observe(observation, F.count("*").alias("rows")).write
    writer.options(**_CSV_FORMAT_OPTIONS, maxRecordsPerFile=_CSV_ROWS_PER_FILE).csv(
        f"{folder}/{name}", mode="overwrite"
    )
    log.info("Wrote %d rows to %s/%s", observation.get["rows"], folder, name)
    return read_csv(rows.sparkSession, folder, name, rows.schema)
