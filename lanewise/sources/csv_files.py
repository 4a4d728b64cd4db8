"""CSV ingestion from external systems: full extracts, and order files with varying headers."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lanewise.errors import MalformedInputError
from lanewise.functions.parsing import (
    snake_case,
    snake_case_column,
    strip_byte_order_mark,
)
from lanewise.schemas import RAW_TABLES
from lanewise.sources import files
from lanewise.sources.raw import conform_to_schema, require_columns
from lanewise.sources.scratch import materialize

# Matches a comma and the following field: either a properly quoted value or any text up to the next comma.
_FIELD_PATTERN = r',("(?:[^"]++|"")*+"(?=,|\z)|[^,]*+)'
# A line is valid if every field that starts with a quote ends with its closing quote.
_VALID_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",][^,]*+)?+'
_VALID_LINE_PATTERN = rf"^{_VALID_FIELD_PATTERN}(?:,{_VALID_FIELD_PATTERN})*+\z"


class CsvExtract(NamedTuple):
    """Accepted records as a raw table, and rejected records with ``source_row``, ``file_name``, ``fault`` and raw text."""

    accepted: DataFrame
    rejected: DataFrame


def _add_row_numbers(
    df: DataFrame, output_col: str, within: Sequence[str]
) -> DataFrame:
    """Add ``file_name`` and a 1-based row number, ordered by file name and byte offset.

    Rows are numbered within each file split, then offset by the cumulative row count of preceding
    splits. This avoids sorting a large file or reading it in a single task.
    """
    split_keys = ["file_name", "_split"]
    indexed_df = df.selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS _split",
        "monotonically_increasing_id() AS _row",
        "*",
    )
    indexed_df = materialize(indexed_df, "file-rows")
    preceding_window = (
        Window.partitionBy(*within)
        .orderBy(*split_keys)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    split_offsets = (
        indexed_df.groupBy(*split_keys)
        .agg(F.min("_row").alias("first"), F.count("*").alias("size"))
        .select(
            *split_keys,
            (
                F.zeroifnull(F.sum("size").over(preceding_window)) + 1 - F.col("first")
            ).alias("_shift"),
        )
    )
    numbered_df = indexed_df.join(
        materialize(split_offsets, "file-splits"), split_keys
    ).withColumn(output_col, F.expr("_row + _shift"))
    return numbered_df.drop("_split", "_row", "_shift")


def read_csv_extract(
    spark: SparkSession, path: str, table: str, multi_line: bool = False
) -> CsvExtract:
    """Read a CSV file or folder as the raw table ``table``, returning every record as accepted or rejected.

    Headers are normalized to snake_case, and ``source_row`` records the input order. A record is
    rejected if it has an unclosed quote or its field count differs from the header's.

    By default each line is one record, so files are splittable. With ``multi_line``, quoted values may contain
    line breaks; each file is then read by a single task, and an unclosed quote raises ``MalformedInputError``.
    """
    columns = RAW_TABLES[table].names[1:]
    records = (_read_multiline_records if multi_line else _read_single_line_records)(
        spark, files.require_path(spark, path), columns, table
    )
    rejected = records.where("fault IS NOT NULL").select(
        "source_row", "file_name", "fault", "line_text"
    )
    return CsvExtract(
        conform_to_schema(records.where("fault IS NULL"), RAW_TABLES[table], table),
        rejected,
    )


def _read_single_line_records(
    spark: SparkSession, path: str, columns: Sequence[str], table: str
) -> DataFrame:
    lines = _add_row_numbers(
        spark.read.text(path), "line_no", within=[]
    ).withColumnRenamed("value", "line_text")
    layouts = _parse_header_layouts(lines, columns)
    missing_counts = layouts.agg(
        *(F.count_if(F.col(f"{column}_at") < 0) for column in columns)
    ).first()
    require_columns(
        [
            column
            for column, missing_count in zip(columns, missing_counts)
            if not missing_count
        ],
        columns,
        table,
    )
    reject_reason = F.when(
        F.col("line_text").contains('"')
        & ~F.col("line_text").rlike(_VALID_LINE_PATTERN),
        "open quote",
    )
    reject_reason = reject_reason.when(F.col("extra_fields") != 0, "number of fields")
    return (
        _apply_header_layouts(lines, layouts, columns)
        .withColumn("fault", reject_reason)
        .withColumnRenamed("line_no", "source_row")
    )


def _read_multiline_records(
    spark: SparkSession, path: str, columns: Sequence[str], table: str
) -> DataFrame:
    quote_counts = (
        spark.read.text(path)
        .groupBy("_metadata.file_path")
        .agg(F.sum(F.regexp_count("value", F.lit('"'))))
    )
    if unbalanced := quote_counts.where(quote_counts[1] % 2 == 1).first():
        raise MalformedInputError(f"A quote is left open in {unbalanced.file_path}")
    options = {
        "header": True,
        "escape": '"',
        "multiLine": True,
        "unescapedQuoteHandling": "RAISE_ERROR",
    }
    header_schema = spark.read.options(**options).csv(path).schema
    column_mapping = {name: snake_case(name) for name in header_schema.names}
    require_columns(list(column_mapping.values()), columns, table)
    reader = spark.read.options(
        **options, enforceSchema=False, columnNameOfCorruptRecord="line_text"
    )
    records = _add_row_numbers(
        reader.csv(path, header_schema.add("line_text", "string")),
        "source_row",
        within=[],
    )
    return records.withColumnsRenamed(column_mapping).withColumn(
        "fault", F.when(F.isnotnull("line_text"), "number of fields")
    )


def read_file_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files at ``path`` as rows of ``file_name``, 1-based ``line_no`` and ``line_text``."""
    numbered_df = _add_row_numbers(
        spark.read.text(files.require_path(spark, path)),
        "line_no",
        within=["file_name"],
    )
    return numbered_df.selectExpr("file_name", "line_no", "value AS line_text")


def _split_fields(line: Column) -> Column:
    quote_aware_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_FIELD_PATTERN)
    )
    return F.when(line.contains('"'), quote_aware_fields).otherwise(F.split(line, ","))


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.like('"%"'), unquoted)
        .otherwise(field)
    )


def parse_lines_by_header(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse non-empty CSV data lines using each file's own header, adding ``columns`` as strings.

    Spark's CSV source applies one header to all files, which misaligns files with a different column
    order. Here column positions come from each file's first line. Missing columns and empty or missing
    fields become null. ``extra_fields`` is the line's field count minus the header's.
    """
    return _apply_header_layouts(lines, _parse_header_layouts(lines, columns), columns)


def _parse_header_layouts(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each file's header line number, field count and column indexes (-1 for a missing column)."""
    header = F.min_by("line_text", "line_no")
    header_names = F.transform(
        _split_fields(strip_byte_order_mark(header)),
        lambda name: snake_case_column(_unquote(name)),
    )
    layouts = (
        lines.groupBy("file_name")
        .agg(F.min("line_no").alias("header_no"), header_names.alias("names"))
        .selectExpr(
            "file_name",
            "header_no",
            "size(names) AS width",
            *[
                f"int(array_position(names, '{column}')) - 1 AS {column}_at"
                for column in columns
            ],
        )
    )
    return materialize(layouts, "file-layouts")


def _apply_header_layouts(
    lines: DataFrame, layouts: DataFrame, columns: Sequence[str]
) -> DataFrame:
    return (
        lines.join(layouts, "file_name")
        .where("line_no > header_no AND line_text <> ''")
        .withColumn("fields", _split_fields(F.col("line_text")))
        .select(
            *lines.columns,
            F.expr("size(fields) - width AS extra_fields"),
            *[
                _unquote(F.get("fields", f"{column}_at")).alias(column)
                for column in columns
            ],
        )
    )
