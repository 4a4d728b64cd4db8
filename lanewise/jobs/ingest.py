"""Ingest CSV files: source system extracts and sales channel order files."""

import logging
from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.errors import UnknownNameError
from lanewise.functions.parsing import parse_date, parse_double
from lanewise.operators.combine import union_by_name
from lanewise.operators.profiling import union_table_profiles
from lanewise.schemas import EXTRACT_KEYS, ORDER_DATES, ORDERS
from lanewise.session import run_together
from lanewise.sources import files
from lanewise.sources.csv_files import (
    parse_lines_by_header,
    read_csv_extract,
    read_file_lines,
)
from lanewise.sources.raw import raw_name, read_raw
from lanewise.sources.scratch import create_scratch_folder, temporary
from lanewise.sources.tables import write_table

log = logging.getLogger(__name__)


def store_order_files(lines_df: DataFrame, output_dir: str) -> DataFrame:
    """Parse CSV lines into typed orders and write them, quarantining lines with too many fields.

    Unparseable dates and amounts become null; nothing is imputed, rounded or deduplicated. Returns
    one row per data line, with an ``accepted`` flag.
    """
    parsed_df = parse_lines_by_header(lines_df, ORDERS.names)
    typed_df = parsed_df.where("extra_fields <= 0").withColumns(
        {
            **{name: parse_date(name) for name in ORDER_DATES},
            **{name: parse_double(name) for name in ("shipping_cost", "order_value")},
        }
    )
    tables = {
        "ingested_orders": typed_df.select("file_name", "line_no", *ORDERS.names),
        "rejected_lines": parsed_df.where("extra_fields > 0").select(
            "file_name", "line_no", "line_text"
        ),
    }
    accepted_df, rejected_df = run_together(
        lines_df.sparkSession,
        [partial(write_table, df, output_dir, name) for name, df in tables.items()],
    )
    status_df = union_by_name(
        [
            accepted_df.withColumn("accepted", F.lit(True)),
            rejected_df.withColumn("accepted", F.lit(False)),
        ]
    )
    return status_df.select("file_name", "line_no", "accepted", *ORDERS.names)


def ingest_order_files(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest sales channel orders from the ``order_file_lines`` table in ``source_dir``."""
    lines_df = read_raw(spark, source_dir, "order_file_lines")
    return store_order_files(
        lines_df, output_dir or create_scratch_folder(spark, "ingest")
    )


def ingest_order_folder(
    spark: SparkSession, csv_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest sales channel orders from a directory of CSV files."""
    return store_order_files(
        read_file_lines(spark, csv_dir),
        output_dir or create_scratch_folder(spark, "ingest"),
    )


def csv_name(table: str) -> str:
    return f"{table.removeprefix('raw_')}.csv"


def import_csv_extracts(
    spark: SparkSession, csv_dir: str, output_dir: str, multi_line: Collection[str] = ()
) -> DataFrame:
    """Import ``orders.csv``, ``order_lines.csv`` and the four master data files as raw source tables.

    Malformed records are quarantined under ``rejected/``. Returns the written and rejected row counts per
    table. ``multi_line`` lists the files whose quoted values may contain line breaks.
    """
    paths = {
        table: files.require_path(spark, f"{csv_dir}/{csv_name(table)}")
        for table in EXTRACT_KEYS
    }
    for name in set(multi_line).difference(map(csv_name, paths)):
        raise UnknownNameError("file", name, map(csv_name, paths))

    @temporary()
    def import_extract(table: str) -> DataFrame:
        extract = read_csv_extract(
            spark, paths[table], table, csv_name(table) in multi_line
        )
        accepted_df = write_table(extract.accepted, output_dir, raw_name(table))
        if rejected_count := write_table(
            extract.rejected, f"{output_dir}/rejected", table
        ).count():
            log.warning(
                "Rejected %d records of %s; see %s/rejected/%s",
                rejected_count,
                paths[table],
                output_dir,
                table,
            )
        return accepted_df.selectExpr(
            "count(*) AS row_count", f"{rejected_count}L AS rejected_count"
        )

    return union_table_profiles(
        dict(
            zip(
                paths,
                run_together(
                    spark, [partial(import_extract, table) for table in paths]
                ),
            )
        )
    )
