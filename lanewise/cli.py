"""Command-line interface: ``python -m lanewise <command> <folder> [options]``."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from lanewise.commands import commands
from lanewise.errors import OPERATOR_ERRORS
from lanewise.session import build_session
from lanewise.sources.tables import write_csv

# argparse settings for each supported command parameter.
OPTIONS = {
    "source_dir": {"help": "folder of raw tables"},
    "data_dir": {"help": "folder of raw tables, or of a stored star schema"},
    "csv_dir": {"help": "folder of CSV files"},
    "clean_dir": {"help": "folder written by the cleaning stage"},
    "filters_dir": {"help": "folder that holds the saved dashboard filters"},
    "capacity_dir": {"help": "folder that holds the warehouses' capacity plan"},
    "output_dir": {
        "help": "folder for the stored tables; without it, unpublished ones last only for this run"
    },
    "database": {"help": "catalog database to publish in"},
    "start_at": {"help": "stage from which to run again"},
    "statement": {"help": "Spark SQL over the star tables and their views"},
    "files_per_batch": {"type": int, "help": "most input files in one micro-batch"},
    "cutoff": {
        "type": date.fromisoformat,
        "help": "first order date that is scored rather than learned from",
    },
    "origin": {
        "type": date.fromisoformat,
        "help": "a day in the first month to forecast",
    },
    "months": {"type": int, "help": "number of months to forecast"},
    "measures": {"nargs": "+", "help": "names of measures"},
    "date_role": {"help": "the date by which orders count: ordered, due or delivered"},
    "questions": {"nargs": "+", "help": "the questions to answer, like Q1.1"},
    "multi_line": {
        "nargs": "+",
        "help": "files whose quoted values may hold line breaks, like products.csv",
    },
    "by": {"nargs": "*", "help": "fields to group by"},
    "filters": {
        "type": json.loads,
        "help": 'JSON, like {"year": 2024, "region": ["Europe", "Africa"]}',
    },
}


def _add_parameters(
    parser: argparse.ArgumentParser, command: Callable[..., DataFrame]
) -> None:
    _, *parameters = inspect.signature(command).parameters.values()
    for parameter in parameters:
        if parameter.default is parameter.empty:
            parser.add_argument(parameter.name, **OPTIONS[parameter.name])
        else:
            flag = "--" + parameter.name.replace("_", "-")
            parser.add_argument(
                flag, default=argparse.SUPPRESS, **OPTIONS[parameter.name]
            )
    parser.add_argument(
        "--show",
        type=int,
        default=40,
        metavar="ROWS",
        help="rows of the result to print",
    )
    parser.add_argument(
        "--export",
        metavar="FOLDER",
        help="also write the whole result as CSV below this folder",
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="lanewise", description="Order-fulfilment analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, command in commands().items():
        description = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(command=command)
        _add_parameters(subparser, command)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, print the first rows of its result, and return the exit code."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    num_rows = options.pop("show")
    export_dir = options.pop("export")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("lanewise").setLevel(logging.INFO)
    spark = build_session()
    spark.sparkContext.setLogLevel("ERROR")
    try:
        result_df = command(spark, **options)
    except (*OPERATOR_ERRORS, AnalysisException) as error:
        print(f"lanewise: {str(error).strip().splitlines()[0]}", file=sys.stderr)
        return 1
    if export_dir:
        result_df = write_csv(result_df, export_dir, command.__name__)
    result_df.show(num_rows, truncate=40)
    return 0
