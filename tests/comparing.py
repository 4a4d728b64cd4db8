"""Helpers for comparing results with each other and with DuckDB reference results."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from lanewise import crosscheck
from lanewise.schemas import RAW_TABLES

STATEMENTS = crosscheck.build_standalone_queries()

SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "DATE": "date",
    "BOOLEAN": "boolean",
}


def query_duckdb(source_dir: str, statement: str) -> duckdb.DuckDBPyConnection:
    """Run a SQL statement in DuckDB against the raw tables in ``source_dir``."""
    connection = duckdb.connect()
    for table_name in RAW_TABLES:
        path = Path(source_dir, f"{table_name}.parquet")
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table_name)
    return connection.execute(statement)


def _in_order(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        exact_values = [repr(value) for value in row if not isinstance(value, float)]
        return exact_values, [
            round(value, 6) for value in row if isinstance(value, float)
        ]

    return sorted(map(tuple, rows), key=sort_key)


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, comparing doubles within floating-point tolerance."""
    actual = _in_order(actual)
    expected = _in_order(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"\n found {actual_row}\nwanted {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, wanted {len(expected)}"


def assert_matches_sql(actual_df: DataFrame, query_name: str, source_dir: str) -> None:
    """Assert that ``actual_df`` has the same columns, types and rows as the named reference SQL query."""
    cursor = query_duckdb(source_dir, STATEMENTS[query_name])
    expected_dtypes = [
        (name, SPARK_TYPES.get(str(duckdb_type), str(duckdb_type)))
        for name, duckdb_type, *_ in cursor.description
    ]
    assert (
        actual_df.dtypes == expected_dtypes
    ), f"\n found {actual_df.dtypes}\nwanted {expected_dtypes}"
    assert_same_rows(actual_df.collect(), cursor.fetchall())


def query_sql_model(source_dir: str, query: str) -> list[tuple]:
    """Return the rows of a query over the SQL model's cleaned tables, such as ``deliveries`` or ``analytics``."""
    return query_duckdb(source_dir, crosscheck.inline_model_tables(query)).fetchall()
