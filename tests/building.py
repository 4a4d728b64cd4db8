"""Builders for small raw test tables. All names, ids and amounts are synthetic."""

from collections.abc import Mapping, Sequence
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lanewise.schemas import RAW_TABLES

Rows = Sequence[Mapping[str, object]]


def order(
    order_id: str | None,
    placed: str = "2024-01-10",
    delay: int = 0,
    **overrides: str | None,
) -> dict:
    """Build a valid raw order, due five days after ``placed`` and delivered ``delay`` days after the due date."""
    due_date = date.fromisoformat(placed) + timedelta(5)
    return {
        "order_id": order_id,
        "customer_id": "U1",
        "order_date": placed,
        "expected_delivery_date": str(due_date),
        "actual_delivery_date": str(due_date + timedelta(delay)),
        "carrier_id": "C1",
        "warehouse_id": "W1",
        "region": "Europe",
        "country": "Norland",
        "order_status": "Delivered",
        "shipping_cost": "10.00",
        "order_value": "100.00",
        "priority_level": "Standard",
    } | overrides


def make_order_line(
    line_id: str | None, order_id: str | None, **overrides: str | None
) -> dict:
    return {
        "order_line_id": line_id,
        "order_id": order_id,
        "product_id": "P1",
        "quantity": "1",
        "unit_price": "10.00",
        "discount": "0",
        "line_total": "999",
    } | overrides


def update(
    update_id: int, order_id: str | None, at: str | None, **overrides: object
) -> dict:
    """Build a change feed message for a pending order, received with no delay after its event time."""
    event_time = datetime.fromisoformat(at or "2024-01-01").replace(tzinfo=UTC)
    typed_fields = {
        "update_id": update_id,
        "updated_at": event_time if at else None,
        "received_at": event_time,
        "order_date": date(2024, 1, 10),
        "expected_delivery_date": date(2024, 1, 15),
        "actual_delivery_date": None,
        "order_status": "Pending",
        "shipping_cost": Decimal("10.00"),
        "order_value": Decimal("100.00"),
    }
    return order(order_id) | typed_fields | overrides


def make_raw_table(table_name: str, rows: Rows) -> pa.Table:
    """Build an Arrow table with the raw table's schema. ``source_row`` defaults to the 1-based row position."""
    records = [
        {"source_row": position, **row} for position, row in enumerate(rows, start=1)
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(RAW_TABLES[table_name]))


def make_raw_df(spark: SparkSession, table_name: str, rows: Rows) -> DataFrame:
    return spark.createDataFrame(make_raw_table(table_name, rows))


def make_df(spark: SparkSession, schema_ddl: str, rows: Sequence[tuple]) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, to_arrow_schema(schema)))


def append_raw_file(folder: Path, table_name: str, rows: Rows) -> None:
    """Append a Parquet part file to a raw table."""
    table_dir = folder / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_raw_table(table_name, rows),
        table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet",
    )


def write_source(folder: Path, **tables: Rows) -> str:
    """Write all raw tables to a source directory, leaving unspecified tables empty."""
    for table_name in RAW_TABLES:
        append_raw_file(folder, table_name, tables.get(table_name, []))
    return str(folder)


def collect_column_by_key(df: DataFrame, column: str, key: str = "order_id") -> dict:
    """Collect one column into a dict indexed by the ``key`` column."""
    return {row[key]: row[column] for row in df.collect()}
