"""Star schema access for reports, backed by stored tables or derived from the raw extracts."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession

from lanewise.errors import MissingInputError
from lanewise.plans import dimensions, order_lines, orders
from lanewise.plans.facts import (
    build_flat_analysis_table,
    compute_high_value_threshold,
    build_order_facts,
)
from lanewise.schemas import (
    DIMENSIONS,
    EXTRACT_KEYS,
    MASTER_EXTRACTS,
    ORDER_LINES,
    ORDERS,
    STAR_TABLES,
)
from lanewise.sources import files
from lanewise.sources.raw import raw_path, read_raw
from lanewise.sources.tables import read_table


class Star(ABC):
    """Base class for accessing the fact and dimension tables of a data directory.

    Each table's files are listed once, so all reports on one instance see the same rows.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self._opened: dict[str, DataFrame] = {}

    @abstractmethod
    def orders(self, *, costs: bool = False, lines: bool = False) -> DataFrame:
        """Return the order facts. Shipping costs and line totals are expensive to compute, so they are opt-in."""

    @abstractmethod
    def order_lines(self) -> DataFrame:
        """Return the valid order lines, which may include orphans until joined to :meth:`orders`."""

    @abstractmethod
    def dimension(self, table: str) -> DataFrame:
        """Return a dimension by table name, such as ``dim_carrier``."""

    def fact(self) -> DataFrame:
        """Return the full fact table, including shipping costs and line totals."""
        return self.orders(costs=True, lines=True)

    def analytics(self) -> DataFrame:
        """Return the flat analysis table."""
        return self.derive_analytics()

    def derive_analytics(self) -> DataFrame:
        """Build the flat analysis table from the facts and dimensions, ignoring any stored copy."""
        fact_df = self.fact()
        high_value_threshold = compute_high_value_threshold(self.orders())
        return build_flat_analysis_table(
            fact_df,
            self.carriers(),
            self.warehouses(),
            self.products(),
            high_value_threshold,
        )

    def dimensions(self) -> dict[str, DataFrame]:
        return {table: self.dimension(table) for table in DIMENSIONS}

    def calendar(self) -> DataFrame:
        return self.dimension("dim_date")

    def carriers(self) -> DataFrame:
        return self.dimension("dim_carrier")

    def customers(self) -> DataFrame:
        return self.dimension("dim_customer")

    def products(self) -> DataFrame:
        return self.dimension("dim_product")

    def warehouses(self) -> DataFrame:
        return self.dimension("dim_warehouse")


class RawStar(Star):
    """Star schema derived on demand from the raw extracts."""

    def extract(self, table: str) -> DataFrame:
        if table not in self._opened:
            self._opened[table] = read_raw(self.spark, self.folder, table)
        return self._opened[table]

    def orders(self, *, costs: bool = False, lines: bool = False) -> DataFrame:
        """Build the order facts. Once orders are cleaned with costs, later calls reuse that materialized result."""
        if costs and "clean_orders" not in self._opened:
            self._opened["clean_orders"] = orders.clean(self.extract("raw_orders"))
        clean_df = self._opened.get("clean_orders") or orders.clean_without_costs(
            self.extract("raw_orders")
        )
        return build_order_facts(clean_df, self.order_lines() if lines else None)

    def order_lines(self) -> DataFrame:
        return order_lines.get_valid_lines(self.extract("raw_order_lines"))

    def dimension(self, table: str) -> DataFrame:
        if table == "dim_date":
            return dimensions.calendar(
                self.spark, *dimensions.get_calendar_range(self.spark)
            )
        return dimensions.build_master_dimension(
            self.extract(MASTER_EXTRACTS[table]), table
        )


class CleanStar(RawStar):
    """Star schema built from the stored clean orders and lines, with only master data read from the extracts."""

    def __init__(self, spark: SparkSession, source_dir: str, clean_dir: str) -> None:
        super().__init__(spark, source_dir)
        self._orders = read_table(spark, clean_dir, "clean_orders", ORDERS)
        self._lines = read_table(spark, clean_dir, "clean_order_lines", ORDER_LINES)

    def orders(self, *, costs: bool = False, lines: bool = False) -> DataFrame:
        return build_order_facts(self._orders, self._lines if lines else None)

    def order_lines(self) -> DataFrame:
        return self._lines


class StoredStar(Star):
    """Star schema read from the tables written by the cleaning and modelling stages."""

    def table(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = read_table(
                self.spark, self.folder, name, STAR_TABLES[name]
            )
        return self._opened[name]

    def orders(self, *, costs: bool = False, lines: bool = False) -> DataFrame:
        return self.table("fact_orders")

    def order_lines(self) -> DataFrame:
        return read_table(self.spark, self.folder, "clean_order_lines", ORDER_LINES)

    def dimension(self, table: str) -> DataFrame:
        return self.table(table)

    def analytics(self) -> DataFrame:
        return self.table("analytics")


def open_star(spark: SparkSession, data_dir: str) -> Star:
    """Return the star schema for a directory containing raw extracts or stored star tables.

    If both are present, the extracts take precedence because the stored tables may be stale.
    """
    if any(files.exists(spark, raw_path(data_dir, table)) for table in EXTRACT_KEYS):
        return RawStar(spark, data_dir)
    if any(files.exists(spark, f"{data_dir}/{table}") for table in STAR_TABLES):
        return StoredStar(spark, data_dir)
    raise MissingInputError(
        f"Input not found: {data_dir} holds neither raw extracts nor a stored star schema"
    )
