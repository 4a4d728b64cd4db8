"""A view of the star schema with a report user's filters and one of the three date roles applied."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.errors import UnknownNameError
from lanewise.measures.fields import (
    Filters,
    filtered_field,
    passes,
    get_source_columns,
    with_fields,
)
from lanewise.plans.facts import build_order_date_columns
from lanewise.plans.star import Star, open_star

DATE_ROLES = {
    "ordered": "order_date",
    "due": "expected_delivery_date",
    "delivered": "actual_delivery_date",
}


class FilteredStar(Star):
    """A star schema limited to orders matching the filters, with ``order_date`` replaced by the date role's column.

    Cleaning still runs on all orders, and dimensions are not filtered.
    """

    def __init__(
        self, star: Star, filters: Filters | None = None, date_role: str = "ordered"
    ) -> None:
        if date_role not in DATE_ROLES:
            raise UnknownNameError("date role", date_role, DATE_ROLES)
        super().__init__(star.spark, star.folder)
        self._star = star
        self._filters = filters or {}
        self._day = DATE_ROLES[date_role]

    def orders(self, *, costs: bool = False, lines: bool = False) -> DataFrame:
        fields = [filtered_field(name) for name in self._filters]
        orders = self._star.orders(
            costs=costs, lines=lines or "main_product_id" in get_source_columns(fields)
        )
        if self._day != "order_date":
            orders = orders.withColumn("order_date", F.col(self._day)).withColumns(
                build_order_date_columns()
            )
        return (
            with_fields(orders, self, fields)
            .where(passes(self._filters))
            .selectExpr(*orders.columns)
        )

    def order_lines(self) -> DataFrame:
        return self._star.order_lines()

    def dimension(self, table: str) -> DataFrame:
        return self._star.dimension(table)

    def analytics(self) -> DataFrame:
        """Return analytics rows for the filtered orders. Flags are still computed over all orders."""
        return self._star.analytics().join(
            self.orders().select("order_id"), "order_id", "semi"
        )


def open_filtered_star(
    spark: SparkSession, data_dir: str, filters: Filters | None
) -> Star:
    """Open the star schema in ``data_dir`` and apply ``filters``, if any."""
    star = open_star(spark, data_dir)
    return FilteredStar(star, filters) if filters else star
