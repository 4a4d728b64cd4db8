"""A report's filter context and the scopes that let a measure override it.

Orders are pre-aggregated once into cells, at a grain fine enough for every filter and grouping involved.
Removing a filter or shifting the period re-aggregates those cells without rescanning the orders.
"""

from abc import ABC, abstractmethod
from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanewise.measures.fields import DATE_FIELDS, Filters, filtered_field, passes
from lanewise.operators.totals import build_merge_aggregates
from lanewise.plans.dimensions import build_calendar_columns
from lanewise.plans.star import Star

SELECTABLE_FIELDS = ("carrier_name", "warehouse_name", "region")


def summarize(cells_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Roll up cells into groups. ``only_<field>`` is the field's non-null value if unique in the group, else null."""
    single_value_columns = [
        F.expr(f"if(min({field}) = max({field}), min({field}), NULL) AS only_{field}")
        for field in SELECTABLE_FIELDS
        if field in cells_df.columns
    ]
    return cells_df.groupBy(*by).agg(
        *build_merge_aggregates(cells_df), *single_value_columns
    )


@dataclass(frozen=True)
class Context:
    """Unfiltered pre-aggregated cells, with the filters and grouping to apply to them."""

    star: Star
    cells: DataFrame
    by: tuple[str, ...]
    filters: Filters

    def totals(self) -> DataFrame:
        return summarize(self.cells.where(passes(self.filters)), self.by)

    def without(self, fields: Collection[str]) -> "Context":
        """Return a copy with the given fields removed from the filters and grouping."""
        return replace(
            self,
            by=tuple(field for field in self.by if field not in fields),
            filters={
                name: value
                for name, value in self.filters.items()
                if filtered_field(name) not in fields
            },
        )


class Scope(ABC):
    """A context override used to evaluate a measure for the same report rows."""

    @property
    def needs(self) -> tuple[str, ...]:
        """Fields required in the cell grain, regardless of the report's grouping."""
        return ()

    @property
    def lifts(self) -> tuple[str, ...]:
        """Fields whose filters this scope overrides."""
        return ()

    @abstractmethod
    def apply(self, context: Context) -> Context:
        """Return the scoped context, whose grouping is a subset of ``context.by``."""


@dataclass(frozen=True)
class IgnoreFields(Scope):
    """Scope that ignores any filters and grouping on the given fields."""

    fields: tuple[str, ...]

    @property
    def lifts(self) -> tuple[str, ...]:
        return self.fields

    def apply(self, context: Context) -> Context:
        return context.without(self.fields)


@dataclass(frozen=True)
class AllRows(Scope):
    """Scope that keeps the filters and drops the grouping, giving the report's grand total."""

    def apply(self, context: Context) -> Context:
        return replace(context, by=())


class Period(Scope):
    """Scope that replaces the dates selected by the date filters and grouping with other date ranges."""

    needs = ("date",)
    lifts = DATE_FIELDS

    @abstractmethod
    def spans(self, days_df: DataFrame, group_fields: Sequence[str]) -> DataFrame:
        """Return the inclusive date ranges (``first``, ``last``) for each date group of the selected days."""

    def apply(self, context: Context) -> Context:
        non_date_context = context.without(DATE_FIELDS)
        group_fields = [field for field in context.by if field in DATE_FIELDS]
        date_filters = {
            name: value
            for name, value in context.filters.items()
            if name not in non_date_context.filters
        }
        ranges_df = self.spans(
            _get_selected_days(context.cells, date_filters, group_fields), group_fields
        )
        period_days_df = ranges_df.select(
            *group_fields, F.explode(F.sequence("first", "last")).alias("order_date")
        ).distinct()
        cells_df = context.cells.withColumn("order_date", F.col("date")).drop(
            *DATE_FIELDS
        )
        return replace(
            context,
            cells=cells_df.join(period_days_df, "order_date"),
            filters=non_date_context.filters,
        )


def _get_selected_days(
    cells_df: DataFrame, date_filters: Filters, group_fields: Sequence[str]
) -> DataFrame:
    """Return the days that match the filters, taken from the full calendar years that have orders.

    A group with no such days falls back to the year after each of those, since it can still have prior-period data.
    """
    years_df = (
        cells_df.selectExpr("year(date) AS year")
        .distinct()
        .selectExpr("posexplode(array(year, year + 1))")
    )
    explode_days_sql = (
        "explode(sequence(make_date(col, 1, 1), make_date(col, 12, 31))) AS day"
    )
    days_df = years_df.selectExpr("pos AS years_on", explode_days_sql).withColumns(
        build_calendar_columns("day")
    )
    min_year_offset = F.min("years_on").over(Window.partitionBy(*group_fields))
    return (
        days_df.where(passes(date_filters))
        .withColumn("nearest", min_year_offset)
        .where("years_on = nearest")
    )


def _build_period_bounds(
    days_df: DataFrame, group_fields: Sequence[str], start_date: Column
) -> DataFrame:
    return (
        days_df.groupBy(*group_fields)
        .agg(F.max("date").alias("last"))
        .withColumn("first", start_date)
    )


@dataclass(frozen=True)
class PriorPeriod(Period):
    """The selected days shifted back by ``months``. A month-end date extends to the end of the earlier month."""

    months: int

    def spans(self, days_df: DataFrame, group_fields: Sequence[str]) -> DataFrame:
        shifted_date = F.add_months("date", -self.months)
        end_date = F.when(
            F.col("date") == F.last_day("date"), F.last_day(shifted_date)
        ).otherwise(shifted_date)
        return days_df.select(
            *group_fields, shifted_date.alias("first"), end_date.alias("last")
        )


@dataclass(frozen=True)
class YearToDate(Period):
    """The period from 1 January through the last selected day."""

    def spans(self, days_df: DataFrame, group_fields: Sequence[str]) -> DataFrame:
        return _build_period_bounds(days_df, group_fields, F.trunc("last", "year"))


@dataclass(frozen=True)
class TrailingMonths(Period):
    """A rolling window of the given number of months, ending on the last selected day."""

    months: int

    def spans(self, days_df: DataFrame, group_fields: Sequence[str]) -> DataFrame:
        return _build_period_bounds(
            days_df, group_fields, F.add_months(F.date_add("last", 1), -self.months)
        )
