"""The date dimension and the four master data dimensions."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise import domain
from lanewise.functions.dates import date_key, year_month, year_quarter
from lanewise.operators.dedupe import first_per_key
from lanewise.schemas import PRIMARY_KEYS, STAR_TABLES

CALENDAR_START_SETTING = "spark.lanewise.calendar.start"
CALENDAR_END_SETTING = "spark.lanewise.calendar.end"


def get_calendar_range(spark: SparkSession) -> tuple[date, date]:
    """Return the start and end dates of the reporting calendar. Session config overrides the defaults."""
    return (
        date.fromisoformat(
            spark.conf.get(CALENDAR_START_SETTING, domain.CALENDAR_START.isoformat())
        ),
        date.fromisoformat(
            spark.conf.get(CALENDAR_END_SETTING, domain.CALENDAR_END.isoformat())
        ),
    )


def build_calendar_columns(date_col: str) -> dict[str, Column]:
    """Derive the calendar columns from ``date_col``, using English names, ISO weeks and Monday as day 0."""
    return {
        "date_key": date_key(date_col),
        "date": F.col(date_col),
        "year": F.year(date_col),
        "quarter": F.quarter(date_col),
        "month": F.month(date_col),
        "month_name": F.date_format(date_col, "MMMM"),
        "month_abbr": F.date_format(date_col, "MMM"),
        "week": F.weekofyear(date_col),
        "day_of_month": F.dayofmonth(date_col),
        "day_of_week": F.weekday(date_col),
        "day_name": F.date_format(date_col, "EEEE"),
        "is_weekend": (F.weekday(date_col) >= 5).cast("int"),
        "year_month": year_month(date_col),
        "year_quarter": year_quarter(date_col),
    }


def calendar(spark: SparkSession, start_date: date, end_date: date) -> DataFrame:
    """Build the date dimension with one row per day from ``start_date`` to ``end_date``, inclusive."""
    offsets = spark.range(0, (end_date - start_date).days + 1, numPartitions=1)
    days = offsets.select(
        F.date_add(F.lit(start_date), F.col("id").cast("int")).alias("day")
    )
    return days.withColumns(build_calendar_columns("day")).drop("day")


def build_master_dimension(extract: DataFrame, table_name: str) -> DataFrame:
    """Build a dimension from its master data extract, keeping the first row per primary key, including a null key."""
    return first_per_key(extract, [PRIMARY_KEYS[table_name]]).selectExpr(
        *STAR_TABLES[table_name].names
    )
