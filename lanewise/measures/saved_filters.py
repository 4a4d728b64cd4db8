"""Read the filter sets saved by report users and match rows against them.

Values selected within a slicer are combined with OR. Null values, invalid dates and unknown slicers are ignored.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.functions.parsing import parse_date
from lanewise.measures.fields import DATE_BOUND_OPERATORS, filtered_field
from lanewise.sources.raw import read_raw

# Multi-select slicers, ordered from most to least selective.
LIST_SLICERS = (
    "warehouse_name",
    "country",
    "carrier_name",
    "year_quarter",
    "region",
    "carrier_type",
    "year",
    "priority_level",
    "order_status",
)
SLICER_FIELDS = (
    *LIST_SLICERS,
    *{filtered_field(name) for name in DATE_BOUND_OPERATORS},
)

# Filter set name for ad hoc filters that are passed in directly.
SELECTED_FILTER_SET = "chosen"


def read_filter_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per filter set, with the selected values of each list slicer and the widest date bounds."""
    return (
        read_raw(spark, data_dir, "dashboard_filters")
        .withColumn("day", parse_date("choice"))
        .groupBy("filter_set")
        .agg(
            F.expr("min(day) FILTER (WHERE slicer = 'date_from') AS date_from"),
            F.expr("max(day) FILTER (WHERE slicer = 'date_to') AS date_to"),
            *[
                F.expr(
                    f"collect_set(choice) FILTER (WHERE slicer = '{name}') AS {name}_in"
                )
                for name in LIST_SLICERS
            ],
        )
    )


def match_filter_sets(df: DataFrame, filter_sets: DataFrame) -> DataFrame:
    """Return each row once per matching ``filter_set``. ``df`` must contain the ``SLICER_FIELDS``.

    Each set is keyed by the selected values of its most selective slicer, and each row by its own
    values for the slicers used as keys. An equi-join on those keys finds candidate matches without
    a cross join, and the remaining slicers are applied as a filter.
    """
    when_clauses = " ".join(
        f"WHEN size({name}_in) > 0 THEN map('{name}', {name}_in)"
        for name in LIST_SLICERS
    )
    keyed_sets = filter_sets.selectExpr(
        "*",
        f"explode(CASE {when_clauses} ELSE map('none', array('')) END) AS (slicer, choices)",
    )
    value_exprs = {"none": "''"} | {name: f"string({name})" for name in LIST_SLICERS}
    key_slicers = sorted(
        row.slicer for row in keyed_sets.select("slicer").distinct().collect()
    ) or ["none"]
    stack_args = ", ".join(f"'{name}', {value_exprs[name]}" for name in key_slicers)
    conditions = [
        f"(size({name}_in) = 0 OR array_contains({name}_in, string({name})))"
        for name in LIST_SLICERS
    ]
    conditions += [
        "(date_from IS NULL OR order_date >= date_from)",
        "(date_to IS NULL OR order_date <= date_to)",
    ]
    return (
        df.selectExpr(
            "*", f"stack({len(key_slicers)}, {stack_args}) AS (slicer, choice)"
        )
        .join(
            keyed_sets.withColumn("choice", F.explode("choices")), ["slicer", "choice"]
        )
        .where(" AND ".join(conditions))
        .select("filter_set", *df.columns)
    )
