"""Load the fact table, enforcing its declared constraints."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lanewise.operators.combine import union_by_name
from lanewise.plans.star import open_star
from lanewise.quality.constraints import with_violations
from lanewise.schemas import FACT_ORDERS
from lanewise.session import run_together
from lanewise.sources.scratch import materialize, create_scratch_folder
from lanewise.sources.tables import write_table


def load_fact_with_constraints(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the orders that satisfy all not-null and foreign key constraints, and quarantine the rest.

    Returns one row per order, with a ``loaded`` flag and any ``violations``.
    """
    star = open_star(spark, data_dir)
    dimensions = star.dimensions()
    checked_df = materialize(with_violations(star.fact(), dimensions), "checked-facts")
    tables = {
        "loaded_orders": checked_df.where("violations IS NULL").select(
            *FACT_ORDERS.names
        ),
        "quarantined_orders": checked_df.where("violations IS NOT NULL"),
    }
    output_dir = output_dir or create_scratch_folder(spark, "strict-load")
    written_dfs = run_together(
        spark,
        [partial(write_table, df, output_dir, name) for name, df in tables.items()],
    )
    return union_by_name(written_dfs).selectExpr(
        "order_id", "violations IS NULL AS loaded", "violations"
    )
