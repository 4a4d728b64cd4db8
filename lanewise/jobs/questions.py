"""Run the 23 standard business queries against the published tables and views."""

from collections.abc import Callable, Collection
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from lanewise.errors import UnknownNameError
from lanewise.jobs import catalog
from lanewise.jobs.star_schema import load_or_build_star
from lanewise.operators.combine import union_by_name
from lanewise.operators.ranking import global_window
from lanewise.plans.facts import shared_totals
from lanewise.plans.views import DELAY_VIEW_NAME, register_kpi_views, with_common_keys
from lanewise.reports import (
    carriers,
    delays,
    finance,
    geography,
    overview,
    routing,
    warehouses,
)
from lanewise.session import run_together
from lanewise.sources.scratch import create_scratch_folder
from lanewise.sources.tables import write_table

_TABLES = ("fact_orders", "dim_carrier", "dim_warehouse")
_VIEW_KEY = ("view_name", "group_key", "sub_key")
_METRIC_TYPES = {
    "total_orders": "bigint",
    "total_revenue": "double",
    "late_rate_pct": "double",
}


@dataclass(frozen=True)
class Question:
    """A business query whose result is ordered by the optional ``sort_by`` column, then by its ``key`` columns."""

    answer: Callable[[], DataFrame]
    key: tuple[str, ...]
    sort_by: str | None = None
    descending: bool = False
    first: int | None = None

    def in_order(self) -> DataFrame:
        """Return the result with a ``position`` row number. Results are small enough to sort in one partition."""
        sort_cols = (
            [(F.desc if self.descending else F.asc)(self.sort_by)]
            if self.sort_by
            else []
        )
        position = F.row_number().over(global_window().orderBy(*sort_cols, *self.key))
        ranked_df = self.answer().select(position.cast("long").alias("position"), "*")
        return (
            ranked_df.where(F.col("position") <= self.first)
            if self.first
            else ranked_df
        )

    def outline(self, result_df: DataFrame) -> list[Column]:
        """Return the summary columns common to all query results."""
        is_numeric = self.sort_by and isinstance(
            result_df.schema[self.sort_by].dataType, NumericType
        )
        metrics = {
            name: F.col(name) if name in result_df.columns else F.lit(None)
            for name in _METRIC_TYPES
        }
        return [
            F.col("position"),
            F.array_join(
                F.array(*(F.col(name).cast("string") for name in self.key)), "|", ""
            ).alias("row_key"),
            (F.col(self.sort_by) if is_numeric else F.lit(None))
            .cast("double")
            .alias("sort_value"),
            *(
                metrics[name].cast(data_type).alias(name)
                for name, data_type in _METRIC_TYPES.items()
            ),
        ]


def _get_table_reader(
    spark: SparkSession, data_dir: str, database: str | None
) -> Callable[[str], DataFrame]:
    """Return a table and view reader that uses the catalog if ``data_dir`` is published, or temp views otherwise."""
    if catalog.is_published(spark, data_dir, database):
        qualified_names = catalog.get_qualified_names(spark, database)
        return lambda name: spark.table(qualified_names[name])
    star = load_or_build_star(spark, data_dir, _TABLES)
    for name in _TABLES:
        star.table(name).createOrReplaceTempView(name)
    register_kpi_views(*map(spark.table, _TABLES))
    delays.delay_buckets(star.fact()).createOrReplaceTempView(DELAY_VIEW_NAME)
    return spark.table


def _build_questions(read_table: Callable[[str], DataFrame]) -> dict[str, Question]:
    """Build the queries, keyed by question ID. Those not backed by a view share one scan of the fact table."""
    fact_df, carriers_df, warehouses_df = map(read_table, _TABLES)
    totals_df = shared_totals(fact_df)

    def from_view(name: str, *sort_args: str, **options: int) -> Question:
        return Question(
            lambda: with_common_keys(read_table(name), name),
            _VIEW_KEY,
            *sort_args,
            **options,
        )

    def bind_report(
        report: Callable[..., DataFrame], *dimension_dfs: DataFrame
    ) -> Callable[[], DataFrame]:
        return partial(report, totals_df, *dimension_dfs)

    desc_question = partial(Question, descending=True)
    revenue_at_risk = bind_report(finance.revenue_at_risk)
    warehouse_key = ("warehouse_name", "city", "country")
    month_col = "order_year_month"
    return {
        "Q1.1": from_view("v_kpi_global"),
        "Q1.2": from_view("v_kpi_monthly"),
        "Q1.3": desc_question(
            bind_report(overview.status_split), ("order_status",), "nb_orders"
        ),
        "Q1.4": from_view("v_kpi_by_priority"),
        "Q2.1": Question(
            partial(read_table, DELAY_VIEW_NAME), ("delay_bucket",), "bucket_order"
        ),
        "Q2.2": desc_question(
            partial(delays.longest_delays, fact_df), ("order_id",), "delay_days"
        ),
        "Q2.3": Question(bind_report(delays.late_rate_trend), (month_col,)),
        "Q2.4": Question(
            bind_report(delays.lateness_by_quarter), ("order_year", "order_quarter")
        ),
        "Q2.5": desc_question(
            lambda: revenue_at_risk().where("late_orders > 0"),
            ("priority_level",),
            "avg_delay_days",
        ),
        "Q3.1": from_view("v_kpi_by_carrier", "late_rate_pct"),
        "Q3.2": from_view("v_kpi_by_carrier", "late_rate_pct", first=3),
        "Q3.3": from_view(
            "v_kpi_by_carrier", "late_rate_pct", descending=True, first=3
        ),
        "Q3.4": Question(
            bind_report(carriers.cost_of_punctuality, carriers_df),
            ("carrier_name", "carrier_type"),
            "late_rate_pct",
        ),
        "Q3.5": Question(
            bind_report(routing.mode_and_service, carriers_df),
            ("carrier_type", "service_level"),
        ),
        "Q4.1": from_view("v_kpi_by_warehouse", "total_orders", descending=True),
        "Q4.2": desc_question(
            bind_report(warehouses.lateness_by_site, warehouses_df),
            warehouse_key,
            "late_rate_pct",
        ),
        "Q4.3": Question(
            bind_report(warehouses.monthly_load, warehouses_df),
            ("warehouse_name", month_col),
            month_col,
        ),
        "Q5.1": from_view("v_kpi_by_region", "total_orders", descending=True),
        "Q5.2": desc_question(
            bind_report(geography.compare_regions), ("region",), "late_rate_pct"
        ),
        "Q5.3": Question(
            bind_report(geography.longest_lead_times), ("country", "region"), "place"
        ),
        "Q6.1": desc_question(
            bind_report(finance.cost_ratio_by_region), ("region",), "actual_ratio_pct"
        ),
        "Q6.2": Question(bind_report(finance.revenue_and_cost_by_month), (month_col,)),
        "Q6.3": desc_question(revenue_at_risk, ("priority_level",), "late_revenue"),
    }


def run_business_queries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    questions: Collection[str] | None = None,
    database: str | None = None,
) -> DataFrame:
    """Run the selected business queries (all by default) and write each full, ordered result.

    Returns a summary of every result: the position, key, sort value and main metrics of each row.
    """
    registry = _build_questions(_get_table_reader(spark, data_dir, database))
    if unknown_ids := set(questions or ()) - registry.keys():
        raise UnknownNameError("question", min(unknown_ids), registry)
    output_dir = output_dir or create_scratch_folder(spark, "answers")

    def run_query(question_id: str) -> DataFrame:
        result_df = write_table(
            registry[question_id].in_order(), output_dir, question_id
        )
        return result_df.select(
            F.lit(question_id).alias("question"),
            *registry[question_id].outline(result_df),
        )

    return union_by_name(
        run_together(
            spark,
            [
                partial(run_query, question_id)
                for question_id in dict.fromkeys(questions or registry)
            ],
        )
    )
