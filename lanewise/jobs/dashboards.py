"""Build and write the datasets for the four dashboard pages."""

from collections.abc import Callable
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.jobs.star_schema import load_or_build_star
from lanewise.measures import cards, pages
from lanewise.measures.fields import SAVED_VIEWS, Filters
from lanewise.measures.saved_filters import read_filter_sets
from lanewise.measures.selection import FilteredStar, open_filtered_star
from lanewise.operators.combine import union_by_name
from lanewise.plans.facts import shared_totals, with_main_category
from lanewise.plans.star import Star
from lanewise.reports import carriers, delays, geography, kpis, overview, warehouses
from lanewise.schemas import MASTER_EXTRACTS
from lanewise.session import run_together
from lanewise.sources.scratch import create_scratch_folder, temporary
from lanewise.sources.tables import write_table

REFRESH_LOG = "last_refresh"
FILTERED_PAGES = "filtered_pages"
_DISPLAYED_DIMENSIONS = ("dim_carrier", "dim_warehouse", "dim_product")


def _get_page_builders(
    star: Star, filter_sets: DataFrame
) -> dict[str, dict[str, Callable[[], DataFrame]]]:
    """Return the dataset builder functions, keyed by page and then by dataset name."""
    fact_df = star.fact()
    carriers_df = star.carriers()
    warehouses_df = star.warehouses()
    products_df = star.products()
    totals_df = shared_totals(fact_df)
    return {
        "executive": {
            "dashboard_cards_by_filter": partial(
                cards.executive_cards, star, filter_sets
            ),
            "kpi_monthly_trends": partial(kpis.monthly_kpis, totals_df),
            "geo_drilldown": partial(geography.drilldown, totals_df),
            "order_status_split": partial(overview.status_split, totals_df),
            "region_priority_pivot": partial(geography.priority_mix, totals_df),
        },
        "carriers": {
            "carrier_scorecard": partial(
                carriers.yearly_scorecard, totals_df, carriers_df
            ),
            "carrier_quadrants": partial(
                carriers.cost_reliability_quadrants, totals_df, carriers_df
            ),
            "carrier_monthly_trend": partial(
                carriers.monthly_late_rates, totals_df, carriers_df
            ),
            "best_and_worst_carriers": partial(
                carriers.punctuality_extremes, totals_df, carriers_df
            ),
        },
        "warehouses": {
            "warehouse_season_heatmap": partial(
                warehouses.seasonal_late_rates, totals_df, warehouses_df
            ),
            "warehouse_scorecard": partial(
                warehouses.site_cards, totals_df, warehouses_df
            ),
            "warehouse_monthly_load": partial(
                warehouses.monthly_load, totals_df, warehouses_df
            ),
        },
        "delays": {
            "delay_distribution": partial(delays.delay_buckets, fact_df),
            "rolling_late_rate": partial(delays.late_rate_trend, totals_df),
            "kpi_by_category": partial(
                kpis.category_kpis, with_main_category(fact_df, products_df)
            ),
            "kpi_by_priority": partial(kpis.priority_kpis, totals_df),
            "critical_late_order_details": partial(
                cards.order_details, star, SAVED_VIEWS["critical_late"]
            ),
            "saved_view_alerts": partial(cards.alert_cards, star),
        },
    }


def _clear_refresh_log(spark: SparkSession, folder: str) -> None:
    """Truncate the refresh log. An empty log tells readers that the datasets may come from different refreshes."""
    write_table(
        spark.sql("SELECT timestamp(NULL) AS refreshed_at LIMIT 0"), folder, REFRESH_LOG
    )


def _log_refresh(counts_df: DataFrame, folder: str) -> DataFrame:
    log_df = counts_df.withColumn("refreshed_at", F.lit(datetime.now(UTC)))
    return write_table(log_df.coalesce(1), folder, REFRESH_LOG).drop("refreshed_at")


@temporary()
def refresh_dashboard_datasets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    filters_dir: str | None = None,
    filters: Filters | None = None,
) -> DataFrame:
    """Write each dataset to ``<page>/<dataset>`` and return its row and column counts.

    All datasets read the same snapshot of the fact and dimension tables, so they stay consistent
    even if the extracts change during the run. The ``last_refresh`` table is truncated first and
    populated last, with the counts and the refresh timestamp.
    """
    filter_sets = read_filter_sets(spark, filters_dir or data_dir)
    star = FilteredStar(
        load_or_build_star(
            spark, data_dir, MASTER_EXTRACTS if filters else _DISPLAYED_DIMENSIONS
        ),
        filters,
    )
    output_dir = output_dir or create_scratch_folder(spark, "dashboards")

    def write_dataset(
        page: str, name: str, builder: Callable[[], DataFrame]
    ) -> DataFrame:
        stored_df = write_table(builder(), f"{output_dir}/{page}", name)
        return stored_df.selectExpr(
            f"'{page}' AS page",
            f"'{name}' AS dataset",
            "count(*) AS row_count",
            f"{len(stored_df.columns)} AS column_count",
        )

    builders = _get_page_builders(star, filter_sets)
    tasks = [
        partial(write_dataset, page, *dataset)
        for page, datasets in builders.items()
        for dataset in datasets.items()
    ]
    _clear_refresh_log(spark, output_dir)
    return _log_refresh(union_by_name(run_together(spark, tasks)), output_dir)


@temporary()
def dashboard_pages_by_filter(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    filters_dir: str | None = None,
    filters: Filters | None = None,
) -> DataFrame:
    """Write and return the visuals of all four pages for the given filters, defaulting to every saved filter set.

    The carrier ranking and three-month trend are also written to ``filtered_pages/``. The
    ``last_refresh`` table in that directory is truncated first and populated last.
    """
    filter_sets = (
        read_filter_sets(spark, filters_dir or data_dir) if filters is None else None
    )
    visuals_df = pages.compute_page_visuals(
        open_filtered_star(spark, data_dir, filters), filter_sets
    )
    folder = (
        f"{output_dir or create_scratch_folder(spark, 'dashboards')}/{FILTERED_PAGES}"
    )
    _clear_refresh_log(spark, folder)
    stored_tables = {"visuals": write_table(visuals_df, folder, "visuals")}
    for name, builder in {
        "carrier_ranking": pages.carrier_ranking,
        "late_rate_trend": pages.late_rate_trend,
    }.items():
        stored_tables[name] = write_table(
            builder(stored_tables["visuals"]), folder, name
        )
    count_dfs = [
        df.selectExpr(f"'{name}' AS dataset", "count(*) AS row_count")
        for name, df in stored_tables.items()
    ]
    _log_refresh(union_by_name(count_dfs), folder)
    return stored_tables["visuals"]
