"""Test report pages with filters and date roles, and the predefined business queries."""

import pytest

from lanewise.commands import commands
from lanewise.errors import UnknownNameError
from lanewise.jobs import catalog, dashboards, questions
from lanewise.measures import cards, evaluation, monthly
from lanewise.measures.selection import FilteredStar
from lanewise.plans.star import StoredStar
from lanewise.reports import carriers, delays, warehouses
from tests.comparing import assert_same_rows, query_sql_model

COMMANDS = commands()
FILTERS = {"year": 2024, "carrier_name": ["Swift", "Steady"], "region": "Europe"}
FILTER_PREDICATE = (
    "order_year = 2024 AND carrier_id IN ('C1', 'C2', 'C3') AND region = 'Europe'"
)


@pytest.mark.parametrize(
    ("command", "page", "masters"),
    [
        ("warehouse_season_heatmap", warehouses.seasonal_late_rates, ["dim_warehouse"]),
        ("carrier_quadrants", carriers.cost_reliability_quadrants, ["dim_carrier"]),
        ("best_and_worst_carriers", carriers.punctuality_extremes, ["dim_carrier"]),
        ("delay_distribution", delays.delay_buckets, []),
    ],
)
def test_filtered_page_matches_page_built_from_filtered_facts(
    spark, messy, messy_star, command, page, masters
):
    star = StoredStar(spark, messy_star)
    expected = page(
        star.fact().where(FILTER_PREDICATE), *map(star.dimension, masters)
    ).collect()
    assert expected
    assert_same_rows(COMMANDS[command](spark, messy, FILTERS).collect(), expected)


def test_order_details_and_stored_pages_apply_filters(
    spark, messy, messy_star, tmp_path
):
    expected = query_sql_model(
        messy, f"SELECT 'chosen', order_id FROM deliveries WHERE {FILTER_PREDICATE}"
    )
    details_df = cards.order_details_by_filter(spark, messy_star, FILTERS)
    assert_same_rows(details_df.select("filter_set", "order_id").collect(), expected)

    pages_df = dashboards.dashboard_pages_by_filter(
        spark, messy_star, str(tmp_path), filters=FILTERS
    )
    assert pages_df.where("visual = 'all'").first().total_orders == len(expected)
    trend_df, ranking_df, log_df = (
        spark.read.parquet(str(tmp_path / dashboards.FILTERED_PAGES / name))
        for name in ("late_rate_trend", "carrier_ranking", dashboards.REFRESH_LOG)
    )
    filtered_star = FilteredStar(StoredStar(spark, messy_star), FILTERS)
    expected_trend_df = evaluation.evaluate_measures(
        filtered_star, ["late_rate_pct", "late_rate_3m_pct"], ["year_month"]
    )
    assert_same_rows(trend_df.drop("filter_set").collect(), expected_trend_df.collect())
    assert [row["rank"] for row in ranking_df.orderBy("late_rate_pct").collect()] == [
        1,
        2,
    ] and log_df.count() == 3


def test_failed_dashboard_refresh_leaves_refresh_log_empty(
    spark, messy, messy_star, tmp_path, monkeypatch
):
    def refresh():
        dashboards.refresh_dashboard_datasets(
            spark, messy_star, str(tmp_path), messy, FILTERS
        )

    def raise_connection_error(*_):
        raise ConnectionError("made-up outage")

    refresh()
    status_counts_df = spark.read.parquet(
        str(tmp_path / "executive" / "order_status_split")
    ).select("order_status", "nb_orders")
    expected = query_sql_model(
        messy,
        f"SELECT order_status, count(*) FROM deliveries WHERE {FILTER_PREDICATE} GROUP BY 1",
    )
    assert_same_rows(status_counts_df.collect(), expected)
    monkeypatch.setattr(dashboards, "run_together", raise_connection_error)
    with pytest.raises(ConnectionError):
        refresh()
    assert spark.read.parquet(str(tmp_path / dashboards.REFRESH_LOG)).isEmpty()


def test_measures_support_delivered_date_role(spark, messy_star):
    measure_names = [
        "total_orders",
        "late_revenue",
        "orders_mom_growth_pct",
        "revenue_ytd",
        "late_rate_3m_pct",
    ]
    actual_df = evaluation.evaluate_measures_ad_hoc(
        spark, messy_star, measure_names, ["year_month"], {"year": 2024}, "delivered"
    )
    expected_df = monthly.measures_by_date_role(spark, messy_star)
    expected_df = expected_df.where(
        "date_role = 'delivered' AND year_month LIKE '2024%' AND total_orders > 0"
    )
    assert_same_rows(
        actual_df.collect(), expected_df.select("year_month", *measure_names).collect()
    )
    with pytest.raises(UnknownNameError, match="paid"):
        evaluation.evaluate_measures_ad_hoc(spark, messy_star, date_role="paid")


def test_all_business_queries_return_and_write_ordered_results(
    spark, messy, messy_star, tmp_path
):
    summary_rows = questions.run_business_queries(
        spark.newSession(), messy_star, str(tmp_path)
    ).collect()

    def get_result(question_id):
        return [
            (row.row_key, row.sort_value)
            for row in sorted(summary_rows, key=lambda row: row[:2])
            if row[0] == question_id
        ]

    rates_sql = "SELECT 'v_kpi_by_carrier|' || carrier_id || '|', round(100 * avg(is_late), 2) FROM deliveries GROUP BY 1"
    quarters_sql = "SELECT DISTINCT order_year || '|' || order_quarter, NULL FROM deliveries ORDER BY 1"
    assert get_result("Q1.1") == [("v_kpi_global||", None)]
    assert get_result("Q2.2") == query_sql_model(
        messy, "SELECT order_id, delay_days FROM fact ORDER BY 2 DESC, 1 LIMIT 20"
    )
    assert get_result("Q2.4") == query_sql_model(messy, quarters_sql)
    assert get_result("Q3.1") == query_sql_model(messy, f"{rates_sql} ORDER BY 2, 1")
    assert get_result("Q3.3") == query_sql_model(
        messy, f"{rates_sql} ORDER BY 2 DESC, 1 LIMIT 3"
    )
    assert len(list(tmp_path.iterdir())) == 23
    stored_rows = spark.read.parquet(str(tmp_path / "Q4.3")).collect()
    assert [row.position for row in stored_rows] == list(
        range(1, len(stored_rows) + 1)
    ) and "total_items_shipped" in stored_rows[0]


def test_business_queries_use_catalog_when_source_is_published(
    spark, messy, messy_star
):
    session = spark.newSession()
    catalog.publish(session, messy_star, "asked")
    summary_df = questions.run_business_queries(
        session, messy_star, questions=["Q1.1"], database="asked"
    )
    assert summary_df.select("total_orders").collect() == query_sql_model(
        messy, "SELECT count(*) FROM clean"
    )
    assert not any(table.isTemporary for table in session.catalog.listTables("asked"))


def test_selected_query_results_are_written_even_when_empty(spark, empty, tmp_path):
    summary_df = questions.run_business_queries(
        spark.newSession(), empty, str(tmp_path), ["Q1.1", "Q3.2"]
    )
    assert summary_df.select("question", "total_orders").collect() == [("Q1.1", 0)]
    assert sorted(path.name for path in tmp_path.iterdir()) == ["Q1.1", "Q3.2"]
