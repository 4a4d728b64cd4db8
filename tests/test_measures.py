"""Tests for filtered and grouped measures against reference values computed from order-level data."""

from datetime import date

import pytest

from lanewise.errors import UnknownNameError
from lanewise.measures.cards import order_details
from lanewise.measures.context import PriorPeriod
from lanewise.measures.definitions import MEASURES, TOTAL_ORDERS, ScopedMeasure
from lanewise.measures.evaluation import evaluate_measures, evaluate_measures_ad_hoc
from lanewise.measures.fields import FIELD_SOURCES
from lanewise.measures.monthly import time_intelligence
from lanewise.plans.star import open_star
from tests.building import collect_column_by_key, order, write_source
from tests.comparing import assert_same_rows, query_sql_model

TIME_MEASURES = [
    "orders_mom_growth_pct",
    "revenue_yoy_growth_pct",
    "orders_ytd",
    "revenue_ytd",
    "late_rate_3m_pct",
]


@pytest.fixture(scope="module")
def star(spark, messy_star):
    return open_star(spark, messy_star)


def test_grouping_by_all_fields_preserves_total_order_count(star, messy):
    groups = evaluate_measures(star, ["total_orders"], by=list(FIELD_SOURCES)).collect()
    assert [(sum(group.total_orders for group in groups),)] == query_sql_model(
        messy, "SELECT count(*) FROM clean"
    )


def test_measures_return_defaults_when_filter_matches_no_rows(star):
    row = (
        evaluate_measures(star, list(MEASURES), filters={"region": "Atlantis"})
        .first()
        .asDict()
    )
    null_measures = {name for name, value in row.items() if value is None}
    assert null_measures == {name for name in row if name.startswith("avg_")} | {
        "max_delay_days",
        "carrier_summary",
    }
    assert (row["total_orders"], row["orders_ytd"], row["revenue_text"]) == (
        0,
        0,
        "0 €",
    )


def test_filters_on_multiple_dimensions_are_intersected(star, messy):
    filters = {
        "carrier_type": ["Air", None],
        "main_category": "Lighting",
        "date_from": "2023-02-15",
        "is_late": 0,
    }
    actual_df = evaluate_measures(
        star,
        ["total_orders", "avg_shipping_cost"],
        by=["warehouse_city"],
        filters=filters,
    )
    expected = query_sql_model(
        messy,
        """SELECT city, count(*), avg(shipping_cost) FROM analytics
        WHERE coalesce(carrier_type, 'Air') = 'Air' AND main_category = 'Lighting'
            AND order_date >= '2023-02-15' AND is_late = 0
        GROUP BY 1""",
    )
    assert expected
    assert_same_rows(actual_df.collect(), expected)


def test_carrier_comparisons_ignore_only_the_carrier_filter(star, messy):
    measures = [
        "carrier_late_rate_vs_avg",
        "carrier_rank_by_late_rate",
        "selected_carrier",
    ]
    actual_df = evaluate_measures(
        star, measures, by=["region"], filters={"carrier_name": "Steady", "year": 2024}
    )
    expected = query_sql_model(
        messy,
        """WITH year AS (FROM analytics WHERE order_year = 2024),
        rates AS (SELECT region, sum(is_late) / count(*) AS rate FROM year SEMI JOIN dim_carrier USING (carrier_id)
            GROUP BY region, carrier_id),
        own AS (SELECT region, sum(is_late) / count(*) AS rate FROM year WHERE carrier_name = 'Steady' GROUP BY 1)
        SELECT region, 100 * (rate - (SELECT avg(is_late) FROM year WHERE region IS NOT DISTINCT FROM own.region)),
            1 + (rate > 0)::INT + (SELECT count(DISTINCT rate) FROM rates
                WHERE region IS NOT DISTINCT FROM own.region AND rate > 0 AND rate < own.rate),
            'Steady'
        FROM own""",
    )
    assert_same_rows(actual_df.collect(), expected)


def test_filtered_warehouse_keeps_global_rank(star):
    def get_ranks(**filters):
        ranks_df = evaluate_measures(
            star, ["warehouse_rank_by_volume"], ["warehouse_id"], filters
        )
        return collect_column_by_key(
            ranks_df, "warehouse_rank_by_volume", "warehouse_id"
        )

    global_ranks = get_ranks()
    assert global_ranks["W1"] == 1 < global_ranks["W4"]
    assert get_ranks(warehouse_city="Évry") == {"W4": global_ranks["W4"]}


def test_prior_periods_include_data_outside_date_filter(spark, star, messy_star):
    group_cols = ["warehouse_id", "year_month"]
    actual_df = evaluate_measures(
        star, TIME_MEASURES, group_cols, {"year": 2024}
    ).dropna(subset="warehouse_id")
    expected_df = time_intelligence(spark, messy_star).where(
        "total_orders > 0 AND year_month LIKE '2024-%'"
    )
    assert_same_rows(
        actual_df.collect(), expected_df.select(*group_cols, *TIME_MEASURES).collect()
    )


def test_period_measures_support_daily_grain_and_date_ranges(spark, tmp_path):
    order_dates = [
        "2024-01-10",
        "2024-01-20",
        "2024-01-29",
        "2024-01-31",
        "2024-02-10",
        "2024-02-29",
    ]
    small_star = open_star(
        spark,
        write_source(
            tmp_path, raw_orders=[order(day, placed=day) for day in order_dates]
        ),
    )
    measures = {
        "month_before": ScopedMeasure(TOTAL_ORDERS, PriorPeriod(months=1)),
        "orders_ytd": MEASURES["orders_ytd"],
    }
    daily_df = evaluate_measures(small_star, measures, ["date"], {"month": 2})
    assert_same_rows(
        daily_df.collect(), [(date(2024, 2, 10), 1, 5), (date(2024, 2, 29), 2, 6)]
    )
    date_range_df = evaluate_measures(
        small_star,
        measures,
        filters={"date_from": "2024-02-01", "date_to": date(2024, 2, 20)},
    )
    assert_same_rows(date_range_df.collect(), [(2, 5)])


def test_period_measures_handle_dates_after_calendar_end(spark, tmp_path):
    rows = [
        order("A", "2024-12-10"),
        order("B", "2025-01-10", delay=1),
        order("C", "2025-01-20", delay=1),
    ]
    small_star = open_star(spark, write_source(tmp_path, raw_orders=rows))
    measures = ["orders_ytd", "orders_mom_growth_pct", "late_rate_3m_pct"]
    expected = [("2024-12", 1, 0.0, 0.0), ("2025-01", 2, 100.0, 200 / 3)]
    assert_same_rows(
        evaluate_measures(small_star, measures, ["year_month"]).collect(), expected
    )
    assert evaluate_measures(small_star, ["orders_ytd"]).collect() == [(2,)]
    assert evaluate_measures(
        small_star, ["revenue_yoy_growth_pct"], filters={"year": 2026}
    ).collect() == [(-100.0,)]


def test_default_ad_hoc_report_covers_2024_business_orders(spark, messy, messy_star):
    rows = evaluate_measures_ad_hoc(spark, messy_star).collect()
    expected = query_sql_model(
        messy,
        """SELECT order_year_month, carrier_id, count(*),
            sum(count(*)) OVER (PARTITION BY carrier_id ORDER BY min(order_date))
        FROM deliveries JOIN dim_customer USING (customer_id)
        WHERE order_year = 2024 AND customer_segment IN ('B2B', 'Enterprise') GROUP BY 1, 2""",
    )
    assert_same_rows(
        [
            (row.year_month, row.carrier_id, row.total_orders, row.orders_ytd)
            for row in rows
        ],
        expected,
    )
    assert sum(row.revenue_share_pct for row in rows) == pytest.approx(100)


def test_order_details_apply_arbitrary_filters(star, messy):
    actual_df = order_details(
        star, {"delay_bucket": ">14 days late", "main_category": "Lighting"}
    ).select("order_id")
    expected = query_sql_model(
        messy,
        "SELECT order_id FROM analytics WHERE delay_days > 14 AND main_category = 'Lighting'",
    )
    assert_same_rows(actual_df.collect(), expected)
    assert (
        order_details(
            open_star(star.spark, messy), {"main_category": "Lighting"}
        ).count()
        > len(expected)
        > 0
    )


@pytest.mark.parametrize(
    "request_", [{"measures": ["joy"]}, {"by": ["joy"]}, {"filters": {"joy": 1}}]
)
def test_rejects_unknown_measure_and_field_names(star, request_):
    with pytest.raises(UnknownNameError, match="'joy'; choose from"):
        evaluate_measures(star, **{"measures": ["total_orders"], **request_})
