"""Test reports against hand-computed examples, and approximate aggregates against exact results."""

import math
from datetime import date

import pytest

from lanewise.plans import orders
from lanewise.plans.dimensions import CALENDAR_END_SETTING
from lanewise.plans.facts import build_order_facts
from lanewise.quality import costs, profiles
from lanewise.reports import activity, backlog, delays, exposure
from tests.building import collect_column_by_key, order, make_raw_df
from tests.comparing import assert_matches_sql, assert_same_rows, query_sql_model


def create_order_facts_df(spark, *rows):
    return build_order_facts(
        orders.clean_without_costs(make_raw_df(spark, "raw_orders", rows))
    )


def is_within_tolerance(estimate, exact):
    return abs(estimate - exact) <= (max(0.05 * exact, 2) if exact else 0)


def test_identical_delays_fall_in_upper_middle_bin(spark):
    bins = delays.compute_delay_bins(
        create_order_facts_df(
            spark, order("A", delay=4), order("B", delay=4), order("C")
        )
    ).collect()
    assert (len(bins), bins[0].lower_edge, bins[-1].upper_edge) == (30, 3.5, 4.5)
    assert [(row.bin_no, row.order_count) for row in bins if row.order_count] == [
        (16, 2)
    ]


def test_bins_include_lower_edge_and_last_bin_includes_both_edges(spark):
    bins_df = delays.compute_delay_bins(
        create_order_facts_df(
            spark, *[order(f"O{delay}", delay=delay) for delay in (1, 2, 3, 4)]
        ),
        bins=3,
    )
    assert collect_column_by_key(bins_df, "order_count", "bin_no") == {1: 1, 2: 1, 3: 2}


def test_rolling_mean_skips_empty_months_and_pooled_rate_uses_calendar_months(spark):
    rows = [
        order("A", "2024-01-05", delay=1),
        order("B", "2024-02-05"),
        order("C", "2024-04-05"),
    ]
    april = delays.late_rate_trend(create_order_facts_df(spark, *rows)).collect()[-1]
    assert (
        april.order_year_month,
        april.rolling_3m_late_rate,
        april.pooled_3m_pct,
    ) == ("2024-04", 33.33, 0)


def test_backlog_includes_carried_over_orders_and_omits_days_without_open_orders(spark):
    rows = [
        order("early", "2023-12-28", delay=2),
        order("same day", "2024-01-05", delay=-5),
        order("on", "2024-01-09"),
    ]
    backlog_df = backlog.compute_daily_backlog(
        create_order_facts_df(spark, *rows), date(2024, 1, 1), date(2024, 1, 10)
    ).drop("warehouse_id")
    expected = {1: 0, 2: 1, 3: 1, 9: 0, 10: 0}
    assert_same_rows(
        backlog_df.collect(),
        [(date(2024, 1, day), 1, late, 100.0 * late) for day, late in expected.items()],
    )


def test_session_config_extends_calendar(spark, messy):
    session = spark.newSession()
    session.conf.set(CALENDAR_END_SETTING, "2025-01-31")
    days = (
        activity.date_dimension_activity(session, messy).where("year = 2025").collect()
    )
    [(expected_count,)] = query_sql_model(
        messy, "SELECT count(*) FROM deliveries WHERE order_year_month = '2025-01'"
    )
    assert (len(days), sum(day.orders_placed for day in days)) == (31, expected_count)


def test_outlier_trimming_matches_sql_with_coarse_histograms(spark, small, monkeypatch):
    monkeypatch.setattr(costs, "MAX_COST_BINS", 4)
    assert_matches_sql(
        costs.iterative_cost_outliers(spark, small), "iterative_cost_outliers", small
    )


@pytest.mark.parametrize("source", ["messy", "empty", "large"], indirect=True)
def test_approx_percentiles_are_within_rank_error(spark, source):
    expected = query_sql_model(
        source,
        """SELECT name, if(grouping(carrier_id) = 1, 'all', 'carrier'), carrier_id, list(value::DOUBLE ORDER BY value)
        FROM (UNPIVOT (FROM first_orders WHERE order_id IS NOT NULL) ON shipping_cost, order_value)
        GROUP BY name, ROLLUP (carrier_id)""",
    )
    actual = {
        tuple(row[:3]): row
        for row in costs.approx_cost_percentiles(spark, source).collect()
    }
    assert len(actual) == len(expected)
    for *group, values in expected:
        row, count = actual[tuple(group)], len(values)
        assert row.value_count == count
        for name, quantile in costs.ESTIMATED_QUANTILES.items():
            min_rank = math.floor((quantile - 0.001) * count)
            max_rank = math.ceil((quantile + 0.001) * count + 1)
            assert (
                values[max(min_rank, 1) - 1] - 1e-9
                <= row[name]
                <= values[min(max_rank, count) - 1] + 1e-9
            )


@pytest.mark.parametrize("source", ["messy", "empty", "large"], indirect=True)
def test_approx_cardinalities_are_within_tolerance(spark, source):
    rows = profiles.approx_column_cardinality(spark, source).collect()
    assert len(rows) == 20
    for table, column, row_count, null_count, estimate in rows:
        [(total_count, non_null_count, distinct_count)] = query_sql_model(
            source,
            f"SELECT count(*), count({column}), count(DISTINCT {column}) FROM {table}",
        )
        assert (row_count, null_count) == (total_count, total_count - non_null_count)
        assert (
            is_within_tolerance(estimate, distinct_count) and estimate <= non_null_count
        )


@pytest.mark.parametrize("source", ["messy", "empty", "large"], indirect=True)
def test_approx_customer_counts_are_within_tolerance_in_every_period(spark, source):
    expected = query_sql_model(
        source,
        """SELECT warehouse_id, period, count(*),
            count(DISTINCT customer_id), count(DISTINCT customer_id) FILTER (is_late = 1)
        FROM (SELECT *, unnest([order_year_month, order_year::VARCHAR, 'all']) AS period FROM deliveries)
        GROUP BY ALL""",
    )
    actual = {
        tuple(row[:2]): row
        for row in exposure.approx_active_customers(spark, source).collect()
    }
    assert len(actual) == len(expected)
    for warehouse, period, total_orders, customers, late_customers in expected:
        row = actual[warehouse, period]
        assert row.total_orders == total_orders
        assert is_within_tolerance(
            row.approx_customers, customers
        ) and is_within_tolerance(row.approx_late_customers, late_customers)
