"""Report tests on a small synthetic dataset with hand-calculated expected values."""

import pytest

from lanewise.commands import commands
from tests.building import order, write_source
from tests.comparing import assert_same_rows

COMMANDS = commands()
RED, GREEN = "#C0392B", "#27AE60"


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory):
    """Return a function that runs a named report on the sample orders.

    Carrier Slow has four orders (three late), Sure has two (one late) and Idle has none.
    One more order has an unknown carrier ID.
    """
    high_priority = {"priority_level": "High"}
    orders = [
        order(
            "A", "2021-10-05", 2, order_value="40", shipping_cost="8", **high_priority
        ),
        order(
            "B", "2021-10-20", 4, order_value="60", shipping_cost="2", **high_priority
        ),
        order(
            "C",
            "2021-11-01",
            6,
            order_value="0",
            country="Sudia",
            order_status="returned",
        ),
        order(
            "D",
            "2021-11-02",
            carrier_id=None,
            actual_delivery_date=None,
            customer_id=None,
        ),
        order(
            "E",
            "2022-01-03",
            1,
            carrier_id="C2",
            order_value="200",
            shipping_cost="30",
            **high_priority
        ),
        order(
            "F",
            "2022-01-04",
            -1,
            carrier_id="C2",
            order_value="200",
            shipping_cost="30",
            **high_priority
        ),
        order(
            "G",
            "2022-01-05",
            carrier_id="c2",
            order_value="400",
            country=None,
            customer_id=None,
        ),
    ]
    carriers = [
        {
            "carrier_id": "C1",
            "carrier_name": "Slow",
            "carrier_type": "Sea",
            "service_level": "Economy",
        },
        {
            "carrier_id": "C2",
            "carrier_name": "Sure",
            "carrier_type": "Air",
            "service_level": "Standard",
        },
        {
            "carrier_id": "C3",
            "carrier_name": "Idle",
            "carrier_type": "Air",
            "service_level": "Express",
        },
    ]
    source = write_source(
        tmp_path_factory.mktemp("few"), raw_orders=orders, raw_carriers=carriers
    )
    return lambda name, **options: COMMANDS[name](spark.newSession(), source, **options)


def test_urgent_order_upgrade_uses_late_rate_and_cost_ratio_of_higher_service_level(
    report,
):
    # After the upgrade, A and B would have a 50% late rate instead of 100%, and cost 15% of 100 instead of 10.
    assert_same_rows(
        report("urgent_order_upgrade_gain").collect(), [("High", 2, 2, 1.0, 5.0)]
    )


def test_minimum_order_value_rejects_orders_below_threshold(report):
    rows = (
        report("minimum_order_value_impact")
        .where("minimum_value IN (50, 100)")
        .collect()
    )
    pct_sum_min_100 = 10 + 15 + 15 + 2.5
    expected = [
        (50, 2, 40.0, 18.0, (pct_sum_min_100 + 10 / 3) / 5, 8200 / 960),
        (100, 3, 100.0, 20.0, pct_sum_min_100 / 4, 80 / 9),
    ]
    assert_same_rows(rows, expected)


def test_monthly_key_figures_are_sorted_by_month(report):
    expected = [
        ("2021-10", 2, 100.0, 100.0, 8.0),
        ("2021-11", 2, 100.0, 50.0, 8.0),
        ("2022-01", 3, 800.0, 33.33, 5.0),
    ]
    assert report("monthly_key_figures").collect() == expected


def test_rolling_three_month_late_rate_handles_gaps_and_months_before_calendar_start(
    report,
):
    rows = report("monthly_volume_and_lateness").drop("late_rate_pct").collect()
    assert rows == [
        ("2021-10", 2, 2, 100.0),
        ("2021-11", 2, 1, 75.0),
        ("2022-01", 3, 1, 40.0),
    ]


def test_carrier_comparison_sorts_by_rank_and_leaves_unknown_ids_unranked(report):
    rows = report("carrier_comparison").drop("carrier_type", "service_level").collect()
    assert [row.carrier_id for row in rows] == ["C3", "C2", "C1", "c2"]
    expected = [
        ("C3", "Idle", 0, 0.0, None, None, None, 0.0, -400 / 7, 1, GREEN),
        ("C2", "Sure", 2, 50.0, 5.0, 1.0, 30.0, 40.0, 50 - 400 / 7, 2, RED),
        ("C1", "Slow", 4, 75.0, 8.0, 4.0, 7.5, 20.0, 75 - 400 / 7, 3, RED),
        ("c2", None, 1, 0.0, 5.0, None, 10.0, 40.0, -400 / 7, None, GREEN),
    ]
    assert_same_rows(rows, expected)
    air_carriers_df = report("carrier_comparison", filters={"carrier_type": "Air"})
    assert air_carriers_df.select(
        "carrier_id", "carrier_rank_by_late_rate"
    ).collect() == [("C3", 1), ("C2", 2)]


def test_country_map_has_one_row_per_country_including_null(report):
    expected = [
        ("Norland", 5, 60.0, RED),
        ("Sudia", 1, 100.0, RED),
        (None, 1, 0.0, GREEN),
    ]
    assert_same_rows(report("country_order_map").collect(), expected)


def test_imputation_lowers_late_rate_of_most_frequent_carrier(report):
    expected = [
        ("C1", 4, 3, 75.0, 100.0, 100.0),
        ("C2", 2, 2, 50.0, 50.0, 50.0),
        ("c2", 1, 1, 0.0, 0.0, 0.0),
    ]
    assert_same_rows(report("delivery_imputation_sensitivity").collect(), expected)


def test_nulls_remain_only_in_non_imputed_columns(report):
    rows = (
        report("clean_order_nulls")
        .select("column_name", "missing_count", "missing_pct")
        .collect()
    )
    assert_same_rows(rows, [("customer_id", 2, 28.57), ("country", 1, 14.29)])


def test_label_counts_use_normalized_labels(report):
    counts = {tuple(row)[1:3] for row in report("order_label_counts").collect()}
    assert counts == {("Delivered", 6), ("Returned", 1), ("High", 4), ("Standard", 3)}
