"""Tests for the cleaning rules and the fact table, using synthetic dirty data."""

from datetime import date
from decimal import ROUND_HALF_UP, Decimal, localcontext
from random import Random

import pytest
from pyspark.errors import SparkRuntimeException

from lanewise.errors import MissingColumnsError
from lanewise.operators import quantiles
from lanewise.plans import order_lines, orders
from lanewise.plans.facts import build_order_facts
from lanewise.plans.star import RawStar
from lanewise.schemas import ORDER_LINES, ORDERS, STAR_TABLES
from lanewise.sources.raw import read_raw
from lanewise.streaming import intake
from tests.building import (
    collect_column_by_key,
    make_order_line,
    order,
    make_raw_df,
    write_source,
)
from tests.comparing import assert_same_rows, query_sql_model


def clean(spark, *rows):
    return orders.clean(make_raw_df(spark, "raw_orders", rows))


def clean_lines(spark, *rows):
    return order_lines.get_valid_lines(make_raw_df(spark, "raw_order_lines", rows))


def test_deduplication_keeps_lowest_source_row_even_if_later_dropped(spark):
    rows = [
        order("A", order_value="2") | {"source_row": 9},
        order("A", order_value="1") | {"source_row": 4},
        order("B", order_date="soon") | {"source_row": 5},
        order("B") | {"source_row": 6},
    ]
    assert collect_column_by_key(clean(spark, *rows), "order_value") == {"A": 1}


@pytest.mark.parametrize("cleaner", [orders.clean, orders.clean_without_costs])
@pytest.mark.parametrize(
    ("stated", "imputed"), [(["b", "b", "a", "a", None, None], "a"), ([None], "CAR001")]
)
def test_imputes_missing_carrier_with_mode(spark, cleaner, stated, imputed):
    rows = [order(f"O{n}", carrier_id=carrier) for n, carrier in enumerate(stated)]
    rows += [
        order("X", carrier_id=None),
        *[order("O0", carrier_id="only in repeats")] * 5,
    ]
    assert (
        collect_column_by_key(
            cleaner(make_raw_df(spark, "raw_orders", rows)), "carrier_id"
        )["X"]
        == imputed
    )


def test_imputes_missing_cost_with_carrier_median_then_global_median_of_filled_costs(
    spark,
):
    costs = collect_column_by_key(
        clean(
            spark,
            order("A", shipping_cost="10.01"),
            order(None, shipping_cost="10.02"),
            *[order(f"own median {n}", shipping_cost="n/a") for n in range(2)],
            *[
                order(f"dear {n}", carrier_id="C2", shipping_cost="50")
                for n in range(2)
            ],
            order("overall median", carrier_id="C3", shipping_cost=None),
        ),
        "shipping_cost",
    )
    assert costs["own median 0"] == costs["overall median"] == Decimal("10.02")


def test_costs_default_to_zero_when_all_are_missing(spark):
    assert collect_column_by_key(
        clean(spark, order("A", shipping_cost=None)), "shipping_cost"
    ) == {"A": 0}


def test_replaces_high_and_low_outliers_with_unrounded_percentile(spark):
    rows = [order(f"O{n}") for n in range(40)]
    rows += [
        order("high", shipping_cost="1000.01"),
        order("low", shipping_cost="-1000"),
    ]
    costs = collect_column_by_key(clean(spark, *rows), "shipping_cost")
    assert (costs["high"], costs["low"], costs["O0"]) == (
        Decimal("594.1059"),
        Decimal("594.1059"),
        10,
    )


def test_cost_at_z_score_threshold_is_not_an_outlier(spark):
    rows = [
        order(f"O{n}", shipping_cost="0.30" if n < 4 else "0.10") for n in range(53)
    ]
    deduplicated_df = orders.distinct_orders(make_raw_df(spark, "raw_orders", rows))
    repaired = (
        orders.repair_orders(
            deduplicated_df, orders.compute_cost_statistics(deduplicated_df)
        )
        .where("order_id = 'O0'")
        .first()
    )
    assert (repaired.z_score, repaired.cost_outlier) == (pytest.approx(3.5), False)


def test_repairs_dates_negative_amounts_and_labels(spark):
    dirty_order = order(
        "A",
        delay=-7,
        shipping_cost="-5",
        order_value="-7.005",
        order_status="?",
        priority_level=" high",
    )
    repaired, imputed = (
        clean(spark, dirty_order, order("B", actual_delivery_date=None))
        .orderBy("order_id")
        .collect()
    )
    assert (
        repaired.actual_delivery_date
        == imputed.actual_delivery_date
        == date(2024, 1, 15)
    )
    assert (repaired.shipping_cost, repaired.order_value) == (0, Decimal("7.01"))
    assert (repaired.order_status, repaired.priority_level) == ("Delivered", "High")


def test_cleaning_matches_sql_model_when_cost_count_exceeds_task_limit(
    spark, messy, monkeypatch
):
    monkeypatch.setattr(quantiles, "MAX_VALUES_PER_TASK", 10)
    cleaned_df = orders.clean(read_raw(spark, messy, "raw_orders").repartition(13))
    assert_same_rows(cleaned_df.collect(), query_sql_model(messy, "FROM clean"))


def test_missing_column_error_names_table_and_column(spark):
    with pytest.raises(MissingColumnsError, match="raw_orders.*carrier_id"):
        orders.clean(make_raw_df(spark, "raw_orders", []).drop("carrier_id"))
    with pytest.raises(MissingColumnsError, match="raw_order_lines.*discount"):
        order_lines.get_valid_lines(
            make_raw_df(spark, "raw_order_lines", []).drop("discount")
        )


def test_recomputes_line_totals_from_exact_values_with_clamped_discount(spark):
    lines_df = clean_lines(
        spark,
        make_order_line("above", "A", discount="1.4"),
        make_order_line("below", "A", discount="-0.2"),
        make_order_line("unknown", "A", discount=None),
        make_order_line(
            "half a cent", "A", quantity="1.5", unit_price="1.34", discount="0.5"
        ),
        make_order_line("nothing sold", "A", quantity="0"),
        make_order_line("nothing sold", "A"),
        make_order_line("no price", "A", unit_price="tbd"),
        make_order_line("no product", "A", product_id=None),
    )
    expected = {"above": 0, "below": 10, "unknown": 10, "half a cent": Decimal("1.01")}
    assert collect_column_by_key(lines_df, "line_total", "order_line_id") == expected


def test_order_facts_handle_tied_lines_and_orders_without_lines(spark):
    lines_df = clean_lines(
        spark,
        make_order_line("L2", "A", product_id="P1"),
        make_order_line("L10", "A", product_id="P2"),
        make_order_line("L1", "A", product_id="P3", quantity="0.9"),
    )
    cleaned_df = clean(
        spark,
        order("A", delay=2, order_status="Cancelled"),
        order("B", order_value="0"),
    )
    with_lines, without_lines = (
        build_order_facts(cleaned_df, lines_df).orderBy("order_id").collect()
    )
    assert (
        with_lines.main_product_id,
        with_lines.total_items,
        with_lines.total_lines,
    ) == ("P2", 2, 3)
    assert (
        with_lines.is_late,
        with_lines.lead_time_days,
        with_lines.actual_date_key,
    ) == (1, 7, 20240117)
    assert (
        without_lines.main_product_id,
        without_lines.total_lines,
        without_lines.shipping_cost_ratio,
    ) == (None, None, None)


def test_derived_tables_match_declared_schemas(spark, empty):
    star = RawStar(spark, empty)
    derived_tables = {
        **star.dimensions(),
        "fact_orders": star.fact(),
        "analytics": star.analytics(),
    }
    for table, schema in STAR_TABLES.items():
        assert derived_tables[table].schema.simpleString() == schema.simpleString()
    assert clean(spark).schema.simpleString() == ORDERS.simpleString()
    assert star.order_lines().schema.simpleString() == ORDER_LINES.simpleString()


def test_extreme_cost_outlier_masks_smaller_outliers(spark):
    baseline_orders = [order(f"O{n}") for n in range(41)]
    cleaned_df = clean(
        spark,
        *baseline_orders,
        order("dear", shipping_cost="500"),
        order("giant", shipping_cost="1e15"),
    )
    costs = collect_column_by_key(cleaned_df, "shipping_cost")
    assert costs["dear"] == 500 and float(costs["giant"]) == pytest.approx(
        0.58e15 + 0.42 * 500, rel=1e-13
    )


def test_replaced_or_dropped_amounts_do_not_overflow(spark):
    rows = [order(f"O{n}") for n in range(200)]
    rows += [order("giant", shipping_cost="1e300"), order(None, order_value="1e300")]
    assert {
        (row.shipping_cost, row.order_value) for row in clean(spark, *rows).collect()
    } == {(10, 100)}
    assert (
        clean_lines(
            spark, make_order_line("L1", "A", quantity="1e999", unit_price="-1")
        ).collect()
        == []
    )


def test_preserves_extreme_values_in_batch_and_streaming(spark, tmp_path):
    cases = {
        "many": ("10000000000", "2", "-1e999", 2e10),
        "dear": ("1", "1e10", "0", 1e10),
        "cheap": ("1e9", "0.000000004", None, 4),
        "fine": ("1000000", "1000", "0.123456789", 876543211),
        "free": ("1", "1", "1e10", 0),
    }
    line_rows = [
        make_order_line(name, name, quantity=q, unit_price=p, discount=d)
        for name, (q, p, d, _) in cases.items()
    ]
    order_rows = [order(name, order_value="100000000000000") for name in cases]
    source = write_source(tmp_path, raw_orders=order_rows, raw_order_lines=line_rows)
    fact_df = RawStar(spark, source).fact()
    expected = {name: case[-1] for name, case in cases.items()}
    assert collect_column_by_key(fact_df, "lines_total_value") == expected and set(
        collect_column_by_key(fact_df, "order_value").values()
    ) == {10**14}
    assert (
        collect_column_by_key(
            intake.stream_order_line_rollup(spark, source), "lines_total_value"
        )
        == expected
    )
    assert intake.stream_order_intake(spark, source).first().booked_value == 5e14


def test_line_totals_are_rounded_once_from_the_exact_product(spark):
    rng = Random(1)

    def make_decimal_string(integer_digits):
        return f"{rng.randrange(10**integer_digits)}.{rng.randrange(1, 10 ** rng.randint(1, 18))}"

    cases = [
        (
            make_decimal_string(rng.randint(0, 9)),
            make_decimal_string(rng.randint(0, 10)),
            make_decimal_string(0),
        )
        for _ in range(300)
    ]
    cases += [
        ("1", "0.005", "0"),
        ("0.999999999999999999", "0.005", "0"),
        ("1", "0.005", "1e-18"),
        ("3", "0.05", ".5"),
    ]
    cases += [
        (str(rng.randint(1, 99)), f"{rng.uniform(1, 999):.2f}", f"0.{n % 10}5")
        for n in range(200)
    ]
    cases += [
        ("999999999.9999", "999999999.9999", "0.000001"),
        ("1e9", "0.00005", "0"),
        ("1", "0.005", "0.0000001"),
    ]
    rows = [
        make_order_line(str(n), "A", quantity=q, unit_price=p, discount=d)
        for n, (q, p, d) in enumerate(cases)
    ]
    with localcontext(prec=100, rounding=ROUND_HALF_UP):
        expected = [
            (Decimal(q) * Decimal(p) * (1 - Decimal(d))).quantize(Decimal("0.01"))
            for q, p, d in cases
        ]
    assert collect_column_by_key(
        clean_lines(spark, *rows), "line_total", "order_line_id"
    ) == {str(n): x for n, x in enumerate(expected)}


@pytest.mark.parametrize(
    ("quantity", "price"), [("1e18", "1"), ("1", "1e-30"), ("1e11", "1e11")]
)
def test_out_of_range_line_values_raise_error(spark, quantity, price):
    with pytest.raises(SparkRuntimeException, match="does not fit"):
        clean_lines(
            spark, make_order_line("L1", "A", quantity=quantity, unit_price=price)
        ).collect()
