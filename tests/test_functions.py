"""Tests for the parsing, exact arithmetic, date and label functions. Malformed inputs are synthetic."""

import math
from datetime import UTC, date, datetime
from decimal import Decimal
from fractions import Fraction
from random import Random

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from lanewise.domain import GRADE_THRESHOLDS, ORDER_STATUSES
from lanewise.functions import arithmetic, dates, labels, parsing
from lanewise.schemas import MONEY
from tests.building import make_df
from tests.messy import INVALID_DATES, INVALID_NUMBERS


def assert_expression_outputs(spark, data_type, expression, cases):
    """Assert that an expression over column ``x`` maps each input in ``cases`` to its expected output."""
    actual = (
        make_df(spark, f"x {data_type}", [(value,) for value in cases])
        .select(expression)
        .collect()
    )
    assert dict(zip(cases, (row[0] for row in actual))) == cases


def test_parse_date_accepts_only_valid_iso_dates(spark):
    cases = dict.fromkeys([*INVALID_DATES, "0000-00-00", "2023-02-29"]) | {
        "2024-02-29": date(2024, 2, 29)
    }
    assert_expression_outputs(spark, "string", parsing.parse_date("x"), cases)


def test_malformed_or_non_finite_numbers_parse_to_null(spark):
    cases = dict.fromkeys(INVALID_NUMBERS) | {
        "1e-99999999999": 0,
        "0e99999999999": 0,
        "1e0002": 100,
    }
    assert_expression_outputs(spark, "string", parsing.parse_decimal("x", MONEY), cases)
    assert_expression_outputs(spark, "string", parsing.parse_double("x"), cases)


def test_numeric_overflow_raises_error(spark):
    for parse_expr, text in (
        (parsing.parse_decimal("x", MONEY), "1e18"),
        (parsing.parse_double("x"), "-1e9999"),
    ):
        with pytest.raises(
            SparkRuntimeException,
            match=f"x holds the number {text}, which does not fit",
        ):
            make_df(spark, "x string", [(text,)]).select(parse_expr).collect()


def test_parse_decimal_avoids_double_rounding(spark):
    cases = {
        "1.005": "1.01",
        "-1.005": "-1.01",
        "1.00499999999999999999": "1.00",
        " +2.5e1 ": "25",
        ".5": "0.5",
    }
    assert_expression_outputs(
        spark,
        "string",
        parsing.parse_decimal("x", MONEY),
        {text: Decimal(v) for text, v in cases.items()},
    )


def test_match_label_ignores_only_case_and_surrounding_whitespace(spark):
    cases = {"\u00a0in TRANSIT\t": "In Transit", "Pending": "Pending"}
    cases |= dict.fromkeys(["In  Transit", "in-transit", None])
    assert_expression_outputs(
        spark, "string", parsing.match_label("x", ORDER_STATUSES), cases
    )


def test_snake_case_is_consistent_between_python_and_spark(spark):
    cases = {
        " Order-ID ": "order_id",
        "\ufeffOrder - Date": "order_date",
        "a\t\u00a0b_c": "a_b_c",
    }
    assert {header: parsing.snake_case(header) for header in cases} == cases
    assert_expression_outputs(
        spark, "string", parsing.snake_case_column(F.col("x")), cases
    )


def test_rounded_ratios_match_exact_fraction_arithmetic(spark):
    rng = Random(1)
    cent_pairs = [
        (rng.randint(-(10**16), 10**16), rng.randint(10**6, 10**13)) for _ in range(300)
    ]
    cent_pairs += [(numerator, 200) for numerator in range(-399, 400, 2)] + [
        (10**10 * 201 - 1, 10**10 * 200)
    ]
    df = make_df(
        spark,
        "a decimal(38,2), b decimal(38,2)",
        [(Decimal(a) / 100, Decimal(b) / 100) for a, b in cent_pairs],
    )
    expected = [
        math.copysign(math.floor(abs(Fraction(100 * a, b)) + Fraction(1, 2)) / 100, a)
        for a, b in cent_pairs
    ]
    assert [
        row[0] for row in df.select(arithmetic.ratio("a", "b", 2)).collect()
    ] == expected


@pytest.mark.parametrize("digits", [None, 2])
def test_percent_is_null_for_zero_or_null_denominator(spark, digits):
    assert_expression_outputs(
        spark,
        "bigint",
        arithmetic.percent(F.lit(1), "x", digits),
        {0: None, None: None, 8: 12.5},
    )


def test_day_and_week_boundaries_use_utc(spark):
    sunday_night = datetime(2024, 12, 29, 23, 59, 59, 999999, UTC)
    monday = datetime(2024, 12, 30, tzinfo=UTC)
    cases = {sunday_night: date(2024, 12, 23), monday: date(2024, 12, 30)}
    assert_expression_outputs(
        spark, "timestamp", dates.week_start(dates.utc_date("x")), cases
    )


def test_delay_bucket_bounds_are_inclusive(spark):
    buckets = {
        (-3, 0): "On Time",
        (1, 3): "1-3 days late",
        (4, 7): "4-7 days late",
        (8, 14): "8-14 days late",
    }
    cases = {days: label for bounds, label in buckets.items() for days in bounds} | {
        15: ">14 days late"
    }
    assert_expression_outputs(
        spark, "int", F.expr(labels.DELAY_BUCKET_SQL.replace("delay_days", "x")), cases
    )


def test_grades_at_threshold_boundaries(spark):
    higher_is_better = {
        92.1: "Excellent",
        92.0: "Good",
        85.0: "Good",
        75.0: "Acceptable",
        74.9: "Poor",
        None: None,
    }
    lower_is_better = {
        4.9: "Excellent",
        5.0: "Good",
        15.0: "Acceptable",
        25.0: "Acceptable",
        25.1: "Poor",
    }
    lower_is_better[math.nextafter(5.0, 0)] = "Good"
    assert_expression_outputs(
        spark,
        "double",
        labels.grade(F.col("x"), GRADE_THRESHOLDS["on_time_rate"]),
        higher_is_better,
    )
    assert_expression_outputs(
        spark,
        "double",
        labels.grade(F.col("x"), GRADE_THRESHOLDS["late_rate"]),
        lower_is_better,
    )


def test_alert_thresholds_are_inclusive(spark):
    cases = {14.9: "NORMAL", 15.0: "WARNING", 25.0: "CRITICAL"}
    assert_expression_outputs(
        spark, "double", labels.late_rate_status(F.col("x")), cases
    )


def test_format_compact_euros_selects_unit_before_rounding(spark):
    cases = {
        "0": "0 €",
        "12.5": "13 €",
        "999.5": "1000 €",
        "1050": "1.1K €",
        "999999": "1000.0K €",
        "1e9": "1000.0M €",
    }
    assert_expression_outputs(
        spark,
        "decimal(26,2)",
        labels.format_compact_euros("x"),
        {Decimal(v): text for v, text in cases.items()},
    )
