"""Test the generic operators against brute-force results."""

from decimal import Decimal
from itertools import groupby
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lanewise.operators import quantiles
from lanewise.operators.combine import attach_scalar_columns, join_null_safe
from lanewise.operators.ranking import mean_rank
from lanewise.operators.runs import longest_run
from tests.building import collect_column_by_key, make_df
from tests.comparing import assert_same_rows

QUANTILE_LEVELS = {"p0": 0.0, "p25": 0.25, "p50": 0.5, "p99": 0.99, "p100": 1.0}


def generate_edge_case_samples():
    rng = Random(3)
    return {
        "spread": [round(rng.lognormvariate(4, 1), 2) for _ in range(900)],
        "dense beside a giant": [5 + rng.randrange(2000) / 10**7 for _ in range(900)]
        + [1e13],
        "one hot value": [7.0] * 600
        + [float(rng.randint(-50, 50)) for _ in range(300)],
        "two far halves": [
            n / 100 + offset for n in range(100) for offset in (-1000, 1000)
        ],
        None: [3.5],
    }


@pytest.mark.parametrize("max_values", [quantiles.MAX_VALUES_PER_TASK, 20])
def test_quantiles_match_numpy_regardless_of_max_values_per_task(
    spark, monkeypatch, max_values
):
    monkeypatch.setattr(quantiles, "MAX_VALUES_PER_TASK", max_values)
    samples = generate_edge_case_samples()
    rows = [
        (name, value) for name, values in samples.items() for value in [*values, None]
    ] + [("only nulls", None)]
    counts_df = quantiles.count_values(
        make_df(spark, "name string, x double", rows), "x", by=["name"]
    )
    actual = {
        row.name: row
        for row in quantiles.compute_exact_quantiles(
            counts_df, QUANTILE_LEVELS, by=["name"]
        ).collect()
    }
    for name, values in samples.items():
        expected = np.quantile(values, list(QUANTILE_LEVELS.values()))
        assert [
            float(actual[name][label]) for label in QUANTILE_LEVELS
        ] == pytest.approx(expected, rel=1e-13, abs=1e-10)
    assert actual["only nulls"].p50 is None
    assert {row.null_count for row in actual.values()} == {1}


def test_median_of_adjacent_cents_is_exact_midpoint(spark):
    lower_values = [
        Decimal(cents) / 100 for cents in [*range(-3, 400), *range(10**11, 10**11 + 50)]
    ]
    rows = [
        (str(low), float(low + Decimal(step) / 100))
        for low in lower_values
        for step in (0, 1)
    ]
    counts_df = quantiles.count_values(
        make_df(spark, "low string, x double", rows), "x", by=["low"]
    )
    medians = collect_column_by_key(
        quantiles.compute_exact_quantiles(counts_df, {"median": 0.5}, by=["low"]),
        "median",
        "low",
    )
    assert medians == {str(low): low + Decimal("0.005") for low in lower_values}


@pytest.mark.parametrize("slices", [1, 7, 60])
def test_longest_run_spans_partitions(spark, slices):
    rng = Random(slices)
    flags = {
        "hot": [rng.random() < 0.97 for _ in range(1500)],
        "always": [True] * 200,
        "never": [False] * 50,
        "at the end": [False] + [True] * 90,
        **{f"small {n}": [rng.random() < 0.5 for _ in range(n + 1)] for n in range(30)},
    }
    rows = [
        (key, position, flag)
        for key, values in flags.items()
        for position, flag in enumerate(values)
    ]
    shuffled_df = make_df(
        spark, "key string, position int, flag boolean", rng.sample(rows, len(rows))
    )
    expected = {
        key: max(sum(run) for _, run in groupby(values))
        for key, values in flags.items()
    }
    assert (
        collect_column_by_key(
            longest_run(shuffled_df, "key", ["position"], F.col("flag"), slices),
            "longest_run",
            "key",
        )
        == expected
    )


@pytest.mark.parametrize(
    ("values", "ranks"), [([1, 1, 2], [1, 1, 3]), ([1, 1, 1, 2], [2, 2, 2, 4])]
)
def test_mean_rank_averages_tied_positions(spark, values, ranks):
    ranked_df = make_df(spark, "x int", [(value,) for value in values]).select(
        mean_rank(F.col("x"))
    )
    assert sorted(row[0] for row in ranked_df.collect()) == ranks


def test_null_safe_join_matches_null_keys(spark):
    left_df = make_df(spark, "k int, a int", [(None, 1), (2, 2)])
    right_df = make_df(spark, "k int, b int", [(None, 10)])
    assert_same_rows(
        join_null_safe(left_df, right_df, ["k"], "left").collect(),
        [(None, 1, 10), (2, 2, None)],
    )


def test_scalar_columns_from_empty_dataframe_are_null(spark):
    assert_same_rows(
        attach_scalar_columns(spark.range(2), make_df(spark, "b int", [])).collect(),
        [(0, None), (1, None)],
    )
