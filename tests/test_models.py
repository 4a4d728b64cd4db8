"""Evaluate models on held-out orders, and check plans against brute force or an optimality bound."""

from datetime import date
from random import Random

import numpy as np
import pandas as pd
import pytest

from lanewise.models import (
    allocation,
    capacity,
    effects,
    forecasts,
    late_risk,
    promises,
    tolls,
)
from tests.building import make_df, order, write_source
from tests.comparing import assert_same_rows, query_sql_model
from tests.messy import generate_messy_tables
from tests.transport import solve_block

LANE_COLUMNS = ["warehouse_id", "carrier_id", "current_orders", "late_rate"]

# Model -> (prediction column, upper bound of the prediction, first day of the holdout period).
MODELS = {
    late_risk.late_risk_model: ("late_probability", 1, "2024-07-01"),
    promises.promise_lead_time_model: ("promised_days", np.inf, "2024-07-01"),
    forecasts.late_rate_forecast: ("forecast_late_pct", 100, "2024-07-01"),
    forecasts.demand_forecast: ("forecast_units", np.inf, "2024-10-01"),
}


def table(source, query, columns):
    return pd.DataFrame(query_sql_model(source, query), columns=columns.split())


def compute_roc_auc(labels, scores):
    positives = labels.sum()
    return (scores.rank()[labels == 1].mean() - (positives + 1) / 2) / (
        len(labels) - positives
    )


def compute_pinball_loss(actual, predicted):
    return np.maximum(0.9 * (actual - predicted), 0.1 * (predicted - actual)).mean()


@pytest.mark.parametrize("source", ["medium", "large"], indirect=True)
def test_late_risk_model_outperforms_carrier_rate_baseline(spark, source):
    scored = late_risk.late_risk_model(spark, source).toPandas()
    baseline = table(
        source,
        """SELECT order_id, is_late, avg(is_late) FILTER (order_date < '2024-07-01') OVER () AS overall,
            coalesce(avg(is_late) FILTER (order_date < '2024-07-01') OVER (PARTITION BY carrier_id), overall)
        FROM deliveries QUALIFY order_date >= '2024-07-01'""",
        "order_id is_late overall by_carrier",
    )
    joined = scored.merge(baseline)
    assert len(joined) == len(scored) == len(baseline)
    assert compute_roc_auc(joined.is_late, joined.late_probability) > compute_roc_auc(
        joined.is_late, joined.by_carrier
    )
    assert ((joined.is_late - joined.late_probability) ** 2).mean() < (
        (joined.is_late - joined.overall) ** 2
    ).mean()


@pytest.mark.parametrize("source", ["medium", "large"], indirect=True)
def test_promised_lead_times_have_90_percent_coverage_and_outperform_constant_baseline(
    spark, source
):
    scored = promises.promise_lead_time_model(spark, source).toPandas()
    [(holdout_count, baseline_days)] = query_sql_model(
        source,
        """SELECT count(*) FILTER (order_date >= '2024-07-01'),
            quantile_cont(lead_time_days, 0.9) FILTER (order_date < '2024-07-01')
        FROM deliveries WHERE order_status = 'Delivered' AND actual_delivery_date IS NOT NULL""",
    )
    assert len(scored) == holdout_count
    assert 0.85 <= (scored.lead_time_days <= scored.promised_days).mean() <= 0.95
    assert compute_pinball_loss(
        scored.lead_time_days, scored.promised_days
    ) <= 0.85 * compute_pinball_loss(scored.lead_time_days, baseline_days)


@pytest.mark.parametrize(
    ("source", "share_of_error"), [("medium", 1), ("large", 0.85)], indirect=["source"]
)
def test_demand_forecast_outperforms_previous_quarter_baseline(
    spark, source, share_of_error
):
    forecast = forecasts.demand_forecast(spark, source).toPandas()
    errors = (
        forecast[["forecast_units", "baseline_units"]]
        .sub(forecast.actual_units, axis=0)
        .abs()
        .sum()
    )
    assert errors.forecast_units < share_of_error * errors.baseline_units


@pytest.mark.parametrize(
    ("source", "rival"),
    [("medium", "overall"), ("large", "baseline_late_pct")],
    indirect=["source"],
)
def test_late_rate_forecast_outperforms_constant_baselines(spark, source, rival):
    [(overall_rate,)] = query_sql_model(
        source,
        "SELECT 100 * avg(is_late) FROM deliveries WHERE order_date < '2024-07-01'",
    )
    forecast = (
        forecasts.late_rate_forecast(spark, source)
        .toPandas()
        .assign(overall=overall_rate)
    )

    def compute_weighted_error(column):
        return (
            (forecast[column] - forecast.actual_late_pct).abs() * forecast.actual_orders
        ).sum()

    assert compute_weighted_error("forecast_late_pct") < min(
        compute_weighted_error(rival), compute_weighted_error("overall")
    )


def test_forecast_actuals_and_baselines_match_sql(spark, messy):
    demand_sql = """SELECT warehouse_id, category, month, sum(if(order_year_month = month, quantity, 0))::DOUBLE,
            sum(if(order_year_month BETWEEN '2024-07' AND '2024-09', quantity, 0)) / 3
        FROM clean_lines JOIN deliveries USING (order_id) JOIN dim_product USING (product_id),
            unnest(['2024-10', '2024-11', '2024-12']) AS months(month)
        WHERE warehouse_id IS NOT NULL AND category IS NOT NULL
        GROUP BY ALL HAVING min(order_date) < '2024-10-01'"""
    late_rate_sql = """SELECT carrier_id, year_month, count(*) FILTER (order_year_month = year_month),
            100 * avg(is_late) FILTER (order_year_month = year_month),
            100 * avg(is_late) FILTER (order_date < '2024-07-01')
        FROM deliveries JOIN dim_date ON day_of_month = 1 AND date >= '2024-07-01'
        GROUP BY 1, 2 HAVING min(order_date) < '2024-07-01'"""
    for forecast, expected_sql in (
        (forecasts.demand_forecast, demand_sql),
        (forecasts.late_rate_forecast, late_rate_sql),
    ):
        assert_same_rows(
            [row[:-1] for row in forecast(spark, messy).collect()],
            query_sql_model(messy, expected_sql),
        )


@pytest.mark.parametrize("model", MODELS)
def test_predictions_are_in_range_and_free_of_holdout_leakage(
    spark, messy, tmp_path, model
):
    prediction_column, upper_bound, holdout_start = MODELS[model]
    holdout_ids = query_sql_model(
        messy,
        f"SELECT order_id FROM clean WHERE order_date >= '{holdout_start}' AND actual_delivery_date NOTNULL",
    )
    tables = generate_messy_tables()
    for row in tables["raw_orders"] + tables["raw_order_lines"]:
        if (row["order_id"],) in holdout_ids:
            row.update(
                actual_delivery_date="2026-01-01", shipping_cost="77", quantity="500"
            )

    def collect_predictions(source):
        df = model(spark, source)
        return df.select(
            *[name for name, dtype in df.dtypes if dtype == "string"], prediction_column
        ).collect()

    original = collect_predictions(messy)
    assert original and all(
        0 <= row[prediction_column] <= upper_bound for row in original
    )
    assert_same_rows(collect_predictions(write_source(tmp_path, **tables)), original)


@pytest.mark.parametrize(
    "model", [late_risk.late_risk_model, promises.promise_lead_time_model]
)
def test_orders_are_scored_without_training_data(spark, messy_star, model):
    scored = model(spark, messy_star, cutoff=date(2000, 1, 1)).collect()
    assert scored and all(row[-1] >= 0 for row in scored)


@pytest.mark.parametrize(
    "model",
    [
        *MODELS,
        effects.carrier_warehouse_effects,
        allocation.allocate_carriers_under_capacity,
    ],
)
def test_empty_input_returns_no_rows(spark, empty, model):
    assert model(spark, empty).collect() == []


@pytest.mark.parametrize("source", ["messy", "medium"], indirect=True)
def test_effects_match_order_level_ridge_regression(spark, source):
    orders = query_sql_model(
        source,
        "SELECT carrier_id, warehouse_id, order_year_month, 100 * is_late FROM deliveries",
    )
    levels = list({(index, row[index]) for row in orders for index in range(3)})
    design = np.array(
        [[1, *[row[index] == value for index, value in levels]] for row in orders],
        float,
    )
    targets = np.array([row[3] for row in orders], float)
    intercept, *coefficients = np.linalg.solve(
        design.T @ design + np.diag([0] + [10] * len(levels)), design.T @ targets
    )
    expected = [
        (
            list(effects.FACTORS)[index],
            value,
            int(indicator.sum()),
            indicator @ targets / indicator.sum(),
            intercept + effect,
        )
        for (index, value), indicator, effect in zip(levels, design.T[1:], coefficients)
    ]
    assert_same_rows(
        effects.carrier_warehouse_effects(spark, source).collect(), expected
    )


def generate_random_lanes(seed, num_warehouses, num_carriers):
    rng = Random(seed)
    return [
        (
            f"W{warehouse}",
            f"C{carrier}",
            rng.choice([1, 5, 40, 900]),
            rng.choice([0, 0.25, 1, rng.random()]),
        )
        for warehouse in range(num_warehouses)
        for carrier in rng.sample(range(num_carriers), rng.randint(1, num_carriers))
    ]


def assert_feasible(plan):
    warehouses, carriers = (
        plan.groupby(key)[["current_orders", "planned_orders"]].sum()
        for key in LANE_COLUMNS[:2]
    )
    assert (plan.planned_orders >= 0).all()
    assert np.allclose(warehouses.planned_orders, warehouses.current_orders, rtol=1e-9)
    assert (carriers.planned_orders <= 1.2 * carriers.current_orders * (1 + 1e-9)).all()


def compute_late_orders_lower_bound(lanes):
    """Return the Lagrangian lower bound: for any carrier tolls, each warehouse uses its lowest-cost lane."""
    solution = solve_block(lanes[LANE_COLUMNS], 1.2)
    solution["toll"] = (
        solution.groupby("carrier_id").price.transform("max").clip(lower=0)
    )
    min_lane_cost = (
        (solution.late_rate + solution.toll)
        .groupby(solution.warehouse_id)
        .transform("min")
    )
    return ((min_lane_cost - 1.2 * solution.toll) * solution.current_orders).sum()


def test_toll_policy_is_optimal_within_tolerance_on_small_networks():
    for seed in range(150):
        lanes = pd.DataFrame(
            generate_random_lanes(seed, 1 + seed % 17, 1 + seed % 11),
            columns=LANE_COLUMNS,
        )
        pivoted = lanes.pivot(index="warehouse_id", columns="carrier_id")
        orders, rates = (
            pivoted.current_orders.fillna(0).to_numpy(),
            pivoted.late_rate.fillna(np.inf).to_numpy(),
        )

        def evaluate_tolls(carrier_tolls, temperature):
            return tolls.Response.from_flat(
                tolls.compute_toll_response(
                    orders.sum(axis=1), rates, carrier_tolls, temperature
                ),
                len(carrier_tolls),
            )

        current_loads = orders.sum(axis=0)
        current_late_orders = lanes.current_orders @ lanes.late_rate
        *policy_params, blend_weight = allocation.find_policy(
            evaluate_tolls, current_loads, current_late_orders, 1.2, 0.001
        )
        response = evaluate_tolls(*policy_params)
        assert (
            blend_weight * response.loads + (1 - blend_weight) * current_loads
            <= 1.2 * current_loads * (1 + 1e-9)
        ).all()
        late_orders = (
            blend_weight * response.late_orders
            + (1 - blend_weight) * current_late_orders
        )
        assert (
            -1e-6
            <= late_orders - compute_late_orders_lower_bound(lanes)
            <= 0.001 * current_loads.sum()
        )


def test_allocation_of_100k_lanes_is_optimal_within_tolerance(spark):
    # Each warehouse is replicated 2,000 times, so the optimum is 2,000 times that of the base network.
    rng = Random(1)
    lanes = [
        (
            f"W{n // 10}",
            f"C{n % 10}",
            rng.randint(1, 90),
            n % 10 / 20 + rng.random() / 9,
        )
        for n in range(50)
    ]
    base_df = make_df(
        spark,
        "warehouse_id string, carrier_id string, current_orders bigint, late_rate double",
        lanes,
    )
    replicated_df = base_df.selectExpr("*", "explode(sequence(1, 2000)) AS copy")
    plan = allocation.allocate_orders(
        replicated_df.selectExpr(
            "warehouse_id || '-' || copy AS warehouse_id", *LANE_COLUMNS[1:]
        )
    )
    plan = plan.toArrow().to_pandas()
    lower_bound = 2000 * compute_late_orders_lower_bound(
        pd.DataFrame(lanes, columns=LANE_COLUMNS)
    )
    assert_feasible(plan)
    assert (
        len(plan) == 100_000
        and plan.planned_orders @ plan.late_rate
        <= lower_bound + 0.001 * plan.current_orders.sum()
    )


@pytest.mark.parametrize("source", ["messy", "medium"], indirect=True)
def test_allocation_covers_every_lane_and_is_optimal(spark, source):
    allocation_df = allocation.allocate_carriers_under_capacity(spark, source)
    lanes_sql = "SELECT warehouse_id, carrier_id, count(*), avg(is_late) FROM deliveries WHERE warehouse_id IS NOT NULL"
    assert_same_rows(
        allocation_df.select(*LANE_COLUMNS).collect(),
        query_sql_model(source, f"{lanes_sql} GROUP BY ALL"),
    )
    plan = allocation_df.toPandas()
    assert_feasible(plan)
    assert (
        plan.planned_orders @ plan.late_rate
        <= compute_late_orders_lower_bound(plan) + 0.001 * plan.current_orders.sum()
    )


@pytest.mark.parametrize(
    ("source", "gain"), [("medium", 0.1), ("large", 0.6)], indirect=["source"]
)
def test_daily_forecast_outperforms_recent_mean_baseline(spark, source, gain):
    daily = capacity.peak_capacity_gap(spark, source).toArrow().to_pandas()
    errors = {
        column: ((daily[column] - daily.actual_orders) ** 2).sum()
        for column in ("forecast_orders", "baseline_orders")
    }
    assert (
        len(daily) == 92 * daily.warehouse_id.nunique()
        and (daily.forecast_orders >= 0).all()
    )
    assert errors["forecast_orders"] <= (1 - gain) * errors["baseline_orders"]


def test_capacity_sums_first_row_per_dock_and_forecast_ignores_holdout_orders(
    spark, tmp_path, empty
):
    docks = [
        (1, 1, 3),
        (1, 1, 50),
        (None, 1, 2),
        (None, 1, 50),
        (2, 1, -1),
        (2, 1, 50),
        (1, 2, None),
        (1, 3, 0),
    ]
    capacity_rows = [
        {
            "warehouse_id": "W1",
            "dock_id": dock,
            "plan_date": date(2024, 10, day),
            "capacity_orders": limit,
        }
        for dock, day, limit in docks
    ]
    training_orders = [
        order("A", "2024-06-30"),
        order("B", "2024-07-01"),
        order("C", "2024-09-30", warehouse_id=None),
    ]
    holdout_orders = [
        order("D", "2024-10-01"),
        order("E", "2024-10-02", warehouse_id="W2"),
    ]

    def run_forecast(name, rows):
        source = write_source(
            tmp_path / name, raw_orders=rows, warehouse_capacity=capacity_rows
        )
        return sorted(capacity.peak_capacity_gap(spark, source).collect())

    before = run_forecast("before", training_orders)
    after = run_forecast("after", training_orders + holdout_orders)
    assert [row[2:5] for row in after[:3]] == [
        (1, 1 / 92, 5.0),
        (0, 1 / 92, None),
        (0, 1 / 92, 0.0),
    ]
    assert [row.gap_orders for row in after[:2]] == [after[0].forecast_orders - 5, None]
    assert len(after) == 92 and [row.forecast_orders for row in after] == [
        row.forecast_orders for row in before
    ]
    assert capacity.peak_capacity_gap(spark, empty).isEmpty()
