"""Allocate each warehouse's volume across its carriers to minimise late orders.

Overloaded carriers are penalised with tolls (Lagrange multipliers). Each iteration runs a Spark job that
splits every warehouse's orders across its lanes by softmax and sums the carrier loads to update the tolls.
The softmax temperature (``softness``) is lowered until the LP duality gap is within tolerance. Tasks
return only carrier-level aggregates, regardless of the number of warehouses.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lanewise.models import tolls as pricing
from lanewise.operators.combine import join_skewed_lookup
from lanewise.operators.totals import aggregate_totals
from lanewise.plans.star import open_star
from lanewise.sources.scratch import materialize, release

_FIRST_SOFTNESS = 0.04
_SHARPENING = 3
_FIRST_DAMPING = 0.15
_MAX_ITERATIONS = 1000
_MAX_CELLS_PER_BATCH = 1 << 20

# Pickle the pricing module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(pricing)


class AllocationPolicy(NamedTuple):
    """A policy that reallocates the fraction ``moved`` of each warehouse's orders using the tolls; the rest is unchanged."""

    tolls: np.ndarray
    softness: float
    moved: float


def compute_lane_rates(orders: DataFrame) -> DataFrame:
    """Compute the order count and late rate (as a fraction) per warehouse and carrier."""
    return aggregate_totals(
        orders.dropna(subset="warehouse_id"), "warehouse_id", "carrier_id"
    ).selectExpr(
        "warehouse_id",
        "carrier_id",
        "total_orders AS current_orders",
        "late_orders / total_orders AS late_rate",
    )


def find_policy(
    evaluate: Callable[[np.ndarray, float], pricing.Response],
    current_loads: np.ndarray,
    current_late_orders: float,
    headroom: float,
    tolerance: float,
) -> AllocationPolicy:
    """Find a policy that respects carrier capacity and is provably within ``tolerance`` late orders per order of optimal."""
    capacity = headroom * current_loads
    max_gap = tolerance * current_loads.sum()
    tolls = np.zeros(len(current_loads))
    softness = _FIRST_SOFTNESS
    damping = _FIRST_DAMPING
    response = evaluate(tolls, softness)
    lower_bound = -np.inf
    for _ in range(_MAX_ITERATIONS):
        overloaded = response.loads > capacity
        moved = (
            (capacity - current_loads)[overloaded]
            / (response.loads - current_loads)[overloaded]
        ).min(initial=1.0)
        late_orders = moved * response.late_orders + (1 - moved) * current_late_orders
        lower_bound = max(lower_bound, response.cheapest - tolls @ capacity)
        if late_orders - lower_bound <= max_gap:
            return AllocationPolicy(tolls, softness, moved)
        smoothing_error = (
            response.late_orders + tolls @ response.loads - response.cheapest
        )
        imbalance = abs(late_orders - response.late_orders) + tolls @ np.abs(
            capacity - response.loads
        )
        if smoothing_error > max(0.7 * max_gap, imbalance / 4):
            softness = softness / _SHARPENING
            damping = max(damping, _FIRST_DAMPING)
            response = evaluate(tolls, softness)
            continue
        trial_tolls = pricing.compute_next_tolls(
            tolls, response, capacity, softness, damping
        )
        trial_response = evaluate(trial_tolls, softness)
        if (
            trial_response.soft_cheapest - response.soft_cheapest
            >= (trial_tolls - tolls) @ capacity - 1e-9 * max_gap
        ):
            tolls = trial_tolls
            response = trial_response
            damping = max(damping / 4, 1e-9)
        else:
            damping *= 8
    raise RuntimeError(
        f"No plan within {tolerance} late orders per order of the best after {_MAX_ITERATIONS} passes"
    )


def _evaluate_tolls(
    sites: DataFrame, tolls: np.ndarray, softness: float
) -> pricing.Response:
    rows_per_chunk = max(1, _MAX_CELLS_PER_BATCH // len(tolls))

    def evaluate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(3 + len(tolls) * (len(tolls) + 1))
        for batch in batches:
            for chunk in pa.table(batch).to_batches(rows_per_chunk):
                rates = np.full((len(chunk), len(tolls)), np.inf)
                lanes = chunk["lanes"].flatten()
                site_indices = np.repeat(
                    np.arange(len(chunk)), chunk["lanes"].value_lengths()
                )
                rates[site_indices, lanes.field("carrier").to_numpy()] = lanes.field(
                    "late_rate"
                )
                sums += pricing.compute_toll_response(
                    chunk["orders"].to_numpy(), rates, tolls, softness
                )
        yield pa.record_batch({"place": np.flatnonzero(sums), "value": sums[sums != 0]})

    totals = (
        sites.mapInArrow(evaluate_partition, "place long, value double")
        .groupBy("place")
        .sum("value")
        .toArrow()
    )
    flat_response = np.bincount(
        totals[0].to_numpy(), totals[1].to_numpy(), 3 + len(tolls) * (len(tolls) + 1)
    )
    return pricing.Response.from_flat(flat_response, len(tolls))


def allocate_orders(
    lanes: DataFrame, headroom: float = 1.2, tolerance: float = 0.001
) -> DataFrame:
    """Add ``planned_orders`` to the output of :func:`compute_lane_rates`.

    Each warehouse keeps its total, each carrier gets at most ``headroom`` times its current total,
    and the expected late orders exceed the optimum by at most ``tolerance`` per order.
    """
    if headroom <= 1:
        raise ValueError("headroom must be above 1, or no order could move")
    lanes = materialize(lanes, "lanes")
    volume_aggs = [
        F.sum("current_orders").alias("orders"),
        F.expr("sum(current_orders * late_rate) AS late"),
    ]
    carriers = (
        lanes.groupBy("carrier_id").agg(*volume_aggs).toArrow().sort_by("carrier_id")
    )
    if not len(carriers):
        return lanes.withColumn("planned_orders", F.lit(0.0))
    carrier_indices = carriers.select(["carrier_id"]).append_column(
        "carrier", [np.arange(len(carriers), dtype=np.int32)]
    )
    indexed_lanes = join_skewed_lookup(
        lanes, lanes.sparkSession.createDataFrame(carrier_indices), "carrier_id"
    )
    sites = indexed_lanes.groupBy("warehouse_id").agg(
        volume_aggs[0], F.expr("collect_list((carrier, late_rate)) AS lanes")
    )
    sites = materialize(sites.drop("warehouse_id"), "sites")
    current_loads = carriers["orders"].to_numpy()
    current_late_orders = carriers["late"].to_numpy().sum()
    tolls, softness, moved = find_policy(
        partial(_evaluate_tolls, sites),
        current_loads,
        current_late_orders,
        headroom,
        tolerance,
    )
    release(sites)

    site_window = Window.partitionBy("warehouse_id")
    cost = F.col("late_rate") + F.get(F.lit(tolls), F.col("carrier"))
    softmax_orders = (
        F.sum("current_orders").over(site_window)
        * F.col("odds")
        / F.sum("odds").over(site_window)
    )
    planned_orders = float(moved) * softmax_orders + float(1 - moved) * F.col(
        "current_orders"
    )
    with_odds = indexed_lanes.withColumn(
        "odds", F.exp((F.min(cost).over(site_window) - cost) / softness)
    )
    return with_odds.select(*lanes.columns, planned_orders.alias("planned_orders"))


def allocate_carriers_under_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate orders to minimise late deliveries, with each carrier's volume growing by at most 20%."""
    return allocate_orders(compute_lane_rates(open_star(spark, data_dir).orders()))
