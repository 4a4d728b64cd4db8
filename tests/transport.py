"""Exact min-cost flow solver (successive shortest paths) for validating the distributed solver on small inputs."""

import numpy as np
import pandas as pd

_TOLERANCE = 1e-12


def solve_block(lanes: pd.DataFrame, capacity_factor: float) -> pd.DataFrame:
    """Add each lane's optimal ``planned_orders`` and its carrier's shadow ``price`` (marginal cost per order).

    Each warehouse's total volume is preserved, and each carrier is capped at ``capacity_factor``
    times its current volume.
    """
    warehouse_idx, carrier_idx = (
        pd.factorize(lanes[name], sort=True)[0]
        for name in ("warehouse_id", "carrier_id")
    )
    late_rate = lanes["late_rate"].to_numpy()
    current_orders = lanes["current_orders"].to_numpy()
    spare_capacity = np.bincount(carrier_idx, current_orders) * capacity_factor
    flow = np.zeros(len(lanes))
    for warehouse, remaining_supply in enumerate(
        np.bincount(warehouse_idx, current_orders)
    ):
        while remaining_supply > 0:
            _, best_lane, reroute_lane = _find_min_cost_paths(
                warehouse_idx, carrier_idx, late_rate, flow, spare_capacity
            )
            forward_lanes = [best_lane[warehouse]]
            reverse_lanes = []
            while spare_capacity[carrier_idx[forward_lanes[-1]]] <= 0:
                reverse_lanes.append(reroute_lane[carrier_idx[forward_lanes[-1]]])
                forward_lanes.append(best_lane[warehouse_idx[reverse_lanes[-1]]])
            path_flow = min(
                remaining_supply,
                spare_capacity[carrier_idx[forward_lanes[-1]]],
                *flow[reverse_lanes]
            )
            flow[forward_lanes] += path_flow
            flow[reverse_lanes] -= path_flow
            spare_capacity[carrier_idx[forward_lanes[-1]]] -= path_flow
            remaining_supply -= path_flow
    price, _, _ = _find_min_cost_paths(
        warehouse_idx, carrier_idx, late_rate, flow, spare_capacity
    )
    return lanes.assign(planned_orders=flow, price=price[carrier_idx])


def _find_min_cost_paths(
    warehouse_idx: np.ndarray,
    carrier_idx: np.ndarray,
    late_rate: np.ndarray,
    flow: np.ndarray,
    spare_capacity: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find minimum-cost paths to carriers with spare capacity using Bellman-Ford.

    Returns each carrier's shadow price, each warehouse's lowest-cost lane at those prices, and for
    each saturated carrier the lane whose orders are the cheapest to reroute.
    """
    price = np.where(spare_capacity > 0, 0.0, np.inf)
    reroute_lane = np.zeros(len(spare_capacity), int)
    path_cost = np.full(warehouse_idx.max() + 1, np.inf)
    best_lane = np.zeros(warehouse_idx.max() + 1, int)
    can_reroute = (flow > 0) & (spare_capacity[carrier_idx] <= 0)
    while _relax_edges(
        path_cost, best_lane, warehouse_idx, late_rate + price[carrier_idx]
    ):
        _relax_edges(
            price,
            reroute_lane,
            carrier_idx,
            np.where(can_reroute, path_cost[warehouse_idx] - late_rate, np.inf),
        )
    return price, best_lane, reroute_lane


def _relax_edges(
    cost: np.ndarray,
    chosen_lane: np.ndarray,
    node_idx: np.ndarray,
    candidate_cost: np.ndarray,
) -> bool:
    """Lower each node's cost in place to the minimum candidate among its lanes, and return whether any decreased."""
    improving_lanes = np.flatnonzero(candidate_cost < cost[node_idx] - _TOLERANCE)
    np.minimum.at(cost, node_idx[improving_lanes], candidate_cost[improving_lanes])
    min_cost_lanes = improving_lanes[
        candidate_cost[improving_lanes] == cost[node_idx[improving_lanes]]
    ]
    chosen_lane[node_idx[min_cost_lanes]] = min_cost_lanes
    return improving_lanes.size > 0
