"""Model how warehouses allocate orders under carrier tolls, and compute toll updates."""

from typing import NamedTuple

import numpy as np


class Response(NamedTuple):
    """Totals over warehouses. ``cheapest`` and ``soft_cheapest`` are the minimum and softmin costs, including tolls."""

    late_orders: float
    cheapest: float
    soft_cheapest: float
    loads: np.ndarray
    rivalry: np.ndarray

    @classmethod
    def from_flat(cls, flat: np.ndarray, carriers: int) -> "Response":
        return cls(
            *flat[:3],
            flat[3 : 3 + carriers],
            flat[3 + carriers :].reshape(carriers, carriers)
        )


def compute_toll_response(
    order_counts: np.ndarray,
    late_rates: np.ndarray,
    tolls: np.ndarray,
    temperature: float,
) -> np.ndarray:
    """Return a flattened :class:`Response` for a warehouse-by-carrier matrix of ``late_rates``.

    Each warehouse allocates its orders by a softmax over negated lane costs (late rate plus toll).
    An infinite late rate marks a lane that does not exist.
    """
    costs = late_rates + tolls
    min_costs = costs.min(axis=1)
    weights = np.exp((min_costs[:, None] - costs) / temperature)
    weight_sums = weights.sum(axis=1)
    shares = weights / weight_sums[:, None]
    flows = order_counts[:, None] * shares
    late_orders = (flows * np.where(np.isfinite(late_rates), late_rates, 0)).sum()
    metrics = [
        late_orders,
        order_counts @ min_costs,
        order_counts @ (min_costs - temperature * np.log(weight_sums)),
    ]
    return np.concatenate([metrics, flows.sum(axis=0), (flows.T @ shares).ravel()])


def compute_next_tolls(
    tolls: np.ndarray,
    response: Response,
    capacity: np.ndarray,
    temperature: float,
    damping: float,
) -> np.ndarray:
    """Take a damped Newton step towards tolls where each carrier is at capacity, or below it with a zero toll.

    Loads depend exponentially on tolls, so the step is computed on log loads.
    """
    loads = np.maximum(response.loads, 1e-12 * capacity)
    jacobian = np.diag(loads * (1 + damping)) - response.rivalry
    residual = temperature * loads * np.log(loads / capacity)
    is_toll_free = (tolls == 0) & (residual <= 0)
    while True:
        step = np.where(is_toll_free, -tolls, 0.0)
        step[~is_toll_free] = np.linalg.solve(
            jacobian[np.ix_(~is_toll_free, ~is_toll_free)],
            (residual - jacobian @ step)[~is_toll_free],
        )
        if (tolls + step >= 0).all():
            return tolls + step
        is_toll_free |= tolls + step < 0
