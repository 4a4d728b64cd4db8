"""Iterative z-score trimming (sigma clipping) of a single group's histogram, run on the executors."""

import numpy as np
import pandas as pd


def trim_histogram(bins: pd.DataFrame, key: str, z_threshold: float) -> pd.DataFrame:
    """Iteratively drop bins more than ``z_threshold`` standard deviations from the mean and summarize the rest.

    Each bin holds the count, mean, variance, min and max of its values, so trimming whole bins is
    exact. If a bound falls inside a bin, the group is returned with that bound and ``settled=False``
    so the caller can re-bin it at a finer resolution.
    """
    state = bins.iloc[0]
    iterations = state["rounds"]
    counts = bins["size"].to_numpy()
    means, variances, bin_mins, bin_maxes = (
        bins[["mean", "variance", "least", "most"]].to_numpy().T
    )
    retained_idx = np.argsort(bin_mins)
    while True:
        min_value = bin_mins[retained_idx[0]]
        max_value = bin_maxes[retained_idx[-1]]
        mean = min_value + np.average(
            means[retained_idx] - min_value, weights=counts[retained_idx]
        )
        stddev = (
            np.average(
                variances[retained_idx] + (means[retained_idx] - mean) ** 2,
                weights=counts[retained_idx],
            )
            ** 0.5
        )
        lower = max(min_value, mean - z_threshold * stddev)
        upper = min(max_value, mean + z_threshold * stddev)
        converged = (lower, upper) == (min_value, max_value)
        if converged:
            break
        iterations += 1
        retained_idx = retained_idx[
            (bin_maxes[retained_idx] >= lower) & (bin_mins[retained_idx] <= upper)
        ]
        if bin_mins[retained_idx[0]] < lower or bin_maxes[retained_idx[-1]] > upper:
            break
    result = {
        key: state[key],
        "rounds": iterations,
        "value_count": state["value_count"],
        "kept_count": counts[retained_idx].sum(),
        "kept_mean": mean,
        "kept_std": stddev,
        "kept_min": lower,
        "kept_max": upper,
        "settled": converged,
    }
    return pd.DataFrame([result])
