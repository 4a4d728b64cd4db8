"""Plan bin packing from a histogram of piece lengths, so the plan size does not grow with the corpus.

This is the linear grouping scheme of Fernandez de la Vega and Lueker (1981), with the configurations
chosen by the column generation of Gilmore and Gomory (1961).
"""

from collections import defaultdict, deque
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Column generation stops once the linear program is within this relative gap of its optimum.
OPTIMALITY_GAP = 1e-4
_MAX_PRICING_ROUNDS = 2000
_EPSILON = 1e-9


class Batch(NamedTuple):
    """A group of sequences with identical ``contents``, given as (length, piece count) pairs."""

    sequences: int
    contents: tuple[tuple[int, int], ...] = ()

    @property
    def used(self) -> int:
        return sum(length * num_pieces for length, num_pieces in self.contents)

    def adding(self, num_sequences: int, length: int, num_pieces: int = 1) -> "Batch":
        return Batch(num_sequences, (*self.contents, (length, num_pieces)))


def plan_packing(
    length_counts: dict[int, int], capacity: int, num_groups: int, small_fraction: float
) -> list[Batch]:
    """Pack ``length_counts[length]`` pieces of each length into sequences of size ``capacity``.

    Lengths above ``small_fraction * capacity`` are rounded up within ``num_groups`` equal-count groups,
    and the few resulting sizes are packed by a linear program. The rounded sizes are then replaced with
    actual lengths. Full-length pieces, pieces left over from rounding down the LP solution, and all small
    pieces are packed by best-fit decreasing.
    """
    large_counts = {
        length: count
        for length, count in length_counts.items()
        if small_fraction * capacity < length < capacity
    }
    queues = _build_linear_groups(large_counts, num_groups)
    batches = []
    remaining = dict(length_counts)
    if queues:
        sizes = np.array(list(queues))
        demands = np.array(
            [sum(count for _, count in queue) for queue in queues.values()], np.float64
        )
        for configuration, num_sequences in zip(
            *_solve_configuration_lp(sizes, demands, capacity)
        ):
            batches += _fill_configuration(
                int(num_sequences),
                [queues[size] for size in np.repeat(sizes, configuration)],
            )
    for batch in batches:
        for length, num_pieces in batch.contents:
            remaining[length] -= batch.sequences * num_pieces
    return best_fit(batches, remaining, capacity)


def _build_linear_groups(
    length_counts: dict[int, int], num_groups: int
) -> dict[int, deque]:
    """Map each rounded size to a queue of the (length, count) pairs it represents, longest first."""
    per_group = -(-sum(length_counts.values()) // num_groups)
    queues = defaultdict(deque)
    rounded_size = 0
    free_slots = 0
    for length, count in sorted(length_counts.items(), reverse=True):
        while count:
            if not free_slots:
                rounded_size, free_slots = length, per_group
            num_assigned = min(count, free_slots)
            queues[rounded_size].append((length, num_assigned))
            count = count - num_assigned
            free_slots = free_slots - num_assigned
    return queues


def _solve_configuration_lp(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Minimize the sequence count and return the configurations (pieces per size) and their usage counts.

    Uses the revised simplex method, with an initial basis of one configuration per size.
    """
    basis = np.diag(capacity // sizes)
    # Perturb the demands, since equal values would tie every ratio test.
    perturbed_demands = demands * (
        1 + 1e-6 * np.random.default_rng(0).random(len(sizes))
    )
    for _ in range(_MAX_PRICING_ROUNDS):
        inverse = _invert_matrix(basis.T)
        duals = inverse.sum(axis=0)
        primal = inverse @ perturbed_demands
        candidates = _solve_pricing_knapsack(sizes, duals, capacity)
        lower_bound = max(
            primal.sum() / (candidates @ duals).max(),
            sizes @ perturbed_demands / capacity,
        )
        if primal.sum() <= lower_bound * (1 + OPTIMALITY_GAP):
            break
        for _ in range(len(sizes)):
            gains = candidates @ duals - 1
            entering = gains.argmax()
            if gains[entering] < OPTIMALITY_GAP / 2:
                break
            direction = inverse @ candidates[entering]
            leaving = np.where(
                direction > _EPSILON,
                primal.clip(min=0) / direction.clip(min=_EPSILON),
                np.inf,
            ).argmin()
            pivot_row = inverse[leaving] / direction[leaving]
            step = primal[leaving] / direction[leaving]
            direction[leaving] -= 1
            nonzero_rows = np.flatnonzero(np.abs(direction) > _EPSILON)
            inverse[nonzero_rows] -= np.outer(direction[nonzero_rows], pivot_row)
            duals, primal, basis[leaving] = (
                duals - gains[entering] * pivot_row,
                primal - step * direction,
                candidates[entering],
            )
    return basis, np.floor((_invert_matrix(basis.T) @ demands).clip(min=0) + 1e-6)


def _invert_matrix(matrix: np.ndarray) -> np.ndarray:
    """Invert a matrix by Gauss-Jordan elimination with partial pivoting, skipping the zeros of a sparse basis.

    NumPy's multithreaded inversion can hang after the process forks, which happens when Spark starts.
    """
    size = len(matrix)
    augmented = np.hstack([matrix, np.eye(size)])
    for column in range(size):
        pivot = column + np.abs(augmented[column:, column]).argmax()
        pivot_row = augmented[pivot] / augmented[pivot, column]
        augmented[pivot] = augmented[column]
        nonzero_rows = np.flatnonzero(augmented[:, column])
        augmented[nonzero_rows] -= np.outer(augmented[nonzero_rows, column], pivot_row)
        augmented[column] = pivot_row
    return augmented[:, size:].copy()


def _solve_pricing_knapsack(
    sizes: np.ndarray, duals: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the highest-value configuration containing each size, using knapsack dynamic programming."""
    best_value = np.zeros(capacity + 1)
    best_item = np.zeros(capacity + 1, np.int64)
    for block_start in range(sizes.min(), capacity + 1, sizes.min()):
        capacities = np.arange(
            block_start, min(block_start + sizes.min(), capacity + 1)
        )
        remaining = capacities[:, None] - sizes
        values = (best_value[remaining] + duals) * (remaining >= 0)
        best_value[capacities], best_item[capacities] = values.max(axis=1).clip(
            min=0
        ), values.argmax(axis=1)
    configurations = np.eye(len(sizes))
    capacities = capacity - sizes
    while len(unfilled := np.flatnonzero(best_value[capacities] > 0)):
        items = best_item[capacities[unfilled]]
        configurations[unfilled, items] += 1
        capacities[unfilled] -= sizes[items]
    return configurations


def _dequeue_lengths(queue: deque, num_needed: int) -> Iterator[tuple[int, int]]:
    while num_needed and queue:
        length, count = queue.popleft()
        if count > num_needed:
            queue.appendleft((length, count - num_needed))
        yield length, min(count, num_needed)
        num_needed -= min(count, num_needed)


def _fill_configuration(num_sequences: int, slot_queues: list[deque]) -> list[Batch]:
    """Fill ``num_sequences`` copies of a configuration with actual lengths from each slot's queue."""
    batches = [Batch(num_sequences)]
    for queue in slot_queues:
        batches = [
            batch.adding(count, length)
            for batch in batches
            for length, count in _dequeue_lengths(queue, batch.sequences)
        ]
    return batches


def best_fit(
    batches: list[Batch], length_counts: dict[int, int], capacity: int
) -> list[Batch]:
    """Add pieces by best-fit decreasing, opening a new sequence when no existing one has enough space."""
    batches_by_gap: list[list[Batch]] = [[] for _ in range(capacity + 1)]
    for batch in batches:
        batches_by_gap[capacity - batch.used].append(batch)
    for length, count in sorted(length_counts.items(), reverse=True):
        gap = length
        while count:
            while gap < capacity and not batches_by_gap[gap]:
                gap += 1
            batch = batches_by_gap[gap].pop() if gap < capacity else Batch(count)
            per_sequence = gap // length
            num_filled = min(batch.sequences, count // per_sequence)
            remainder = (
                count - num_filled * per_sequence if num_filled < batch.sequences else 0
            )
            num_partial = int(remainder > 0)
            unchanged = batch._replace(
                sequences=batch.sequences - num_filled - num_partial
            )
            for sub_batch in (
                batch.adding(num_filled, length, per_sequence),
                batch.adding(num_partial, length, remainder),
                unchanged,
            ):
                if sub_batch.sequences and sub_batch.contents:
                    batches_by_gap[capacity - sub_batch.used].append(sub_batch)
            count -= num_filled * per_sequence + remainder
    return [batch for batches in batches_by_gap for batch in batches]
