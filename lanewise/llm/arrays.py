"""NumPy views of variable-length Arrow columns, and array hashing utilities."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIXERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows stored as flat values and offsets: row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> RaggedArray:
        return cls(values, sizes_to_bounds(sizes))

    @classmethod
    def from_binary(
        cls, column: pa.Array, dtype: np.typing.DTypeLike = np.uint8
    ) -> RaggedArray:
        """Reinterpret the bytes of a string or binary column as ``dtype``. Nulls become empty rows."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets_buffer, data_buffer = column.buffers()
        bounds = np.frombuffer(offsets_buffer, np.int64)[
            column.offset : column.offset + len(column) + 1
        ]
        values = np.frombuffer(data_buffer or b"", np.uint8)[
            bounds[0] : bounds[-1]
        ].view(dtype)
        return cls(values, (bounds - bounds[0]) // values.itemsize)

    @classmethod
    def from_lists(cls, column: pa.Array) -> RaggedArray:
        """Build a ragged array from a list column. Nulls become empty rows."""
        sizes = column.value_lengths().fill_null(0).to_numpy()
        return cls.of_sizes(column.flatten().to_numpy(zero_copy_only=False), sizes)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @property
    def sizes(self) -> np.ndarray:
        return self.bounds[1:] - self.bounds[:-1]

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def take(self, rows: np.ndarray | slice) -> RaggedArray:
        sizes = self.sizes[rows]
        return RaggedArray.of_sizes(
            self.values[concat_ranges(self.bounds[:-1][rows], sizes)], sizes
        )

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter the values by a boolean mask, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.bounds))

    def sums(self) -> np.ndarray:
        """Return the sum of each row, or 0 for an empty row."""
        totals = np.zeros((len(self), *self.values.shape[1:]), self.values.dtype)
        non_empty = self.sizes > 0
        totals[non_empty] = np.add.reduceat(self.values, self.bounds[:-1][non_empty])
        return totals

    def ended_by(self, value: int) -> RaggedArray:
        """Return a copy with ``value`` appended to each row."""
        return RaggedArray(
            np.insert(self.values, self.bounds[1:], value),
            self.bounds + np.arange(len(self.bounds)),
        )

    def to_binary(self) -> pa.Array:
        offsets = self.bounds.astype(np.int64) * self.values.itemsize
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def to_lists(self) -> pa.Array:
        return list_column(pa.array(self.values), self.bounds)


def list_column(values: pa.Array, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to offsets: 0, followed by the cumulative sum of ``sizes``."""
    bounds = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=bounds[1:])
    return bounds


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    bounds = sizes_to_bounds(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def find_run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive rows with equal values in all ``keys``."""
    is_boundary = np.zeros(len(keys[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for key in keys:
        is_boundary[1:-1] |= key[1:] != key[:-1]
    return np.flatnonzero(is_boundary)


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive row slices with a total size of at most ``max_size``. An oversized row gets its own slice."""
    bounds, start = sizes_to_bounds(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(bounds, bounds[start] + max_size, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 values with good avalanche properties."""
    values = (values ^ (values >> 30)) * _MIXERS[0]
    values ^= values >> 27
    values *= _MIXERS[1]
    values ^= values >> 31
    return values


def hash_strings(column: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each value in a string or binary column. The column must not contain nulls."""
    strings = column.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, strings), np.uint64, len(strings))


def count_intersections(
    left: RaggedArray, right: RaggedArray, chunk_size: int = 4096
) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes between the sets in ``left`` and ``right``."""
    common_values = np.intersect1d(left.values, right.values)
    counts = np.zeros((len(left), len(right)), np.int64)
    for left_matrix, right_matrix in zip(
        _iter_incidence_matrices(left, common_values, chunk_size),
        _iter_incidence_matrices(right, common_values, chunk_size),
    ):
        counts += (left_matrix @ right_matrix.T).astype(np.int64)
    return counts


def _iter_incidence_matrices(
    sets: RaggedArray, values: np.ndarray, chunk_size: int
) -> Iterator[np.ndarray]:
    """Yield the incidence matrix of ``sets`` against the sorted ``values``, ``chunk_size`` columns at a time."""
    order = np.argsort(sets.values)
    sorted_values = sets.values[order]
    row_ids = sets.owners()[order]
    for offset in range(0, len(values), chunk_size):
        starts, ends = (
            np.searchsorted(sorted_values, values[offset : offset + chunk_size], side)
            for side in ("left", "right")
        )
        matrix = np.zeros((len(sets), len(starts)), np.float32)
        matrix[
            row_ids[concat_ranges(starts, ends - starts)],
            np.repeat(np.arange(len(starts)), ends - starts),
        ] = 1
        yield matrix
