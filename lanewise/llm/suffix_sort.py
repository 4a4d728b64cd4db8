"""Merge sort suffixes, using polynomial prefix hashes for comparisons."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Prime modulus that reduces hashes to 31 bits.
MODULUS = 2**31 - 1


class SuffixArray(NamedTuple):
    """Sorted suffix order and its longest common prefix (LCP) array, with -1 for the first suffix of each group."""

    order: np.ndarray
    common: np.ndarray

    def classes(self, prefix_length: int) -> np.ndarray:
        """Return a class id per suffix, shared by suffixes in a group with the same first ``prefix_length`` bytes."""
        class_ids = np.empty(len(self.order), np.int64)
        class_ids[self.order] = np.cumsum(self.common < prefix_length)
        return class_ids


def _random_bases() -> Iterator[int]:
    rng = np.random.default_rng(0)
    while True:
        yield int(rng.integers(256, MODULUS))


def sort_suffixes(
    text: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    group_bounds: np.ndarray,
    bases: Iterable[int] | None = None,
) -> SuffixArray:
    """Sort the suffixes ``text[start:start + length]`` within each group defined by ``group_bounds``.

    The sort is stable. The result is validated against the actual bytes, and on a hash collision
    the sort is retried with the next value in ``bases``.
    """
    symbols = _letters(text, starts, lengths)
    for base in bases or _random_bases():
        suffixes = _HashedSuffixes(symbols, lengths, base)
        order = suffixes.merge_sort(group_bounds)
        lcp = np.full(len(order), -1)
        successors = np.delete(np.arange(len(order)), group_bounds[:-1])
        lcp[successors] = suffixes.common_lengths(
            order[successors - 1], order[successors]
        )
        if _is_valid_suffix_order(
            symbols[order[successors - 1]], symbols[order[successors]], lcp[successors]
        ):
            return SuffixArray(order, lcp)
    raise ValueError("Hashes collided under every base")


def _letters(text: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return one row per suffix holding its byte values plus 1, padded with at least one 0 sentinel."""
    width = int(lengths.max(initial=0)) + 1
    rows = sliding_window_view(np.append(text, np.zeros(width, np.uint8)), width)[
        starts
    ]
    return (rows + np.int16(1)) * (np.arange(width) < lengths[:, None])


def _is_valid_suffix_order(
    left: np.ndarray, right: np.ndarray, lcp: np.ndarray
) -> bool:
    """Check that adjacent suffixes match over their hash-derived LCP and are ordered at the next byte."""
    pair_indices = np.arange(len(lcp))
    prefix_mask = np.arange(right.shape[1]) < lcp[:, None]
    return (left[pair_indices, lcp] <= right[pair_indices, lcp]).all() and not (
        prefix_mask & (left != right)
    ).any()


class _HashedSuffixes:
    """Suffixes with precomputed hashes of all their prefixes."""

    def __init__(self, symbols: np.ndarray, lengths: np.ndarray, base: int) -> None:
        self._letters = symbols
        self._lengths = lengths
        self._width = symbols.shape[1]
        powers = np.array(
            [pow(base, exponent, MODULUS) for exponent in range(self._width - 1)],
            np.int64,
        )
        hashes = np.zeros(symbols.shape, np.int64)
        np.cumsum(symbols[:, :-1] * powers, axis=1, out=hashes[:, 1:])
        # In NumPy, floor division by a constant is much faster than modulo.
        hashes -= hashes // MODULUS * MODULUS
        self._hashes = hashes.astype(np.int32).ravel()

    def _agree(
        self, left: np.ndarray, right: np.ndarray, prefix_length: np.ndarray
    ) -> np.ndarray:
        return (
            self._hashes[left * self._width + prefix_length]
            == self._hashes[right * self._width + prefix_length]
        )

    def common_lengths(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Find the longest common prefix length of each suffix pair by binary search."""
        lcp = np.minimum(self._lengths[left], self._lengths[right])
        mismatched = np.flatnonzero(~self._agree(left, right, lcp))
        left = left[mismatched]
        right = right[mismatched]
        high = lcp[mismatched]
        low = np.zeros_like(high)
        for _ in range(int(high.max(initial=0)).bit_length()):
            middle = (low + high) >> 1
            is_match = self._agree(left, right, middle)
            low = np.where(is_match, middle, low)
            high = np.where(is_match, high, middle)
        lcp[mismatched] = low
        return lcp

    def _in_order(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        lcp = self.common_lengths(left, right)
        return self._letters[left, lcp] <= self._letters[right, lcp]

    def merge_sort(self, group_bounds: np.ndarray) -> np.ndarray:
        """Merge sort all groups bottom-up at once, binary searching the left run for each suffix of the right run."""
        group_sizes = np.diff(group_bounds)
        order = np.arange(len(self._lengths))
        index_in_group = order - np.repeat(group_bounds[:-1], group_sizes)
        width = 1
        while width < group_sizes.max(initial=0):
            is_right = index_in_group & width > 0
            right_indices = np.flatnonzero(is_right)
            index_in_run = index_in_group[right_indices] % width
            low = right_indices - index_in_run - width
            high = right_indices - index_in_run
            while len(active := np.flatnonzero(low < high)):
                middle = (low[active] + high[active]) >> 1
                is_after = self._in_order(order[middle], order[right_indices[active]])
                low[active[is_after]], high[active[~is_after]] = (
                    middle[is_after] + 1,
                    middle[~is_after],
                )
            # A hash collision could make insertion points decrease; keep positions distinct until it is detected.
            is_right_target = np.zeros(len(order), bool)
            is_right_target[np.maximum.accumulate(low) + index_in_run] = True
            order[is_right_target], order[~is_right_target] = (
                order[is_right],
                order[~is_right],
            )
            width *= 2
        return order
