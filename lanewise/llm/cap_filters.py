"""Spherical-cap filters whose directions form a random product code.

Based on Becker, Ducas, Gama and Laarhoven, "New directions in nearest neighbor searching with
applications to lattice sieving" (2016). Each direction concatenates one random codeword per block of
coordinates, so the directions near a vector can be enumerated without scanning the whole code.
"""

import math
from functools import lru_cache

import numpy as np

from lanewise.llm.arrays import RaggedArray, concat_ranges

MAX_WORDS_PER_BLOCK = 1 << 14
MIN_BLOCK_WIDTH = 16
_TRIAL_PAIRS, _TRIAL_WORDS = 2048, 12
_VECTOR_BATCH_SIZE = 64
# Per-row sort key offset. It exceeds any score gap for a unit vector, so rows never interleave.
_ROW_SPACING = 4.0


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize non-zero vectors, avoiding overflow and underflow for extreme components."""
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=-1, keepdims=True))[1]
    )
    return vectors / np.sqrt((vectors * vectors).sum(axis=-1, keepdims=True))


class CapFilters:
    """A set of at least ``count`` caps on the unit sphere with the same height (inner product threshold).

    The height is calibrated to the largest value at which a fraction ``recall`` of random pairs with the
    given cosine share a cap. A random rotation makes this recall independent of the data distribution.
    """

    def __init__(
        self, dimension: int, count: int, cosine: float, recall: float, seed: int
    ) -> None:
        rng = np.random.default_rng([seed, dimension])
        self._blocks = max(2, math.ceil(math.log(count, MAX_WORDS_PER_BLOCK)))
        self._words = math.ceil(count ** (1 / self._blocks))
        block_width = max(MIN_BLOCK_WIDTH, math.ceil(dimension / self._blocks))
        rotation, _ = np.linalg.qr(
            rng.standard_normal((self._blocks * block_width, dimension))
        )
        codebook = normalize_rows(
            rng.standard_normal((self._blocks, self._words, block_width), np.float32)
        )
        self._rotation = rotation.T.astype(np.float32)
        self._code = np.ascontiguousarray(codebook.transpose(0, 2, 1)) / math.sqrt(
            self._blocks
        )
        trial_scores = [
            self._best_common_scores(rng, cosine)
            for _ in range(_TRIAL_PAIRS // _VECTOR_BATCH_SIZE)
        ]
        self.height = float(np.quantile(np.concatenate(trial_scores), 1 - recall))

    def block_scores(self, vectors: np.ndarray) -> np.ndarray:
        """Return each codeword's contribution to the inner product, indexed by (block, vector, codeword)."""
        rotated = (vectors.astype(np.float32) @ self._rotation).reshape(
            len(vectors), self._blocks, -1
        )
        return rotated.transpose(1, 0, 2) @ self._code

    def decode(self, vectors: np.ndarray) -> RaggedArray:
        """Return the ids of all caps containing each unit vector, falling back to the nearest cap."""
        batch_starts = range(0, len(vectors), _VECTOR_BATCH_SIZE)
        cap_ids, counts = zip(
            *(
                self._decode_few(vectors[start : start + _VECTOR_BATCH_SIZE])
                for start in batch_starts
            )
        )
        return RaggedArray.of_sizes(np.concatenate(cap_ids), np.concatenate(counts))

    def _decode_few(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Decode one batch block by block, pruning codeword prefixes that cannot reach the cap height."""
        scores = self.block_scores(vectors)
        max_scores = scores.max(axis=2)
        budget = np.maximum(max_scores.sum(axis=0) - self.height, 0)
        vector_indices = np.arange(len(vectors))
        cap_ids = np.zeros(len(vectors), np.int64)
        slack = budget.astype(np.float64)
        for block, block_max in zip(scores, max_scores):
            rows, codewords = np.divmod(
                np.flatnonzero(block >= (block_max - budget)[:, None]), self._words
            )
            costs = rows * _ROW_SPACING + (block_max[rows] - block[rows, codewords])
            order = np.argsort(costs)
            costs = costs[order]
            codewords = codewords[order]
            row_offsets = vector_indices * _ROW_SPACING
            starts = np.searchsorted(costs, row_offsets)
            counts = np.searchsorted(costs, row_offsets + slack, "right") - starts
            selected = concat_ranges(starts, counts)
            cap_ids = np.repeat(cap_ids, counts) * self._words + codewords[selected]
            slack = np.repeat(row_offsets + slack, counts) - costs[selected]
            vector_indices = np.repeat(vector_indices, counts)
        return cap_ids, np.bincount(vector_indices, minlength=len(vectors))

    def _best_common_scores(
        self, rng: np.random.Generator, cosine: float
    ) -> np.ndarray:
        """Sample random pairs with the given cosine and return a height at which each pair still shares a cap."""
        first, orthogonal = normalize_rows(
            rng.standard_normal((2, _VECTOR_BATCH_SIZE, len(self._rotation)))
        )
        orthogonal -= first * (first * orthogonal).sum(axis=1, keepdims=True)
        orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True).clip(min=1e-12)
        second = normalize_rows(cosine * first + math.sqrt(1 - cosine**2) * orthogonal)
        scores = np.stack([self.block_scores(first), self.block_scores(second)])
        top_k = min(_TRIAL_WORDS, self._words)
        top_codewords = np.argpartition(scores.sum(axis=0), -top_k)[None, ..., -top_k:]
        totals = np.zeros((2, _VECTOR_BATCH_SIZE, 1), np.float32)
        for block in np.take_along_axis(scores, top_codewords, axis=-1).swapaxes(0, 1):
            totals = (totals[..., None] + block[..., None, :]).reshape(
                2, _VECTOR_BATCH_SIZE, -1
            )
        return totals.min(axis=0).max(axis=1)


@lru_cache(maxsize=4)
def cap_filters(
    dimension: int, count: int, cosine: float, recall: float, seed: int
) -> CapFilters:
    """Build and cache the filters for these settings. The seed makes them identical in every process."""
    return CapFilters(dimension, count, cosine, recall, seed)
