"""A small causal self-attention language model in NumPy.

The model has one layer: embeddings, single-head masked attention with a learned relative position bias,
a residual connection, and a two-level hierarchical softmax, first over symbol classes and then within a class.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from lanewise.llm.arrays import RaggedArray, sizes_to_bounds, concat_ranges

# Beginning-of-sequence symbol, also used for padding.
BOUNDARY_SYMBOL = 0
_WINDOW_BATCH_SIZE = 256
# Adam's moment decay rates (beta1, beta2), and the epsilon that prevents division by zero.
_FAST_DECAY = 0.9
_SLOW_DECAY = 0.99
_EPSILON = 1e-6
# Logits are clipped to this magnitude, so exp() needs no other overflow protection.
_MAX_LOGIT = 25.0


@dataclass(frozen=True)
class Architecture:
    """Model hyperparameters: vocabulary size ``classes ** 2``, window length ``context``, scoring step ``stride``."""

    width: int = 16
    context: int = 16
    stride: int = 12
    classes: int = 32

    def __post_init__(self) -> None:
        if not 0 < self.stride <= self.context:
            raise ValueError("The stride must be from 1 to the length of the context")

    @property
    def symbols(self) -> int:
        return self.classes**2

    def shapes(self) -> list[tuple[int, ...]]:
        """Return the shape of each ``Weights`` field."""
        proj_shape = (self.width, self.width)
        output_shape = (self.classes + 1, self.classes, self.width + 1)
        return [
            (self.symbols, self.width),
            proj_shape,
            proj_shape,
            (self.context,),
            output_shape,
        ]

    def split(self, flat_weights: np.ndarray) -> Weights:
        """Split a flat parameter vector into named views."""
        bounds = pairwise(accumulate(map(math.prod, self.shapes()), initial=0))
        return Weights(
            *(
                flat_weights[start:end].reshape(shape)
                for (start, end), shape in zip(bounds, self.shapes())
            )
        )


class Weights(NamedTuple):
    """Single-head weights: ``query`` fuses the query and key projections, and ``value`` the value projections.

    ``output[c]`` scores the symbols in class ``c`` and ``output[-1]`` scores the classes; the last column is a bias.
    """

    embedding: np.ndarray
    query: np.ndarray
    value: np.ndarray
    distance: np.ndarray
    output: np.ndarray


class _AttentionOutput(NamedTuple):
    inputs: np.ndarray
    queries: np.ndarray
    shares: np.ndarray
    mixed: np.ndarray
    states: np.ndarray


def init_weights(
    architecture: Architecture, frequencies: np.ndarray, seed: int
) -> np.ndarray:
    """Initialize small random weights, with output biases that match the unigram distribution."""
    num_params = sum(math.prod(shape) for shape in architecture.shapes())
    flat_weights = 0.1 * np.random.default_rng(seed).standard_normal(
        num_params, np.float32
    )
    weights = architecture.split(flat_weights)
    freqs_by_class = frequencies.reshape(architecture.classes, -1)
    weights.distance[:] = -np.log1p(np.arange(architecture.context))
    weights.output[:-1, :, -1] = np.log(
        freqs_by_class / freqs_by_class.sum(axis=1, keepdims=True)
    )
    weights.output[-1, :, -1] = np.log(
        freqs_by_class.sum(axis=1) / freqs_by_class.sum()
    )
    return flat_weights


class AttentionModel:
    """A self-attention model with its own copy of the weights, which ``train`` updates in place."""

    def __init__(self, architecture: Architecture, flat_weights: np.ndarray) -> None:
        self.architecture = architecture
        self.flat = flat_weights.copy()
        self._weights = architecture.split(self.flat)
        positions = np.arange(architecture.context)
        # Relative positions, indexed by (key, query); negative when the key comes after the query.
        self._distances = positions - positions[:, None]
        self._embedding_cells = np.arange(self._weights.embedding.size).reshape(
            -1, architecture.width
        )

    def log_probabilities(self, sequences: RaggedArray) -> RaggedArray:
        """Return the natural log probability of each symbol, given the preceding symbols in its window.

        Windows overlap and each scores only its last ``stride`` symbols, so every symbol is scored once,
        with at least the overlap as its context.
        """
        stride = self.architecture.stride
        log_prob_batches = [np.zeros(0)]
        windows, starts, target_counts = self._windows(sequences, stride)
        for offset in range(0, len(starts), _WINDOW_BATCH_SIZE):
            batch_slice = slice(offset, offset + _WINDOW_BATCH_SIZE)
            batch = windows[starts[batch_slice]]
            states = self._attend(batch[:, :-1], stride).states
            log_probs = _Prediction(
                self._weights.output, states, batch[:, -stride:]
            ).log_probabilities()
            log_prob_batches.append(
                log_probs[
                    (np.arange(stride) < target_counts[batch_slice, None]).ravel()
                ]
            )
        return RaggedArray(np.concatenate(log_prob_batches), sequences.bounds)

    def train(
        self,
        sequences: RaggedArray,
        lr_range: tuple[float, float],
        rng: np.random.Generator,
    ) -> None:
        """Train for one epoch with Adam, using a linear learning rate schedule over ``lr_range`` (start, end)."""
        windows, starts, target_counts = self._windows(
            sequences, self.architecture.context
        )
        batches = np.array_split(
            rng.permutation(len(starts)), math.ceil(len(starts) / _WINDOW_BATCH_SIZE)
        )
        first_moment = np.zeros_like(self.flat)
        second_moment = np.zeros_like(self.flat)
        for step, (batch, lr) in enumerate(
            zip(batches, np.linspace(*lr_range, len(batches)).tolist()), 1
        ):
            # Without the offset, the moments of unused weights would decay into slow subnormal floats.
            gradient = (
                self.gradient(windows[starts[batch]], target_counts[batch])
                + _EPSILON**2
            )
            first_moment += (1 - _FAST_DECAY) * (gradient - first_moment)
            second_moment += (1 - _SLOW_DECAY) * (gradient * gradient - second_moment)
            bias_correction = math.sqrt(1 - _SLOW_DECAY**step) / (1 - _FAST_DECAY**step)
            self.flat -= (
                lr
                * bias_correction
                * first_moment
                / (np.sqrt(second_moment) + _EPSILON)
            )

    def gradient(self, windows: np.ndarray, target_counts: np.ndarray) -> np.ndarray:
        """Compute the gradient of the loss summed over the first ``target_counts`` predictions of each window."""
        weights = self._weights
        context = self.architecture.context
        width = self.architecture.width
        flat_grads = np.zeros_like(self.flat)
        grads = self.architecture.split(flat_grads)
        inputs, queries, attn_weights, attn_output, states = self._attend(
            windows[:, :-1], context
        )
        prediction = _Prediction(weights.output, states, windows[:, 1:])
        grad_states = prediction.propagate(
            (np.arange(context) < target_counts[:, None]).ravel(), grads.output
        )

        grads.value[:] = attn_output.reshape(-1, width).T @ grad_states
        grad_attn_output = (grad_states @ weights.value.T.copy()).reshape(
            attn_output.shape
        )
        grad_logits = _compute_attention_logits(inputs, grad_attn_output)
        grad_logits -= np.einsum("kwq,kwq->wq", grad_logits, attn_weights)
        grad_logits *= attn_weights
        grad_position_bias = np.ones(len(windows), grad_logits.dtype) @ grad_logits
        grads.distance[:] = np.bincount(
            self._distances.clip(min=0).ravel(), grad_position_bias.ravel()
        )
        grad_queries = (grad_logits.transpose(1, 2, 0) @ inputs).reshape(-1, width)
        grads.query[:] = inputs.reshape(-1, width).T @ grad_queries
        grad_inputs = (
            attn_weights.transpose(1, 0, 2) @ grad_attn_output
            + grad_logits.transpose(1, 0, 2) @ queries
        ).reshape(-1, width)
        grad_inputs += grad_states + grad_queries @ weights.query.T.copy()
        embedding_indices = self._embedding_cells.take(windows[:, :-1], axis=0)
        np.add.at(
            grads.embedding.ravel(), embedding_indices.ravel(), grad_inputs.ravel()
        )
        return flat_grads

    def _windows(
        self, sequences: RaggedArray, stride: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a view of all windows of ``context + 1`` symbols, and the starts and target counts of those used."""
        context = self.architecture.context
        left_pad = context - stride + 1
        window_counts = -(-sequences.sizes // stride)
        padded_bounds = sizes_to_bounds(left_pad + window_counts * stride)
        padded = np.full(
            padded_bounds[-1] + context + 1, BOUNDARY_SYMBOL, sequences.values.dtype
        )
        for offset, (start, end) in zip(
            (padded_bounds + left_pad).tolist(), pairwise(sequences.bounds.tolist())
        ):
            padded[offset : offset + end - start] = sequences.values[start:end]
        window_offsets = concat_ranges(0, window_counts) * stride
        target_counts = np.minimum(
            np.repeat(sequences.sizes, window_counts) - window_offsets, stride
        )
        return (
            sliding_window_view(padded, context + 1),
            np.repeat(padded_bounds[:-1], window_counts) + window_offsets,
            target_counts,
        )

    def _attend(self, symbols: np.ndarray, num_queries: int) -> _AttentionOutput:
        """Compute the hidden states at the last ``num_queries`` positions of each window.

        The attention weights (``shares``) are indexed by (key, window, query).
        """
        weights = self._weights
        width = self.architecture.width
        inputs = weights.embedding.take(symbols, axis=0)
        query_inputs = inputs[:, -num_queries:].reshape(-1, width)
        queries = (query_inputs @ weights.query).reshape(
            len(symbols), num_queries, width
        )
        attn_weights = _clipped_exp(_compute_attention_logits(inputs, queries))
        distances = self._distances[:, -num_queries:]
        attn_weights *= (np.exp(weights.distance)[distances] * (distances >= 0))[
            :, None
        ]
        attn_weights *= 1 / attn_weights.sum(axis=0)
        attn_output = attn_weights.transpose(1, 2, 0) @ inputs
        return _AttentionOutput(
            inputs,
            queries,
            attn_weights,
            attn_output,
            query_inputs + attn_output.reshape(-1, width) @ weights.value,
        )


def _compute_attention_logits(keys: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Compute the dot products within each window, laid out as (key, window, query) for fast sums over keys."""
    logits = np.empty((keys.shape[1], *queries.shape[:2]), keys.dtype)
    np.matmul(keys, queries.transpose(0, 2, 1).copy(), out=logits.transpose(1, 0, 2))
    return logits


def _clipped_exp(logits: np.ndarray) -> np.ndarray:
    return np.exp(logits.clip(-_MAX_LOGIT, _MAX_LOGIT, out=logits), out=logits)


class _Prediction:
    """Two-level hierarchical softmax for a batch of hidden states, sorted internally by target class."""

    def __init__(
        self, output_weights: np.ndarray, states: np.ndarray, targets: np.ndarray
    ) -> None:
        classes = targets.ravel() // output_weights.shape[1]
        self._output = output_weights
        self._order = np.argsort(classes, kind="stable")
        self._states = np.column_stack(
            [states.take(self._order, axis=0), np.ones(len(states), states.dtype)]
        )
        class_bounds = enumerate(
            pairwise(sizes_to_bounds(np.bincount(classes)).tolist())
        )
        self._parts = [
            (-1, 0, slice(None)),
            *((class_id, 1, slice(*rows)) for class_id, rows in class_bounds),
        ]
        logits = np.empty((2, output_weights.shape[1], len(states)), states.dtype)
        states_t = self._states.T.copy()
        for class_id, level, rows in self._parts:
            np.matmul(
                output_weights[class_id], states_t[:, rows], out=logits[level, :, rows]
            )
        self._odds = _clipped_exp(logits)
        self._totals = self._odds.sum(axis=1)
        classes = classes[self._order].astype(np.intp)
        target_indices = np.stack(
            [
                classes,
                targets.ravel()[self._order] + (1 - classes) * output_weights.shape[1],
            ]
        )
        self._targets = target_indices * len(states) + np.arange(len(states))

    def _unsorted(self, values: np.ndarray) -> np.ndarray:
        inverse_order = np.empty_like(self._order)
        inverse_order[self._order] = np.arange(len(inverse_order))
        return values.take(inverse_order, axis=0)

    def log_probabilities(self) -> np.ndarray:
        return self._unsorted(
            np.log(self._odds.take(self._targets) / self._totals).sum(axis=0)
        )

    def propagate(
        self, loss_mask: np.ndarray, grad_output_weights: np.ndarray
    ) -> np.ndarray:
        """Backpropagate the loss: fill ``grad_output_weights`` in place and return the hidden state gradient."""
        grad_logits = self._odds
        loss_mask = loss_mask[self._order]
        grad_logits *= (loss_mask / self._totals)[:, None]
        grad_logits.ravel()[self._targets] -= loss_mask
        grad_states = np.empty(
            (2, len(self._states), self._states.shape[1] - 1), grad_logits.dtype
        )
        for class_id, level, rows in self._parts:
            grad_slice = grad_logits[level, :, rows]
            np.matmul(grad_slice, self._states[rows], out=grad_output_weights[class_id])
            np.matmul(
                grad_slice.T,
                self._output[class_id, :, :-1],
                out=grad_states[level, rows],
            )
        return self._unsorted(grad_states[0] + grad_states[1])
