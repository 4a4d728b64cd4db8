"""Viterbi decoding with a constant penalty for every state change."""

import numpy as np

from lanewise.llm.arrays import RaggedArray

_CHUNK_STEPS = 64


def find_best_path(scores: RaggedArray, penalty: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the bounds and states of the spans in each row's highest-scoring path.

    ``scores.values`` holds an integer score per step and state. On a tie, the path stays in its current state.
    """
    is_row_start = np.zeros(len(scores.values) + 1, bool)
    is_row_start[scores.bounds] = True
    is_row_start = is_row_start[:-1]
    relative_scores = _compute_relative_scores(scores.values, is_row_start, penalty)
    is_span_start = is_row_start | (np.roll(relative_scores, 1, axis=1) < -penalty)
    backpointers = np.maximum.accumulate(
        is_span_start * np.arange(len(is_row_start), dtype=np.int32), axis=1
    )
    state_at_start = np.full(len(is_row_start), -1)
    last_steps = scores.bounds[1:][scores.sizes > 0] - 1
    while len(last_steps):
        states = relative_scores[:, last_steps].argmax(axis=0)
        span_starts = backpointers[states, last_steps]
        state_at_start[span_starts] = states
        last_steps = span_starts[~is_row_start[span_starts]] - 1
    span_starts = np.flatnonzero(state_at_start >= 0)
    return np.append(span_starts, len(is_row_start)), state_at_start[span_starts]


def _compute_relative_scores(
    scores: np.ndarray, is_row_start: np.ndarray, penalty: int
) -> np.ndarray:
    """Return the best path score for each state and step, relative to the maximum at that step.

    Steps are split into chunks that are processed in parallel from assumed initial scores. A chunk is
    recomputed until its initial scores match the previous chunk's final scores. Clipping at ``-penalty``
    makes the effect of the assumption fade quickly, so two passes usually converge to the exact result.
    """
    n_steps, n_states = scores.shape
    padding = -n_steps % _CHUNK_STEPS
    scores = (
        np.pad(scores, ((0, padding), (0, 0)))
        .reshape(-1, _CHUNK_STEPS, n_states)
        .transpose(1, 2, 0)
    )
    scores = np.ascontiguousarray(scores)
    is_continuation = np.ascontiguousarray(
        np.pad(~is_row_start, (0, padding)).reshape(-1, _CHUNK_STEPS).T
    )
    relative_scores = np.empty_like(scores)
    initial_scores = np.zeros_like(scores[0])
    stale_chunks = np.arange(scores.shape[2])
    while len(stale_chunks):
        path_scores = initial_scores.take(stale_chunks, axis=1)
        for step in range(_CHUNK_STEPS):
            path_scores = path_scores * is_continuation[step].take(
                stale_chunks
            ) + scores[step].take(stale_chunks, axis=1)
            path_scores -= path_scores.max(axis=0)
            relative_scores[step][:, stale_chunks] = path_scores
            np.maximum(path_scores, -penalty, out=path_scores)
        final_scores = np.maximum(relative_scores[-1, :, :-1], -penalty)
        stale_chunks = (
            np.flatnonzero((final_scores != initial_scores[:, 1:]).any(axis=0)) + 1
        )
        initial_scores[:, 1:] = final_scores
    return relative_scores.transpose(1, 2, 0).reshape(n_states, -1)[:, :n_steps]
