"""Batched gradient computation and decoding for a linear-chain conditional random field (CRF).

Sequences are concatenated in flat arrays. Label 0 is the background label, and every sequence is
implicitly padded with a background token at both ends.

Reference: Lafferty, McCallum and Pereira, "Conditional random fields" (2001).
"""

from __future__ import annotations

import numpy as np

from demandcast.llm.batches import lengths_to_offsets


def _indices_by_timestep(offsets: np.ndarray) -> list[np.ndarray]:
    """Return, for each timestep, the flat token indices of all sequences that reach it."""
    order = np.argsort(-np.diff(offsets), kind="stable")
    starts = offsets[:-1][order]
    lengths = np.diff(offsets)[order]
    batch_sizes = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
    return [
        starts[:batch_size] + timestep
        for timestep, batch_size in enumerate(batch_sizes)
    ]


def _sequence_endpoints(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last token index of each non-empty sequence."""
    non_empty = np.diff(offsets) > 0
    return offsets[:-1][non_empty], offsets[1:][non_empty] - 1


def loss_gradients(
    emissions: np.ndarray,
    transitions: np.ndarray,
    labels: np.ndarray,
    offsets: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return negative log-likelihood gradients for ``labels``: expected minus observed counts."""

    def normalize_rows(rows: np.ndarray) -> np.ndarray:
        return rows / rows.sum(axis=1, keepdims=True)

    exp_emissions = np.exp(
        emissions - emissions.max(axis=1, keepdims=True), dtype=np.float64
    )
    exp_transitions = np.exp(transitions, dtype=np.float64)
    timesteps = _indices_by_timestep(offsets)
    first_idx, last_idx = _sequence_endpoints(offsets)
    forward = np.empty_like(exp_emissions)
    backward = np.empty_like(exp_emissions)
    forward[first_idx], backward[last_idx] = (
        normalize_rows(exp_transitions[0] * exp_emissions[first_idx]),
        exp_transitions[:, 0],
    )
    for idx in timesteps[1:]:
        forward[idx] = normalize_rows(
            forward[idx - 1] @ exp_transitions * exp_emissions[idx]
        )
    for idx in reversed(timesteps[1:]):
        backward[idx - 1] = normalize_rows(
            (exp_emissions[idx] * backward[idx]) @ exp_transitions.T
        )

    emission_grad = normalize_rows(forward * backward)
    emission_grad[np.arange(len(labels)), labels] -= 1
    dst_idx = np.delete(np.arange(len(labels)), first_idx)
    src_scores = forward[dst_idx - 1]
    dst_scores = exp_emissions[dst_idx] * backward[dst_idx]
    transition_grad = (
        (
            src_scores
            / (src_scores @ exp_transitions * dst_scores).sum(axis=1, keepdims=True)
        ).T
        @ dst_scores
        * exp_transitions
    )
    np.subtract.at(transition_grad, (labels[dst_idx - 1], labels[dst_idx]), 1)
    transition_grad[0] += emission_grad[first_idx].sum(axis=0)
    transition_grad[:, 0] += emission_grad[last_idx].sum(axis=0)
    return emission_grad, transition_grad


def viterbi(
    emissions: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return each token's label on the highest-scoring path, breaking ties by the lowest label."""
    timesteps, (first_idx, last_idx) = _indices_by_timestep(
        offsets
    ), _sequence_endpoints(offsets)
    best_scores = emissions.astype(np.float64)
    backpointers = np.zeros(emissions.shape, np.int16)
    best_scores[first_idx] += transitions[0]
    for idx in timesteps[1:]:
        path_scores = best_scores[idx - 1][:, :, None] + transitions
        backpointers[idx] = path_scores.argmax(axis=1)
        best_scores[idx] += path_scores.max(axis=1)
    labels = np.zeros(len(emissions), np.intp)
    labels[last_idx] = (best_scores[last_idx] + transitions[:, 0]).argmax(axis=1)
    for idx in reversed(timesteps[1:]):
        labels[idx - 1] = backpointers[idx, labels[idx]]
    return labels


def decode(
    emissions: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the same labels as ``viterbi``, but faster when most tokens are clearly background.

    If a token's background score leads by more than its incoming and outgoing transitions can
    offset, every optimal path labels it as background. These tokens split a sequence into short
    segments that are decoded independently.
    """
    max_incoming_gain = (transitions - transitions[:, :1]).max(axis=0)
    max_outgoing_gain = (transitions - transitions[:1]).max(axis=1)
    candidate_idx = np.flatnonzero(
        (emissions + (max_incoming_gain + max_outgoing_gain)).argmax(axis=1)
    )
    is_segment_start = (np.diff(candidate_idx, prepend=-2) > 1) | np.isin(
        candidate_idx, offsets
    )
    segment_offsets = lengths_to_offsets(
        np.diff(np.flatnonzero(is_segment_start), append=len(candidate_idx))
    )
    labels = np.zeros(len(emissions), np.intp)
    labels[candidate_idx] = viterbi(
        emissions[candidate_idx], transitions, segment_offsets
    )
    return labels
