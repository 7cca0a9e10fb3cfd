"""Inference in a linear-chain conditional random field (Lafferty et al., ICML 2001).

All sequences in a batch are concatenated into one chain, separated by a boundary state. That state
is the last row and column of the transition matrix, which hold each label's start and end scores.
"""

import math
from typing import NamedTuple

import numpy as np

from civicmart.llm.arrays import owners


class Posterior(NamedTuple):
    """Per-word label marginals, expected transition counts and the log partition function."""

    marginals: np.ndarray
    transitions: np.ndarray
    log_partition: float


def forward_backward(
    scores: np.ndarray, offsets: np.ndarray, transitions: np.ndarray
) -> Posterior:
    """Run exact inference given log-space ``scores`` (labels x words) and ``transitions``."""
    word_positions, boundary_positions = chain_positions(offsets)
    max_scores = scores.max(axis=0)
    potentials = np.zeros(
        (len(transitions), len(word_positions) + len(boundary_positions))
    )
    potentials[:-1, word_positions] = np.exp(scores - max_scores)
    potentials[-1, boundary_positions] = 1
    exp_transitions = np.exp(transitions)

    forward = _forward_messages(potentials, exp_transitions)[:, :-1]
    backward = _forward_messages(potentials[:, ::-1], exp_transitions.T)[:, -2::-1]
    incoming = exp_transitions.T @ forward
    joint = incoming * backward
    norms = joint.sum(axis=0)
    log_partition = (
        np.log((incoming * potentials[:, 1:]).sum(axis=0)).sum() + max_scores.sum()
    )
    expected_counts = exp_transitions * (
        (forward / norms) @ np.ascontiguousarray(backward).T
    )
    return Posterior(
        (joint[:-1] / norms).take(word_positions - 1, axis=1),
        expected_counts,
        log_partition,
    )


def chain_positions(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of the words and sequence boundaries in the concatenated chain."""
    return np.arange(offsets[-1]) + owners(offsets) + 1, offsets + np.arange(
        len(offsets)
    )


def _forward_messages(
    potentials: np.ndarray, exp_transitions: np.ndarray
) -> np.ndarray:
    """Compute the normalised forward messages of a chain (states x positions).

    Uses a blocked scan, vectorised across blocks. The first pass computes each block's transfer
    matrix, those matrices give each block's incoming message, and a second pass computes the
    messages within the blocks. A chain of n positions therefore takes about 3 * sqrt(n) array
    operations, regardless of the individual sequence lengths.
    """
    n_states, n_positions = potentials.shape
    block_size = math.isqrt(n_positions)
    n_blocks = -(-n_positions // block_size)
    padded = np.ones((n_states, n_blocks * block_size))
    padded[:, :n_positions] = potentials
    messages = padded.reshape(n_states, n_blocks, block_size).transpose(2, 0, 1).copy()

    transfer_matrices = np.repeat(np.eye(n_states)[:, :, None], n_blocks, axis=2)
    for step in messages:
        transfer_matrices = exp_transitions.T @ (transfer_matrices * step)
        transfer_matrices /= transfer_matrices.sum(axis=(0, 1))
    incoming = np.ones((n_states, n_blocks))
    for block in range(1, n_blocks):
        message = incoming[:, block - 1] @ transfer_matrices[:, :, block - 1]
        incoming[:, block] = message / message.sum()
    for step in messages:
        step *= incoming
        step /= step.sum(axis=0)
        incoming = exp_transitions.T @ step
    return messages.transpose(1, 2, 0).reshape(n_states, -1)[:, :n_positions]
