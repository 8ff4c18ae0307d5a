"""Batched forward-backward algorithm for a linear-chain conditional random field (CRF)."""

from itertools import pairwise

import numpy as np

from rolemart.llm.ragged import lengths_to_offsets, segment_ids, concat_ranges


def forward_backward(
    scores: np.ndarray, offsets: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the marginal probability of each label at each word, and the expected transition counts.

    ``scores`` and the marginals have shape (labels, words), and ``offsets`` gives the sequence boundaries. Sequences
    are packed by time step, longest first, so each step is a single matrix multiplication.
    """
    lengths = np.diff(offsets)
    step_offsets = lengths_to_offsets(np.cumsum(np.bincount(lengths)[:0:-1])[::-1])
    packed_order = offsets[np.argsort(-lengths)][
        concat_ranges(0, np.diff(step_offsets))
    ] + segment_ids(step_offsets)
    steps = [slice(*bounds) for bounds in pairwise(step_offsets.tolist())]
    # The sequences still active at each step are a prefix of those at the previous step.
    step_pairs = [
        (slice(prev_step.start, prev_step.start + step.stop - step.start), step)
        for prev_step, step in pairwise(steps)
    ]

    emissions = scores.take(packed_order, axis=1)
    emissions = np.exp(emissions - emissions.max(axis=0))
    exp_transitions = np.exp(transitions - transitions.max()).astype(emissions.dtype)
    forward = emissions / emissions.sum(axis=0)
    for prev_step, step in step_pairs:
        predicted = exp_transitions.T @ forward[:, prev_step]
        emissions[:, step] /= (predicted * emissions[:, step]).sum(axis=0)
        forward[:, step] = predicted * emissions[:, step]

    backward = np.ones_like(forward)
    pairwise_sums = np.zeros_like(exp_transitions)
    for prev_step, step in reversed(step_pairs):
        weighted_backward = emissions[:, step] * backward[:, step]
        backward[:, prev_step] = exp_transitions @ weighted_backward
        pairwise_sums += forward[:, prev_step] @ weighted_backward.T

    inverse_order = np.empty_like(packed_order)
    inverse_order[packed_order] = np.arange(len(packed_order))
    return (forward * backward).take(
        inverse_order, axis=1
    ), pairwise_sums * exp_transitions
