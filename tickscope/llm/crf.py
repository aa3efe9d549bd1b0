"""A linear-chain conditional random field (Lafferty et al., 2001), batched over sequences."""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

from tickscope.llm.arrays import lengths_to_offsets, concat_ranges

_LEARNING_RATE = 0.3
# Keep every label's potential positive so that the scaled recursions never divide by zero.
_MIN_LOG_POTENTIAL = -30.0


class Features(NamedTuple):
    """A sparse feature matrix for `size` items, stored as (item, feature) index pairs."""

    items: np.ndarray
    features: np.ndarray
    size: int


class Chains(NamedTuple):
    """Labelled sequences delimited by `offsets`, where position `i` holds item `codes[i]`."""

    features: Features
    codes: np.ndarray
    labels: np.ndarray
    offsets: np.ndarray


class Crf(NamedTuple):
    """Emission weights by (label, feature) and transition weights by (label, next label)."""

    weights: np.ndarray
    transitions: np.ndarray

    def potentials(self, features: Features) -> np.ndarray:
        """Return emission potentials per item and label, scaled so each item's maximum is 1."""
        scores = np.column_stack(
            [
                np.bincount(features.items, weights[features.features], features.size)
                for weights in self.weights
            ]
        )
        scores = scores - scores.max(axis=1, keepdims=True)
        return np.exp(np.maximum(scores, _MIN_LOG_POTENTIAL), dtype=np.float32)


def forward_backward(
    potentials: np.ndarray,
    codes: np.ndarray,
    offsets: np.ndarray,
    transitions: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the label marginals at each position and the expected transition counts.

    Sequences are packed time-major, longest first, so each time step is one matrix product.
    """
    lengths = np.diff(offsets)
    length_rank = np.argsort(np.argsort(-lengths, kind="stable"))
    batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    step_offsets = lengths_to_offsets(batch_sizes)
    packed_idx = step_offsets[concat_ranges(0, lengths)] + np.repeat(
        length_rank, lengths
    )
    packed_codes = np.empty_like(codes)
    packed_codes[packed_idx] = codes
    emissions = potentials.take(packed_codes, axis=0)

    exp_transitions = np.exp(transitions - transitions.max(), dtype=np.float32)
    ones = np.ones_like(exp_transitions)
    steps = list(
        zip(step_offsets.tolist(), step_offsets[1:].tolist(), batch_sizes[1:].tolist())
    )
    forward = emissions / (emissions @ ones)
    for prev, curr, size in steps:
        unscaled = (
            forward[prev : prev + size]
            @ exp_transitions
            * emissions[curr : curr + size]
        )
        scale = unscaled @ ones
        forward[curr : curr + size] = unscaled / scale
        emissions[curr : curr + size] /= scale

    backward = np.ones_like(forward)
    pairwise_sums = np.zeros(exp_transitions.shape)
    for prev, curr, size in reversed(steps):
        message = emissions[curr : curr + size] * backward[curr : curr + size]
        backward[prev : prev + size] = message @ exp_transitions.T
        pairwise_sums += forward[prev : prev + size].T @ message
    forward *= backward
    forward /= forward @ ones
    return forward.take(packed_idx, axis=0), pairwise_sums * exp_transitions


def fit_crf(batches: Iterable[Chains], num_features: int, num_labels: int) -> Crf:
    """Fit a CRF by maximising the conditional likelihood, with one AdaGrad step per batch."""
    crf = Crf(np.zeros((num_labels, num_features)), np.zeros((num_labels, num_labels)))
    grad_sq_sums = [np.ones_like(params) for params in crf]
    for batch in batches:
        for params, grad_sq_sum, gradient in zip(
            crf, grad_sq_sums, _compute_gradients(crf, batch)
        ):
            grad_sq_sum += gradient**2
            params += _LEARNING_RATE * gradient / np.sqrt(grad_sq_sum)
    return crf


def _compute_gradients(crf: Crf, batch: Chains) -> tuple[np.ndarray, np.ndarray]:
    """Compute the emission and transition gradients as observed minus expected counts."""
    items, features, num_items = batch.features
    marginals, expected_transitions = forward_backward(
        crf.potentials(batch.features), batch.codes, batch.offsets, crf.transitions
    )
    one_hot = np.eye(len(expected_transitions))[batch.labels]
    emission_grads = [
        np.bincount(
            features,
            np.bincount(batch.codes, residuals, num_items)[items],
            len(weights),
        )
        for residuals, weights in zip((one_hot - marginals).T, crf.weights)
    ]
    next_idx = np.setdiff1d(np.arange(len(one_hot)), batch.offsets)
    return (
        np.array(emission_grads),
        one_hot[next_idx - 1].T @ one_hot[next_idx] - expected_transitions,
    )
