"""Task-local bitwise text prediction with logistic context mixing (Mahoney, 2005).

The predictor for each context order looks up how often a 0 and a 1 followed that exact context. A
mixer sums the predictors' log odds using gate-selected weights, and an adaptive probability map
(APM) refines the result. Both are trained by online gradient descent. A final mixer combines the
mixed and refined log odds, and keeps adapting while it scores each text.

Every stage except the final mixer depends only on an n-gram: a byte and the five before it, packed
into an integer. Those stages are therefore computed once per distinct n-gram.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickscope.llm.arrays import (
    sliding_uint64_keys,
    flatten_bytes,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    find_run_offsets,
)
from tickscope.llm.words import lower_words

ORDERS = (2, 3, 4, 5)
NGRAMS_PER_STEP = 2048

_CONTEXT_BYTES = max(ORDERS)
_MAX_COUNT = 255
_CONFIDENCE_LEVELS = 9
_MAP_BUCKETS = 24
_MAX_LOG_ODDS = 12.0
_TRAINING_BATCH, _TRAINING_RATE = 512, 0.2
_TEXTS_IN_STEP = 32
_BYTES_PER_UPDATE = 256
_READING_RATE = 0.5

# Indexed by byte value and bit position (MSB first): the bit, and its prefix with a leading 1.
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.intp)
_PREFIXES = (np.arange(256, 512)[:, None] >> np.arange(8, 0, -1)).astype(np.intp)

# Indexed by state. Smoothing decays with the count, so deterministic contexts gain confidence.
_ZEROS, _ONES = np.divmod(np.arange(1 << 16), 256)
_PSEUDOCOUNTS = 2 / (4 + _ZEROS + _ONES)
_LOG_ODDS = np.log((_ONES + _PSEUDOCOUNTS) / (_ZEROS + _PSEUDOCOUNTS)).astype(
    np.float32
)
_CONFIDENCE = np.minimum(np.frexp(_ZEROS + _ONES)[1], _CONFIDENCE_LEVELS - 1)


class Mixer(NamedTuple):
    """Mixer weights by order and gate, and APM corrections by bit prefix and log-odds bucket."""

    weights: np.ndarray
    corrections: np.ndarray

    @classmethod
    def untrained(cls) -> "Mixer":
        """Create a mixer with uniform weights and zero corrections."""
        weights = np.full(
            (len(ORDERS), 8 * _CONFIDENCE_LEVELS), 1 / len(ORDERS), np.float32
        )
        return cls(weights, np.zeros(256 * _MAP_BUCKETS, np.float32))

    @classmethod
    def from_vector(cls, vector: np.ndarray) -> "Mixer":
        """Rebuild a mixer from the output of `to_vector`."""
        template = cls.untrained().weights
        weights, corrections = np.split(vector.astype(np.float32), [template.size])
        return cls(weights.reshape(template.shape), corrections)

    def to_vector(self) -> np.ndarray:
        """Flatten all parameters into one vector."""
        return np.append(self.weights, self.corrections).astype(np.float64)

    def predict(
        self, inputs: np.ndarray, gates: np.ndarray, grams: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the mixed and refined log odds of a 1, and the APM index, per n-gram and bit."""
        log_odds = np.einsum("ogb,ogb->gb", inputs, self.weights.take(gates, axis=1))
        log_odds = log_odds.clip(-_MAX_LOG_ODDS, _MAX_LOG_ODDS)
        return log_odds, *self.refine(log_odds, grams)

    def refine(
        self, log_odds: np.ndarray, grams: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the APM-corrected log odds and the APM index, per n-gram and bit."""
        bucket = (log_odds + _MAX_LOG_ODDS) * (
            (_MAP_BUCKETS - 1) / (2 * _MAX_LOG_ODDS)
        ) + 0.5
        apm_idx = _PREFIXES.take(
            _last_byte(grams), axis=0
        ) * _MAP_BUCKETS + bucket.astype(np.intp)
        return log_odds + self.corrections.take(apm_idx), apm_idx


class Predictors:
    """Exact next-byte counts per context, built from n-gram counts. Contexts never collide.

    A prediction matches the full-corpus result as long as all n-grams with the same shortest
    context (see `get_shortest_context`) are provided.
    """

    def __init__(self, grams: np.ndarray, counts: np.ndarray) -> None:
        # One table per order: sorted (context, next byte) keys and their cumulative counts.
        self.tables = []
        for order in ORDERS:
            keys = _truncate_to_order(grams, order)
            sort_idx = np.argsort(keys)
            runs = find_run_offsets(keys[sort_idx])
            self.tables.append(
                (keys[sort_idx[runs[:-1]]], lengths_to_offsets(counts[sort_idx])[runs])
            )

    def states(self, grams: np.ndarray) -> np.ndarray:
        """Return the counter state (zero count * 256 + one count) per order, n-gram and bit."""
        states = np.empty((len(ORDERS), len(grams), 8), np.uint16)
        for i, (keys, cum_counts) in enumerate(self.tables):
            queries, inverse = np.unique(
                _truncate_to_order(grams, ORDERS[i]), return_inverse=True
            )
            query_states = np.empty((len(queries), 8), np.uint16)
            # Keys that share a bit prefix are contiguous, and those whose next bit is 0 sort first.
            low, high = cum_counts[
                keys.searchsorted([queries >> 8 << 8, (queries | 255) + 1])
            ]
            for bit_idx, shift in enumerate(range(7, -1, -1)):
                mid = cum_counts[keys.searchsorted((queries >> shift | 1) << shift)]
                query_states[:, bit_idx] = counts_to_states(
                    np.stack([mid - low, high - mid]).T
                )
                is_one = (queries >> shift & 1).astype(bool)
                low = np.where(is_one, mid, low)
                high = np.where(is_one, high, mid)
            states[i] = query_states.take(inverse, axis=0)
        return states


def extract_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return one n-gram per byte of each normalised text, and the text offsets.

    Each text is normalised to its lowercased words joined by single spaces, with a newline as the
    end-of-text marker. Context before the start of a text is zero-padded.
    """
    words = lower_words(texts)
    joined = pc.binary_join(
        to_list_array(words.distinct.take(words.codes), words.offsets), " "
    )
    data, offsets = flatten_bytes(pc.binary_join_element_wise(joined, "", "\n"))
    grams = sliding_uint64_keys(np.pad(data, (7, 0)))
    grams &= (1 << 8 * (_CONTEXT_BYTES + 1)) - 1
    num_padded = np.minimum(np.diff(offsets), _CONTEXT_BYTES)
    grams[concat_ranges(offsets[:-1], num_padded)] &= (
        (1 << 8 * concat_ranges(1, num_padded)) - 1
    ).astype(np.uint64)
    return grams, offsets


def unpack_last_byte(grams: np.ndarray) -> np.ndarray:
    """Return the eight bits of each n-gram's last byte."""
    return _BITS.take(_last_byte(grams), axis=0)


def get_shortest_context(grams: np.ndarray) -> np.ndarray:
    """Return each n-gram's lowest-order context, the common suffix of all its contexts."""
    return _truncate_to_order(grams, min(ORDERS)) >> 8


def decode_states(
    states: np.ndarray, grams: np.ndarray, counted: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return the log odds per order, n-gram and bit, and the gate per n-gram and bit.

    The gate combines the bit position with the confidence of the longest context. If the n-grams
    were `counted` in the states, one occurrence is subtracted to avoid target leakage.
    """
    if counted:
        unit = np.where(unpack_last_byte(grams), 1, 256).astype(np.uint16)
        states = np.where(states // unit % 256 > 0, states - unit, states)
    return _LOG_ODDS.take(states), 8 * _CONFIDENCE.take(states[-1]) + np.arange(8)


def counts_to_states(counts: np.ndarray) -> np.ndarray:
    """Pack (zero count, one count) rows into states, scaling large counts down proportionally."""
    scale = _MAX_COUNT / np.maximum(counts.max(axis=1, keepdims=True), _MAX_COUNT)
    zeros, ones = np.rint(counts * scale).astype(np.uint16).T
    return zeros << 8 | ones


def train_mixer(predictors: Predictors, grams: np.ndarray, counts: np.ndarray) -> Mixer:
    """Train a mixer with one online AdaGrad pass over counted n-grams, weighted by frequency."""
    mixer = Mixer.untrained()
    grad_sq_sums = [np.ones(params.shape) for params in mixer]
    sample_weights = counts / counts.mean()
    states = predictors.states(grams)
    for batch in iter_slices(len(grams), _TRAINING_BATCH):
        inputs, gates = decode_states(states[:, batch], grams[batch], counted=True)
        mixed, refined, apm_idx = mixer.predict(inputs, gates, grams[batch])
        bits = unpack_last_byte(grams[batch])
        batch_weights = sample_weights[batch, None]
        weight_grads = inputs * (batch_weights * (bits - _sigmoid(mixed)))
        residuals = batch_weights * (bits - _sigmoid(refined))
        gradients = (
            [
                np.bincount(gates.ravel(), grad.ravel(), mixer.weights.shape[1])
                for grad in weight_grads
            ],
            np.bincount(apm_idx.ravel(), residuals.ravel(), len(mixer.corrections)),
        )
        for params, grad_sq_sum, gradient in zip(mixer, grad_sq_sums, gradients):
            grad_sq_sum += np.square(gradient)
            params += _TRAINING_RATE * (gradient / np.sqrt(grad_sq_sum))
    return mixer


def compute_mixed_log_odds(
    grams: np.ndarray, predictors: Predictors, mixer: Mixer
) -> np.ndarray:
    """Compute the mixed log odds of a 1 per n-gram and bit from the predictors' states."""
    states = predictors.states(grams)
    log_odds = np.empty((len(grams), 8), np.float32)
    for batch in iter_slices(len(grams), NGRAMS_PER_STEP):
        inputs, gates = decode_states(states[:, batch], grams[batch], counted=False)
        log_odds[batch] = mixer.predict(inputs, gates, grams[batch])[0]
    return log_odds


def compute_code_lengths(
    texts: pa.Array, distinct_grams: np.ndarray, log_odds: np.ndarray, mixer: Mixer
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's code length in bits under the model, and the number of bytes encoded.

    `distinct_grams` must contain every n-gram of the texts, and `log_odds` must hold their
    values from `compute_mixed_log_odds`.
    """
    grams, offsets = extract_ngrams(texts)
    gram_idx = pc.index_in(grams, pa.array(distinct_grams)).to_numpy()
    del grams

    # Log odds of the observed bit. The extra last row pads texts that have ended.
    observed_log_odds = np.zeros((2, len(distinct_grams) + 1, 8), np.float32)
    for batch in iter_slices(len(distinct_grams), NGRAMS_PER_STEP):
        selected = distinct_grams[batch]
        stacked = np.stack(
            [log_odds[batch], mixer.refine(log_odds[batch], selected)[0]]
        )
        observed_log_odds[:, batch] = stacked * (
            2 * unpack_last_byte(selected) - 1
        ).astype(np.float32)

    lengths = np.diff(offsets)
    sort_idx = np.argsort(-lengths)
    nats = np.zeros(len(lengths))
    for batch in iter_slices(len(sort_idx), _TEXTS_IN_STEP):
        selected = sort_idx[batch]
        nats[selected] = _compute_online_costs(
            observed_log_odds, gram_idx, offsets[selected], lengths[selected]
        )
    return nats / np.log(2), lengths


def iter_slices(size: int, step: int) -> Iterator[slice]:
    """Split `size` items into consecutive slices of at most `step` items."""
    return (slice(start, min(start + step, size)) for start in range(0, size, step))


def _compute_online_costs(
    observed_log_odds: np.ndarray,
    gram_idx: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
) -> np.ndarray:
    """Compute each text's log loss in nats with its own final mixer. Texts must be longest first.

    Each chunk is scored before the mixer is updated on it, so the loss is a valid code length.
    """
    weights = np.tile(np.float32([[0], [1]]), len(starts))
    nats = np.zeros(len(starts))
    for chunk_start in range(0, lengths[0], _BYTES_PER_UPDATE):
        num_active = np.count_nonzero(lengths > chunk_start)
        positions = chunk_start + np.arange(_BYTES_PER_UPDATE)
        is_padding = positions >= lengths[:num_active, None]
        rows = np.where(
            is_padding,
            -1,
            gram_idx.take(starts[:num_active, None] + positions, mode="clip"),
        )
        inputs = observed_log_odds.take(rows, axis=1).reshape(2, num_active, -1)

        log_odds = np.einsum("otb,ot->tb", inputs, weights[:, :num_active])
        inverse_probs = 1 + np.exp(-np.maximum(log_odds, -2 * _MAX_LOG_ODDS))
        losses = np.log(inverse_probs).reshape(num_active, -1, 8)
        losses[is_padding] = 0
        nats[:num_active] += losses.reshape(num_active, -1).sum(axis=1)
        gradient = (
            np.einsum("otb,tb->ot", inputs, 1 - 1 / inverse_probs) / inputs.shape[2]
        )
        weights[:, :num_active] += _READING_RATE * gradient.clip(-0.25, 0.25)
    return nats


def _truncate_to_order(grams: np.ndarray, order: int) -> np.ndarray:
    return grams & (1 << 8 * (order + 1)) - 1


def _last_byte(grams: np.ndarray) -> np.ndarray:
    return grams.astype(np.uint8)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds))
