"""Toxicity scoring by compression distance between an ordinary and a toxic zstandard dictionary.

A few abusive words save only a few bytes, a signal that random matches against unrelated
dictionaries would mask. Two measures reduce this noise. Words are encoded as eight-byte hashes, so
only whole words match. Both dictionaries also end in the same common words, preceded by the words
that are significantly more frequent in their own class of training texts than in the other.
"""

from dataclasses import dataclass
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickscope.llm.arrays import (
    mark_run_starts,
    hash_strings,
    sum_segments,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
)
from tickscope.llm.corpus import annotate, collect_sample, sample_by_label, stored
from tickscope.llm.minhash import compute_shingle_sets
from tickscope.llm.words import TokenizedTexts, tokenize_alphabetic

WINDOW_WORDS = 16
PASSAGE_WINDOWS = 20

_CODE_BYTES = 8
_EVERYDAY_WORDS, _CLASS_WORDS = 1_000, 4_000
# A class-specific word must exceed this frequency ratio and a log-likelihood ratio threshold.
_MIN_RATIO = 6.0
_SIGNIFICANCE_THRESHOLDS = (5.0, 8.0, 13.0)
_FOLDS = 4
_THRESHOLDS = (2, 3, 4, 6, 9)
_RIDGE, _NEWTON_STEPS = 0.1, 30
_SKETCH_SHINGLES = 16
# Spark's maximum string length, so sampled texts are never truncated.
_UNBOUNDED_LENGTH = 2**31 - 1
# Zstandard stores a block raw unless compression saves several bytes, which this padding ensures.
_PADDING = bytes(24)


@dataclass(frozen=True)
class ToxicityModel:
    """The ordinary and toxic dictionaries, and the calibration from compressed sizes to a score.

    A window is a hit if the toxic dictionary saves at least `threshold` bytes. The two rows of
    `weights` are logistic regressions on hit and window counts: one for the whole text and one for
    its densest passage. The higher score is used, so ordinary text cannot dilute a toxic passage.
    """

    dictionaries: tuple[bytes, bytes]
    threshold: int
    weights: np.ndarray


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_documents: int = 6_000
) -> ToxicityModel:
    """Train on at most `max_documents` full texts, labelled by the `toxic` column of `labels`.

    The word significance threshold, the hit threshold and the calibration curves are fitted on
    out-of-fold compression savings, reweighted to match the proportion of toxic labels.

    Null ids and labels are skipped, an id with conflicting labels is toxic, and exact and near
    duplicates count once. Without examples of both classes, every text gets the same score: the
    proportion of toxic labels, or about zero if there are no labels.
    """
    labels = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id")
    labels = stored(labels.agg(F.max(F.col("toxic").cast("boolean")).alias("label")))
    prior = np.clip(
        labels.agg(F.avg(F.col("label").cast("int"))).first()[0] or 0, 1e-6, 1 - 1e-6
    )
    sampled_labels = sample_by_label(
        labels.withColumn("draw", F.xxhash64("doc_id")), max_documents
    )
    labelled = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    is_toxic, texts = collect_sample(labelled, max_documents, _UNBOUNDED_LENGTH)

    keep_mask = _near_dedup_mask(texts)
    is_toxic, words = np.array(is_toxic, bool)[keep_mask], tokenize_alphabetic(
        texts.filter(keep_mask)
    )
    if is_toxic.all() or not is_toxic.any():
        return ToxicityModel(
            (_PADDING, _PADDING), 1, np.log([[prior / (1 - prior), 1, 1, 1]] * 2)
        )

    windows, offsets = _encode_windows(words)
    fold_ids = np.argsort(np.argsort(is_toxic, kind="stable")) % _FOLDS
    savings = {
        min_llr: np.zeros(len(windows), np.int64)
        for min_llr in _SIGNIFICANCE_THRESHOLDS
    }
    for fold in range(_FOLDS):
        held_out = np.flatnonzero(fold_ids[offsets_to_parent_indices(offsets)] == fold)
        for min_llr, dictionaries in _train_dictionaries(
            words, is_toxic, fold_ids != fold
        ).items():
            savings[min_llr][held_out] = _compression_savings(
                [windows[i] for i in held_out], dictionaries
            )

    sample_weights = np.where(
        is_toxic, prior / is_toxic.mean(), (1 - prior) / (1 - is_toxic.mean())
    )
    curves = {
        (min_llr, min_savings): _fit_calibration_curves(
            _build_features(savings[min_llr] >= min_savings, offsets),
            is_toxic,
            sample_weights,
        )
        for min_llr, min_savings in product(_SIGNIFICANCE_THRESHOLDS, _THRESHOLDS)
    }
    (min_llr, threshold), (_, weights) = min(
        curves.items(), key=lambda curve: curve[1][0]
    )
    dictionaries = _train_dictionaries(words, is_toxic, np.ones_like(is_toxic))[min_llr]
    return ToxicityModel(dictionaries, threshold, weights)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `toxicity`, the probability that the text or a passage is toxic, and `toxic_windows`.

    Null texts and texts without letters are scored as having no windows. Existing columns with
    these two names are replaced. All other columns and all rows are preserved, regardless of id.
    """

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        windows, offsets = _encode_windows(tokenize_alphabetic(texts))
        is_hit = _compression_savings(windows, model.dictionaries) >= model.threshold
        probabilities = _logistic(
            _log_odds(_build_features(is_hit, offsets), model.weights)
        )
        return [probabilities, sum_segments(is_hit, offsets, np.int64)]

    return annotate(docs, score_batch, "toxicity double, toxic_windows long")


def _near_dedup_mask(texts: pa.Array) -> np.ndarray:
    """Return a mask dropping later near duplicates, whose rare words would appear significant."""
    seen, keep_mask = set(), []
    for shingles in compute_shingle_sets(texts, 5):
        sketch = set(shingles[:_SKETCH_SHINGLES].tolist())
        keep_mask.append(2 * len(sketch & seen) <= len(sketch))
        seen |= sketch
    return np.array(keep_mask, bool)


def _train_dictionaries(
    words: TokenizedTexts, is_toxic: np.ndarray, train_mask: np.ndarray
) -> dict[float, tuple[bytes, ...]]:
    """Build both dictionaries per significance threshold from training document frequencies."""
    vocab_size = len(words.distinct)
    pair_keys = np.sort(
        offsets_to_parent_indices(words.offsets) * vocab_size + words.codes
    )
    text_ids, word_ids = np.divmod(
        pair_keys[mark_run_starts(pair_keys)], max(vocab_size, 1)
    )
    counts = np.array(
        [
            np.bincount(
                word_ids[(train_mask & (is_toxic == label))[text_ids]],
                minlength=vocab_size,
            )
            for label in (0, 1)
        ]
    )
    class_fractions = (counts.sum(axis=1, keepdims=True) + 1) / (counts.sum() + 2)
    rates = counts / class_fractions
    lift = np.divide(
        rates, counts.sum(axis=0), out=np.ones_like(rates), where=counts > 0
    )
    llr = (counts * np.log(lift)).sum(axis=0)
    is_class_specific = rates > _MIN_RATIO * rates[::-1]

    def encode_top_words(eligible: np.ndarray, scores: np.ndarray, limit: int) -> bytes:
        top_ids = np.flatnonzero(eligible)[
            np.argsort(scores[eligible], kind="stable")[-limit:]
        ]
        return hash_strings(words.distinct.take(top_ids)).tobytes()

    common_words = encode_top_words(
        counts.all(axis=0) & ~is_class_specific.any(axis=0), rates[0], _EVERYDAY_WORDS
    )
    prefix_size = len(_PADDING) + _CLASS_WORDS * _CODE_BYTES
    return {
        min_llr: tuple(
            encode_top_words(class_mask & (llr > min_llr), llr, _CLASS_WORDS).rjust(
                prefix_size, b"\0"
            )
            + common_words
            for class_mask in is_class_specific
        )
        for min_llr in _SIGNIFICANCE_THRESHOLDS
    }


def _encode_windows(words: TokenizedTexts) -> tuple[list[bytes], np.ndarray]:
    """Return consecutive windows encoded as word hashes, and each text's window offset."""
    encoded = hash_strings(words.distinct).take(words.codes).tobytes()
    counts = -(-np.diff(words.offsets) // WINDOW_WORDS)
    starts = np.repeat(words.offsets[:-1], counts) + WINDOW_WORDS * concat_ranges(
        0, counts
    )
    byte_offsets = [*(_CODE_BYTES * starts).tolist(), len(encoded)]
    return [
        encoded[start:end] + _PADDING for start, end in pairwise(byte_offsets)
    ], lengths_to_offsets(counts)


def _compression_savings(
    windows: list[bytes], dictionaries: tuple[bytes, ...]
) -> np.ndarray:
    """Return the bytes saved per window by the toxic dictionary relative to the ordinary one."""
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_FAST, window_log=17, hash_log=17, min_match=6
    )
    lengths = []
    for content in dictionaries:
        dictionary = zstandard.ZstdCompressionDict(
            content, zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(compression_params=params)
        compressor = zstandard.ZstdCompressor(
            dict_data=dictionary, compression_params=params
        )
        lengths.append(
            np.fromiter(map(len, map(compressor.compress, windows)), np.int64)
        )
    return lengths[0] - lengths[1]


def _build_features(is_hit: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build calibration features per text: first for whole texts, then for the densest passages."""
    lengths = np.diff(offsets)
    hits = np.stack(
        [sum_segments(is_hit, offsets, np.int64), _max_passage_hits(is_hit, offsets)]
    )
    windows = np.stack([lengths, np.minimum(lengths, PASSAGE_WINDOWS)])
    density = np.sqrt(hits / (windows + 2))
    return np.stack(
        [np.ones(hits.shape), np.log1p(hits), np.log1p(windows), 4 * density], axis=2
    )


def _max_passage_hits(is_hit: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return each text's maximum hit count over any `PASSAGE_WINDOWS` consecutive windows."""
    starts = np.flatnonzero(is_hit)
    text_ids = offsets_to_parent_indices(offsets)[is_hit]
    ends = np.minimum(starts + PASSAGE_WINDOWS, offsets[text_ids + 1])
    max_hits = np.zeros(len(offsets) - 1, np.int64)
    np.maximum.at(
        max_hits, text_ids, starts.searchsorted(ends) - np.arange(len(starts))
    )
    return max_hits


def _log_odds(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return (features * weights[:, None]).sum(axis=2).max(axis=0)


def _fit_calibration_curves(
    features: np.ndarray, is_toxic: np.ndarray, sample_weights: np.ndarray
) -> tuple[float, np.ndarray]:
    """Fit both curves and return the log loss of their combined score, and their weights."""
    weights = np.stack(
        [
            _fit_logistic_regression(inputs, is_toxic, sample_weights)
            for inputs in features
        ]
    )
    margins = np.where(is_toxic, 1, -1) * _log_odds(features, weights)
    return float(sample_weights @ np.logaddexp(0, -margins)), weights


def _fit_logistic_regression(
    features: np.ndarray, is_toxic: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Fit a ridge logistic regression with damped Newton steps and return its weights."""
    weights = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        probabilities = _logistic(features @ weights)
        gradient = (
            features.T @ (sample_weights * (is_toxic - probabilities))
            - _RIDGE * weights
        )
        hessian = (
            features.T
            * (sample_weights * probabilities * (1 - probabilities))
            @ features
        )
        step = np.linalg.solve(hessian + _RIDGE * np.eye(len(weights)), gradient)
        weights += step / max(1.0, np.abs(step).max())
    return weights


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
