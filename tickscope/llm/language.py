"""Word-level language identification that detects code-switching within a text."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickscope.llm.arrays import (
    sliding_uint64_keys,
    iter_balanced_slices,
    flatten_bytes,
    sum_segments,
    to_list_array,
    offsets_to_parent_indices,
    find_run_offsets,
)
from tickscope.llm.corpus import MEGABYTE, annotate, collect_sample
from tickscope.llm.crf import Chains, Crf, Features, fit_crf, forward_backward
from tickscope.llm.words import TokenizedTexts, tokenize_alphabetic

UNDETERMINED = "und"

_OUTPUT_SCHEMA = (
    "lang_pred string, lang_score double, "
    "lang_spans array<struct<lang: string, start: long, end: long>>"
)
_FEATURE_BITS = 16
_NGRAM_LENGTHS = (2, 3, 4)
_AFFIX_LENGTHS = (1, 2, 3, 4)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LEXICON_MIN_COUNT = 3
_TRAINING_STEPS = 120
_CHAINS_PER_STEP = 48
_CHAIN_WORDS = 48
_SWITCH_RATE = 0.04
_FEATURE_BYTES = 1 << 15
_BLOCK_BYTES_TIMES_LANGUAGES = 24 * MEGABYTE


@dataclass(frozen=True)
class Lexicon:
    """Frequent words, each with the id of the language where its relative frequency is highest."""

    words: pa.Array
    languages: np.ndarray

    def entries(self, words: pa.Array) -> np.ndarray:
        """Return each word's lexicon index and language id, or -1 for both if it is unknown."""
        indices = pc.index_in(words, self.words).fill_null(-1).to_numpy()
        return np.column_stack([indices, np.append(self.languages, -1)[indices]])


@dataclass(frozen=True)
class LanguageIdentifier:
    """The languages seen in training and the model that tags words with their language ids."""

    languages: tuple[str, ...]
    lexicon: Lexicon | None = None
    crf: Crf | None = None


def train_language_identifier(
    docs: DataFrame, max_documents: int = 4_000, max_chars: int = 1_000
) -> LanguageIdentifier:
    """Train on `text` and `lang`, using excerpts of at most `max_documents` distinct texts.

    Documents have one label each, so the training chains are spliced from passages of different
    languages. Rows with a null `lang` or no letters are ignored.
    """
    labelled_df = docs.select(F.col("lang").cast("string").alias("label"), "text")
    labels, texts = collect_sample(labelled_df, max_documents, max_chars)
    words = tokenize_alphabetic(texts)
    if not len(words.codes):
        return LanguageIdentifier(())
    languages, lang_ids = np.unique(
        np.array(labels)[offsets_to_parent_indices(words.offsets)], return_inverse=True
    )
    token_streams = [
        words.codes[lang_ids == lang_id] for lang_id in range(len(languages))
    ]
    lexicon = _build_lexicon(words, token_streams)
    crf = fit_crf(
        _generate_spliced_chains(words, token_streams, lexicon),
        1 << _FEATURE_BITS,
        len(languages),
    )
    return LanguageIdentifier(tuple(languages.tolist()), lexicon, crf)


def identify_languages(docs: DataFrame, model: LanguageIdentifier) -> DataFrame:
    """Predict each word's language with forward-backward and aggregate the results per text.

    Adds `lang_pred`, the language with the highest expected word count (ties broken by name),
    `lang_score`, its fraction of the words, and `lang_spans`, the runs of words with the same most
    likely language. Span offsets are zero-based, end-exclusive and count only words with a letter.

    Null texts and texts with no letters get `und` with score 0, as do all texts if the model has no
    languages. All rows and other columns are preserved regardless of ids; the three output columns
    are overwritten if present.
    """
    block_bytes = _BLOCK_BYTES_TIMES_LANGUAGES // max(len(model.languages), 4)
    return annotate(
        docs, lambda texts: _identify(texts, model), _OUTPUT_SCHEMA, block_bytes
    )


def _build_lexicon(words: TokenizedTexts, token_streams: list[np.ndarray]) -> Lexicon:
    is_frequent = np.bincount(words.codes) >= _LEXICON_MIN_COUNT
    freqs = [
        np.bincount(codes, minlength=len(is_frequent)) / len(codes)
        for codes in token_streams
    ]
    return Lexicon(
        words.distinct.filter(is_frequent), np.argmax(freqs, axis=0)[is_frequent]
    )


def _extract_features(words: pa.Array, entries: np.ndarray) -> Features:
    """Extract hashed byte n-gram, prefix, suffix and lexicon features for each word."""
    data, offsets = flatten_bytes(words)
    windows = sliding_uint64_keys(np.pad(data, (0, 7)))
    word_idx = offsets_to_parent_indices(offsets)
    sizes = np.diff(offsets)
    bytes_left = offsets[1:][word_idx] - np.arange(len(data))

    templates = [
        (np.arange(len(words)), column.astype(np.uint64)) for column in entries.T
    ]
    templates += [
        (word_idx[bytes_left >= n], windows[bytes_left >= n] >> 64 - 8 * n)
        for n in _NGRAM_LENGTHS
    ]
    for n in _AFFIX_LENGTHS:
        eligible_idx = np.flatnonzero(sizes >= n)
        for starts in (offsets[eligible_idx], offsets[eligible_idx + 1] - n):
            templates.append((eligible_idx, windows[starts] >> 64 - 8 * n))

    keys = np.concatenate(
        [values * len(templates) + i for i, (_, values) in enumerate(templates)]
    )
    features = (keys * _GOLDEN_RATIO >> 64 - _FEATURE_BITS).view(np.int64)
    return Features(
        np.concatenate([indices for indices, _ in templates]), features, len(words)
    )


def _generate_spliced_chains(
    words: TokenizedTexts, token_streams: list[np.ndarray], lexicon: Lexicon
) -> Iterator[Chains]:
    """Yield batches of synthetic code-switched chains, spliced from random monolingual passages."""
    rng = np.random.default_rng(0)
    offsets = np.arange(_CHAINS_PER_STEP + 1) * _CHAIN_WORDS
    for _ in range(_TRAINING_STEPS):
        is_switch = rng.random(offsets[-1]) < _SWITCH_RATE
        span_ids = np.cumsum(is_switch)
        labels = rng.integers(len(token_streams), size=span_ids[-1] + 1)[span_ids]
        positions = rng.integers(2**40, size=span_ids[-1] + 1)[span_ids] + np.arange(
            len(span_ids)
        )
        codes = np.empty(len(span_ids), np.int64)
        for label, stream in enumerate(token_streams):
            codes[labels == label] = stream[positions[labels == label] % len(stream)]
        unique_codes, codes = np.unique(codes, return_inverse=True)
        vocab = words.distinct.take(unique_codes)
        yield Chains(
            _extract_features(vocab, lexicon.entries(vocab)), codes, labels, offsets
        )


def _identify(texts: pa.Array, model: LanguageIdentifier) -> list:
    words = tokenize_alphabetic(texts)
    if not (model.languages and len(words.codes)):
        return [[UNDETERMINED] * len(texts), np.zeros(len(texts)), [[]] * len(texts)]

    entries = model.lexicon.entries(words.distinct)
    potentials = [
        model.crf.potentials(_extract_features(words.distinct[chunk], entries[chunk]))
        for chunk in iter_balanced_slices(
            flatten_bytes(words.distinct)[1], _FEATURE_BYTES
        )
    ]
    marginals, _ = forward_backward(
        np.concatenate(potentials), words.codes, words.offsets, model.crf.transitions
    )
    expected_counts = sum_segments(marginals, words.offsets, np.float64)
    lengths = np.diff(words.offsets)
    names = pa.array([*model.languages, UNDETERMINED])
    pred_ids = np.where(
        lengths > 0, expected_counts.argmax(axis=1), len(model.languages)
    )
    scores = np.minimum(expected_counts.max(axis=1) / np.maximum(lengths, 1), 1.0)
    return [
        names.take(pred_ids),
        scores,
        _build_spans(marginals.argmax(axis=1), words.offsets, names),
    ]


def _build_spans(labels: np.ndarray, offsets: np.ndarray, names: pa.Array) -> pa.Array:
    text_idx = offsets_to_parent_indices(offsets)
    run_offsets = find_run_offsets(text_idx, labels)
    starts = run_offsets[:-1]
    text_starts = offsets[text_idx[starts]]
    spans = pa.StructArray.from_arrays(
        [
            names.take(labels[starts]),
            starts - text_starts,
            run_offsets[1:] - text_starts,
        ],
        ["lang", "start", "end"],
    )
    return to_list_array(spans, np.searchsorted(starts, offsets))
