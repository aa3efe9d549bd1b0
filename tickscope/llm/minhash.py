"""Shingle sets, MinHash signatures and sequential Bayesian pruning of candidate pairs.

Pruning uses BayesLSH-Lite (Satuluri and Parthasarathy, 2012), which only rejects pairs. The
remaining candidates must be verified by an exact comparison.
"""

import math
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa

from tickscope.llm.arrays import mark_run_starts, hash_strings, mix64
from tickscope.llm.words import lower_words

SIGNATURE_VALUE = np.dtype("<u2")

_BANDS_PER_BATCH = 4
_SHINGLES_PER_STEP = 1024
_SHINGLE_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and false-negative tolerance for near-duplicate detection.

    Two texts are near-duplicates if their sets of `shingle_words`-word shingles have a Jaccard
    similarity of at least `percent`. `miss_probability` bounds both the probability that such a
    pair shares no band of `band_rows` hashes and the posterior probability that a pruned pair was
    a near-duplicate.
    """

    shingle_words: int = 5
    percent: int = 80
    miss_probability: float = 1e-6
    band_rows: int = 5

    def __post_init__(self) -> None:
        if not (0 < self.percent < 100 and 0 < self.miss_probability < 1):
            raise ValueError(
                "percent must be from 1 to 99, and miss_probability between 0 and 1"
            )

    @property
    def bands(self) -> int:
        """The minimum number of LSH bands that satisfies `miss_probability`."""
        collision_probability = (self.percent / 100) ** self.band_rows
        return math.ceil(
            math.log(self.miss_probability) / math.log1p(-collision_probability)
        )

    def least_matches(self, n_compared: int) -> int:
        """Return the minimum number of matches in `n_compared` hashes needed to avoid pruning.

        With a uniform prior, `m` matches give the similarity a Beta(m + 1, n_compared - m + 1)
        posterior, whose upper tail is a sum of binomial terms.
        """
        p, n = self.percent / 100, n_compared + 1
        terms = (
            math.exp(
                math.log(math.comb(n, m)) + m * math.log(p) + (n - m) * math.log1p(-p)
            )
            for m in range(n)
        )
        tails = enumerate(accumulate(terms))
        return next(
            (m for m, tail in tails if tail >= self.miss_probability), n_compared
        )

    def batches(self) -> list[tuple[slice, int]]:
        """Return each pruning step's band slice and cumulative `least_matches` threshold."""
        offsets = [*range(0, self.bands, _BANDS_PER_BATCH), self.bands]
        return [
            (slice(a, b), self.least_matches(b * self.band_rows))
            for a, b in pairwise(offsets)
        ]

    def are_linked(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Check whether the exact Jaccard similarity of two shingle sets meets the threshold."""
        combined = np.sort(np.concatenate([left, right]))
        intersection_size = np.count_nonzero(combined[1:] == combined[:-1])
        return 100 * intersection_size >= self.percent * (
            len(combined) - intersection_size
        )


def compute_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes.

    A text with fewer than `shingle_words` words produces one shingle, or none if it has no words.
    """
    words = lower_words(texts)
    word_hashes = hash_strings(words.distinct)
    shingle_sets = []
    for start, end in pairwise(words.offsets.tolist()):
        hashes = word_hashes.take(words.codes[start:end])
        shingles = hashes
        for step in range(1, min(shingle_words, end - start)):
            shingles = shingles[:-1] * _SHINGLE_HASH_MULTIPLIER + hashes[step:]
        shingles = np.sort(shingles)
        shingle_sets.append(shingles[mark_run_starts(shingles)])
    return shingle_sets


def compute_signatures(
    shingle_sets: list[np.ndarray], similarity: SimilarityConfig
) -> np.ndarray:
    """Compute each set's MinHash signature, keeping the low bits of each permutation's minimum."""
    seeds = mix64(
        np.arange(1, similarity.bands * similarity.band_rows + 1, dtype=np.uint64)
    )
    multipliers = (seeds | 1).astype(np.uint32)[:, None]
    min_hashes = np.full(
        (len(shingle_sets), len(multipliers)), np.iinfo(np.uint32).max, np.uint32
    )
    for row, shingles in zip(min_hashes, shingle_sets):
        values = (shingles >> 32).astype(np.uint32) | 1
        for start in range(0, len(values), _SHINGLES_PER_STEP):
            permuted = multipliers * values[start : start + _SHINGLES_PER_STEP]
            np.minimum(row, permuted.min(axis=1), out=row)
    return (min_hashes >> 1).astype(SIGNATURE_VALUE)


def filter_candidate_pairs(
    signatures: np.ndarray,
    pairs: np.ndarray,
    batches: list[tuple[slice, int]],
    from_band: int,
) -> np.ndarray:
    """Return the candidate pairs that meet the match threshold after every batch.

    `pairs` holds row indices into `signatures`, whose axes are (signature, band, hash). A pair that
    matches on a full band before `from_band` is dropped because that earlier band handles it.
    """
    matches = np.zeros(len(pairs), np.int64)
    for bands, min_matches in batches:
        batch = signatures[:, bands]
        is_match = batch[pairs[:, 0]] == batch[pairs[:, 1]]
        matches += is_match.sum(axis=(1, 2))
        in_earlier_band = (
            is_match[:, : max(from_band - bands.start, 0)].all(axis=2).any(axis=1)
        )
        keep_mask = (matches >= min_matches) & ~in_earlier_band
        pairs = pairs[keep_mask]
        matches = matches[keep_mask]
        if not len(pairs):
            break
    return pairs
