"""Suffix sorting by bucket-pointer refinement (Schürmann and Stoye, 2007), within one task.

Suffixes are initially bucketed by their first eight bytes, and each has a pointer to its bucket.
Suffixes in a bucket share a prefix, so they are sorted by the pointers of the suffixes that start
right after that prefix. Pointers are updated as soon as a bucket splits, so buckets processed later
already sort by the refined pointers.
"""

import numpy as np

from tickscope.llm.arrays import (
    mark_run_starts,
    sliding_uint64_keys,
    iter_balanced_slices,
    find_run_offsets,
)

GRAM = 8

_SUFFIXES_PER_SORT = 1 << 15


def sort_suffixes(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the start offsets of all suffixes, sorted by at least their first `depth` bytes.

    The input is treated as zero-padded, which only affects suffixes shorter than `depth`.
    """
    grams = sliding_uint64_keys(np.pad(data, (0, GRAM - 1)))
    suffixes = np.argsort(grams).astype(np.int32)
    pointers = np.zeros(len(data) + depth, np.int32)
    positions = np.arange(len(data), dtype=np.int32)
    unsorted_positions = _split_buckets(suffixes, positions, grams[suffixes], pointers)
    del grams, positions
    _refine_buckets(suffixes, pointers, unsorted_positions, GRAM, depth)
    return suffixes


def find_duplicate_windows(
    data: np.ndarray, starts: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and group ids of the non-unique `length`-byte windows at `starts`."""
    is_window_start = np.zeros(len(data), bool)
    is_window_start[starts] = True
    suffixes = sort_suffixes(data, length)
    windows = suffixes[is_window_start[suffixes]]

    # Equal windows are now adjacent. Compare from the end, where neighbours most often differ.
    grams = sliding_uint64_keys(data)
    matches = np.arange(1, len(windows))
    for offset in (*range(length - GRAM, 0, -GRAM), 0):
        matches = matches[
            grams[windows[matches] + offset] == grams[windows[matches - 1] + offset]
        ]
    is_group_start = np.ones(len(windows), bool)
    is_group_start[matches] = False
    has_duplicate = _non_singleton_mask(is_group_start)
    return windows[has_duplicate], np.cumsum(is_group_start[has_duplicate])


def _refine_buckets(
    suffixes: np.ndarray,
    pointers: np.ndarray,
    unsorted_positions: np.ndarray,
    prefix_length: int,
    depth: int,
) -> None:
    """Refine the buckets at `unsorted_positions`, whose suffixes share `prefix_length` bytes."""
    if prefix_length >= depth or not len(unsorted_positions):
        return
    bucket_offsets = find_run_offsets(pointers[suffixes[unsorted_positions]])
    remaining = []
    for chunk in iter_balanced_slices(bucket_offsets, _SUFFIXES_PER_SORT):
        positions = unsorted_positions[
            bucket_offsets[chunk.start] : bucket_offsets[chunk.stop]
        ]
        chunk_suffixes = suffixes[positions]
        keys = (
            pointers[chunk_suffixes].astype(np.int64) << 32
            | pointers[chunk_suffixes + prefix_length]
        )
        order = np.argsort(keys)
        suffixes[positions] = chunk_suffixes = chunk_suffixes[order]
        remaining.append(
            _split_buckets(chunk_suffixes, positions, keys[order], pointers)
        )
    _refine_buckets(
        suffixes, pointers, np.concatenate(remaining), 2 * prefix_length, depth
    )


def _split_buckets(
    suffixes: np.ndarray, positions: np.ndarray, keys: np.ndarray, pointers: np.ndarray
) -> np.ndarray:
    """Update the sorted suffixes' bucket pointers; return positions in non-singleton buckets."""
    is_bucket_start = mark_run_starts(keys)
    pointers[suffixes] = np.maximum.accumulate(is_bucket_start * (positions + 1))
    return positions[_non_singleton_mask(is_bucket_start)]


def _non_singleton_mask(is_run_start: np.ndarray) -> np.ndarray:
    """Flag elements that belong to a run of two or more."""
    return ~(is_run_start & np.append(is_run_start[1:], True))
