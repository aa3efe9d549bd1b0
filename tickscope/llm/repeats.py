"""Exact substring deduplication using a sharded suffix array.

A window is a substring of `length` bytes. Its anchor (minimizer) is the minimum hash of its short
n-grams, so equal windows have equal anchors. Consecutive windows with the same anchor form a run.

1. Count the anchors. A run whose anchor is unique in the corpus cannot contain a duplicate.
2. Shard the bytes of the remaining runs by anchor, which co-locates equal windows. Identical runs
   within a block are deduplicated before the shuffle.
3. Sort the suffixes in each shard and report every occurrence of a window except the earliest.

A line that appears in a third of all documents would skew its anchor's shard. Runs with such a hot
anchor are therefore sharded by content hash and deduplicated, and the windows of the distinct runs
are then reshuffled, each by its own hash.

Hashes only choose where bytes are compared; a collision costs time but never changes the result.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickscope.llm.arrays import (
    mark_run_starts,
    sliding_uint64_keys,
    iter_balanced_slices,
    flatten_bytes,
    hash_strings,
    to_list_array,
    mix64,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    find_run_offsets,
)
from tickscope.llm.bundles import (
    BUNDLE_SCHEMA,
    Sharding,
    unbundle_records,
    unbundle_strings,
)
from tickscope.llm.corpus import (
    DOCUMENT_KEY,
    MEGABYTE,
    document_key,
    pack_struct,
    stored,
    iter_text_blocks,
)
from tickscope.llm.suffix_sort import GRAM, find_duplicate_windows

_POSITION_FIELDS = [("doc_order", "<i8"), ("text_hash", "<i8"), ("start", "<i4")]
_ANCHOR_COUNT_DTYPE = np.dtype([*_POSITION_FIELDS, ("anchor", "<u4"), ("count", "<i4")])
_RUN_DTYPE = np.dtype([*_POSITION_FIELDS, ("anchor", "<u4"), ("windows", "<i4")])
_MATCH_SCHEMA = "doc_order long, text_hash long, found long"
_RESULT_SCHEMA = (
    "text string, kept_bytes binary, n_bytes long, "
    "removed_spans array<struct<start: long, end: long>>"
)

_BLOCK_BYTES = 8 * MEGABYTE
_BYTES_PER_SHARD = 12 * MEGABYTE
_BYTES_PER_SORT = MEGABYTE // 4
_WINDOWS_PER_STEP = 1 << 15
_SINGLE_WINDOWS_PER_BATCH = 200_000
_HOT_ANCHOR_SLOTS = 1 << 27


def remove_repeats(
    docs_df: DataFrame, length: int = 100, crowd: int = 20_000
) -> DataFrame:
    """Remove every byte covered by a substring of `length` UTF-8 bytes that also occurs earlier.

    An earlier occurrence starts in a document with a smaller `doc_id`, or at a smaller offset in
    the same document. Substrings never cross documents, may overlap, and are matched against the
    original input. An anchor with more than `crowd` runs is hot; this only affects partitioning.

    Adds the input size `n_bytes`, the maximal `removed_spans` (byte offsets, end exclusive) and
    `kept_bytes`. `text` becomes the decoded `kept_bytes`, minus any partially removed characters.

    All rows are preserved, as are other columns unless they have one of these names. Null text is
    treated as empty, and null ids sort last. Rows with the same id and text count as one document
    and get the same result; different texts with the same id are ordered by their hash.
    """
    if length < GRAM:
        raise ValueError(f"repeats must be at least {GRAM} bytes long")
    result_schema = StructType.fromDDL(_RESULT_SCHEMA)
    passthrough_df = docs_df.drop(*result_schema.names)
    texts_df = docs_df.select(
        *document_key(),
        F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"),
        pack_struct(passthrough_df.columns).alias("row"),
    )
    shards = Sharding.of(docs_df, _BYTES_PER_SHARD)

    anchor_counts_df = texts_df.drop("row").mapInArrow(
        partial(_emit_anchor_counts, length=length, shards=shards), BUNDLE_SCHEMA
    )
    candidates_df = stored(
        shards.grouped(
            shards.refined(anchor_counts_df, _ANCHOR_COUNT_DTYPE)
        ).applyInArrow(
            lambda shard: _find_shared_runs(shard, crowd),
            f"{_MATCH_SCHEMA}, crowded long",
        )
    )
    hot_bitmap = _build_hot_anchor_bitmap(candidates_df)

    # Both joins use the same projection of the texts, so Spark shuffles them only once.
    runs_df = texts_df.join(
        _group_matches_by_document(candidates_df), DOCUMENT_KEY
    ).mapInArrow(
        partial(_emit_runs, length=length, shards=shards, crowded=hot_bitmap),
        BUNDLE_SCHEMA,
    )
    if len(hot_bitmap):

        def redistribute(bundles: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return _redistribute_hot_anchors(
                pa.Table.from_batches(bundles), length, shards, hot_bitmap
            )

        runs_df = shards.grouped(shards.refined(runs_df, _RUN_DTYPE)).applyInArrow(
            redistribute, BUNDLE_SCHEMA
        )
    spans_df = shards.grouped(shards.refined(runs_df, _RUN_DTYPE)).applyInArrow(
        lambda shard: _find_duplicate_spans(shard, length), _MATCH_SCHEMA
    )
    with_spans_df = texts_df.join(
        _group_matches_by_document(spans_df), DOCUMENT_KEY, "left"
    )
    return with_spans_df.mapInArrow(
        _remove_spans, StructType([*passthrough_df.schema, *result_schema])
    )


def _build_hot_anchor_bitmap(candidates_df: DataFrame) -> pa.Table:
    """Return the non-zero words of the hot-anchor bitmap, fixed at `_HOT_ANCHOR_SLOTS` bits."""
    hot_slots_df = candidates_df.dropna(subset="crowded")
    slots_by_word = hot_slots_df.groupBy(F.shiftright("crowded", 6).alias("word"))
    return slots_by_word.agg(
        F.expr("bit_or(shiftleft(1L, int(crowded % 64)))").alias("bits")
    ).toArrow()


def _has_hot_anchor(runs: np.ndarray, crowded: pa.Table) -> np.ndarray:
    word_indices, bit_indices = np.divmod(
        runs["anchor"].astype(np.int64) % _HOT_ANCHOR_SLOTS, 64
    )
    words = crowded["bits"].take(
        pc.index_in(word_indices, crowded["word"].combine_chunks())
    )
    return (words.fill_null(0).to_numpy() >> bit_indices & 1).astype(bool)


def _group_matches_by_document(matches_df: DataFrame) -> DataFrame:
    """Collect all shards' matches into one list per document, bounded by the document's length."""
    return (
        matches_df.groupBy(*DOCUMENT_KEY)
        .agg(F.collect_list("found").alias("found"))
        .hint("merge")
    )


def _compute_window_anchors(
    data: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's first and minimum n-gram hash, with n up to a third of `length`."""
    hashes = mix64(sliding_uint64_keys(data))
    gram_size = GRAM
    while 2 * gram_size <= length // 3:
        hashes = hashes[:-gram_size] * (2 * gram_size + 1) + hashes[gram_size:]
        gram_size *= 2
    min_hashes = hashes
    grams_covered = 1
    grams_per_window = length - gram_size + 1
    while grams_covered < grams_per_window:
        step = min(grams_covered, grams_per_window - grams_covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        grams_covered += step
    return hashes[: len(min_hashes)], min_hashes


def _find_anchor_changes(data: np.ndarray, length: int) -> list[np.ndarray]:
    """Return the window offsets where the anchor changes, the new anchors, and the recurrences.

    A recurrence is a window that has slid past its anchor's n-gram but contains that n-gram again.
    """
    empty = np.zeros(0, np.int64)
    change_offsets = [empty]
    anchors = [empty.astype(np.uint64)]
    recurrences = []
    for start in range(0, len(data) - length + 1, _WINDOWS_PER_STEP):
        first_hashes, min_hashes = _compute_window_anchors(
            data[start : start + _WINDOWS_PER_STEP + length], length
        )
        changed = mark_run_starts(min_hashes)
        change_offsets.append(start + np.flatnonzero(changed))
        anchors.append(min_hashes[changed])
        recurrences.append(
            start + 1 + np.flatnonzero((first_hashes == min_hashes)[:-1] & ~changed[1:])
        )
    return [
        np.concatenate(chunks)
        for chunks in (change_offsets, anchors, [*recurrences, [len(data)]])
    ]


def _find_runs(
    block: pa.RecordBatch, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the runs in a block's texts, with each run's row index and shard key."""
    data, offsets = flatten_bytes(block["text"])
    change_offsets, anchors, recurrences = _find_anchor_changes(data, length)
    window_ends = np.maximum(offsets[1:] - length + 1, offsets[:-1])
    boundaries = np.concatenate(
        [change_offsets[mark_run_starts(anchors)], offsets, window_ends]
    )

    # A run can only repeat itself if its anchor recurs. Split at the first recurrence so that the
    # anchor is not counted as unique.
    first_recurrences = recurrences[
        np.searchsorted(recurrences[:-1], boundaries, "right")
    ]
    boundaries = np.sort(np.concatenate([boundaries, first_recurrences]))
    boundaries = boundaries[mark_run_starts(boundaries)]
    starts = boundaries[:-1]
    rows = np.searchsorted(offsets, boundaries[:-1], "right") - 1

    # The anchor never changes in periodic text, so cap each run at `length` windows.
    chunk_counts = np.where(
        starts < window_ends[rows], -(-np.diff(boundaries) // length), 0
    )
    starts = np.repeat(starts, chunk_counts) + length * concat_ranges(0, chunk_counts)
    rows = np.repeat(rows, chunk_counts)
    ends = np.repeat(boundaries[1:], chunk_counts)
    hashes = mix64(anchors[np.searchsorted(change_offsets, starts, "right") - 1])

    runs = np.empty(len(starts), _RUN_DTYPE)
    for name in DOCUMENT_KEY:
        runs[name] = block[name].to_numpy()[rows]
    runs["start"], runs["windows"] = starts - offsets[rows], np.minimum(
        ends - starts, length
    )
    runs["anchor"] = hashes
    return runs, rows, hashes >> 32


def _deduplicate_documents(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield blocks of texts, each deduplicated by document key."""
    for block in iter_text_blocks(batches, _BLOCK_BYTES):
        keys = np.column_stack([block[name] for name in DOCUMENT_KEY])
        yield block.take(np.unique(keys, axis=0, return_index=True)[1])


def _emit_anchor_counts(
    batches: Iterable[pa.RecordBatch], length: int, shards: Sharding
) -> Iterator[pa.RecordBatch]:
    """Emit each anchor's per-block count to its shard, and shard its other runs by document."""
    for block in _deduplicate_documents(batches):
        runs, _, shard_keys = _find_runs(block, length)
        _, first_indices, counts = np.unique(
            shard_keys << 32 | runs["anchor"], return_index=True, return_counts=True
        )
        records = runs.view(_ANCHOR_COUNT_DTYPE)
        records["count"] = 0
        records["count"][first_indices] = counts
        shard_keys = np.where(
            records["count"] > 0, shard_keys, _hash_by_document(records)
        )
        yield shards.bundle(shard_keys % shards.count, records)


def _hash_by_document(records: np.ndarray) -> np.ndarray:
    """Hash the document key to distribute records that do not need to be co-located."""
    return mix64((records["doc_order"] ^ records["text_hash"]).astype(np.uint64))


def _find_shared_runs(shard: pa.Table, crowd: int) -> pa.Table:
    """Return the starts of runs with a non-unique anchor, plus its bitmap slot if it is hot."""
    records = unbundle_records(shard, _ANCHOR_COUNT_DTYPE)
    anchor_indices = np.unique(records["anchor"], return_inverse=True)[1]
    totals = np.bincount(anchor_indices, records["count"])[anchor_indices]
    is_shared = (records["count"] != 1) | (totals > 1)
    hot_slots = pa.array(
        records["anchor"] % _HOT_ANCHOR_SLOTS, pa.int64(), mask=totals <= crowd
    )
    return (
        _build_matches_table(records, records["start"])
        .append_column("crowded", hot_slots)
        .filter(is_shared)
    )


def _emit_runs(
    batches: Iterable[pa.RecordBatch], length: int, shards: Sharding, crowded: pa.Table
) -> Iterator[pa.RecordBatch]:
    """Emit the candidate runs, whose start offsets are listed in `found`, to their shards."""
    for block in _deduplicate_documents(batches):
        runs, rows, shard_keys = _find_runs(block, length)
        candidate_starts = block["found"]
        candidate_keys = (
            candidate_starts.value_parent_indices().to_numpy() << 32
            | candidate_starts.flatten().to_numpy()
        )
        is_candidate = np.zeros(len(runs), bool)
        is_candidate[np.searchsorted(rows << 32 | runs["start"], candidate_keys)] = True
        runs = runs[is_candidate]
        rows = rows[is_candidate]
        shard_keys = shard_keys[is_candidate]

        strings = _extract_substrings(
            block["text"], rows, runs["start"], runs["windows"] + length - 1
        )
        is_hot = _has_hot_anchor(runs, crowded)
        shard_keys[is_hot] = hash_strings(strings.filter(is_hot))
        yield _pack_runs_by_shard(runs, strings, shard_keys, shards)


def _redistribute_hot_anchors(
    shard: pa.Table, length: int, shards: Sharding, crowded: pa.Table
) -> Iterator[pa.RecordBatch]:
    """Emit a shard's duplicates, then explode its distinct hot-anchor runs into single windows."""
    runs = unbundle_records(shard, _RUN_DTYPE)
    strings = unbundle_strings(shard)
    needs_reshuffle = _has_hot_anchor(runs, crowded) & ~_is_duplicate_run(runs, strings)
    duplicates = _find_duplicate_runs(runs, strings, length, set_aside=needs_reshuffle)
    yield _pack_runs_by_shard(
        duplicates,
        pa.repeat(b"", len(duplicates)),
        _hash_by_document(duplicates),
        shards,
    )

    runs = runs[needs_reshuffle]
    strings = strings.filter(needs_reshuffle)
    for chunk in iter_balanced_slices(
        lengths_to_offsets(runs["windows"]), _SINGLE_WINDOWS_PER_BATCH
    ):
        counts = runs["windows"][chunk]
        run_indices = offsets_to_parent_indices(lengths_to_offsets(counts))
        window_offsets = concat_ranges(0, counts)
        windows = _windows_at_offsets(runs[chunk][run_indices], window_offsets)
        substrings = _extract_substrings(
            strings[chunk], run_indices, window_offsets, length
        )
        windows["anchor"] = hashes = hash_strings(substrings)
        yield _pack_runs_by_shard(windows, substrings, hashes >> 32, shards)


def _pack_runs_by_shard(
    runs: np.ndarray, strings: pa.Array, shard_keys: np.ndarray, shards: Sharding
) -> pa.RecordBatch:
    """Bundle runs by shard key. Known duplicates are sharded by document, without their bytes."""
    is_duplicate = _is_duplicate_run(runs, strings)
    shard_keys = np.where(is_duplicate, _hash_by_document(runs), shard_keys)
    strings = strings.take(pa.array(np.arange(len(runs)), mask=is_duplicate))
    return shards.bundle(shard_keys % shards.count, runs, strings)


def _extract_substrings(
    texts: pa.Array, rows: np.ndarray, starts: np.ndarray, sizes: np.ndarray | int
) -> pa.Array:
    text_list = texts.to_pylist()
    ends = starts + sizes
    spans = zip(rows.tolist(), starts.tolist(), ends.tolist())
    return pa.array(
        (text_list[row][start:end] for row, start, end in spans), pa.large_binary()
    )


def _windows_at_offsets(runs: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the single window at the given offset within each run."""
    windows = runs.copy()
    windows["start"] += offsets
    windows["windows"] = 1
    return windows


def _is_duplicate_run(runs: np.ndarray, strings: pa.Array) -> np.ndarray:
    """Flag runs that are known duplicates (sent without bytes) or equal an earlier run."""
    is_known_duplicate = np.diff(flatten_bytes(strings)[1]) == 0
    return is_known_duplicate | _has_earlier_occurrence(
        runs, strings.dictionary_encode().indices.to_numpy()
    )


def _has_earlier_occurrence(positions: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Flag positions with a strictly earlier one in their group. Duplicate rows produce ties."""
    sort_keys = (
        positions["start"],
        positions["text_hash"],
        positions["doc_order"],
        group_ids,
    )
    order = np.lexsort(sort_keys)
    tie_offsets = find_run_offsets(*(key[order] for key in sort_keys))
    has_earlier = np.empty(len(positions), bool)
    has_earlier[order] = np.repeat(
        ~mark_run_starts(group_ids[order[tie_offsets[:-1]]]), np.diff(tie_offsets)
    )
    return has_earlier


def _find_duplicate_spans(shard: pa.Table, length: int) -> pa.Table:
    """Return the duplicate spans in a shard's runs, each encoded as `start << 32 | end`."""
    duplicates = _find_duplicate_runs(
        unbundle_records(shard, _RUN_DTYPE), unbundle_strings(shard), length
    )
    starts = duplicates["start"].astype(np.int64)
    return _build_matches_table(
        duplicates, starts << 32 | starts + duplicates["windows"] + length - 1
    )


def _find_duplicate_runs(
    runs: np.ndarray,
    strings: pa.Array,
    length: int,
    set_aside: np.ndarray | bool = False,
) -> np.ndarray:
    """Return the whole and partial runs that duplicate earlier ones."""
    sizes = np.diff(flatten_bytes(strings)[1])
    is_duplicate = _is_duplicate_run(runs, strings)
    duplicates = [runs[is_duplicate]]
    candidates = np.flatnonzero(~(is_duplicate | set_aside))
    candidates = candidates[np.argsort(runs["anchor"][candidates])]
    runs_per_anchor = np.diff(find_run_offsets(runs["anchor"][candidates]))
    candidates = candidates[np.repeat(runs_per_anchor > 1, runs_per_anchor)]
    anchor_offsets = find_run_offsets(runs["anchor"][candidates])
    for chunk in iter_balanced_slices(
        lengths_to_offsets(sizes[candidates])[anchor_offsets], _BYTES_PER_SORT
    ):
        run_indices = candidates[
            anchor_offsets[chunk.start] : anchor_offsets[chunk.stop]
        ]
        duplicates.append(
            _find_duplicate_windows(
                runs[run_indices], strings.take(run_indices), length
            )
        )
    return np.concatenate(duplicates)


def _find_duplicate_windows(
    runs: np.ndarray, strings: pa.Array, length: int
) -> np.ndarray:
    """Return the sub-runs whose windows duplicate an earlier window in any of these runs."""
    data, offsets = flatten_bytes(strings)
    run_indices = offsets_to_parent_indices(offsets)

    def get_windows_at(positions: np.ndarray) -> np.ndarray:
        return _windows_at_offsets(
            runs[run_indices[positions]], positions - offsets[run_indices[positions]]
        )

    positions, group_ids = find_duplicate_windows(
        data, concat_ranges(offsets[:-1], runs["windows"]), length
    )
    positions = np.sort(
        positions[_has_earlier_occurrence(get_windows_at(positions), group_ids)]
    )
    span_offsets = find_run_offsets(positions - np.arange(len(positions)))
    duplicates = get_windows_at(positions[span_offsets[:-1]])
    duplicates["windows"] = np.diff(span_offsets)
    return duplicates


def _build_matches_table(records: np.ndarray, values: np.ndarray) -> pa.Table:
    columns = [*(records[name] for name in DOCUMENT_KEY), values.astype(np.int64)]
    return pa.table(columns, names=[*DOCUMENT_KEY, "found"])


def _remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches, _BLOCK_BYTES):
        texts = block["text"].to_pylist()
        rows, starts, ends = _merge_spans(block["found"])
        offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
        kept_bytes = list(texts)
        for row in np.flatnonzero(np.diff(offsets)):
            row_slice = slice(offsets[row], offsets[row + 1])
            kept_ranges = zip(
                [0, *ends[row_slice].tolist()], [*starts[row_slice].tolist(), None]
            )
            kept_bytes[row] = b"".join(
                texts[row][start:end] for start, end in kept_ranges
            )

        result_cols = {
            "text": pa.array(
                [text.decode(errors="ignore") for text in kept_bytes], pa.string()
            ),
            "kept_bytes": pa.array(kept_bytes, pa.binary()),
            "n_bytes": pa.array(map(len, texts), pa.int64()),
            "removed_spans": to_list_array(
                pa.StructArray.from_arrays([starts, ends], ["start", "end"]), offsets
            ),
        }
        passthrough = block["row"]
        yield pa.record_batch(
            [*passthrough.flatten(), *result_cols.values()],
            names=[*passthrough.type.names, *result_cols],
        )


def _merge_spans(
    spans_by_row: pa.ListArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge each row's overlapping or adjacent spans; return their row indices, starts and ends."""
    row_keys = spans_by_row.value_parent_indices().to_numpy() << 32
    spans = spans_by_row.flatten().to_numpy()
    low_32_mask = (1 << 32) - 1
    starts = np.sort(row_keys | spans >> 32)
    ends = np.sort(row_keys | spans & low_32_mask)
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] > ends[:-1]
    starts = starts[is_new_span]
    ends = ends[np.roll(is_new_span, -1)]
    return starts >> 32, starts & low_32_mask, ends & low_32_mask
