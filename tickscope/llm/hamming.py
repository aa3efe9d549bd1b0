"""Exact nearest-neighbour search over binary codes by multi-index hashing (Norouzi et al., 2012).

Codes are split into `m` segments, each with its own hash table. Two codes within `m * r + j` bits
differ by at most `r` in one of the first `j + 1` segments, or by less than `r` in another. The
tables are therefore probed in turn at increasing radii, and a query terminates once its k-th
verified distance is within the overall search radius.
"""

import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickscope.llm.arrays import (
    to_binary_array,
    mark_run_starts,
    iter_balanced_slices,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
    find_run_offsets,
)
from tickscope.llm.corpus import stored
from tickscope.llm.vectors import lists_to_matrix, search_in_tiles
from tickscope.series.top import top_rows_by

_MAX_SEGMENT_BITS = 20
_MIN_SHARD_CODES = 4_096
_LOOKUPS_PER_STEP = 1 << 19


def compute_sign_codes(vectors: DataFrame) -> DataFrame:
    """Binarize `filter_valid_vectors` output to `vec_id` and `code` (1 per positive component)."""

    @F.arrow_udf("binary")
    def pack_sign_bits(embeddings: pa.Array) -> pa.Array:
        codes = np.packbits(lists_to_matrix(embeddings) > 0, axis=1)
        return to_binary_array(
            codes.tobytes(), np.arange(len(codes) + 1) * codes.shape[1]
        )

    return vectors.select("vec_id", pack_sign_bits("embedding").alias("code"))


def find_nearest_codes(
    codes: DataFrame,
    queries: DataFrame,
    k: int,
    shard_codes: int = 1 << 20,
    block_queries: int = 16_384,
) -> DataFrame:
    """Find each query's exact `k` nearest neighbours by Hamming distance, excluding its own id.

    Both inputs have `vec_id` and a binary `code`; other columns are ignored. Returns `query_id`,
    a 1-based `rank`, `vec_id` and `distance`. Ties go to the smaller id, and all candidates are
    returned if there are fewer than `k`. Rows are sharded by id, so duplicate codes cause no skew.
    Each task indexes up to about `shard_codes` codes and handles about `block_queries` queries.

    Rows with a null id or a null or empty code are dropped, and ids are deduplicated by keeping
    the lowest code. Shorter codes are zero-padded.
    """
    codes = _deduplicate_by_id(codes)
    queries = _deduplicate_by_id(queries).toDF("query_id", "query")
    num_codes = codes.count()
    parallelism = codes.sparkSession.sparkContext.defaultParallelism
    num_shards = max(
        1,
        math.ceil(num_codes / shard_codes),
        min(parallelism, num_codes // _MIN_SHARD_CODES),
    )
    shard_ids = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(num_shards - 1)))
    matches_df = search_in_tiles(
        queries.withColumn("cell", shard_ids),
        codes.withColumn("cell", F.pmod(F.xxhash64("vec_id"), F.lit(num_shards))),
        num_shards,
        max(1, math.ceil(queries.count() / block_queries)),
        lambda block, shard: _search_shard(block, shard, k),
        "query_id long, vec_id long, distance long",
    )
    candidates_df = matches_df.where(F.col("query_id") != F.col("vec_id"))
    top_k_df = top_rows_by(
        candidates_df, ["query_id"], [F.asc("distance"), F.asc("vec_id")], k
    )
    return top_k_df.select(
        "query_id", F.col("position").alias("rank"), "vec_id", "distance"
    )


class MultiIndex:
    """An index with one hash table per code segment. Codes are the rows of a byte matrix."""

    def __init__(self, codes: np.ndarray) -> None:
        self.codes = codes
        num_bits = 8 * codes.shape[1]
        segment_bits = min(max(len(codes).bit_length() - 1, 1), _MAX_SEGMENT_BITS)
        self.segments = np.array_split(
            np.arange(num_bits), math.ceil(num_bits / segment_bits)
        )
        self.tables = [
            (
                np.argsort(keys),
                lengths_to_offsets(np.bincount(keys, minlength=1 << len(segment))),
            )
            for segment, keys in zip(self.segments, self._keys(codes))
        ]

    def search(self, queries: np.ndarray, k: int) -> np.ndarray:
        """Return each query's top `k` matches as sorted (query index, distance, code index) rows."""
        k = min(k, len(self.codes))
        keys = self._keys(queries)
        top_k = np.zeros((0, 3), np.int64)
        active = np.arange(len(queries))
        max_distances = np.full(len(queries), 8 * self.codes.shape[1])
        for search_radius in count():
            segment_radius, table = divmod(search_radius, len(self.tables))
            for query_idx, code_idx in self._probe(
                table, keys[table][active], segment_radius
            ):
                query_idx = active[query_idx]
                popcounts = np.bitwise_count(queries[query_idx] ^ self.codes[code_idx])
                distances = popcounts.sum(axis=1, dtype=np.int64)
                candidates = np.column_stack([query_idx, distances, code_idx])[
                    distances <= max_distances[query_idx]
                ]
                top_k, ranks = _top_k_per_group(np.concatenate([top_k, candidates]), k)
                max_distances[top_k[ranks == k - 1, 0]] = top_k[ranks == k - 1, 1]
            active = active[max_distances[active] > search_radius]
            if not len(active):
                return top_k

    def _keys(self, codes: np.ndarray) -> list[np.ndarray]:
        """Extract each segment's bits from every code as an integer key."""
        return [
            sum(
                (codes[:, bit // 8] >> bit % 8 & 1).astype(np.int64) << shift
                for shift, bit in enumerate(segment.tolist())
            )
            for segment in self.segments
        ]

    def _probe(
        self, table: int, keys: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of key and code indices at a segment distance of exactly `radius`."""
        postings, offsets = self.tables[table]
        masks = np.flatnonzero(np.bitwise_count(np.arange(len(offsets) - 1)) == radius)
        for batch in iter_balanced_slices(
            np.arange(len(keys) + 1) * len(masks), _LOOKUPS_PER_STEP
        ):
            buckets = (keys[batch, None] ^ masks).ravel()
            key_idx = np.repeat(np.arange(batch.start, batch.stop), len(masks))
            sizes = offsets[buckets + 1] - offsets[buckets]
            for chunk in iter_balanced_slices(
                lengths_to_offsets(sizes), _LOOKUPS_PER_STEP
            ):
                code_idx = postings[
                    concat_ranges(offsets[buckets[chunk]], sizes[chunk])
                ]
                yield np.repeat(key_idx[chunk], sizes[chunk]), code_idx


def _deduplicate_by_id(codes: DataFrame) -> DataFrame:
    valid_df = codes.where(F.col("vec_id").isNotNull() & (F.octet_length("code") > 0))
    by_id = valid_df.groupBy(F.col("vec_id").cast("long").alias("vec_id"))
    return stored(by_id.agg(F.min("code").alias("code")))


def _top_k_per_group(rows: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the `k` smallest distinct rows per first-column value, and their 0-based ranks."""
    rows = rows[np.lexsort(rows.T[::-1])]
    rows = rows[mark_run_starts(*rows.T)]
    ranks = concat_ranges(0, np.diff(find_run_offsets(rows[:, 0])))
    return rows[ranks < k], ranks[ranks < k]


def _search_shard(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    """Return each query's `k + 1` nearest rows in the shard, since one may be a self-match."""
    shard = shard.sort_by("vec_id")
    data, offsets = flatten_bytes(
        pa.concat_arrays([*shard["code"].chunks, *block["query"].chunks])
    )
    sizes = np.diff(offsets)
    padded = np.zeros((len(sizes), sizes.max()), np.uint8)
    padded[np.arange(sizes.max()) < sizes[:, None]] = data
    codes, queries = np.split(padded, [len(shard)])

    # Among rows with the same code, only the k + 1 lowest ids can appear in the results.
    group_ids = np.unique(codes, axis=0, return_inverse=True)[1].ravel()
    row_idx = np.sort(
        _top_k_per_group(
            np.column_stack([group_ids, np.arange(len(group_ids))]), k + 1
        )[0][:, 1]
    )
    query_idx, distances, code_idx = MultiIndex(codes[row_idx]).search(queries, k + 1).T
    return pa.table(
        {
            "query_id": block["query_id"].take(query_idx),
            "vec_id": shard["vec_id"].take(row_idx[code_idx]),
            "distance": distances,
        }
    )
