"""Bin packing of tokenized documents into training sequences, with an optimality certificate.

Pieces are hash-partitioned, and each partition is packed by best-fit decreasing. Dual feasible
functions (Fekete and Schepers, 2001) give a lower bound on a partition's sequence count. Partitions
that meet their bound are optimal and left unchanged. The rest are randomly grouped, two per group
on average, and each group's unfilled sequences are repacked together.
"""

import math
from bisect import bisect_left, insort
from collections import defaultdict
from functools import reduce
from uuid import uuid4

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickscope.llm.bpe import ID_BYTES
from tickscope.llm.corpus import stored

_PLACEMENT_SCHEMA = (
    "item long, length long, partition long, sequence long, offset long, "
    "sequences long, lower_bound long"
)
_ROUNDING_STEPS = range(1, 21)
_CUTOFFS = 256


def split_into_pieces(
    encoded_df: DataFrame, capacity: int = 2048, eos_id: int = 0
) -> DataFrame:
    """Append `eos_id` to each row's `id_bytes` and split rows longer than `capacity` tokens.

    Returns `doc_id`, a 0-based `piece`, `start` and `length` in tokens, and the piece's `id_bytes`.
    A row with null or empty ids yields one piece containing only `eos_id`.
    """
    ids_with_eos = F.concat(
        F.coalesce("id_bytes", F.lit(b"")), F.lit(eos_id.to_bytes(ID_BYTES, "little"))
    )
    num_tokens = (F.octet_length("id_bytes") / ID_BYTES).cast("int")
    starts = F.posexplode(F.sequence(F.lit(0), num_tokens - 1, F.lit(capacity)))
    with_eos_df = encoded_df.select("doc_id", ids_with_eos.alias("id_bytes"))
    pieces_df = with_eos_df.select("*", starts.alias("piece", "start"))
    start = F.col("start")
    return pieces_df.select(
        "doc_id",
        "piece",
        start.cast("long"),
        F.least(num_tokens - start, F.lit(capacity)).cast("long").alias("length"),
        F.substring("id_bytes", start * ID_BYTES + 1, capacity * ID_BYTES).alias(
            "id_bytes"
        ),
    )


def pack(
    pieces_df: DataFrame,
    capacity: int = 2048,
    pieces_per_partition: int = 20_000,
    max_repack_rounds: int = 3,
) -> DataFrame:
    """Assign each row of `length` tokens to a sequence of at most `capacity` tokens.

    Adds `sequence_id`, the row's `offset` in that sequence (pieces are contiguous), and the
    optimality certificate: the row's `partition`, its sequence count `partition_sequences`, and a
    `lower_bound` on that count for any packing. Partitions hold about `pieces_per_partition` rows.
    Repacking stops early when a round does not reduce the sequence count.

    Other columns are preserved unless they have one of these names. Duplicate rows are placed
    separately, ties in length are broken by input order, and a null length counts as 0. A length
    below 0 or above `capacity` raises an error. Empty input returns an empty DataFrame.
    """
    item_id_col = f"item_{uuid4().hex}"
    output_cols = [
        "sequence_id",
        "offset",
        "partition",
        "partition_sequences",
        "lower_bound",
    ]
    pieces_df = stored(
        pieces_df.drop(*output_cols).withColumn(
            item_id_col, F.monotonically_increasing_id()
        )
    )
    num_partitions = max(1, math.ceil(pieces_df.count() / pieces_per_partition))

    def pack_partition(items: pd.DataFrame) -> pd.DataFrame:
        items = items.sort_values("item")
        sequence_ids = best_fit_decreasing(items["length"].to_numpy(), capacity)
        return _add_offsets_and_certificate(
            items.assign(sequence=sequence_ids), capacity
        )

    items_df = pieces_df.select(
        F.col(item_id_col).alias("item"),
        F.coalesce(F.col("length").cast("long"), F.lit(0)).alias("length"),
        F.pmod(F.xxhash64(item_id_col), F.lit(num_partitions)).alias("partition"),
    )
    placements_df = stored(
        items_df.groupBy("partition").applyInPandas(pack_partition, _PLACEMENT_SCHEMA)
    )
    placements_df = _repack_suboptimal_partitions(
        placements_df, capacity, max_repack_rounds
    ).select(
        F.col("item").alias(item_id_col),
        (F.col("sequence") * num_partitions + F.col("partition")).alias("sequence_id"),
        "offset",
        "partition",
        F.col("sequences").alias("partition_sequences"),
        "lower_bound",
    )
    return pieces_df.join(placements_df, item_id_col).drop(item_id_col)


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its concatenated `id_bytes` and `piece_offsets`."""
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "id_bytes"))).alias(
        "pieces"
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            F.reduce(
                "pieces.id_bytes", F.lit(b""), lambda acc, x: F.concat(acc, x)
            ).alias("id_bytes"),
            F.col("pieces.offset").alias("piece_offsets"),
        )
    )


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Assign items, longest first, to the fullest sequence that fits; return 0-based sequence ids."""
    if ((lengths < 0) | (lengths > capacity)).any():
        raise ValueError(f"pieces must have 0 to {capacity} tokens")
    sequence_ids = np.empty(len(lengths), np.int64)
    free_sizes = []
    sequences_by_free_size = defaultdict(list)
    num_sequences = 0
    order = np.argsort(-lengths, kind="stable")
    for item_idx, length in zip(order.tolist(), lengths[order].tolist()):
        best_fit_idx = bisect_left(free_sizes, length)
        if best_fit_idx == len(free_sizes):
            free_size, sequence_id = capacity, num_sequences
            num_sequences += 1
        else:
            free_size = free_sizes[best_fit_idx]
            sequence_id = sequences_by_free_size[free_size].pop()
            if not sequences_by_free_size[free_size]:
                del free_sizes[best_fit_idx]
        sequence_ids[item_idx] = sequence_id
        if not sequences_by_free_size[free_size - length]:
            insort(free_sizes, free_size - length)
        sequences_by_free_size[free_size - length].append(sequence_id)
    return sequence_ids


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of sequences needed to pack these items.

    A dual feasible function maps lengths so that items that fit together still do, which makes the
    mapped total a valid bound too. Two families are composed: one drops items below a cutoff and
    expands those that leave less free space than it, the other rounds down to a multiple of 1/k.
    """
    sizes, counts = np.unique(lengths, return_counts=True)
    cutoffs = np.linspace(0, capacity // 2, _CUTOFFS).astype(np.int64)[:, None]
    mapped_sizes = np.where(
        sizes > capacity - cutoffs, capacity, np.where(sizes < cutoffs, 0, sizes)
    )
    best_bound = max(
        -(-(mapped_sizes @ counts).max() // capacity), min(len(lengths), 1)
    )
    for k in _ROUNDING_STEPS:
        quotients, remainders = np.divmod(mapped_sizes * (k + 1), capacity)
        rounded_sizes = np.where(
            remainders == 0, mapped_sizes * k, quotients * capacity
        )
        best_bound = max(
            best_bound, -(-(rounded_sizes @ counts).max() // (k * capacity))
        )
    return int(best_bound)


def _repack_suboptimal_partitions(
    placements_df: DataFrame, capacity: int, max_rounds: int
) -> DataFrame:
    """Repack partitions that exceed their lower bound, in new random groups each round."""

    def repack_group(items: pd.DataFrame) -> pd.DataFrame:
        return _repack_unfilled_sequences(items, capacity)

    exceeds_bound = F.col("sequences") > F.col("lower_bound")
    optimal_dfs = []
    for round_idx in range(max_rounds):
        num_suboptimal, num_sequences_before = _count_partitions_and_sequences(
            placements_df.where(exceeds_bound)
        )
        if not num_suboptimal:
            break
        optimal_dfs.append(placements_df.where(~exceeds_bound))
        groups = placements_df.where(exceeds_bound).groupBy(
            _random_repack_group(round_idx, num_suboptimal)
        )
        placements_df = stored(groups.applyInPandas(repack_group, _PLACEMENT_SCHEMA))
        if _count_partitions_and_sequences(placements_df)[1] == num_sequences_before:
            break
    return reduce(DataFrame.unionByName, optimal_dfs, placements_df)


def _random_repack_group(round_idx: int, num_partitions: int) -> Column:
    """Return a pseudo-random grouping key that averages two partitions per group."""
    return F.pmod(
        F.xxhash64("partition", F.lit(round_idx)), F.lit(math.ceil(num_partitions / 2))
    )


def _count_partitions_and_sequences(placements_df: DataFrame) -> tuple[int, int]:
    partitions_df = placements_df.select("partition", "sequences").distinct()
    return tuple(partitions_df.agg(F.count("*"), F.sum("sequences")).first())


def _repack_unfilled_sequences(items: pd.DataFrame, capacity: int) -> pd.DataFrame:
    """Repack unfilled sequences across a group of partitions if that reduces their count."""
    items = items.sort_values("item")
    lengths = items["length"].to_numpy()
    sequence_ids = items.groupby(["partition", "sequence"]).ngroup().to_numpy(copy=True)
    is_unfilled = np.bincount(sequence_ids, lengths) < capacity
    needs_repack = is_unfilled[sequence_ids]
    repacked_ids = best_fit_decreasing(lengths[needs_repack], capacity)
    if repacked_ids.max(initial=0) + 1 >= is_unfilled.sum():
        return items

    sequence_ids[needs_repack] = len(is_unfilled) + repacked_ids
    partition_ids = np.unique(items["partition"])
    sequence_ids, partition_indices = np.divmod(
        np.unique(sequence_ids, return_inverse=True)[1], len(partition_ids)
    )
    reassigned = items.assign(
        partition=partition_ids[partition_indices], sequence=sequence_ids
    )
    return pd.concat(
        [
            _add_offsets_and_certificate(group, capacity)
            for _, group in reassigned.groupby("partition")
        ]
    )


def _add_offsets_and_certificate(items: pd.DataFrame, capacity: int) -> pd.DataFrame:
    """Add offsets, the sequence count and its lower bound to one partition's packed items."""
    return items.assign(
        offset=items.groupby("sequence")["length"].cumsum() - items["length"],
        sequences=items["sequence"].nunique(),
        lower_bound=lower_bound(items["length"].to_numpy(), capacity),
    )
