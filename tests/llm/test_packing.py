"""Test packing bounds against exhaustive search, and layouts against the tokenizers library."""

import random
import struct
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.texts import EDGE_CASE_ROWS, sort_rows, to_sorted_tuples
from tickscope.llm import bpe, packing, queries


def brute_force_min_sequences(lengths, capacity, loads=()):
    if not lengths:
        return len(loads)
    first, *rest = lengths
    feasible_bins = [i for i, load in enumerate(loads) if load + first <= capacity]
    candidates = [
        (*loads[:i], loads[i] + first, *loads[i + 1 :]) for i in feasible_bins
    ]
    return min(
        brute_force_min_sequences(rest, capacity, candidate)
        for candidate in [*candidates, (*loads, first)]
    )


def validate_layout(packed_df, capacity):
    """Check contiguity, capacity and reported counts and bounds, then return a pandas DataFrame."""
    layout = (
        packed_df.toPandas().fillna({"length": 0}).sort_values(["offset", "length"])
    )
    end_offsets = layout.groupby("sequence_id")["length"].cumsum()
    assert (end_offsets == layout["offset"] + layout["length"]).all() and (
        end_offsets <= capacity
    ).all()
    sequence_counts = layout.groupby("partition")["sequence_id"].transform("nunique")
    assert (sequence_counts == layout["partition_sequences"]).all()
    assert (sequence_counts >= layout["lower_bound"]).all()
    return layout


@settings(deadline=None)
@given(st.lists(st.integers(0, 30), min_size=1, max_size=7))
def test_optimum_is_between_lower_bound_and_best_fit_result(lengths):
    sequence_ids = packing.best_fit_decreasing(np.array(lengths), 30)
    assert np.bincount(sequence_ids, lengths).max() <= 30
    bound = packing.lower_bound(np.array(lengths), 30)
    assert (
        sum(lengths) / 30
        <= bound
        <= brute_force_min_sequences(lengths, 30)
        <= sequence_ids.max() + 1
    )


def test_lower_bound_is_tighter_than_total_length_bound():
    assert packing.lower_bound(np.array([34] * 10), 100) == 5
    assert packing.lower_bound(np.array([70] * 4 + [35] * 4), 100) == 6


def test_best_fit_picks_fullest_feasible_sequence_and_rejects_oversized_items():
    assert packing.best_fit_decreasing(np.array([1, 7, 5, 4]), 10).tolist() == [
        1,
        0,
        1,
        1,
    ]
    with pytest.raises(ValueError, match="0 to 10 tokens"):
        packing.best_fit_decreasing(np.array([11]), 10)


def test_exchange_rounds_reduce_sequence_count(spark):
    rng = random.Random(0)
    pieces_df = spark.createDataFrame(
        [(rng.randint(18, 62),) for _ in range(3000)], "length long"
    )
    baseline_layout, repacked_layout = (
        validate_layout(packing.pack(pieces_df, 100, 150, n_exchanges), 100)
        for n_exchanges in (0, 3)
    )
    assert sorted(repacked_layout["length"]) == sorted(baseline_layout["length"])
    assert (
        repacked_layout["sequence_id"].nunique()
        < baseline_layout["sequence_id"].nunique()
    )


def test_pack_handles_null_lengths_duplicates_and_column_name_collisions(spark):
    rows = [
        (None, "a", "b"),
        (6, "a", "b"),
        (6, "a", "b"),
        (4, "a", "b"),
        (4, "a", "b"),
    ]
    pieces_df = spark.createDataFrame(rows, "length int, item string, offset string")
    layout = validate_layout(packing.pack(pieces_df, 10), 10)
    assert layout["item"].tolist() == ["a"] * 5 and layout["sequence_id"].nunique() == 2
    assert packing.pack(pieces_df.limit(0)).count() == 0


def test_splits_only_oversized_documents_and_preserves_token_ids(spark):
    rows = [
        (1, None),
        (2, struct.pack("<3I", 1, 2, 3)),
        (3, struct.pack("<5I", 4, 5, 6, 7, 8)),
    ]
    pieces_df = packing.split_into_pieces(
        spark.createDataFrame(rows, "doc_id long, id_bytes binary"), 4
    )
    expected = [(1, 0, 0, 1), (2, 0, 0, 4), (3, 0, 0, 4), (3, 1, 4, 2)]
    assert to_sorted_tuples(pieces_df, "doc_id", "piece", "start", "length") == expected
    sequences = packing.assemble_sequences(packing.pack(pieces_df, 4)).collect()
    token_ids = sorted(np.frombuffer(row.id_bytes, "<u4").tolist() for row in sequences)
    assert token_ids == [[0, 8, 0], [1, 2, 3, 0], [4, 5, 6, 7]]


def test_packing_query_assigns_every_piece_on_edge_cases(spark, odd_docs, tmp_path):
    reference_tokenizer = Tokenizer.from_file(
        bpe.get_tokenizer_path(queries.WORD_TOKENIZER)
    )
    expected = []
    for doc_id, text in EDGE_CASE_ROWS:
        ids = np.array(
            [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 0],
            "<u4",
        )
        for piece_index, start in enumerate(range(0, len(ids), 2048)):
            piece = ids[start : start + 2048]
            expected.append((doc_id, piece_index, start, len(piece), zlib.crc32(piece)))
    odd_docs.write.parquet(str(tmp_path / "documents.parquet"))
    packed_df = queries.packed_pieces(spark, str(tmp_path))
    assert to_sorted_tuples(
        packed_df, "doc_id", "piece", "start", "length", "ids_crc32"
    ) == sort_rows(expected)
    validate_layout(packed_df, 2048)
