"""Tests for repeated-passage removal against a brute-force sliding-window reference."""

import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_documents_df,
    sort_rows,
    generate_text,
    to_sorted_tuples,
)
from tickscope.llm import queries
from tickscope.llm.repeats import remove_repeats
from tickscope.llm.suffix_sort import sort_suffixes
from tickscope.plans.inputs import load_table


def brute_force_remove_repeats(rows, length):
    """Return the expected (doc_id, kept_bytes, removed_spans) for each row."""
    seen, results = set(), {}
    for row in sorted(set(rows), key=lambda row: (row[0] is None, row[0] or 0)):
        data = (row[1] or "").encode()
        removed_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if (window := data[start : start + length]) in seen:
                removed_mask[start : start + length] = b"\1" * length
            seen.add(window)
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )
        results[row] = (
            row[0],
            kept_bytes,
            [match.span() for match in re.finditer(b"\1+", removed_mask)],
        )
    return sort_rows(results[row] for row in rows)


def collect_results(result_df):
    rows = result_df.collect()
    return sort_rows(
        (r.doc_id, bytes(r.kept_bytes), [*map(tuple, r.removed_spans)]) for r in rows
    )


@given(st.text("ab", max_size=300), st.sampled_from([8, 20, 100]))
def test_suffixes_are_sorted_by_prefix(text, depth):
    data = text.encode()
    suffixes = sort_suffixes(np.frombuffer(data, np.uint8), depth).tolist()
    assert sorted(suffixes) == list(range(len(data)))
    prefixes = [data[start : start + depth] for start in suffixes]
    assert prefixes == sorted(prefixes)


def test_repeats_require_min_length_and_do_not_span_documents(spark):
    passage = generate_text(1, 60, "ka lo mi tu")[:100]
    rows = [
        (1, f"<{passage}>"),
        (2, f"[{passage}]"),
        (3, passage[:99]),
        (4, passage[99:]),
    ]
    actual = to_sorted_tuples(
        remove_repeats(make_documents_df(spark, rows)), "doc_id", "text"
    )
    assert actual == [rows[0], (2, "[]"), *rows[2:]]


@pytest.mark.parametrize(
    ("length", "crowd"), [(100, 20_000), (100, 2), (13, 3), (50, 20_000)]
)
def test_spliced_and_periodic_texts_match_brute_force(spark, length, crowd):
    rng = random.Random(length + crowd)
    passages = [generate_text(seed, rng.randint(3, 60)) for seed in range(12)]
    texts = ["".join(rng.choices(passages, k=rng.randint(1, 8))) for _ in range(60)]
    texts += [
        (generate_text(n, 40)[:n] * 300)[: length + n + rng.randint(-2, 9)]
        for n in range(1, 90)
    ]
    texts += ["".join(rng.choices("ab", [30, 1], k=900)) for _ in range(10)]
    rows = list(zip(rng.sample(range(1000), len(texts)), texts))
    result_df = remove_repeats(make_documents_df(spark, rows), length, crowd)
    assert collect_results(result_df) == brute_force_remove_repeats(rows, length)


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    result_df = remove_repeats(odd_docs)
    assert sorted(result_df.columns) == sorted([*odd_docs.columns, "removed_spans"])
    assert collect_results(result_df) == brute_force_remove_repeats(EDGE_CASE_ROWS, 100)
    assert remove_repeats(no_docs).count() == 0


def test_row_duplicated_across_blocks_does_not_match_itself(spark, any_size):
    rows = [(1, generate_text(1, 2_000))] * 9 + [(2, generate_text(1, 1_000))]
    assert collect_results(
        remove_repeats(make_documents_df(spark, rows), crowd=4)
    ) == brute_force_remove_repeats(rows, 100)


def test_partial_utf8_character_is_dropped_from_text(spark):
    passage = generate_text(2, 40, "ka lo mi tu")
    result_df = remove_repeats(
        make_documents_df(spark, [(1, f"{passage}é"), (2, f"{passage}è!")])
    )
    assert to_sorted_tuples(result_df.where("doc_id = 2"), "kept_bytes", "text") == [
        (b"\xa8!", "!")
    ]


def test_repeated_passages_query_matches_brute_force(spark, recorded_dir, any_size):
    rows = to_sorted_tuples(
        load_table(spark, recorded_dir, "documents"), "doc_id", "text"
    )
    expected = []
    for doc_id, kept_bytes, spans in brute_force_remove_repeats(rows, 100):
        removed_count = sum(end - start for start, end in spans)
        digest = hashlib.sha256(kept_bytes).hexdigest()
        expected.append(
            (doc_id, len(kept_bytes) + removed_count, removed_count, len(spans), digest)
        )
    assert (
        to_sorted_tuples(queries.repeated_passages(spark, recorded_dir), "*")
        == expected
    )
