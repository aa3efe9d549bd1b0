"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.texts import (
    make_documents_df,
    sort_rows,
    generate_text,
    to_sorted_tuples,
    tokenize_words,
)
from tickscope.llm import queries
from tickscope.llm.minhash import (
    SimilarityConfig,
    filter_candidate_pairs,
    compute_shingle_sets,
    compute_signatures,
)
from tickscope.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)

COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def brute_force_groups(rows, shingle_size):
    shingle_sets = {}
    for doc_id, text in rows:
        words = tokenize_words(text)
        starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
        shingle_sets[doc_id] = {
            tuple(words[start : start + shingle_size]) for start in starts
        }
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    for a, b in combinations(shingle_sets, 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= 80 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            merged_group = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged_group, merged_group))
    return sort_rows(
        (i, len(shingle_sets[i]), min(groups[i]), min(groups[i]) == i)
        for i in shingle_sets
    )


def numbered(start, stop):
    return " ".join(f"w{number}" for number in range(start, stop))


def apply_random_edits(text, rng, n_edits):
    words = text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"x{rng.random()}"
    return " ".join(words)


def test_candidate_filter_keeps_similar_pairs_and_drops_dissimilar_pairs():
    config = SimilarityConfig(shingle_words=1)
    texts = []
    for start in range(0, 300_000, 1_000):
        texts += [numbered(start + shift, start + shift + 90) for shift in (0, 10, 45)]
    signatures = compute_signatures(compute_shingle_sets(pa.array(texts), 1), config)
    banded_signatures = signatures.reshape(len(texts), config.bands, -1)
    base_indices = np.arange(0, len(texts), 3)
    assert (
        signatures[base_indices] == signatures[base_indices + 1]
    ).mean() == pytest.approx(0.8, abs=0.01)
    similar_pairs, dissimilar_pairs = (
        np.column_stack([base_indices, base_indices + step]) for step in (1, 2)
    )
    assert len(
        filter_candidate_pairs(banded_signatures, similar_pairs, config.batches(), 0)
    ) == len(base_indices)
    assert (
        len(
            filter_candidate_pairs(
                banded_signatures, dissimilar_pairs, config.batches(), 0
            )
        )
        == 0
    )


@pytest.mark.parametrize("tile_side", [256, 7])
def test_clusters_chains_and_threshold_cases_match_brute_force(spark, tile_side):
    rng = random.Random(tile_side)
    texts = [
        apply_random_edits(generate_text(seed, 120), rng, rng.randint(1, 3))
        for seed in (1, 2) * 45
    ]
    texts += [numbered(start, start + 100) for start in range(0, 200, 8)]
    # Sharing 80 of 100 shingles meets the Jaccard threshold; sharing 79 does not.
    texts += [
        numbered(500, 604),
        numbered(500, 584),
        numbered(700, 804),
        numbered(700, 783),
    ]
    texts += ["Two words", "two\tWORDS\n", "words two", "É", "é", "", None, " "] + [
        texts[0]
    ] * 40
    rows = list(zip(rng.sample(range(1000), len(texts)), texts))
    groups_df = find_near_duplicate_groups(
        make_documents_df(spark, rows), tile_side=tile_side
    )
    assert to_sorted_tuples(groups_df, *COLUMNS) == brute_force_groups(rows, 5)


def test_deduplication_keeps_one_row_per_group_on_edge_cases(odd_docs):
    deduped_df = drop_near_duplicates(odd_docs)
    assert deduped_df.columns == odd_docs.columns
    expected = [1, 2, 3, 4, 5, 5, None, -7, 8, 9, 2**62]
    assert to_sorted_tuples(deduped_df, "doc_id") == sort_rows(
        (doc_id,) for doc_id in expected
    )


def test_empty_input_returns_no_groups(no_docs):
    assert find_near_duplicate_groups(no_docs).count() == 0


def test_near_duplicate_query_matches_brute_force(spark, larger_dir, recorded_docs):
    expected = brute_force_groups(to_sorted_tuples(recorded_docs, "doc_id", "text"), 4)
    assert (
        to_sorted_tuples(queries.near_copies(spark, larger_dir), *COLUMNS) == expected
    )
