"""Tests for cosine and Hamming nearest-neighbour search against a brute-force reference."""

import math

import numpy as np
import pytest

from tests.llm.texts import sort_rows, to_sorted_tuples
from tickscope.llm import hamming, neighbours, queries
from tickscope.llm.kmeans_tree import l2_normalize, fit_tree
from tickscope.llm.vectors import filter_valid_vectors
from tickscope.plans.inputs import load_table

VECTORS_SCHEMA = "vec_id long, embedding array<double>"
INVALID_EMBEDDINGS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, math.nan],
    [math.inf, 1.0],
    [1.0, 2.0, 3.0],
]


def brute_force_knn(vectors_by_id, query_ids, k, distance_fn):
    """Return (query_id, rank, vec_id, distance) for the k nearest neighbours of each query."""
    results = []
    for query_id in query_ids:
        candidates = sorted(
            (distance_fn(vectors_by_id[query_id], vectors_by_id[i]), i)
            for i in vectors_by_id
            if i != query_id
        )
        results += [
            (query_id, rank, i, distance)
            for rank, (distance, i) in enumerate(candidates[:k], 1)
        ]
    return sort_rows(results)


def negative_cosine(a, b):
    return -math.sumprod(a, b) / math.hypot(*a) / math.hypot(*b)


def differing_bits(a, b):
    return (int.from_bytes(a, "little") ^ int.from_bytes(b, "little")).bit_count()


def compute_recall(actual, expected):
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


@pytest.fixture(scope="module")
def clustered(spark):
    """Return vectors in 30 clusters (a third of them identical), a query subset and the index."""
    rng = np.random.default_rng(0)
    points = rng.normal(size=(30, 16))[rng.integers(30, size=1500)]
    points += 0.3 * rng.normal(size=points.shape)
    points[::3] = points[0]
    vectors_by_id = dict(enumerate(points.tolist()))
    vectors_df = filter_valid_vectors(
        spark.createDataFrame(vectors_by_id.items(), VECTORS_SCHEMA)
    )
    return (
        vectors_by_id,
        vectors_df.where("vec_id % 10 = 0"),
        neighbours.build_index(vectors_df, max_sample=900),
    )


def test_best_bin_first_starts_at_query_leaf_and_visits_all_leaves():
    points = l2_normalize(np.random.default_rng(0).normal(size=(500, 8)))
    tree = fit_tree(points, branching=3, leaf_size=10)
    leaves = tree.leaves_of(points)
    visit_order = list(tree.best_bins(points[7]))
    assert visit_order[0] == leaves[7] and sorted(visit_order) == sorted(set(leaves))


def test_calibrated_checks_meet_target_recall_on_full_query_set(clustered):
    vectors_by_id, queries_df, index = clustered
    checks = neighbours.calibrate_checks(index, queries_df, 5, max_sample=50)
    actual = to_sorted_tuples(
        neighbours.find_nearest_neighbours(index, queries_df, 5, checks), "*"
    )
    assert index.sizes.sum() == len(vectors_by_id) and checks < len(vectors_by_id) / 2
    assert (
        compute_recall(
            actual,
            brute_force_knn(vectors_by_id, range(0, 1500, 10), 5, negative_cosine),
        )
        >= 0.9
    )


def test_exhaustive_search_is_exact_with_small_tiles(clustered):
    vectors_by_id, queries_df, index = clustered
    result_df = neighbours.find_nearest_neighbours(
        index, queries_df, 5, 1500, cell_rows=99, block_queries=40
    )
    actual = to_sorted_tuples(result_df, "*")
    expected = brute_force_knn(vectors_by_id, range(0, 1500, 10), 5, negative_cosine)
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [-row[3] for row in expected], abs=1e-12
    )


@pytest.mark.parametrize(
    "query", [queries.similar_embeddings, queries.similar_sign_codes]
)
def test_handles_invalid_vectors_and_fewer_than_k_neighbours(spark, query, tmp_path):
    rows = [(0, [1.0, 0.0]), (0, [1.0, 0.0]), (1, [-1e-200, 0.0]), (2, [1e200, 0.0])]
    rows += [
        (None, [1.0, 0.0]),
        *((50 * n, vector) for n, vector in enumerate(INVALID_EMBEDDINGS, 1)),
    ]
    for size, expected in (len(rows), [(0, 1, 2), (0, 2, 1)]), (1, []), (0, []):
        vectors_df = spark.createDataFrame(rows[:size], VECTORS_SCHEMA).selectExpr(
            "*", "1 leaf", "2 code"
        )
        vectors_df.write.parquet(f"{tmp_path}/{size}/embeddings.parquet")
        assert (
            to_sorted_tuples(
                query(spark, f"{tmp_path}/{size}"), "query_id", "rank", "vec_id"
            )
            == expected
        )


@pytest.mark.parametrize("width", [1, 8, 17])
def test_hamming_search_is_exact_with_ties_and_skewed_codes(spark, width):
    rng = np.random.default_rng(width)
    codes_by_id = {n: rng.bytes(width) if n % 3 else b"\x05" for n in range(600)}
    edge_case_rows = [(None, b"\x05"), (700, None), (750, b""), (3, b"\x06")]
    codes_df = spark.createDataFrame(
        [*codes_by_id.items(), *edge_case_rows], "vec_id long, code binary"
    )
    queries_df = codes_df.where("vec_id % 25 = 0")
    result_df = hamming.find_nearest_codes(
        codes_df, queries_df, 7, shard_codes=250, block_queries=10
    )
    assert to_sorted_tuples(result_df, "*") == brute_force_knn(
        codes_by_id, range(0, 600, 25), 7, differing_bits
    )


def test_similarity_queries_on_recorded_embeddings(spark, larger_dir):
    vectors_by_id = dict(
        to_sorted_tuples(
            load_table(spark, larger_dir, "embeddings"), "vec_id", "embedding"
        )
    )
    query_ids = [vec_id for vec_id in vectors_by_id if vec_id % 50 == 0]
    actual = to_sorted_tuples(queries.similar_embeddings(spark, larger_dir), "*")
    assert len(actual) == 5 * len(query_ids)
    assert (
        compute_recall(
            actual, brute_force_knn(vectors_by_id, query_ids, 5, negative_cosine)
        )
        >= 0.9
    )

    codes_by_id = {
        vec_id: np.packbits(np.array(vector) > 0).tobytes()
        for vec_id, vector in vectors_by_id.items()
    }
    expected = brute_force_knn(codes_by_id, query_ids, 5, differing_bits)
    assert (
        to_sorted_tuples(queries.similar_sign_codes(spark, larger_dir), "*") == expected
    )
