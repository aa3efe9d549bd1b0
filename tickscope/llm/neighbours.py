"""Approximate nearest neighbour search by cosine similarity, using a k-means tree.

The tree is small and fitted on a sample; the vectors stay in a DataFrame, each tagged with its
leaf. A query traverses the tree best-bin-first until the visited leaves hold at least `checks`
rows. That search budget is calibrated to reach a target recall on a sample of the queries.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickscope.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    find_run_offsets,
)
from tickscope.llm.corpus import stored
from tickscope.llm.kmeans_tree import KMeansTree, l2_normalize, fit_tree, rescale_rows
from tickscope.llm.vectors import lists_to_matrix, search_in_tiles
from tickscope.series.top import top_rows_by

_MATCHES_SCHEMA = "query_id long, vec_id long, leaf long, score double"
_PROBES_SCHEMA = "query_id long, query array<double>, cell long, leaves array<long>"
_MIN_LEAF_SIZE = 16
_ROUNDING_MARGIN = 1e-9
_STANDARD_ERRORS = 2


@dataclass(frozen=True)
class VectorIndex:
    """A k-means tree, the indexed rows with their `leaf`, and the row count per tree node."""

    tree: KMeansTree
    rows: DataFrame
    sizes: np.ndarray


def build_index(
    vectors_df: DataFrame,
    max_sample: int = 32_768,
    branching: int = 16,
    max_leaves: int = 1_024,
) -> VectorIndex:
    """Index the output of `filter_valid_vectors` in a tree of up to roughly `max_leaves` leaves.

    The tree is fitted on at most `max_sample` rows, sampled by id hash.
    """
    sample = vectors_df.orderBy(F.xxhash64("vec_id")).limit(max_sample).toArrow()
    points = (
        l2_normalize(lists_to_matrix(sample["embedding"]))
        if len(sample)
        else np.zeros((0, 1))
    )
    points = np.unique(points, axis=0)
    tree = fit_tree(
        points, branching, max(_MIN_LEAF_SIZE, 2 * len(points) // max_leaves)
    )

    @F.arrow_udf("long")
    def assign_leaf(embeddings: pa.Array) -> pa.Array:
        return pa.array(tree.leaves_of(l2_normalize(lists_to_matrix(embeddings))))

    indexed_df = stored(
        vectors_df.select("vec_id", "embedding", assign_leaf("embedding").alias("leaf"))
    )
    leaf_sizes = np.zeros(len(tree.children), np.int64)
    for leaf, size in indexed_df.groupBy("leaf").count().collect():
        leaf_sizes[leaf] = size
    return VectorIndex(tree, indexed_df, leaf_sizes)


def calibrate_checks(
    index: VectorIndex,
    queries_df: DataFrame,
    k: int,
    recall: float = 0.95,
    max_sample: int = 256,
) -> int:
    """Return the smallest `checks` budget that reaches the target `recall` at `k`.

    Ground truth comes from a brute-force search for at most `max_sample` queries. The target is
    raised by two standard errors so that it also holds for queries outside the sample.
    """
    sample = (
        _prepare_queries(queries_df, index)
        .orderBy(F.xxhash64("query_id"))
        .limit(max_sample)
        .toArrow()
    )
    if not len(sample):
        return 0

    def search_brute_force(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _find_top_k_matches(sample, pa.table(batch), k).to_batches()

    ground_truth = _rank_matches(
        index.rows.mapInArrow(search_brute_force, _MATCHES_SCHEMA), k
    ).collect()
    checks_before_leaf = {}
    for query_id, query in zip(
        sample["query_id"].to_pylist(), rescale_rows(lists_to_matrix(sample["query"]))
    ):
        leaf_order = list(index.tree.best_bins(query))
        checks_before_leaf[query_id] = dict(
            zip(leaf_order, lengths_to_offsets(index.sizes[leaf_order]).tolist())
        )
    min_checks = sorted(
        checks_before_leaf[match.query_id][match.leaf] + 1 for match in ground_truth
    )
    if not min_checks:
        return 0
    adjusted_recall = recall + _STANDARD_ERRORS * math.sqrt(
        recall * (1 - recall) / len(min_checks)
    )
    return min_checks[
        min(math.ceil(adjusted_recall * len(min_checks)), len(min_checks)) - 1
    ]


def find_nearest_neighbours(
    index: VectorIndex,
    queries_df: DataFrame,
    k: int,
    checks: int,
    cell_rows: int = 8_192,
    block_queries: int = 4_096,
) -> DataFrame:
    """Find the approximate `k` nearest neighbours of each query, excluding its own id.

    `queries_df` must come from `filter_valid_vectors`. Returns `query_id`, a 1-based `rank`,
    `vec_id` and the exact cosine similarity as `score`; ties go to the smaller id. A query gets
    fewer than `k` rows only if the index has no more, and none if its dimension differs from the
    index's. Each task compares up to `block_queries` queries with `cell_rows` indexed rows.
    """
    tree, leaf_sizes, checks = index.tree, index.sizes, max(checks, k + 1)
    # Lay the leaves out contiguously and split into fixed-size cells, so a large leaf spans several.
    leaf_offsets = lengths_to_offsets(leaf_sizes)
    parallelism = index.rows.sparkSession.sparkContext.defaultParallelism
    cell_rows = min(cell_rows, int(leaf_offsets[-1]) // parallelism + 1)
    first_cells = leaf_offsets[:-1] // cell_rows
    cell_counts = np.where(
        leaf_sizes > 0, (leaf_offsets[1:] - 1) // cell_rows - first_cells + 1, 0
    )

    def emit_probes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_idx, query in enumerate(
                rescale_rows(lists_to_matrix(batch["query"]))
            ):
                leaves = _select_leaves_to_probe(tree, leaf_sizes, query, checks)
                cells = concat_ranges(first_cells[leaves], cell_counts[leaves])
                cell_offsets = find_run_offsets(cells)
                leaves_by_cell = to_list_array(
                    np.repeat(leaves, cell_counts[leaves]), cell_offsets
                )
                probes = batch.take(np.full(len(leaves_by_cell), row_idx))
                probes = probes.append_column(
                    "cell", pa.array(cells[cell_offsets[:-1]])
                )
                yield probes.append_column("leaves", leaves_by_cell)

    @F.arrow_udf("long")
    def assign_cell(leaves: pa.Array, salts: pa.Array) -> pa.Array:
        leaves = leaves.to_numpy()
        return pa.array(
            (leaf_offsets[leaves] + salts.to_numpy() % leaf_sizes[leaves]) // cell_rows
        )

    queries_df = _prepare_queries(queries_df, index)
    matches_df = search_in_tiles(
        queries_df.mapInArrow(emit_probes, _PROBES_SCHEMA),
        index.rows.withColumn("cell", assign_cell("leaf", F.xxhash64("vec_id"))),
        int(leaf_offsets[-1]) // cell_rows + 1,
        max(1, math.ceil(queries_df.count() / block_queries)),
        lambda probes, candidates: _find_top_k_matches(probes, candidates, k),
        _MATCHES_SCHEMA,
    )
    return _rank_matches(matches_df, k).select("query_id", "rank", "vec_id", "score")


def _prepare_queries(queries_df: DataFrame, index: VectorIndex) -> DataFrame:
    valid_df = queries_df.where(F.size("embedding") == index.tree.centres.shape[1])
    return valid_df.select(
        F.col("vec_id").alias("query_id"), F.col("embedding").alias("query")
    )


def _rank_matches(matches_df: DataFrame, k: int) -> DataFrame:
    top_k_df = top_rows_by(
        matches_df, ["query_id"], [F.desc("score"), F.asc("vec_id")], k
    )
    return top_k_df.withColumnRenamed("position", "rank")


def _select_leaves_to_probe(
    tree: KMeansTree, leaf_sizes: np.ndarray, query: np.ndarray, checks: int
) -> np.ndarray:
    leaves = []
    for leaf in tree.best_bins(query):
        leaves.append(leaf)
        checks -= leaf_sizes[leaf]
        if checks <= 0:
            break
    return np.sort(leaves)


def _find_top_k_matches(probes: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Return each query's top `k` matches in its `leaves`, or overall if that column is absent."""
    candidates = candidates.sort_by("leaf")
    vec_ids = candidates["vec_id"].to_numpy()
    leaves = candidates["leaf"].to_numpy()
    vectors = rescale_rows(lists_to_matrix(candidates["embedding"]))
    queries = rescale_rows(lists_to_matrix(probes["query"]))
    norms = np.linalg.norm(vectors, axis=1)
    query_ids = probes["query_id"].to_numpy()

    matches = []
    for query_idx, approx_scores in _iter_approximate_scores(
        probes, l2_normalize(queries), leaves, l2_normalize(vectors)
    ):
        approx_scores[vec_ids == query_ids[query_idx]] = -np.inf
        threshold = max(
            np.partition(approx_scores, -min(k, len(approx_scores)))[
                -min(k, len(approx_scores))
            ],
            -1.0,
        )
        # A matrix product may round identical rows differently, so rescore the shortlist row by row.
        shortlist = np.flatnonzero(approx_scores >= threshold - _ROUNDING_MARGIN)
        dot_products = (vectors[shortlist] * queries[query_idx]).sum(axis=1)
        scores = dot_products / (norms[shortlist] * np.linalg.norm(queries[query_idx]))
        top_k = np.lexsort((vec_ids[shortlist], -scores))[:k]
        top_rows = shortlist[top_k]
        matches.append(
            (
                query_ids[[query_idx] * len(top_k)],
                vec_ids[top_rows],
                leaves[top_rows],
                scores[top_k],
            )
        )
    columns = [np.concatenate(column) for column in zip(*matches)]
    return pa.table(columns, names=["query_id", "vec_id", "leaf", "score"])


def _iter_approximate_scores(
    probes: pa.Table,
    queries: np.ndarray,
    leaves: np.ndarray,
    vectors: np.ndarray,
    batch_size: int = 256,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each query's index and cosine similarity to every row, or -inf in unprobed leaves."""
    leaf_offsets = find_run_offsets(leaves)
    for start in range(0, len(queries), batch_size):
        query_batch = queries[start : start + batch_size]
        if "leaves" not in probes.column_names:
            yield from enumerate(query_batch @ vectors.T, start)
            continue
        leaves_by_query = probes["leaves"][start : start + batch_size].combine_chunks()
        query_indices = np.repeat(
            np.arange(len(query_batch)), leaves_by_query.value_lengths()
        )
        probed_leaves = leaves_by_query.flatten().to_numpy()
        scores = np.full((len(query_batch), len(vectors)), -np.inf)
        for leaf_start, leaf_end in zip(leaf_offsets, leaf_offsets[1:]):
            query_rows = query_indices[probed_leaves == leaves[leaf_start]]
            scores[query_rows, leaf_start:leaf_end] = (
                query_batch[query_rows] @ vectors[leaf_start:leaf_end].T
            )
        yield from enumerate(scores, start)
