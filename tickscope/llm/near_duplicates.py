"""Near-duplicate detection with MinHash LSH, Bayesian pruning and exact verification.

Texts with the same shingle set collapse to one node. Nodes that share a band form a bucket, which
is never exploded into one row per pair:

1. Each member is compared with its bucket's most central node. This connects most of a
   near-duplicate cluster at a cost linear in its size.
2. Members still outside their bucket's largest component are compared with the whole bucket, so
   no edge that could merge two components is missed.

Both steps run in tiles of bounded size, and each signature or text is shuffled to a tile once.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickscope.llm.arrays import to_binary_array, flatten_bytes, to_list_array
from tickscope.llm.corpus import (
    DOCUMENT_KEY,
    annotate,
    document_key,
    stored,
    sanitized_text,
)
from tickscope.llm.minhash import (
    SIGNATURE_VALUE,
    SimilarityConfig,
    filter_candidate_pairs,
    compute_shingle_sets,
    compute_signatures,
)
from tickscope.series.components import connected_components

# A node occupies one tile slot per this many shingles, rounded up.
_SHINGLES_PER_TILE_SLOT = 4_000
_CANDIDATES_SCHEMA = "tile long, node long, component long, partners array<long>"


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_side: int = 256,
) -> DataFrame:
    """Assign each document to its connected component in the near-duplicate graph.

    Texts are tokenized on ASCII whitespace, with A to Z lowercased. A task compares `tile_side` by
    `tile_side` nodes; this setting does not affect the result.

    Returns one row per input row with `doc_id`, `DOCUMENT_KEY`, `n_shingles`, `component_id` (the
    group's smallest id) and `kept` (whether the row is that document). Other columns are ignored.

    A text that is null or has no words has no shingles and forms a singleton group. Null ids sort
    last. Duplicate rows get the same result. If different texts in a group share its smallest id,
    only one is kept.
    """
    texts = docs.select("doc_id", *document_key(), sanitized_text().alias("text"))
    sketches_df = annotate(
        texts,
        partial(_compute_sketches, similarity=similarity),
        "n_shingles long, digest binary, signature binary",
    )
    sketches_df = stored(
        sketches_df.drop("text").withColumn("node", F.monotonically_increasing_id())
    )
    first_doc = F.min(
        F.struct(*DOCUMENT_KEY, "doc_id", "node", "n_shingles", "signature")
    )
    nodes_df = (
        sketches_df.where("n_shingles > 0")
        .groupBy("digest")
        .agg(first_doc.alias("first"))
    )
    nodes_df = stored(nodes_df.select("digest", "first.*"))

    roots_df = _link_nodes(nodes_df, texts, similarity, tile_side)
    nodes_df = stored(_with_component(nodes_df.drop("signature"), roots_df))
    canonical_doc = F.min(F.struct(*DOCUMENT_KEY, "doc_id")).alias("leader")
    canonical_df = stored(nodes_df.groupBy("component").agg(canonical_doc))
    canonical_df = stored(
        nodes_df.join(canonical_df, "component").select("digest", "leader")
    )

    current_doc = F.struct(*DOCUMENT_KEY, "doc_id")
    canonical_doc = F.coalesce("leader", current_doc)
    return sketches_df.join(canonical_df, "digest", "left").select(
        "doc_id",
        *DOCUMENT_KEY,
        "n_shingles",
        canonical_doc["doc_id"].alias("component_id"),
        canonical_doc.eqNullSafe(current_doc).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per group from `find_near_duplicate_groups`, preserving all columns.

    If the canonical document has duplicate rows, an arbitrary one is kept.
    """
    canonical_keys_df = stored(
        find_near_duplicate_groups(docs, similarity).where("kept").select(*DOCUMENT_KEY)
    )
    keyed_df = docs.select(*document_key(), F.struct("*").alias("row"))
    return (
        keyed_df.join(canonical_keys_df, DOCUMENT_KEY, "left_semi")
        .dropDuplicates(DOCUMENT_KEY)
        .select("row.*")
    )


def _compute_sketches(texts: pa.Array, similarity: SimilarityConfig) -> list:
    shingle_sets = compute_shingle_sets(texts, similarity.shingle_words)
    signatures = compute_signatures(shingle_sets, similarity)
    return [
        [len(shingles) for shingles in shingle_sets],
        [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets],
        to_binary_array(
            signatures.tobytes(),
            np.arange(len(shingle_sets) + 1) * signatures[0].nbytes,
        ),
    ]


def _link_nodes(
    nodes_df: DataFrame, texts: DataFrame, similarity: SimilarityConfig, tile_side: int
) -> DataFrame:
    """Return each linked node with the `root` of its connected component."""
    members_df = _get_bucket_members(nodes_df, similarity)
    centrality_df = members_df.groupBy("node").agg(F.sum("size").alias("centrality"))
    candidates_df = stored(
        nodes_df.join(centrality_df, "node")
        .join(texts.drop("doc_id"), DOCUMENT_KEY)
        .dropDuplicates(DOCUMENT_KEY)
        .select("node", "centrality", "signature", "text")
    )
    verify = partial(
        _find_verified_links,
        suspects=candidates_df,
        similarity=similarity,
        side=tile_side,
    )

    edges_df = verify(_build_star_candidate_groups(members_df, candidates_df))
    roots_df = stored(connected_components(edges_df))
    remaining_edges_df = verify(_build_remaining_candidate_groups(members_df, roots_df))
    if remaining_edges_df.isEmpty():
        return roots_df
    return stored(connected_components(roots_df.union(remaining_edges_df)))


def _get_bucket_members(nodes_df: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return one row per (`bucket`, `node`) for LSH buckets with more than one node.

    Rows include the bucket's `band` and `size`, and the node's tile slot count, `room`.
    """
    band_bytes = similarity.band_rows * SIGNATURE_VALUE.itemsize
    band = F.explode(F.sequence(F.lit(0), F.lit(similarity.bands - 1))).alias("band")
    hashes = F.substring("signature", F.col("band") * band_bytes + 1, band_bytes)
    bands_df = nodes_df.select("*", band).select(
        F.xxhash64("band", hashes).alias("bucket"),
        "band",
        "node",
        F.ceil(F.col("n_shingles") / _SHINGLES_PER_TILE_SLOT).alias("room"),
    )
    sizes_df = stored(
        bands_df.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    )
    return stored(bands_df.join(sizes_df, "bucket"))


def _with_component(df: DataFrame, roots_df: DataFrame) -> DataFrame:
    joined_df = df.join(roots_df, "node", "left")
    return joined_df.withColumn("component", F.coalesce("root", "node")).drop("root")


def _build_star_candidate_groups(
    members_df: DataFrame, suspects: DataFrame
) -> DataFrame:
    """Build one candidate group (`contest`) per hub, the most central node of a bucket.

    Each hub is the probe node for the members of all buckets in which it is most central.
    """
    scored_df = members_df.join(suspects.select("node", "centrality"), "node")
    hub = F.max(F.struct("centrality", "node", "room")).alias("centre")
    hubs_df = stored(scored_df.groupBy("bucket").agg(hub))
    node = F.col("node")
    return (
        members_df.join(hubs_df, "bucket")
        .select(F.col("centre.node").alias("contest"), "node", "room")
        .distinct()
        .withColumns(
            {"probes": node == F.col("contest"), "band": F.lit(0), "component": node}
        )
    )


def _build_remaining_candidate_groups(
    members_df: DataFrame, roots_df: DataFrame
) -> DataFrame:
    """Build one candidate group (`contest`) per bucket that spans multiple components.

    Members outside the bucket's largest component are the probe nodes.
    """
    members_df = stored(_with_component(members_df, roots_df))
    component_sizes_df = members_df.groupBy("bucket", "component").count()
    bucket_stats_df = component_sizes_df.groupBy("bucket").agg(
        F.max(F.struct("count", "component"))["component"].alias("largest"),
        F.count("*").alias("components"),
    )
    return members_df.join(
        stored(bucket_stats_df.where("components > 1")), "bucket"
    ).select(
        F.col("bucket").alias("contest"),
        "node",
        "room",
        (F.col("component") != F.col("largest")).alias("probes"),
        "band",
        "component",
    )


def _find_verified_links(
    contests: DataFrame, suspects: DataFrame, similarity: SimilarityConfig, side: int
) -> DataFrame:
    """Compare each group's probe nodes with all its nodes and return edges between components."""
    members_df = _split_into_tiles(stored(contests), side).join(
        suspects.select("node", "signature"), "node"
    )
    member = F.struct("node", "component", "probes", "is_left", "signature")
    tiles_df = members_df.groupBy("tile", "band").agg(
        F.collect_list(member).alias("entrants")
    )
    candidates_df = tiles_df.mapInArrow(
        partial(_prune_candidates, similarity=similarity), _CANDIDATES_SCHEMA
    )
    by_tile = candidates_df.join(suspects.select("node", "text"), "node").groupBy(
        "tile"
    )
    return stored(
        by_tile.applyInArrow(
            lambda tile: _verify_tile_pairs(tile, similarity), "one long, other long"
        )
    )


def _split_into_tiles(contests: DataFrame, side: int) -> DataFrame:
    """Partition each group's cross product of probe nodes (`is_left`) and all nodes into tiles."""
    grids_df = contests.groupBy("contest").agg(
        F.ceil(F.sum(F.when(F.col("probes"), F.col("room"))) / side).alias("rows"),
        F.ceil(F.sum("room") / side).alias("columns"),
    )
    members_df = contests.join(stored(grids_df), "contest")

    def hash_to_index(count_col: str) -> Column:
        return F.pmod(F.xxhash64("node"), F.col(count_col))

    def explode_indices(count_col: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))

    def with_tile_coords(
        df: DataFrame, row: Column, column: Column, is_left: bool
    ) -> DataFrame:
        return df.select(
            "*", row.alias("i"), column.alias("j"), F.lit(is_left).alias("is_left")
        )

    left_df = with_tile_coords(
        members_df.where("probes"),
        hash_to_index("rows"),
        explode_indices("columns"),
        True,
    )
    right_df = with_tile_coords(
        members_df, explode_indices("rows"), hash_to_index("columns"), False
    )
    return left_df.union(right_df).withColumn("tile", F.xxhash64("contest", "i", "j"))


def _prune_candidates(
    batches: Iterable[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Prune each tile's pairs by signature and yield the remaining ones as adjacency lists."""
    pruning_steps = similarity.batches()
    for batch in batches:
        members = batch["entrants"].flatten()
        node, component, is_probe, is_left = (
            column.to_numpy(zero_copy_only=False) for column in members.flatten()[:4]
        )
        values = flatten_bytes(members.field("signature"))[0].view(SIGNATURE_VALUE)
        signatures = values.reshape(-1, similarity.bands, similarity.band_rows)

        start = 0
        for tile, band, size in zip(
            batch["tile"].to_numpy(),
            batch["band"].to_pylist(),
            batch["entrants"].value_lengths().to_pylist(),
        ):
            rows = np.arange(start, start := start + size)
            left = rows[is_left[rows], None]
            right = rows[~is_left[rows]]
            dedup_mask = ~is_probe[right] | (node[left] < node[right])
            i, j = np.nonzero((component[left] != component[right]) & dedup_mask)
            pairs = filter_candidate_pairs(
                signatures, np.column_stack([left[i, 0], right[j]]), pruning_steps, band
            )
            if len(pairs):
                paired_rows = np.unique(pairs)
                offsets = np.append(
                    np.searchsorted(pairs[:, 0], paired_rows), len(pairs)
                )
                yield pa.record_batch(
                    {
                        "tile": np.full(len(paired_rows), tile),
                        "node": node[paired_rows],
                        "component": component[paired_rows],
                        "partners": to_list_array(node[pairs[:, 1]], offsets),
                    }
                )


def _verify_tile_pairs(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Verify a tile's pairs by exact Jaccard similarity, skipping those already connected."""
    nodes = tile["node"].to_pylist()
    shingle_sets = dict(
        zip(
            nodes,
            compute_shingle_sets(
                tile["text"].combine_chunks(), similarity.shingle_words
            ),
        )
    )
    components = dict(zip(nodes, tile["component"].to_pylist()))
    parents = {}

    def find_root(node: int) -> int:
        component = components[node]
        while component in parents:
            component = parents[component]
        components[node] = component
        return component

    for node, candidates in zip(nodes, tile["partners"].to_pylist()):
        for candidate in candidates:
            root_a = find_root(node)
            root_b = find_root(candidate)
            if root_a != root_b and similarity.are_linked(
                shingle_sets[node], shingle_sets[candidate]
            ):
                parents[max(root_a, root_b)] = min(root_a, root_b)
    edges = np.array(list(parents.items()), np.int64).reshape(-1, 2)
    return pa.table({"one": edges[:, 0], "other": edges[:, 1]})
