"""Shared vector search helpers: vector validation and tiled comparison of queries with rows."""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickscope.llm.corpus import stored

_TILE_KEYS = ("cell", "block")


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Materialize the `vec_id` and double-precision `embedding` of each searchable row.

    Drops null ids and vectors that are null, all zero, contain a null or non-finite component, or
    differ from the most common length. Duplicate ids keep the lexicographically smallest vector.
    """
    embedding = F.col("embedding").cast("array<double>")
    is_finite = F.forall(embedding, lambda value: F.abs(value) < math.inf)
    vectors = vectors.where(
        F.col("vec_id").isNotNull() & is_finite & F.exists(embedding, lambda v: v != 0)
    )
    dimension = vectors.agg(F.mode(F.size("embedding"), deterministic=True)).first()[0]
    vectors = vectors.where(F.size("embedding") == dimension)
    by_id = vectors.groupBy(F.col("vec_id").cast("long").alias("vec_id"))
    return stored(by_id.agg(F.min(embedding).alias("embedding")))


def lists_to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert one or more equal-length lists to a matrix with one row per list."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def search_in_tiles(
    probes: DataFrame,
    vectors: DataFrame,
    num_cells: int,
    num_query_blocks: int,
    search_fn: Callable[[pa.Table, pa.Table], pa.Table],
    output_schema: str,
) -> DataFrame:
    """Apply `search_fn` to the rows of each `cell` and each block of queries that probe it.

    Neither side of a tile grows with the data, provided cell sizes are bounded and
    `num_query_blocks` scales with the query count. `probes` must have `query_id` and `cell`.
    """
    query_block = F.pmod(F.xxhash64("query_id"), F.lit(num_query_blocks))
    all_blocks = F.explode(
        F.sequence(F.lit(0).cast("long"), F.lit(num_query_blocks - 1))
    )
    empty_result = to_arrow_schema(StructType.fromDDL(output_schema)).empty_table()

    def search_tile(queries: pa.Table, cell: pa.Table) -> pa.Table:
        return search_fn(queries, cell) if len(queries) and len(cell) else empty_result

    def group_by_tile(df: DataFrame, block: Column) -> GroupedData:
        # Tiles are small but compute-heavy, so their partitions must not be coalesced.
        tiled = df.withColumn("block", block).repartition(
            2 * num_cells * num_query_blocks, *_TILE_KEYS
        )
        return tiled.groupBy(*_TILE_KEYS)

    tiles = group_by_tile(probes, query_block).cogroup(
        group_by_tile(vectors, all_blocks)
    )
    return tiles.applyInArrow(search_tile, output_schema)
