"""Skew detection and partition sizing for grouped operations.

Most symbols have few ticks and are cheapest to process in one task, but a few can hold a third of
all ticks. Operators count their groups first and distribute the large ones across multiple tasks.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickscope.session import session_settings
from tickscope.sources.scratch import (
    MAX_LOOKUP_ROWS,
    broadcast_or_materialize,
    materialize,
)

MAX_GROUP_ROWS_SETTING = "spark.tickscope.maxGroupRows"
ROWS_PER_TASK_SETTING = "spark.tickscope.rowsPerTask"
GROUP_ROWS = "_group_rows"

_DEFAULT_MAX_GROUP_ROWS = 250_000
_DEFAULT_ROWS_PER_TASK = 500_000
_CHUNK_ROWS = 50_000
# Approximate lower bound on the compressed size of a shuffled row.
_MIN_ROW_BYTES = 4

Columns = Mapping[str, np.ndarray | pa.Array | pa.ChunkedArray]


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows from one group to process in a single task."""
    return int(spark.conf.get(MAX_GROUP_ROWS_SETTING, str(_DEFAULT_MAX_GROUP_ROWS)))


def rows_per_task(spark: SparkSession) -> int:
    """Return the target number of rows to sort per task."""
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(_DEFAULT_ROWS_PER_TASK)))


def required_task_count(spark: SparkSession, row_count: int) -> int:
    """Return the number of tasks needed to sort `row_count` rows in memory."""
    return math.ceil(row_count / rows_per_task(spark))


def spread(rows: DataFrame, keys: Sequence[str], row_count: int) -> DataFrame:
    """Repartition by `keys` into enough partitions to sort `row_count` rows.

    Spark sizes partitions by compressed bytes and never exceeds the configured partition count,
    so by default the number of rows each task sorts grows with the table.
    """
    task_count = required_task_count(rows.sparkSession, row_count)
    if task_count <= 1:
        return rows.repartition(*keys)
    return rows.repartition(
        max(task_count, rows.sparkSession.sparkContext.defaultParallelism), *keys
    )


def repartitioned_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str, row_count: int
) -> DataFrame:
    """Join two tables totalling `row_count` rows, repartitioning as needed to keep tasks small."""
    if required_task_count(left.sparkSession, row_count) > 1:
        left = spread(left, keys, row_count)
        right = spread(right, keys, row_count).hint("merge")
    return left.join(right, list(keys), how)


def sized_shuffle_partitions(
    spark: SparkSession, row_count: int
) -> AbstractContextManager[None]:
    """Return a context manager that configures enough shuffle partitions for `row_count` rows.

    Unlike `spread`, this still allows map-side aggregation and lets Spark split a skewed join key
    across several tasks.
    """
    task_count = required_task_count(spark, row_count)
    if task_count <= 1:
        return nullcontext()
    min_partition_bytes = str(_MIN_ROW_BYTES * rows_per_task(spark))
    settings = {
        "spark.sql.shuffle.partitions": str(
            max(task_count, spark.sparkContext.defaultParallelism)
        ),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        # Split join partitions larger than twice the median into average-sized ones.
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": min_partition_bytes,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": min_partition_bytes,
    }
    return session_settings(spark, settings)


@dataclass(frozen=True)
class GroupSizeStats:
    """The result of `find_large_groups`, plus total row counts for small and large groups."""

    large: DataFrame | None
    small_rows: int
    large_rows: int

    @classmethod
    def of(
        cls, rows: DataFrame, keys: Sequence[str], limit: float | None = None
    ) -> Self:
        """Compute group sizes in one scan. If given, `limit` overrides `max_group_rows`."""
        spark = rows.sparkSession
        group_sizes = rows.groupBy(*keys).agg(F.count("*").alias(GROUP_ROWS))
        is_large = F.col(GROUP_ROWS) > (
            max_group_rows(spark) if limit is None else limit
        )
        # Collapse all small groups into a single summary row.
        summary_df = group_sizes.groupBy(
            is_large.alias("_is_large"),
            *(F.when(is_large, F.col(key)).alias(key) for key in keys),
        ).agg(F.sum(GROUP_ROWS).alias(GROUP_ROWS))
        counts = summary_df.limit(MAX_LOOKUP_ROWS + 1).toArrow()
        lookup_df = (
            materialize(summary_df) if counts.num_rows > MAX_LOOKUP_ROWS else None
        )
        if lookup_df is not None:
            counts = (
                lookup_df.groupBy("_is_large")
                .agg(F.sum(GROUP_ROWS).alias(GROUP_ROWS))
                .toArrow()
            )
        large_rows = sum(counts.filter(counts["_is_large"])[GROUP_ROWS].to_pylist())
        small_rows = sum(counts[GROUP_ROWS].to_pylist()) - large_rows
        if not large_rows:
            return cls(None, small_rows, 0)
        if lookup_df is None:
            lookup_df = F.broadcast(spark.createDataFrame(counts, summary_df.schema))
        return cls(
            lookup_df.where("_is_large").drop("_is_large"), small_rows, large_rows
        )


def find_large_groups(rows: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the keys and `GROUP_ROWS` of groups too large for one task, or None if all fit."""
    group_sizes = rows.groupBy(*keys).agg(F.count("*").alias(GROUP_ROWS))
    return broadcast_or_materialize(
        group_sizes.where(F.col(GROUP_ROWS) > max_group_rows(rows.sparkSession))
    )


def split_by_size(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into groups that fit in one task and larger groups (None if there are none).

    Rows of large groups are materialized because their plans scan them several times.
    """
    return split_large_groups(rows, keys, find_large_groups(rows, keys))


def split_large_groups(
    rows: DataFrame, keys: Sequence[str], large_groups: DataFrame | None
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows as in `split_by_size`, using precomputed `large_groups`."""
    if large_groups is None:
        return rows, None
    small_df = rows.join(large_groups, list(keys), "left_anti")
    return small_df, materialize(rows.join(large_groups, list(keys), "left_semi"))


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    func: Callable[[pa.Table, np.ndarray], Columns],
    schema: str,
    row_count: int = 0,
) -> DataFrame:
    """Apply a NumPy function to groups of bounded size, batching many complete groups per call.

    `func` receives rows sorted by `keys` and `order`, and each row's 0-based group ID.
    Unlike `applyInPandas`, this has no per-group overhead, which matters when most groups are tiny.
    If given, `row_count` determines the number of tasks.
    """
    output_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(output_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _rebatch_by_group(batches, keys):
            group_ids = np.cumsum(group_start_mask(chunk, keys)) - 1
            yield from pa.table(dict(func(chunk, group_ids)), arrow_schema).to_batches()

    sorted_df = spread(rows, keys, row_count).sortWithinPartitions(*keys, *order)
    return sorted_df.mapInArrow(process_partition, output_schema)


def group_start_mask(
    rows: pa.Table | pa.RecordBatch, keys: Sequence[str]
) -> np.ndarray:
    """Return a mask marking each group's first row. Rows must be sorted and have non-null keys."""
    is_start = np.zeros(rows.num_rows, dtype=bool)
    is_start[:1] = True
    for key in keys:
        is_start[1:] |= np.asarray(
            pc.not_equal(rows[key][1:], rows[key][:-1]), dtype=bool
        )
    return is_start


def columns_by_name(rows: pa.Table | pa.RecordBatch) -> Columns:
    """Return the columns of an Arrow table or record batch, keyed by name."""
    return dict(zip(rows.column_names, rows.columns, strict=True))


def _rebatch_by_group(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.Table]:
    """Rebatch sorted rows so that no group is split across chunks."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        rows = pa.Table.from_batches(buffer)
        if rows.num_rows >= _CHUNK_ROWS:
            scan_offset = max(rows.num_rows - batch.num_rows - 1, 0)
            last_group_start = np.flatnonzero(
                group_start_mask(rows[scan_offset:], keys)
            )[-1]
            if last_group_start > 0:
                yield rows[: scan_offset + last_group_start]
                buffer = rows[scan_offset + last_group_start :].to_batches()
    if any(batch.num_rows for batch in buffer):
        yield pa.Table.from_batches(buffer)
