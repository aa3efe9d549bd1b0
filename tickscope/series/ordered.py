"""Running aggregates and lag/lead over series of any length.

A window partitioned by symbol sorts all of a symbol's rows in one task. `Series` counts rows first
and does that only for short series. Longer ones are range-partitioned into slices, each with its
own window, and a small table with one row per slice propagates results between slices. The slice
boundaries affect only how work is distributed, never the result.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickscope.functions.barrier import with_pushdown_barrier
from tickscope.series.folds import Aggregator, sum_of
from tickscope.series.groups import (
    GROUP_ROWS,
    GroupSizeStats,
    max_group_rows,
    spread,
    required_task_count,
)
from tickscope.sources.scratch import materialize

# Even slices lie between two boundaries. Odd slices hold the rows equal to a boundary: these are
# all tied and need no sorting, so any number of them can be distributed by salting. Unsliced
# series have a null slice.
SLICE = "_slice"
_SALT = "_salt"
_IS_BOUNDARY = "_is_cut"

# Approximate cap on the number of boundaries; slices grow with the data to stay near it. This
# bounds the size of the sample and of every broadcast in this module.
_MAX_BOUNDARIES = 100_000
_SAMPLES_PER_SLICE = 20


@dataclass(frozen=True)
class Series:
    """Rows partitioned by `keys` and sorted by `order`. These columns must be non-null."""

    rows: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    has_cuts: bool
    # Number of rows that have not been shuffled yet, if known.
    unsorted_rows: int = 0

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        *,
        sized_like: DataFrame | None = None,
    ) -> Self:
        """Count the rows per series and slice the long ones. With no keys, `df` is one series.

        If `df` is expensive to compute, pass a cheaper DataFrame to count as `sized_like`. It must
        have at least as many rows in every range of every series. `df` is then materialized if
        any series is sliced.
        """
        sizing_df = (df if sized_like is None else sized_like).select(*keys, *order)
        size_stats = GroupSizeStats.of(sizing_df, keys)
        long_series = size_stats.large
        row_count = size_stats.small_rows + size_stats.large_rows
        if long_series is not None:
            boundaries, boundary_count = _sample_boundaries(
                sizing_df, size_stats, keys, order
            )
            # Each propagation of results between slices rescans the input.
            df = df if sized_like is None else materialize(df)
            df = _assign_slices(df, boundaries, boundary_count, keys, order)
        return cls(df, tuple(keys), tuple(order), long_series is not None, row_count)

    def running(
        self,
        name: str,
        aggregator: Aggregator,
        *,
        backward: bool = False,
        strict: bool = False,
    ) -> Self:
        """Add a running aggregate over the rows up to each row, or from it onward if `backward`.

        The current row and its ties are included unless `strict` is set, which requires a single
        integer order column.
        """
        frame_end = -1 if strict else Window.currentRow
        window = self._within_slice(backward).rangeBetween(
            Window.unboundedPreceding, frame_end
        )
        df = self._in_tasks().withColumn(name, aggregator.of_rows(window))
        if not self.has_cuts:
            return replace(self, rows=df, unsorted_rows=0)

        preceding_slices = self._across_slices(backward).rowsBetween(
            Window.unboundedPreceding, -1
        )
        partial_agg = aggregator.of_rows(None)
        of_structs = isinstance(
            self.rows.agg(partial_agg).schema[0].dataType, StructType
        )
        carry_df = self._per_slice(partial_agg, of_structs).withColumn(
            "_carried", aggregator.of_parts(F.col("_part"), preceding_slices)
        )
        local_agg = F.col(name)
        if not strict:
            local_agg = F.when(F.col(SLICE) % 2 == 1, F.col("_part")).otherwise(
                local_agg
            )
        return self._with_carry(
            df, carry_df, name, aggregator.combine(F.col("_carried"), local_agg)
        )

    def numbered(self, name: str) -> Self:
        """Add a 0-based row number within each series. The order must have no ties."""
        return self.running(name, sum_of(F.lit(1))).with_column(name, F.col(name) - 1)

    def previous(self, name: str, value: Column) -> Self:
        """Add the previous row's `value` (lag). Requires non-null values and no order ties."""
        return self._neighbour(name, value, backward=False)

    def following(self, name: str, value: Column) -> Self:
        """Add the next row's `value` (lead). Requires non-null values and no order ties."""
        return self._neighbour(name, value, backward=True)

    def with_column(self, name: str, value: Column) -> Self:
        """Add or replace a column, which must not be a key or order column."""
        return replace(self, rows=self.rows.withColumn(name, value))

    def where(self, condition: Column) -> Self:
        """Filter rows by `condition`."""
        return replace(self, rows=self.rows.where(condition))

    def to_frame(self) -> DataFrame:
        """Return the DataFrame with all added columns, dropping the internal slicing columns."""
        return self.rows.drop(SLICE, _SALT, _IS_BOUNDARY)

    def _neighbour(self, name: str, value: Column, backward: bool) -> Self:
        offset_func, endpoint_func = (
            (F.lead, F.min_by) if backward else (F.lag, F.max_by)
        )
        df = self._in_tasks().withColumn(
            name, offset_func(value).over(self._within_slice())
        )
        if not self.has_cuts:
            return replace(self, rows=df, unsorted_rows=0)

        carry_df = self._per_slice(
            endpoint_func(value, F.struct(*self.order)), of_structs=True
        ).withColumn("_carried", offset_func("_part").over(self._across_slices()))
        return self._with_carry(df, carry_df, name, F.coalesce(name, "_carried"))

    def _slice_keys(self) -> tuple[str, ...]:
        return (*self.keys, _IS_BOUNDARY, SLICE, _SALT) if self.has_cuts else self.keys

    def _in_tasks(self) -> DataFrame:
        if (
            not self._slice_keys()
            or required_task_count(self.rows.sparkSession, self.unsorted_rows) <= 1
        ):
            return self.rows
        return spread(self.rows, self._slice_keys(), self.unsorted_rows)

    def _within_slice(self, backward: bool = False) -> WindowSpec:
        return Window.partitionBy(*self._slice_keys()).orderBy(
            *_sort_columns(self.order, backward)
        )

    def _across_slices(self, backward: bool = False) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(*_sort_columns([SLICE], backward))

    def _per_slice(self, aggregate: Column, of_structs: bool) -> DataFrame:
        # Spark uses sort-based aggregation for structs, which sorts each task's entire input.
        df = self._in_tasks() if of_structs else self.rows
        return (
            df.where(_IS_BOUNDARY)
            .groupBy(*self.keys, SLICE)
            .agg(aggregate.alias("_part"))
        )

    def _with_carry(
        self, df: DataFrame, carry_df: DataFrame, name: str, result: Column
    ) -> Self:
        joined_df = df.join(F.broadcast(carry_df), [*self.keys, SLICE], "left")
        merged_df = joined_df.withColumn(name, result).select(*df.columns)
        return replace(self, rows=merged_df, unsorted_rows=0)


def _sort_columns(names: Sequence[str], backward: bool) -> list[Column]:
    return [F.desc(name) if backward else F.asc(name) for name in names]


def _sample_boundaries(
    df: DataFrame, size_stats: GroupSizeStats, keys: Sequence[str], order: Sequence[str]
) -> tuple[DataFrame, int]:
    """Return sampled, ascending boundaries (`_cuts`) per long series and their estimated count."""
    long_series = size_stats.large
    total_rows = size_stats.large_rows
    rows_per_slice = max(
        max_group_rows(df.sparkSession) / 2, total_rows / _MAX_BOUNDARIES
    )
    sample_df = df.sample(min(_SAMPLES_PER_SLICE / rows_per_slice, 1.0), seed=0)
    if keys:
        sample_df = sample_df.join(long_series, list(keys), "left_semi")
    step = max(min(_SAMPLES_PER_SLICE, int(rows_per_slice)), 1)
    sort_keys = F.sort_array(F.collect_list(F.struct(*order)))
    boundary_keys = F.filter(sort_keys, lambda _, index: index % step == step - 1)
    boundaries = (
        sample_df.groupBy(*keys)
        .agg(boundary_keys.alias("_cuts"))
        .where(F.size("_cuts") > 0)
    )
    return materialize(boundaries), int(total_rows / rows_per_slice)


def _assign_slices(
    df: DataFrame,
    boundaries: DataFrame,
    boundary_count: int,
    keys: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Assign each row to a slice by binary search, unrolled to stay in whole-stage codegen."""
    if keys:
        search_df = df.join(F.broadcast(boundaries), list(keys), "left")
    else:
        search_df = df.withColumn("_cuts", boundaries.scalar())
    search_df = search_df.withColumns({"_point": F.struct(*order), "_passed": F.lit(0)})
    sort_key = F.col("_point")
    position = F.col("_passed")
    for bit in reversed(range(boundary_count.bit_length() + 1)):
        candidate = position + 2**bit
        can_advance = F.get("_cuts", candidate - 1) <= sort_key
        search_df = search_df.withColumn(
            "_passed", F.when(can_advance, candidate).otherwise(position)
        )

    is_sliced = F.col("_cuts").isNotNull()
    is_on_boundary = F.get("_cuts", position - 1).eqNullSafe(sort_key)
    # Block pushdown of slice filters into the search, which would triple the expression per step.
    slice_id = with_pushdown_barrier(
        F.when(is_sliced, 2 * position - is_on_boundary.cast("int"))
    )
    sliced_df = search_df.select(
        *df.columns, is_sliced.alias(_IS_BOUNDARY), slice_id.alias(SLICE)
    )
    return sliced_df.withColumn(
        _SALT, F.when(F.col(SLICE) % 2 == 1, F.spark_partition_id())
    )
