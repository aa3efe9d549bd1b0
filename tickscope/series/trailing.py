"""Trailing time-window aggregates whose cost does not grow with the window length (span).

Spark recomputes a sliding frame for every row. To avoid this, time is divided into blocks one span
long. A row's window is then a suffix of the previous block plus a prefix of its own, both of which
are running aggregates. Rows are shuffled once, into time buckets of several blocks.

A hot bucket is sharded by short time intervals (cells), so that cells one span apart share a shard.
A row's window is then a suffix of one cell in its shard, a prefix of its own cell, and the complete
cells between them, which come from a small pre-aggregated table. These rows are also shuffled once.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import timedelta
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickscope.functions.barrier import with_pushdown_barrier
from tickscope.functions.times import to_micros, shift, time_bucket_index
from tickscope.series.folds import Aggregator, AggregatorFactory
from tickscope.series.groups import (
    GROUP_ROWS,
    GroupSizeStats,
    find_large_groups,
    max_group_rows,
    rows_per_task,
    spread,
)
from tickscope.series.ordered import Series
from tickscope.sources.scratch import materialize
from tickscope.sources.splits import materialize_with_row_splits

TIME_BUCKET = "_stretch"
SPAN = "_span_micros"

# Adjacent buckets overlap by one span, so one row in this many is shuffled twice.
_SPANS_PER_BUCKET = 12
# Several buckets can hash to one task, so a bucket is hot above this fraction of a task's rows.
_HOT_BUCKET_FRACTION = 0.05
# Rows are unevenly distributed, so shards target only this fraction of the hot-bucket threshold.
_SHARD_FILL_FACTOR = 0.25
# Approximate cap on the number of cells to broadcast; shards grow with the data to stay near it.
_MAX_CELLS = 500_000
# For each span, a row is sorted in its own block and again as history for the next block.
_COPIES_PER_SPAN = 2

Aggregates = Mapping[str, tuple[AggregatorFactory, Column]]


def time_bucket(timestamp: Column | str, span: timedelta) -> Column:
    """Return the index of the time bucket containing `timestamp`."""
    return time_bucket_index(timestamp, span * _SPANS_PER_BUCKET)


def with_time_buckets(df: DataFrame, time_column: str, span: timedelta) -> DataFrame:
    """Add `TIME_BUCKET`, duplicating a row into the next bucket if that starts within `span`."""
    first_bucket = time_bucket(time_column, span)
    last_bucket = time_bucket(shift(time_column, span), span)
    return df.withColumn(TIME_BUCKET, F.explode(F.sequence(first_bucket, last_bucket)))


def with_trailing_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    time_column: str,
    spans: Sequence[timedelta],
    aggregates: Aggregates,
    *,
    strict: bool = False,
) -> DataFrame:
    """Return each row once per `SPAN`, with per-key aggregates over [time - span, time].

    `aggregates` maps output column names to an aggregator factory and its input column. With
    `strict`, rows at the current row's timestamp are excluded.
    """
    bucket_keys = [*keys, TIME_BUCKET]
    spans_us = sorted({to_micros(span) for span in spans})
    time_us = F.unix_micros(time_column)
    small_df = bucketed_df = with_time_buckets(df, time_column, max(spans))
    size_stats, lane_rows = _find_hot_buckets(bucketed_df, bucket_keys, spans_us)
    copies_per_row = _COPIES_PER_SPAN * len(spans_us)
    results = []
    if size_stats.large is not None:
        small_df = bucketed_df.join(size_stats.large, bucket_keys, "left_anti")
        sharded_df = _assign_shards(
            bucketed_df, size_stats, lane_rows, bucket_keys, time_us, spans_us
        )
        hot_shards = find_large_groups(sharded_df, [*bucket_keys, "_lane"])
        if hot_shards is not None:
            # Fixed-width cells cannot split a burst, so range-partition its bucket instead.
            blocks = _assign_blocks(
                sharded_df.join(hot_shards, bucket_keys, "left_semi"), time_us, spans_us
            )
            series = Series.of(blocks, [*bucket_keys, SPAN, "_block"], ["_instant"])
            results.append(_aggregate_blocks(series, aggregates, strict))
            sharded_df = sharded_df.join(hot_shards, bucket_keys, "left_anti")
        if hot_shards is None or not sharded_df.isEmpty():
            row_count = size_stats.large_rows * copies_per_row
            results.append(
                _aggregate_shards(
                    sharded_df,
                    row_count,
                    bucket_keys,
                    time_us,
                    spans_us,
                    aggregates,
                    strict,
                )
            )

    small_df = spread(small_df, bucket_keys, size_stats.small_rows * copies_per_row)
    blocks = _assign_blocks(small_df, time_us, spans_us)
    results.append(
        _aggregate_blocks(_unsliced_series(blocks, bucket_keys), aggregates, strict)
    )
    is_primary_bucket = F.col(TIME_BUCKET) == time_bucket(time_column, max(spans))
    columns = [*df.columns, SPAN, *aggregates]
    return reduce(
        DataFrame.union,
        (result.where(is_primary_bucket).select(*columns) for result in results),
    )


def _find_hot_buckets(
    df: DataFrame, keys: Sequence[str], spans_us: Sequence[int]
) -> tuple[GroupSizeStats, float]:
    """Return size statistics identifying the buckets to shard, and the target rows per shard."""
    max_rows = max_group_rows(df.sparkSession)
    hot_threshold = min(_HOT_BUCKET_FRACTION * rows_per_task(df.sparkSession), max_rows)
    size_stats = GroupSizeStats.of(df, keys, hot_threshold)
    cells_per_shard = (
        len(spans_us) * _SPANS_PER_BUCKET * max(spans_us) / math.gcd(*spans_us)
    )
    lane_rows = max(
        _SHARD_FILL_FACTOR * hot_threshold,
        size_stats.large_rows * cells_per_shard / _MAX_CELLS,
    )
    if min(lane_rows, max_rows) > hot_threshold:
        # Raise the threshold: sharding a bucket that fits in one shard would only add cells.
        size_stats = GroupSizeStats.of(df, keys, min(lane_rows, max_rows))
    return size_stats, lane_rows


def _assign_shards(
    df: DataFrame,
    size_stats: GroupSizeStats,
    lane_rows: float,
    keys: Sequence[str],
    time_us: Column,
    spans_us: Sequence[int],
) -> DataFrame:
    """Materialize the rows of hot buckets, adding a shard ID (`_lane`) and shard count (`_lanes`).

    Every span is a whole number of periods, and every period has one cell per shard.
    """
    period = math.gcd(*spans_us)
    shard_count = F.least(F.ceil(F.col(GROUP_ROWS) / lane_rows), F.lit(period)).alias(
        "_lanes"
    )
    hot_df = df.join(size_stats.large, list(keys)).select(*df.columns, shard_count)
    shard_id = _floor_div(F.pmod(time_us, period) * F.col("_lanes"), period)
    return materialize_with_row_splits(hot_df, size_stats.large_rows).withColumn(
        "_lane", shard_id
    )


def _aggregate_shards(
    df: DataFrame,
    row_count: int,
    keys: Sequence[str],
    time_us: Column,
    spans_us: Sequence[int],
    aggregates: Aggregates,
    strict: bool,
) -> DataFrame:
    """Aggregate both ends of each row's window within its shard, then merge the interior cells."""
    period = math.gcd(*spans_us)
    shard_keys = [*keys, "_lane"]
    period_start = (time_us - F.pmod(time_us, period)).alias("_start")
    cells_df = df.groupBy(*shard_keys, "_lanes", period_start).agg(
        *(
            agg_factory(value).of_rows(None).alias(f"_cell_{name}")
            for name, (agg_factory, value) in aggregates.items()
        )
    )
    cell_aggregates = {
        f"_between_{name}": (
            partial(_merge_aggregator, agg_factory(value)),
            F.col(f"_cell_{name}"),
        )
        for name, (agg_factory, value) in aggregates.items()
    }
    cell_index = _floor_div(F.col("_start"), period) * F.col("_lanes") + F.col("_lane")
    lookback = _floor_div(F.col(SPAN), period) * F.col("_lanes") - 1
    cell_series = _unsliced_series(
        _assign_blocks(cells_df, cell_index, spans_us, lookback, lookback), keys
    )
    interior_df = materialize(
        _aggregate_blocks(cell_series, cell_aggregates, strict=True).select(
            *shard_keys, SPAN, F.col("_start").alias("_block"), *cell_aggregates
        )
    )

    blocks = _assign_blocks(
        spread(df, shard_keys, row_count), time_us, spans_us, block=F.lit(period)
    )
    window_ends_df = _aggregate_blocks(
        _unsliced_series(blocks, shard_keys), aggregates, strict
    )
    result = window_ends_df.join(
        F.broadcast(interior_df), [*shard_keys, SPAN, "_block"], "left"
    )
    for name, (agg_factory, value) in aggregates.items():
        merged_agg = agg_factory(value).combine(F.col(name), F.col(f"_between_{name}"))
        result = result.withColumn(name, with_pushdown_barrier(merged_agg))
    return result


def _merge_aggregator(fold: Aggregator, part: Column) -> Aggregator:
    """Adapt the aggregator `fold` to merge the partial results in column `part`."""
    return replace(fold, of_rows=partial(fold.of_parts, part))


def _floor_div(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend - F.pmod(dividend, divisor), F.lit(divisor))


def _assign_blocks(
    df: DataFrame,
    position: Column,
    spans_us: Sequence[int],
    lookback: Column | None = None,
    block: Column | str = SPAN,
) -> DataFrame:
    """Emit each row twice per span: in its own block, and shifted by `lookback` as a history row.

    Both `lookback` and the block length `block` default to the span.
    """
    copy_specs = [
        F.struct(
            F.lit(span_us).cast("long").alias(SPAN),
            F.lit(is_history).alias("_is_history"),
        )
        for span_us in spans_us
        for is_history in (False, True)
    ]
    offset = F.when(
        F.col("_is_history"), F.col(SPAN) if lookback is None else lookback
    ).otherwise(0)
    return (
        df.select("*", F.inline(F.array(*copy_specs)))
        .withColumn("_instant", position + offset)
        .withColumn("_block", F.col("_instant") - F.pmod("_instant", block))
    )


def _unsliced_series(blocks: DataFrame, keys: Sequence[str]) -> Series:
    return Series(blocks, (*keys, SPAN, "_block"), ("_instant",), has_cuts=False)


def _aggregate_blocks(
    series: Series, aggregates: Aggregates, strict: bool
) -> DataFrame:
    is_history = F.col("_is_history")
    for name, (agg_factory, value) in aggregates.items():
        series = series.running(
            name, agg_factory(F.when(is_history, value)), backward=True
        )
    series = series.where(~is_history)
    for name, (agg_factory, value) in aggregates.items():
        series = series.running(f"_own_{name}", agg_factory(value), strict=strict)
    df = series.to_frame()
    for name, (agg_factory, value) in aggregates.items():
        merged_agg = agg_factory(value).combine(F.col(name), F.col(f"_own_{name}"))
        df = df.withColumn(name, with_pushdown_barrier(merged_agg))
    return df
