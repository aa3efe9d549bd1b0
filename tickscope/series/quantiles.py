"""Exact order statistics for groups of any size."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickscope.series.folds import sum_of
from tickscope.series.groups import (
    GroupSizeStats,
    split_large_groups,
    spread,
    required_task_count,
)
from tickscope.series.ordered import Series
from tickscope.sources.scratch import materialize

Rank = Callable[[Column], Column]


def middle_rank(n: Column) -> Column:
    """Return the rank of the median among `n` values."""
    return (n + 1) / 2


def medians(df: DataFrame, keys: Sequence[str], value: Column, name: str) -> DataFrame:
    """Return one row per group with the exact median of `value` as `name`, ignoring nulls."""
    return order_statistic(df, keys, value, middle_rank, name)


def order_statistic(
    df: DataFrame, keys: Sequence[str], value: Column, rank_func: Rank, name: str
) -> DataFrame:
    """Return the `rank_func(n)`-th smallest of each group's `n` non-null values as `name`.

    Ranks are 1-based, and a fractional rank gives the mean of the two adjacent values. Small groups
    are sorted in one task; large groups are ranked across multiple tasks.
    """
    values_df = df.select(*keys, value.alias("_value")).dropna(subset="_value")
    size_stats = GroupSizeStats.of(values_df, keys)
    small_df, large_df = split_large_groups(values_df, keys, size_stats.large)
    if required_task_count(df.sparkSession, size_stats.small_rows) > 1:
        small_df = spread(small_df, keys, size_stats.small_rows)
    bounds_df = _select_by_sorting(small_df, keys, rank_func)
    if large_df is not None:
        bounds_df = bounds_df.unionByName(
            _select_by_counting(large_df, keys, rank_func)
        )
    return bounds_df.select(*keys, (F.col("_low") / 2 + F.col("_high") / 2).alias(name))


def _select_by_sorting(
    values_df: DataFrame, keys: Sequence[str], rank_func: Rank
) -> DataFrame:
    grouped_df = values_df.groupBy(*keys).agg(
        F.sort_array(F.collect_list("_value")).alias("_sorted")
    )
    target_rank = rank_func(F.size("_sorted").cast("long"))
    return grouped_df.select(
        *keys,
        F.element_at("_sorted", F.floor(target_rank).cast("int")).alias("_low"),
        F.element_at("_sorted", F.ceil(target_rank).cast("int")).alias("_high"),
    )


def _select_by_counting(
    values_df: DataFrame, keys: Sequence[str], rank_func: Rank
) -> DataFrame:
    frequency = F.col("_copies")
    cumulative_count = F.col("_up_to")
    histogram = materialize(
        values_df.groupBy(*keys, "_value").agg(F.count("*").alias("_copies"))
    )
    ranked_df = (
        Series.of(histogram, keys, ["_value"])
        .running("_up_to", sum_of(frequency))
        .running("_from_here", sum_of(frequency), backward=True)
        .to_frame()
    )
    target_rank = rank_func(cumulative_count + F.col("_from_here") - frequency)
    return ranked_df.groupBy(*keys).agg(
        F.min(F.when(cumulative_count >= F.floor(target_rank), F.col("_value"))).alias(
            "_low"
        ),
        F.min(F.when(cumulative_count >= F.ceil(target_rank), F.col("_value"))).alias(
            "_high"
        ),
    )
