"""Aggregators that support partial aggregation and merging."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from tickscope.functions import moments


@dataclass(frozen=True)
class Aggregator:
    """A mergeable aggregate, defined by three functions.

    `of_rows` aggregates input rows over a window, or over a group if the window is None. `of_parts`
    merges partial results over a window. `combine` merges two of them, either of which may be null.
    """

    of_rows: Callable[[WindowSpec | None], Column]
    of_parts: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


AggregatorFactory = Callable[[Column], Aggregator]


def sum_of(value: Column) -> Aggregator:
    """Build an aggregator for the sum of `value` (0 for empty input)."""
    return Aggregator(
        of_rows=lambda window: F.zeroifnull(_over(F.sum(value), window)),
        of_parts=lambda partial_agg, window: F.zeroifnull(
            F.sum(partial_agg).over(window)
        ),
        combine=lambda left, right: F.zeroifnull(left) + F.zeroifnull(right),
    )


def max_of(value: Column) -> Aggregator:
    """Build an aggregator for the maximum non-null `value` (null if there is none)."""
    return Aggregator(
        of_rows=lambda window: _over(F.max(value), window),
        of_parts=lambda partial_agg, window: F.max(partial_agg).over(window),
        combine=F.greatest,
    )


def min_of(value: Column) -> Aggregator:
    """Build an aggregator for the minimum non-null `value` (null if there is none)."""
    return Aggregator(
        of_rows=lambda window: _over(F.min(value), window),
        of_parts=lambda partial_agg, window: F.min(partial_agg).over(window),
        combine=F.least,
    )


def moments_of(value: Column) -> Aggregator:
    """Build a count, mean and variance aggregator that ignores nulls; see `functions.moments`."""
    stats = (F.count(value), F.avg(value), F.var_pop(value))
    return Aggregator(
        of_rows=lambda window: moments.make_moments_struct(
            *(_over(stat, window) for stat in stats)
        ),
        of_parts=moments.pool_over,
        combine=moments.pool,
    )


def _over(aggregate: Column, window: WindowSpec | None) -> Column:
    return aggregate if window is None else aggregate.over(window)
