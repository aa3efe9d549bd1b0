"""Tick validation, filtering and ordering.

A tick has a `symbol`, a `price` and an `event_time`. Stored ticks also have a unique `tick_id`,
an arrival time (`received_at`) and the number of the poll that delivered them (`batch_no`).
Symbols are never trimmed or case-folded, and ticks are not deduplicated.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickscope.functions.numbers import is_finite
from tickscope.functions.times import shift
from tickscope.series.ordered import Series
from tickscope.sources.scratch import lookup_table

TICK_COLUMNS = ("tick_id", "symbol", "price", "event_time")
TICK_ORDER = ("event_time", "tick_id")
MAX_LATENESS = timedelta(minutes=10)


def has_symbol() -> Column:
    """Return a predicate matching rows whose symbol is neither null nor empty."""
    return F.col("symbol") != ""


def filter_valid_ticks(ticks: DataFrame) -> DataFrame:
    """Keep ticks with a symbol, an event time and a finite price.

    A single NaN would suppress anomaly detection for an entire window.
    """
    return ticks.where(
        has_symbol() & F.col("event_time").isNotNull() & is_finite(F.col("price"))
    )


def filter_positive_ticks(ticks: DataFrame) -> DataFrame:
    """Keep valid ticks with a positive price, as required for ratios and logarithms."""
    return filter_valid_ticks(ticks).where(F.col("price") > 0)


def is_late(max_lateness: timedelta = MAX_LATENESS) -> Column:
    """Return whether a tick arrived more than `max_lateness` after its event time."""
    return F.col("received_at") > shift("event_time", max_lateness)


def filter_symbols(
    df: DataFrame, symbols: str | Sequence[str] | DataFrame
) -> DataFrame:
    """Filter rows by a single symbol, a list of symbols or a DataFrame's `symbol` column."""
    if isinstance(symbols, DataFrame):
        symbol_lookup = lookup_table(symbols.select("symbol").distinct())
        return df.join(symbol_lookup, "symbol", "left_semi").select(*df.columns)
    return df.where(
        F.col("symbol").isin([symbols] if isinstance(symbols, str) else [*symbols])
    )


def tick_series(ticks: DataFrame, sized_like: DataFrame | None = None) -> Series:
    """Build a series per symbol ordered by event time, with ties broken by `tick_id`."""
    return Series.of(ticks, ["symbol"], TICK_ORDER, sized_like=sized_like)


def first_price() -> Column:
    """Return an aggregate expression for the price of a group's earliest tick."""
    return F.min(F.struct(*TICK_ORDER, "price"))["price"]


def last_price() -> Column:
    """Return an aggregate expression for the price of a group's latest tick."""
    return F.max(F.struct(*TICK_ORDER, "price"))["price"]
