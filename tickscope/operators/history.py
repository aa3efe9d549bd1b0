"""Prepare a price history for publishing and backtesting.

A history is a list of records in file order, with a `symbol` and an unparsed `price` string.
"""

from datetime import UTC, datetime, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickscope.functions.numbers import parse_number, round_half_away
from tickscope.functions.times import to_micros
from tickscope.operators.ticks import has_symbol
from tickscope.series.ordered import Series

# Demo feed defaults: five ticks per second, with a 5x price spike every three minutes.
TICK_INTERVAL = timedelta(milliseconds=200)
SPIKE_EVERY = 900
SPIKE_FACTOR = 5

FEED_START = datetime(2025, 1, 1, tzinfo=UTC)


def number_records(records: DataFrame) -> DataFrame:
    """Replace the unique `line_no` with `seq`, a contiguous zero-based sequence number."""
    return (
        Series.of(records, [], ["line_no"]).numbered("seq").to_frame().drop("line_no")
    )


def cast_price_records(records: DataFrame) -> DataFrame:
    """Cast numbered records, setting empty symbols and non-numeric prices to null."""
    symbol = F.when(has_symbol(), F.col("symbol"))
    price = parse_number(F.col("price"))
    return records.select("seq", symbol.alias("symbol"), price.alias("price"))


def is_valid_record() -> Column:
    """Return whether a record has a symbol and a finite decimal price."""
    return has_symbol() & parse_number(F.col("price").cast("string")).isNotNull()


def inject_spikes(
    records: DataFrame,
    every: int = SPIKE_EVERY,
    factor: float = SPIKE_FACTOR,
    enabled: bool = True,
) -> DataFrame:
    """Return valid records, multiplying the price by `factor` where `seq` is a multiple of `every`.

    All prices are rounded to cents. `is_injected` marks the spiked rows; row 0 is never spiked.
    Spikes depend only on `seq`, so filtering by symbol first does not change the remaining rows,
    and a spike that falls on an invalid record is dropped with it.
    """
    if every < 1:
        raise ValueError(f"every must be at least 1, got {every}")
    seq = F.col("seq")
    parsed_price = F.col("price").try_cast("double")
    is_injected = F.lit(enabled) & (seq > 0) & (seq % every == 0)
    multiplier = F.when(is_injected, Decimal(str(factor))).otherwise(Decimal(1))
    # Use decimals so that 1.005 rounds up. Outside their range, rounding to cents is unambiguous.
    decimal_price = F.round(F.trim("price").try_cast("decimal(33,18)") * multiplier, 2)
    price = F.when(
        F.abs(parsed_price).between(1e-12, 1e14), decimal_price.cast("double")
    ).otherwise(round_half_away(parsed_price * multiplier))
    valid_records = records.where(is_valid_record())
    return valid_records.withColumns({"price": price, "is_injected": is_injected})


def with_simulated_event_time(
    prices: DataFrame, start: datetime = FEED_START, interval: timedelta = TICK_INTERVAL
) -> DataFrame:
    """Add an `event_time` that simulates a feed sending one record per `interval` from `start`."""
    event_micros = F.unix_micros(F.lit(start)) + F.col("seq") * to_micros(interval)
    return prices.withColumn("event_time", F.timestamp_micros(event_micros))
