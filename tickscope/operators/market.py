"""Aggregate ticks into price series for charts and market statistics."""

from collections.abc import Sequence
from datetime import timedelta
from math import gcd

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickscope.functions.times import (
    HOUR,
    MICROSECOND,
    MINUTE,
    SECOND,
    elapsed,
    to_micros,
    shift,
    slot_start,
)
from tickscope.operators.ticks import (
    TICK_COLUMNS,
    TICK_ORDER,
    first_price,
    last_price,
    filter_positive_ticks,
    tick_series,
    filter_valid_ticks,
)
from tickscope.series.top import top_rows_by


def bar_columns() -> list[Column]:
    """Return the aggregate expressions that build an OHLC bar from a group of ticks."""
    return [
        first_price().alias("open_price"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        last_price().alias("close_price"),
        F.count("*").alias("tick_count"),
    ]


def price_bars(
    ticks: DataFrame, sizes_minutes: Sequence[int] = (1, 5, 30)
) -> DataFrame:
    """Build OHLC bars of several sizes, all rolled up from a common base granularity."""
    base_bars = (
        filter_valid_ticks(ticks)
        .groupBy(
            "symbol",
            slot_start("event_time", gcd(*sizes_minutes) * MINUTE).alias("start"),
        )
        .agg(*bar_columns(), F.sum("price").alias("price_sum"))
    )
    bar_keys = [
        F.struct(
            F.lit(size).alias("bar_minutes"),
            slot_start("start", size * MINUTE).alias("bar_start"),
        )
        for size in dict.fromkeys(sizes_minutes)
    ]
    return (
        base_bars.select("*", F.inline(F.array(*bar_keys)))
        .groupBy("bar_minutes", "symbol", "bar_start")
        .agg(
            F.min_by("open_price", "start").alias("open_price"),
            F.max("high_price").alias("high_price"),
            F.min("low_price").alias("low_price"),
            F.max_by("close_price", "start").alias("close_price"),
            F.sum("tick_count").alias("tick_count"),
            (F.sum("price_sum") / F.sum("tick_count")).alias("mean_price"),
        )
    )


def forward_fill_minute_prices(
    ticks: DataFrame, max_age: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Forward-fill each symbol's last known price onto a one-minute grid for up to `max_age`."""
    ticks = filter_valid_ticks(ticks)
    first_minute = slot_start(shift("event_time", MINUTE - MICROSECOND), MINUTE)
    quotes = (
        ticks.groupBy("symbol", first_minute.alias("first_minute"))
        .agg(F.max(F.struct(*TICK_ORDER, "price")).alias("quote"))
        .select("symbol", "first_minute", "quote.*")
    )
    # Each symbol now has at most one row per minute, so tick volume cannot skew this window.
    replaced_at = F.lead("first_minute").over(
        Window.partitionBy("symbol").orderBy("first_minute")
    )
    valid_until = F.least(
        shift(replaced_at, -MINUTE),
        shift("event_time", max_age),
        ticks.agg(F.max("event_time")).scalar(),
    )
    minute_grid = F.sequence("first_minute", "valid_until", F.lit(MINUTE))
    return (
        quotes.withColumn("valid_until", valid_until)
        .where(F.col("first_minute") <= F.col("valid_until"))
        .withColumn("grid_time", F.explode(minute_grid))
        .select(
            "symbol",
            "grid_time",
            "price",
            elapsed("event_time", "grid_time").alias("age_seconds"),
        )
    )


def time_weighted_price(
    ticks: DataFrame, max_age: timedelta = timedelta(minutes=5)
) -> DataFrame:
    """Compute the time-weighted average price (TWAP) per symbol and hour.

    Each price is weighted by the time until the next tick, capped at `max_age`.
    """
    start = F.col("event_time")
    end = F.col("_end")
    hour = F.col("hour_start")
    hours = F.sequence(slot_start(start, HOUR), shift(end, -MICROSECOND), F.lit(HOUR))
    weight = F.unix_micros(F.least(end, shift(hour, HOUR))) - F.unix_micros(
        F.greatest(start, hour)
    )
    return (
        tick_series(filter_valid_ticks(ticks).select(*TICK_COLUMNS))
        .following("_next_time", start)
        .to_frame()
        .withColumn("_end", F.least("_next_time", shift(start, max_age)))
        .where(end > start)
        .withColumn("hour_start", F.explode(hours))
        .groupBy("symbol", hour)
        .agg(
            (F.sum(weight) / to_micros(SECOND)).alias("covered_seconds"),
            (F.sum(weight * F.col("price")) / F.sum(weight)).alias("weighted_price"),
        )
    )


def top_movers(
    ticks: DataFrame, interval: timedelta = timedelta(minutes=3), k: int = 5
) -> DataFrame:
    """Return the top `k` gainers and top `k` losers by percent change in each time bucket."""
    change = F.col("pct_change")
    price_changes = (
        filter_positive_ticks(ticks)
        .groupBy(slot_start("event_time", interval).alias("slot_start"), "symbol")
        .agg(((last_price() - first_price()) / first_price() * 100).alias("pct_change"))
        .where(change != 0)
        .withColumn("direction", F.when(change > 0, "up").otherwise("down"))
    )
    # Round so that equal changes tie despite floating-point noise.
    sort_order = [F.round(F.abs(change), 9).desc(), F.asc("symbol")]
    return top_rows_by(
        price_changes, ["slot_start", "direction"], sort_order, k
    ).select("slot_start", "direction", "position", "symbol", change)


def with_log_returns(ticks: DataFrame) -> DataFrame:
    """Return positive-price ticks with the `log_return` since the symbol's previous one, if any."""
    return (
        tick_series(filter_positive_ticks(ticks).select(*TICK_COLUMNS))
        .previous("_price_before", F.col("price"))
        .to_frame()
        .select(
            *TICK_COLUMNS,
            F.log(F.col("price") / F.col("_price_before")).alias("log_return")
        )
    )


def realized_volatility(ticks: DataFrame) -> DataFrame:
    """Compute the root sum of squares of tick-to-tick log returns per symbol and hour."""
    log_return = F.col("log_return")
    return (
        with_log_returns(ticks)
        .where(log_return.isNotNull())
        .groupBy("symbol", slot_start("event_time", HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("return_count"),
            F.sqrt(F.sum(log_return * log_return)).alias("realized_vol"),
            F.max(F.abs(log_return)).alias("max_abs_return"),
        )
    )
