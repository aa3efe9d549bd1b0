"""Approximate statistics from mergeable sketches whose size is independent of the input size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickscope.functions.times import HOUR, MINUTE, elapsed, slot_start
from tickscope.operators.ticks import has_symbol, filter_valid_ticks
from tickscope.series.top import top_rows_by

# 2**14 HyperLogLog registers take 8 kB and give a standard error of 0.8%.
_HLL_PRECISION = 14


def approx_price_quantiles(ticks: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate hourly price quantiles per symbol, which are more robust to spikes than min/max."""
    quantiles = _quantiles(
        F.col("price"), {"p01": 0.01, "p50": 0.5, "p99": 0.99}, rank_error
    )
    return (
        filter_valid_ticks(ticks)
        .groupBy("symbol", slot_start("event_time", HOUR).alias("hour_start"))
        .agg(F.count("*").alias("tick_count"), *quantiles)
    )


def approx_delay_percentiles(ticks: DataFrame, rank_error: float = 0.0001) -> DataFrame:
    """Estimate delivery delay percentiles in seconds per arrival hour, to tune allowed lateness."""
    delay = elapsed("event_time", "received_at")
    quantiles = _quantiles(delay, {"p50": 0.5, "p99": 0.99, "p999": 0.999}, rank_error)
    return (
        ticks.where(F.col("event_time").isNotNull())
        .groupBy(slot_start("received_at", HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("tick_count"),
            *quantiles,
            F.max(delay).alias("max_delay")
        )
    )


def _quantiles(
    value: Column, levels: Mapping[str, float], rank_error: float
) -> list[Column]:
    estimates = F.percentile_approx(value, list(levels.values()), round(1 / rank_error))
    return [estimates[index].alias(name) for index, name in enumerate(levels)]


def minute_summaries(ticks: DataFrame) -> DataFrame:
    """Aggregate valid ticks per minute into a count and a fixed-size HLL sketch of symbols."""
    return (
        filter_valid_ticks(ticks)
        .groupBy(slot_start("event_time", MINUTE).alias("minute_start"))
        .agg(
            F.count("*").alias("tick_count"),
            F.hll_sketch_agg("symbol", _HLL_PRECISION).alias("symbol_sketch"),
        )
    )


def approx_active_symbols(summaries: DataFrame, windows: Sequence[int]) -> DataFrame:
    """Merge `minute_summaries` into trailing-window tick counts and distinct symbol estimates."""
    age = F.col("age")

    def aggregate_window(minutes: int) -> Column:
        merged_sketch = F.hll_union_agg(F.when(age < minutes, F.col("symbol_sketch")))
        return F.struct(
            F.lit(minutes).alias("window_minutes"),
            F.sum(F.when(age < minutes, F.col("tick_count"))).alias("tick_count"),
            F.hll_sketch_estimate(merged_sketch).alias("symbol_estimate"),
        )

    end_minute = F.col("minute_start") + age * F.lit(MINUTE)
    return (
        summaries.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(max(windows) - 1)))
        )
        .groupBy(end_minute.alias("minute_start"))
        .agg(
            F.array(*map(aggregate_window, windows)).alias("windows"),
            F.min(age).alias("age"),
        )
        .where(age == 0)
        .select("minute_start", F.inline("windows"))
    )


def busiest_symbol_counters(
    ticks: DataFrame, previous: DataFrame | None, size: int
) -> DataFrame:
    """Merge ticks into a frequent-items summary with at most `size` + 1 rows per arrival hour.

    This is the mergeable form of the Misra-Gries summary (Agarwal et al., 2012): counts are summed,
    then the count at rank `size` + 1 is subtracted from every counter. `tick_estimate` therefore
    undercounts by at most `hour_ticks / (size + 1)`.
    """
    counters = ticks.where(has_symbol()).select(
        slot_start("received_at", HOUR).alias("hour_start"),
        "symbol",
        F.lit(1).cast("long").alias("tick_estimate"),
    )
    totals = counters.select("hour_start", F.col("tick_estimate").alias("hour_ticks"))
    if previous is not None:
        counters = counters.union(previous.select(*counters.columns))
        totals = totals.union(previous.select(*totals.columns).distinct())

    estimate = F.col("tick_estimate")
    totals = totals.groupBy("hour_start").agg(F.sum("hour_ticks").alias("hour_ticks"))
    merged = counters.groupBy("hour_start", "symbol").agg(
        F.sum(estimate).alias("tick_estimate")
    )
    top_counters = top_rows_by(
        merged, ["hour_start"], [estimate.desc(), F.asc("symbol")], size + 1
    )
    decrement = F.max(F.when(F.col("position") > size, estimate).otherwise(0))
    return (
        top_counters.withColumn(
            "tick_estimate", estimate - decrement.over(Window.partitionBy("hour_start"))
        )
        .drop("position")
        .join(totals, "hour_start")
    )
