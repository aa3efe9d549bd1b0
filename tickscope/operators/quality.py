"""Data quality checks for feed issues that the detector misses or silently works around."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickscope.detector import DEFAULT_DETECTOR
from tickscope.functions.numbers import is_finite
from tickscope.functions.times import MINUTE, elapsed, shift
from tickscope.operators.ticks import (
    MAX_LATENESS,
    TICK_COLUMNS,
    TICK_ORDER,
    is_late,
    tick_series,
    filter_valid_ticks,
)
from tickscope.series.folds import max_of
from tickscope.series.ordered import Series


def feed_quality_report(
    ticks: DataFrame, max_lateness: timedelta = MAX_LATENESS
) -> DataFrame:
    """Count each symbol's null values, invalid prices, and duplicate, late and early ticks.

    Ticks without a symbol are counted under the empty string. A duplicate has the same price and
    event time as another tick of that symbol.
    """
    price = F.col("price")
    symbol = F.coalesce("symbol", F.lit("")).alias("symbol")
    quote_counts = ticks.groupBy(symbol, price, "event_time").agg(
        F.count("*").alias("copies"),
        F.count_if(is_late(max_lateness)).alias("late"),
        F.count_if(F.col("received_at") < F.col("event_time")).alias("early"),
    )

    def count_ticks_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("copies")).otherwise(0))

    return quote_counts.groupBy("symbol").agg(
        F.sum("copies").alias("tick_count"),
        count_ticks_if(price.isNull()).alias("null_prices"),
        count_ticks_if(~is_finite(price)).alias("non_finite_prices"),
        count_ticks_if(is_finite(price) & (price <= 0)).alias("non_positive_prices"),
        count_ticks_if(F.col("event_time").isNull()).alias("null_times"),
        (F.sum("copies") - F.count("*")).alias("repeat_count"),
        F.sum("late").alias("late_count"),
        F.sum("early").alias("early_count"),
    )


def out_of_order_profile(
    ticks: DataFrame, horizon: timedelta = DEFAULT_DETECTOR.horizon
) -> DataFrame:
    """Measure how far each symbol's ticks lag behind its latest event time from earlier batches.

    Ticks `beyond_horizon` are scored by the live scorer but never included in a baseline.
    """
    arrivals = filter_valid_ticks(ticks).select("symbol", "batch_no", "event_time")
    prior_max_time = F.col("_newest")
    lag_seconds = F.greatest(elapsed("event_time", prior_max_time), F.lit(0.0))
    return (
        Series.of(arrivals, ["symbol"], ["batch_no"])
        .running("_newest", max_of(F.col("event_time")), strict=True)
        .to_frame()
        .groupBy("symbol")
        .agg(
            F.count("*").alias("tick_count"),
            F.count_if(prior_max_time > F.col("event_time")).alias("out_of_order"),
            F.count_if(prior_max_time > shift("event_time", horizon)).alias(
                "beyond_horizon"
            ),
            F.max(lag_seconds).alias("max_behind_seconds"),
        )
    )


def stuck_price_runs(
    ticks: DataFrame, min_ticks: int = 10, min_duration: timedelta = MINUTE
) -> DataFrame:
    """Find long runs of consecutive ticks with an unchanged price.

    The detector's minimum volatility threshold masks these stale feeds.
    """
    if min_ticks < 2:
        raise ValueError(f"a run has at least two ticks, got min_ticks={min_ticks}")
    is_run_start = ~F.col("price").eqNullSafe(F.col("_price_before"))
    runs = (
        tick_series(filter_valid_ticks(ticks).select(*TICK_COLUMNS))
        .previous("_price_before", F.col("price"))
        .running("_first", max_of(F.when(is_run_start, F.struct(*TICK_ORDER))))
        .to_frame()
    )
    # Most runs contain a single tick, so aggregate only the ticks that continue a run.
    return (
        runs.where(~is_run_start)
        .groupBy(
            "symbol",
            F.col("_first.tick_id").alias("first_tick_id"),
            F.col("_first.event_time").alias("start_time"),
        )
        .agg(
            F.max("event_time").alias("end_time"),
            F.max("price").alias("price"),
            (F.count("*") + 1).alias("tick_count"),
        )
        .where(F.col("tick_count") >= min_ticks)
        .where(F.col("end_time") >= shift("start_time", min_duration))
    )


def silent_symbols(
    ticks: DataFrame,
    min_silence: timedelta = DEFAULT_DETECTOR.horizon,
    min_gaps: float = 10.0,
) -> DataFrame:
    """Find symbols whose ticks have stopped. The scorer retains their stale baselines indefinitely.

    A symbol is silent if its last arrival trails the feed's latest by more than both `min_silence`
    and `min_gaps` times its mean inter-arrival time. The second condition avoids false positives
    for thinly traded symbols.
    """
    ticks = filter_valid_ticks(ticks)
    last_seen = F.col("last_received_at")
    silent_seconds = F.col("silent_seconds")
    mean_gap = F.try_divide(
        elapsed(F.min("received_at"), F.max("received_at")), F.count("*") - 1
    )
    return (
        ticks.groupBy("symbol")
        .agg(
            F.max("received_at").alias("last_received_at"),
            mean_gap.alias("mean_gap_seconds"),
        )
        .withColumn(
            "silent_seconds",
            elapsed(last_seen, ticks.agg(F.max("received_at")).scalar()),
        )
        .where(silent_seconds > min_silence.total_seconds())
        .where(silent_seconds > F.col("mean_gap_seconds") * min_gaps)
    )
