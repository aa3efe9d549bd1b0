"""Event-time aggregations over the tick stream, backed by Spark's state store.

Ticks must arrive in `received_at` order. Late ticks are dropped by an explicit filter, and the
watermark only evicts state that no accepted tick can change. Results are therefore independent of
micro-batch boundaries.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickscope.detector import DEFAULT_DETECTOR
from tickscope.functions.times import MINUTE, SECOND, format_interval
from tickscope.operators.market import bar_columns
from tickscope.operators.scored import DEFAULT_WINDOW
from tickscope.operators.ticks import (
    MAX_LATENESS,
    TICK_COLUMNS,
    is_late,
    filter_valid_ticks,
)
from tickscope.streaming.run import Run
from tickscope.streaming.tables import BatchLog, last_batch_id

BAR_KEYS = ("symbol", "bar_start")
SLIDING_KEYS = ("symbol", "window_start")

_MERGE_BEFORE_SHUFFLE = (
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"
)


def filter_on_time_ticks(
    ticks: DataFrame, max_lateness: timedelta = MAX_LATENESS
) -> DataFrame:
    """Return valid, on-time ticks with a watermark that drops none of them.

    One producer whose clock runs ahead would advance an event-time watermark past ticks that have
    yet to arrive. Spark uses the minimum of multiple watermarks, so a second, empty branch that
    tracks arrival time caps the global watermark.
    """
    delay = format_interval(max_lateness + SECOND)
    accepted = (
        filter_valid_ticks(ticks).where(~is_late(max_lateness)).select(*TICK_COLUMNS)
    )
    arrival_watermark = (
        ticks.select(F.col("received_at").alias("event_time"))
        .dropna()
        .withWatermark("event_time", delay)
        # Filter out every row. A literal false would let the optimizer prune the watermark too.
        .where(F.col("event_time").isNull())
    )
    return accepted.withWatermark("event_time", delay).unionByName(
        arrival_watermark, allowMissingColumns=True
    )


def first_occurrences(
    stream: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Deduplicate by `keys` in update mode, emitting each key only in its first micro-batch.

    Unlike `dropDuplicates`, this partially aggregates duplicates before the shuffle, so a hot key
    does not overload one task. It relies on `current_timestamp` being fixed for each micro-batch.
    """
    return (
        stream.withColumn("_batch_time", F.current_timestamp())
        .groupBy(*keys)
        .agg(
            *aggregates, (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new")
        )
        .where("_is_new")
        .drop("_is_new")
    )


def start_dedup(ticks: DataFrame, run: Run, table: BatchLog) -> StreamingQuery:
    """Deduplicate on-time ticks by symbol, event time and price, and append them to `table`."""
    deduplicated = first_occurrences(
        filter_on_time_ticks(ticks),
        ["symbol", "event_time", "price"],
        F.min("tick_id").alias("tick_id"),
    )
    return run.for_each_batch(deduplicated, table.write, "update")


def start_price_bars(
    ticks: DataFrame, run: Run, table: BatchLog, size: timedelta = MINUTE
) -> StreamingQuery:
    """Write every price bar update. Read current bars with `table.read_latest` by `BAR_KEYS`."""
    bars = (
        filter_on_time_ticks(ticks)
        .groupBy(
            "symbol", F.window("event_time", format_interval(size)).alias("bar_start")
        )
        .agg(*bar_columns())
        .withColumn("bar_start", F.col("bar_start.start"))
    )
    return run.for_each_batch(bars, table.write, "update")


def start_sliding_stats(
    ticks: DataFrame,
    run: Run,
    table: BatchLog,
    length: timedelta = DEFAULT_WINDOW * MINUTE,
    slide: timedelta = MINUTE,
) -> StreamingQuery:
    """Write sliding-window statistics for each symbol, keyed by `SLIDING_KEYS`."""
    window = F.window("event_time", format_interval(length), format_interval(slide))
    stats = (
        filter_on_time_ticks(ticks)
        .groupBy("symbol", window.alias("window_start"))
        .agg(
            F.count("*").alias("tick_count"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            F.avg("price").alias("mean_price"),
            F.stddev_samp("price").alias("std_dev"),
        )
        .withColumn("window_start", F.col("window_start.start"))
    )
    return run.for_each_batch(stats, table.write, "update")


def start_sessions(
    ticks: DataFrame,
    run: Run,
    closed: BatchLog,
    max_gap: timedelta = DEFAULT_DETECTOR.horizon,
) -> StreamingQuery:
    """Sessionize ticks by symbol with an inactivity gap of `max_gap`, and append closed sessions."""
    sessions = (
        filter_on_time_ticks(ticks)
        .groupBy("symbol", F.session_window("event_time", format_interval(max_gap)))
        .agg(
            F.min("event_time").alias("start_time"),
            F.max("event_time").alias("end_time"),
            F.count("*").alias("tick_count"),
        )
        .drop("session_window")
    )
    local_merge_run = replace(
        run, settings={**run.settings, _MERGE_BEFORE_SHUFFLE: "true"}
    )
    return local_merge_run.for_each_batch(sessions, closed.write)


def read_sessions(spark: SparkSession, run: Run, closed: BatchLog) -> DataFrame:
    """Return closed sessions plus those still open in the state store, as of the last batch."""
    batch_id = last_batch_id(spark, closed.path)
    state = (
        spark.read.format("statestore").option("batchId", batch_id).load(run.checkpoint)
    )
    # The state value ends with one aggregation buffer per aggregate, in declaration order.
    buffers = (
        F.col("value")[name] for name in state.schema["value"].dataType.names[-3:]
    )
    open_sessions = state.select("key.symbol", *buffers)
    return closed.read(spark, through_batch=batch_id).union(open_sessions)
