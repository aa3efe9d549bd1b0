"""The live scorer: every tick is scored against its symbol's last five minutes as it arrives.

The state store emits windows only for the symbols in a micro-batch, and they are scored with the
same operators used for historical data. The cost therefore scales with batch size regardless of
the number of idle symbols, and hot symbols are distributed across the cluster.
"""

import time
from dataclasses import dataclass
from datetime import timedelta
from threading import Lock

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickscope.detector import DEFAULT_DETECTOR, Detector, round_statistics
from tickscope.functions.times import shift, time_bucket_index
from tickscope.operators.batches import BATCH_KEYS, EARLIER_BATCH_NO, with_baselines
from tickscope.operators.messages import decode_messages
from tickscope.operators.scored import filter_anomalies
from tickscope.operators.ticks import MAX_LATENESS, TICK_COLUMNS
from tickscope.series.folds import max_of
from tickscope.series.ordered import Series
from tickscope.sources.output_folder import append_scored
from tickscope.sources.scratch import cached, lookup_table
from tickscope.streaming.ledger import Ledger
from tickscope.streaming.run import POLL_INTERVAL, BatchHandler, Run
from tickscope.streaming.tables import BatchLog, SnapshotTable
from tickscope.streaming.window_state import COUNTER_SYMBOL, WindowState, is_counter_row

# An open batch is closed after this many triggers with no new data.
_IDLE_TRIGGERS = 2
_BASELINE = ("average_price", "std_dev")


@dataclass(frozen=True)
class LatenessLimit:
    """Drops ticks more than `delay` behind the max event time of all symbols in previous batches.

    Every micro-batch appends its `dropped_count` per symbol to the `dropped` table.
    """

    dropped: BatchLog
    delay: timedelta = MAX_LATENESS

    def admit(self, state_rows: DataFrame, batch_id: int) -> DataFrame:
        """Filter out late ticks and record how many of them are new.

        The result is not written back to the state store. The state retains the counter rows that
        determine the cutoff for as long as a late tick could enter a window, so the same ticks are
        dropped again in later batches.
        """
        batch_max_times = state_rows.groupBy("batch_no").agg(
            F.max("event_time").alias("_latest")
        )
        previous_max_times = (
            Series.of(batch_max_times, [], ["batch_no"])
            .running("_clock", max_of(F.col("_latest")), strict=True)
            .to_frame()
        )
        joined = state_rows.join(
            lookup_table(previous_max_times.drop("_latest")), "batch_no"
        )
        is_late = (F.col("event_time") < shift("_clock", -self.delay)).eqNullSafe(True)
        late_by_symbol = joined.where(
            is_late & F.col("is_new") & ~is_counter_row()
        ).groupBy("symbol")
        self.dropped.write(
            late_by_symbol.agg(F.count("*").alias("dropped_count")), batch_id
        )
        return joined.where(~is_late | is_counter_row()).drop("_clock")


def csv_sink(folder: str) -> BatchHandler:
    """Return a sink that appends scored ticks to a flat CSV folder, exactly once per delivery."""
    return lambda scored, delivery_id: append_scored(scored, folder, delivery_id)


def routing_sink(main_sink: BatchHandler, anomaly_sink: BatchHandler) -> BatchHandler:
    """Return a sink that writes all ticks to `main_sink` and anomalies to `anomaly_sink` too."""

    def write(scored: DataFrame, delivery_id: int) -> None:
        with cached(scored):
            main_sink(scored, delivery_id)
            anomaly_sink(filter_anomalies(scored), delivery_id)

    return write


class LiveScorer:
    """Scores a stream of ticks as `score_batches` does, and writes the scored ticks to `sink`.

    A `batch_no` column divides the stream into arrival batches; without one, each micro-batch is
    a batch. With `hold_open_batch`, the latest batch may continue in the next micro-batch, so its
    ticks are buffered until a later batch begins, the stream goes idle or a bounded run ends.

    By default, ticks are scored regardless of lateness and idle symbols never expire. With a
    `lateness` limit, a symbol's state is evicted once no accepted tick can need its window.

    The sink receives increasing delivery ids, and the last delivery is replayed after a crash.
    """

    def __init__(
        self,
        ticks: DataFrame,
        run: Run,
        sink: BatchHandler,
        detector: Detector = DEFAULT_DETECTOR,
        lateness: LatenessLimit | None = None,
        ledger: Ledger | None = None,
        hold_open_batch: bool = False,
    ) -> None:
        self._spark = ticks.sparkSession
        self._trigger = run.trigger
        self._sink = sink
        self._detector = detector
        self._lateness = lateness
        self._ledger = ledger
        state_ttl = lateness and lateness.delay + detector.horizon
        self._state = WindowState(
            self._spark, run.checkpoint, detector.horizon, state_ttl
        )
        # Micro-batch n uses delivery id 2n, and closing its open batch uses delivery id 2n + 1.
        self._held = (
            SnapshotTable(f"{run.checkpoint}/held") if hold_open_batch else None
        )
        self._lock = Lock()
        self._active_at = time.monotonic()
        self._delivered = self._held.newest(self._spark) if self._held else None
        if self._delivered is not None and self._delivered % 2:
            self._deliver(
                self._held.version(self._spark, self._delivered - 1), self._delivered
            )

        if "batch_no" not in ticks.columns:
            ticks = ticks.withColumn("batch_no", F.unix_millis(F.current_timestamp()))
        self.query = run.for_each_batch(self._state.advance(ticks), self._handle)

    def awaitTermination(self) -> None:
        """Wait for the query to terminate, closing the open batch whenever the stream is idle."""
        if self._trigger is None:
            self.query.awaitTermination()
            self.close_batch()
            return
        trigger_seconds = self._trigger.total_seconds()
        while not self.query.awaitTermination(max(round(trigger_seconds), 1)):
            # Until the first trigger completes, a micro-batch may still need to be replayed.
            if (
                self.query.lastProgress is not None
                and not self.query.status["isDataAvailable"]
            ):
                self.close_batch(
                    if_idle_for=_IDLE_TRIGGERS
                    * max(trigger_seconds, POLL_INTERVAL.seconds)
                )

    def close_batch(self, if_idle_for: float = 0.0) -> None:
        """Flush buffered ticks, unless a micro-batch ended less than `if_idle_for` seconds ago."""
        with self._lock:
            is_idle = time.monotonic() - self._active_at >= if_idle_for
            if is_idle and self._delivered is not None and self._delivered % 2 == 0:
                # Write the empty snapshot first so that a restart completes the delivery.
                buffered = self._held.version(self._spark, self._delivered)
                self._delivered += 1
                self._held.write(buffered.limit(0), self._delivered)
                self._deliver(buffered, self._delivered)

    def _handle(self, state_rows: DataFrame, batch_id: int) -> None:
        with self._lock, cached(state_rows):
            row_count, may_need_lanes, min_batch_no, max_batch_no = state_rows.agg(
                F.count("*"),
                F.bool_or("may_need_lanes"),
                *(
                    agg_fn(F.when(F.col("is_new"), F.col("batch_no")))
                    for agg_fn in (F.min, F.max)
                ),
            ).first()
            if may_need_lanes:
                self._state.note_lanes(state_rows)
            accepted = (
                self._lateness.admit(state_rows, batch_id)
                if self._lateness
                else state_rows
            )
            df = self._with_baselines(accepted, row_count)
            if self._held is None:
                self._deliver(df, batch_id)
            else:
                with cached(df):
                    self._deliver_closed(df, min_batch_no, max_batch_no, 2 * batch_id)
            self._active_at = time.monotonic()

    def _with_baselines(self, state_rows: DataFrame, max_rows: int) -> DataFrame:
        """Return new ticks with their baselines, plus per-batch counters if metrics are logged."""
        batch_no = F.when(F.col("is_new"), F.col("batch_no")).otherwise(
            EARLIER_BATCH_NO
        )
        ticks = state_rows.select(*TICK_COLUMNS, batch_no.alias("batch_no"))
        df = with_baselines(ticks, self._detector.horizon, at_most=max_rows)
        if self._ledger is not None:
            message_counts = ticks.where(is_counter_row()).select(
                *BATCH_KEYS, F.col("tick_id").alias("messages")
            )
            for counter_rows in (_window_size_deltas(df), message_counts):
                df = df.unionByName(counter_rows, allowMissingColumns=True)
        return df.where(F.col("batch_no") > EARLIER_BATCH_NO).drop(
            "newest_time", "window_count"
        )

    def _deliver_closed(
        self,
        df: DataFrame,
        min_batch_no: int | None,
        max_batch_no: int | None,
        delivery_id: int,
    ) -> None:
        """Deliver the buffered and new rows of closed batches, and buffer the latest batch."""
        spark, buffered_batch_no = df.sparkSession, None
        if delivery_id and not self._held.has(spark, delivery_id - 1):
            buffered = self._held.version(spark, delivery_id - 2, df.schema)
            buffered_batch_no = (buffered.select("batch_no").first() or [None])[0]
            if (
                None not in (buffered_batch_no, min_batch_no)
                and min_batch_no <= buffered_batch_no
            ):
                buffered = _with_newer_baselines(
                    buffered, df.where(F.col("batch_no") == buffered_batch_no)
                )
            df = df.unionByName(buffered)
        is_open = F.col("batch_no") == F.greatest(
            F.lit(max_batch_no), F.lit(buffered_batch_no)
        )
        # Write the buffer first so that a restart never repeats a delivery older than the last.
        self._held.write(df.where(is_open), delivery_id)
        self._deliver(df.where(~is_open), delivery_id)
        self._delivered = delivery_id

    def _deliver(self, df: DataFrame, delivery_id: int) -> None:
        scored = round_statistics(self._detector.score(df))
        self._sink(
            scored.where(~is_counter_row()).drop("messages", "window_change"),
            delivery_id,
        )
        if self._ledger is not None:
            self._ledger.record(scored, delivery_id)


def start_message_scorer(
    messages: DataFrame,
    run: Run,
    folder: str,
    *,
    anomaly_folder: str | None = None,
    detector: Detector = DEFAULT_DETECTOR,
    lateness: LatenessLimit | None = None,
    ledger: Ledger | None = None,
) -> LiveScorer:
    """Start the main job: decode and score a topic's messages and append all ticks to a CSV folder.

    Batches are two-second buckets of broker append time, so a backlog is scored as it would have
    been live. Invalid messages are skipped. Anomalies are also written to `anomaly_folder`, if set.
    """
    sink = csv_sink(folder)
    if anomaly_folder is not None:
        sink = routing_sink(sink, csv_sink(anomaly_folder))
    batch_no = time_bucket_index("appended_at", POLL_INTERVAL).alias("batch_no")
    ticks = decode_messages(messages).select("symbol", "price", "event_time", batch_no)
    return LiveScorer(
        ticks, run, sink, detector, lateness, ledger, hold_open_batch=True
    )


def start_baselines(
    ticks: DataFrame, run: Run, horizon: timedelta = DEFAULT_DETECTOR.horizon
) -> StreamingQuery:
    """Maintain each symbol's current window in the checkpoint without scoring any ticks."""
    state = WindowState(ticks.sparkSession, run.checkpoint, horizon)
    state_rows = state.advance(ticks.withColumn("batch_no", F.lit(0)))
    return run.for_each_batch(
        state_rows, lambda batch_df, _: state.note_lanes(batch_df)
    )


def read_baselines(
    spark: SparkSession, run: Run, horizon: timedelta = DEFAULT_DETECTOR.horizon
) -> DataFrame:
    """Return the size, time range, mean and population stddev of each symbol's checkpointed window."""
    return (
        WindowState(spark, run.checkpoint, horizon)
        .read()
        .groupBy("symbol")
        .agg(
            F.count("*").alias("tick_count"),
            F.min("event_time").alias("oldest_time"),
            F.max("event_time").alias("newest_time"),
            F.avg("price").alias("mean_price"),
            F.stddev_pop("price").alias("std_dev"),
        )
    )


def _window_size_deltas(df: DataFrame) -> DataFrame:
    """Return one counter row per batch with the net change in tick count across all windows."""
    window_size = F.col("window_count")
    # Even a hot symbol has only one row per batch here.
    previous_size = F.lag(window_size, default=0).over(
        Window.partitionBy("symbol").orderBy("batch_no")
    )
    deltas = (
        df.select(*BATCH_KEYS, window_size)
        .distinct()
        .withColumn("change", window_size - previous_size)
    )
    by_batch = deltas.groupBy(F.lit(COUNTER_SYMBOL).alias("symbol"), "batch_no")
    return by_batch.agg(F.sum("change").alias("window_change"))


def _with_newer_baselines(buffered: DataFrame, new_ticks: DataFrame) -> DataFrame:
    """Update buffered ticks with the baseline of newer ticks in the same symbol and batch, if any."""
    baseline = F.first(F.struct(*_BASELINE)).alias("_newer")
    joined = buffered.join(
        lookup_table(new_ticks.groupBy("symbol").agg(baseline)), "symbol", "left"
    )
    updated_cols = {name: F.coalesce(f"_newer.{name}", name) for name in _BASELINE}
    return joined.withColumns(updated_cols).drop("_newer")
