"""Backfill the score table from archived messages."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickscope.detector import DEFAULT_DETECTOR, Detector
from tickscope.functions.times import HOUR, MICROSECOND, slot_start
from tickscope.jobs.score_table import SCORE_SCHEMA
from tickscope.operators.messages import MAX_EXPECTED_DELAY, decode_messages
from tickscope.operators.scoring import raw_rolling_scores
from tickscope.sources.scratch import cached, scratch_scope
from tickscope.sources.tables import read_hourly_table, write_hourly_partitions

_MESSAGE_POSITION_COLUMNS = ("partition_id", "log_offset")


def write_decoded_messages(messages: DataFrame, folder: str) -> DataFrame:
    """Decode messages into two new tables in one pass, and return the rows of both.

    Valid ticks go to `<folder>/table=ticks`. Invalid messages go to `<folder>/table=quarantine`
    with their payload and the rejection reason in `status`.
    """
    destination = F.when(_is_ok(), "ticks").otherwise("quarantine")
    decoded = _decode(messages).withColumn("table", destination)
    decoded.write.partitionBy("table").parquet(folder)
    return (
        messages.sparkSession.read.schema(decoded.schema).parquet(folder).drop("table")
    )


def backfill(
    messages: DataFrame,
    table: str,
    quarantine_table: str,
    start: datetime | None = None,
    end: datetime | None = None,
    detector: Detector = DEFAULT_DETECTOR,
) -> DataFrame:
    """Score ticks with an event time in `[start, end)` and return the full table.

    Bounds must be hour-aligned and default to unbounded. Only partitions in the range are
    overwritten. Windows look back before `start`, so the results match a full run. Invalid
    messages that arrived in the range go to `quarantine_table`. For archive input, the scan is
    pruned to the hours around the range plus messages flagged `stray` in other hours.
    """
    for bound in (start, end):
        if bound is not None and bound.timestamp() % HOUR.total_seconds():
            raise ValueError(
                f"hours are replaced whole, so {bound} cannot bound a backfill"
            )
    spark = messages.sparkSession
    is_scoring_input = _is_ok() & _in_range(
        "event_time", start and start - detector.horizon, end
    )
    is_rejected = ~_is_ok() & _in_range("appended_at", start, end)
    if "stray" in messages.columns:
        hour_start = F.timestamp_seconds(
            (F.unix_date("date").cast("long") * 24 + F.col("hour")) * 3600
        )
        scan_start = (
            start and start - detector.horizon - MAX_EXPECTED_DELAY - HOUR + MICROSECOND
        )
        in_scan_range = _in_range(
            hour_start, scan_start, end and end + MAX_EXPECTED_DELAY
        )
        messages = messages.where(in_scan_range | (F.col("stray") == 1))
    decoded = _decode(messages).where(is_scoring_input | is_rejected)
    with scratch_scope(spark), cached(decoded):
        write_hourly_partitions(
            decoded.where(~_is_ok()), "appended_at", quarantine_table
        )
        ticks = decoded.where(_is_ok()).select(
            *_MESSAGE_POSITION_COLUMNS, "symbol", "price", "event_time"
        )
        scores = raw_rolling_scores(ticks, detector).where(
            _in_range("event_time", start, end)
        )
        write_hourly_partitions(scores, "event_time", table)
    return read_hourly_table(
        spark, table, f"partition_id bigint, log_offset bigint, {SCORE_SCHEMA}"
    )


def summarize_by_hour(scores: DataFrame) -> DataFrame:
    """Return the tick count, anomaly count and maximum absolute z-score per symbol and hour."""
    return scores.groupBy(
        "symbol", slot_start("event_time", HOUR).alias("hour_start")
    ).agg(
        F.count("*").alias("tick_count"),
        F.count_if("is_anomaly").alias("anomaly_count"),
        F.max(F.abs("z_score")).alias("max_abs_z"),
    )


def _decode(messages: DataFrame) -> DataFrame:
    """Decode messages, retaining the payload only for invalid ones."""
    decoded = decode_messages(
        messages.select(*_MESSAGE_POSITION_COLUMNS, "appended_at", "payload")
    )
    return decoded.withColumn("payload", F.when(~_is_ok(), F.col("payload")))


def _is_ok() -> Column:
    return F.col("status") == "ok"


def _in_range(
    timestamp: Column | str, start: datetime | None, end: datetime | None
) -> Column:
    timestamp = F.col(timestamp) if isinstance(timestamp, str) else timestamp
    meets_lower_bound = F.lit(True) if start is None else timestamp >= start
    return meets_lower_bound if end is None else meets_lower_bound & (timestamp < end)
