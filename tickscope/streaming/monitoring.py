"""Streaming jobs that monitor and archive the raw feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickscope.functions.times import HOUR, MINUTE, date_and_hour, elapsed, slot_start
from tickscope.operators.messages import (
    decode_messages,
    is_outside_expected_delay,
    payload_text,
)
from tickscope.operators.sketches import busiest_symbol_counters
from tickscope.sources.tables import HOUR_COLUMNS, read_hourly_table
from tickscope.sources.topics import MESSAGE_SCHEMA
from tickscope.streaming.run import Run
from tickscope.streaming.tables import BatchLog, SnapshotTable

# Counters per hour in the heavy-hitters sketch: the estimation error is under 0.25% of the ticks.
HEAVY_HITTER_COUNTERS = 400


def start_debug_stream(
    messages: DataFrame, run: Run, sink: str = "console", **sink_options: str
) -> StreamingQuery:
    """Write messages as unparsed text to any streaming `sink` to inspect raw producer output.

    Read the topic with `read_new` to see only newly arriving messages.
    """
    return run.write(
        payload_text(messages), sink, {"truncate": "false", **sink_options}
    )


def start_archive(messages: DataFrame, run: Run, path: str) -> StreamingQuery:
    """Archive every message byte for byte in a table partitioned by arrival date and hour.

    The few ticks per hour that match `is_outside_expected_delay` go to a separate partition, so a
    backfill can prune the rest.
    """
    decoded = decode_messages(messages)
    with_delay_flag = decoded.select(
        *messages.columns, is_outside_expected_delay().cast("int").alias("stray")
    )
    with_partition_cols = with_delay_flag.withColumns(date_and_hour("appended_at"))
    return run.write(
        with_partition_cols,
        "parquet",
        {"path": path},
        partition_by=[*HOUR_COLUMNS, "stray"],
    )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read archived messages, with the partition columns `date`, `hour` and `stray` for pruning."""
    return read_hourly_table(spark, path, f"{MESSAGE_SCHEMA}, stray int")


def archive_summary(messages: DataFrame) -> DataFrame:
    """Summarize message counts, offsets and payload bytes per partition and arrival hour."""
    hour = slot_start("appended_at", HOUR).alias("hour_start")
    return messages.groupBy("partition_id", hour).agg(
        F.count("*").alias("message_count"),
        F.min("log_offset").alias("first_offset"),
        F.max("log_offset").alias("last_offset"),
        F.zeroifnull(F.sum(F.octet_length("payload"))).alias("payload_bytes"),
        F.count_if(F.col("payload").isNull()).alias("null_payloads"),
    )


def start_feed_health(messages: DataFrame, run: Run, table: BatchLog) -> StreamingQuery:
    """Write each micro-batch's throughput, rejected count and max delay per partition and minute.

    The metrics can be merged across batches, so the job is stateless and tolerates any partition
    lag.
    """
    is_valid = F.col("status") == "ok"
    delay = F.when(is_valid, elapsed("event_time", "appended_at"))
    minute = slot_start("appended_at", MINUTE).alias("minute_start")

    def write_metrics(batch_df: DataFrame, batch_id: int) -> None:
        metrics = batch_df.groupBy("partition_id", minute).agg(
            F.count("*").alias("message_count"),
            F.count_if(~is_valid).alias("rejected_count"),
            F.max(delay).alias("max_delay_seconds"),
        )
        table.write(metrics, batch_id)

    return run.for_each_batch(decode_messages(messages), write_metrics)


def read_feed_health(spark: SparkSession, table: BatchLog) -> DataFrame:
    """Aggregate the metrics written by `start_feed_health` to one row per partition and minute."""
    return (
        table.read(spark)
        .groupBy("partition_id", "minute_start")
        .agg(
            F.sum("message_count").alias("message_count"),
            F.sum("rejected_count").alias("rejected_count"),
            F.max("max_delay_seconds").alias("max_delay_seconds"),
        )
    )


def start_busiest_symbols(
    ticks: DataFrame, run: Run, summary: SnapshotTable
) -> StreamingQuery:
    """Maintain `HEAVY_HITTER_COUNTERS` counters per arrival hour, at any symbol cardinality."""

    def update_sketch(batch_df: DataFrame, batch_id: int) -> None:
        previous = summary.before(batch_df.sparkSession, batch_id)
        summary.write(
            busiest_symbol_counters(batch_df, previous, HEAVY_HITTER_COUNTERS), batch_id
        )

    return run.for_each_batch(ticks.select("symbol", "received_at"), update_sketch)


def read_busiest_symbols(
    spark: SparkSession, summary: SnapshotTable, min_share: float = 0.01
) -> DataFrame:
    """Return every symbol with at least `min_share` of an hour's ticks.

    The result may include false positives just below the threshold.
    """
    threshold = F.col("hour_ticks") * (min_share - 1 / HEAVY_HITTER_COUNTERS)
    return summary.read(spark).where(F.col("tick_estimate") > threshold)
