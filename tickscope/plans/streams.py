"""Query plans that run the streaming jobs on recorded tables.

Each query replays a table through its job, stopping the job and restarting it from its checkpoint
mid-replay, and returns the job's final persisted output.
"""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickscope.detector import SCORED_COLUMNS
from tickscope.functions.times import time_bucket_index
from tickscope.operators.scored import clean_scored
from tickscope.operators.ticks import TICK_COLUMNS
from tickscope.plans import sql_parts as sql
from tickscope.plans.inputs import load_table
from tickscope.sources.output_folder import read_scored
from tickscope.sources.scratch import scratch_folder
from tickscope.sources.topics import FolderTopic
from tickscope.streaming import dashboard, monitoring, scorer, windows
from tickscope.streaming.ledger import Ledger
from tickscope.streaming.replay import StartJob, replay, replay_increments
from tickscope.streaming.run import POLL_INTERVAL, Run
from tickscope.streaming.tables import BatchLog, SnapshotTable

# Default (start, end) of the outage simulated by `resume_after_outage`.
OUTAGE = (
    datetime(2025, 3, 4, 0, 0, tzinfo=UTC),
    datetime(2025, 3, 4, 0, 20, tzinfo=UTC),
)


def _replay_batches(spark: SparkSession, data_dir: str, start_job: StartJob) -> Run:
    ticks = load_table(spark, data_dir, "ticks").select(*TICK_COLUMNS, "batch_no")
    return replay(ticks, F.col("batch_no"), start_job)


def _replay_ticks(spark: SparkSession, data_dir: str, start_job: StartJob) -> Run:
    ticks = load_table(spark, data_dir, "ticks").select(*TICK_COLUMNS, "received_at")
    return replay(ticks, F.unix_micros("received_at"), start_job)


def _replay_messages(spark: SparkSession, data_dir: str, start_job: StartJob) -> Run:
    messages = load_table(spark, data_dir, "tick_messages")
    return replay(messages, time_bucket_index("appended_at", POLL_INTERVAL), start_job)


def _replay_scored(spark: SparkSession, data_dir: str, start_job: StartJob) -> Run:
    """Replay the scored rows in hash order, since the archive does not record arrival order."""
    rows = load_table(spark, data_dir, "scored_rows")
    return replay(
        rows,
        F.hash(*rows.columns),
        lambda df, config: start_job(clean_scored(df), config),
    )


def score_message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job: decode messages, score them on arrival and append them to a CSV sink."""
    output_dir = scratch_folder(spark, "scored")
    _replay_messages(
        spark, data_dir, partial(scorer.start_message_scorer, folder=output_dir)
    )
    return read_scored(spark, output_dir)


SCORE_MESSAGE_STREAM_SQL = f"""
WITH {sql.DECODED_MESSAGES},
polled AS (SELECT *, {sql.slot("appended_at", 2)} AS batch_no FROM decoded WHERE status = 'ok'),
{sql.batch_scores_ctes("polled")}
SELECT {sql.ROUNDED_SCORES} FROM batched"""


def scorer_commit_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main job's batch metrics: messages, committed ticks, anomalies and state size."""
    output_dir = scratch_folder(spark, "scored")
    metrics_dir = scratch_folder(spark, "ledger")
    metrics_log = Ledger(BatchLog(metrics_dir))
    job = partial(scorer.start_message_scorer, folder=output_dir, ledger=metrics_log)
    _replay_messages(spark, data_dir, job)
    return metrics_log.read(spark)


SCORER_COMMIT_LEDGER_SQL = f"""
WITH {sql.DECODED_MESSAGES},
slotted AS (SELECT *, {sql.slot("appended_at", 2)} AS batch_no FROM decoded),
polled AS (FROM slotted WHERE status = 'ok'),
{sql.batch_scores_ctes("polled")},
flags AS (SELECT batch_no, count(*) AS flagged FROM batched WHERE {sql.IS_FLAGGED} GROUP BY ALL),
growth AS (
    SELECT batch_no, count(*) AS symbols, sum(change) AS change
    FROM (SELECT *, n - lag(n, 1, 0) OVER (PARTITION BY symbol ORDER BY batch_no) AS change
          FROM baselines)
    GROUP BY batch_no)
SELECT batch_no AS batch_start, message_count, committed_count,
    coalesce(symbols, 0) AS symbols_touched, coalesce(flagged, 0) AS anomaly_count,
    coalesce(sum(change) OVER (ORDER BY batch_no), 0)::BIGINT AS retained_count
FROM (SELECT batch_no, count(*) AS message_count, count(*) FILTER (status = 'ok') AS committed_count
      FROM slotted GROUP BY batch_no)
LEFT JOIN flags USING (batch_no) LEFT JOIN growth USING (batch_no)"""


def score_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the stored ticks as a stream and append them to a CSV sink."""
    output_dir = scratch_folder(spark, "scored")
    _replay_batches(
        spark, data_dir, partial(scorer.LiveScorer, sink=scorer.csv_sink(output_dir))
    )
    return read_scored(spark, output_dir)


SCORE_STREAM_SQL = f"""
WITH {sql.VALID_TICKS}, {sql.batch_scores_ctes("used")} SELECT {sql.ROUNDED_SCORES} FROM batched"""


def resume_after_outage(
    spark: SparkSession, data_dir: str, outage: tuple[datetime, datetime] = OUTAGE
) -> DataFrame:
    """Simulate a scorer outage (20 minutes by default) and score the backlog as one batch."""
    (stopped_at, resumed_at), received_at = outage, F.col("received_at")
    is_backlog = (received_at >= stopped_at) & (received_at < resumed_at)
    polled_at = F.when(is_backlog, stopped_at).otherwise(received_at)
    ticks = load_table(spark, data_dir, "ticks")
    scored_log = BatchLog(scratch_folder(spark, "scored"))
    replay_increments(
        ticks.withColumn("batch_no", time_bucket_index(polled_at, POLL_INTERVAL)),
        (received_at >= stopped_at).cast("int"),
        2,
        partial(scorer.LiveScorer, sink=scored_log.write),
    )
    return scored_log.read(spark).select("tick_id", *SCORED_COLUMNS)


RESUME_AFTER_OUTAGE_SQL = f"""
WITH {sql.VALID_TICKS},
polled AS (
    SELECT * REPLACE (
        if(received_at >= '{OUTAGE[0]:%F %T}' AND received_at < '{OUTAGE[1]:%F %T}',
           TIMESTAMP '{OUTAGE[0]:%F %T}', {sql.slot("received_at", 2)}) AS batch_no)
    FROM used),
{sql.batch_scores_ctes("polled")}
SELECT tick_id, {sql.ROUNDED_SCORES} FROM batched"""


def route_anomalies_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the anomalies that the scorer routes to a separate sink alongside its full output."""
    scored_log, anomaly_log = (
        BatchLog(scratch_folder(spark, name)) for name in ("scored", "flagged")
    )
    sink = scorer.routing_sink(scored_log.write, anomaly_log.write)
    _replay_batches(spark, data_dir, partial(scorer.LiveScorer, sink=sink))
    return anomaly_log.read(spark).select("tick_id", *SCORED_COLUMNS)


ROUTE_ANOMALIES_STREAM_SQL = f"""
WITH {sql.VALID_TICKS}, {sql.batch_scores_ctes("used")}
SELECT tick_id, {sql.ROUNDED_SCORES} FROM batched WHERE {sql.IS_FLAGGED}"""


def stream_drop_late(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the stream, dropping ticks that exceed the ten-minute allowed lateness."""
    scored_log, dropped_log = (
        BatchLog(scratch_folder(spark, name)) for name in ("scored", "dropped")
    )
    job = partial(
        scorer.LiveScorer,
        sink=scored_log.write,
        lateness=scorer.LatenessLimit(dropped_log),
    )
    _replay_batches(spark, data_dir, job)
    return scored_log.read(spark).select("tick_id", *SCORED_COLUMNS)


STREAM_DROP_LATE_SQL = f"""
WITH {sql.VALID_TICKS},
accepted AS (
    FROM used
    QUALIFY coalesce(event_time + INTERVAL 10 MINUTES >= max(event_time) OVER (
        ORDER BY batch_no RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)),
{sql.batch_scores_ctes("accepted")}
SELECT tick_id, {sql.ROUNDED_SCORES} FROM batched"""


def stream_retained_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's five-minute baseline state at the end of the stream."""
    return scorer.read_baselines(
        spark, _replay_batches(spark, data_dir, scorer.start_baselines)
    )


STREAM_RETAINED_HISTORY_SQL = f"""
WITH {sql.VALID_TICKS}
SELECT symbol, count(*) AS tick_count, min(event_time) AS oldest_time,
    max(event_time) AS newest_time, avg(price) AS mean_price, stddev_pop(price) AS std_dev
FROM (FROM used
      QUALIFY event_time >= max(event_time) OVER (PARTITION BY symbol) - INTERVAL 300 SECONDS)
GROUP BY symbol"""


def stream_latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each symbol's latest price from the stream into a snapshot table."""
    table = SnapshotTable(scratch_folder(spark, "prices"))
    _replay_batches(
        spark, data_dir, partial(dashboard.start_latest_prices, table=table)
    )
    return table.read(spark)


STREAM_LATEST_PRICES_SQL = f"""
WITH {sql.VALID_TICKS}
SELECT symbol, last(tick_id ORDER BY event_time, tick_id) AS tick_id, {sql.LAST_PRICE} AS price,
    max(event_time) AS event_time, count(*) AS tick_count,
    min(price) AS low_price, max(price) AS high_price
FROM used GROUP BY symbol"""


def stream_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the stream into one-minute OHLC bars, accepting ticks up to ten minutes late."""
    table = BatchLog(scratch_folder(spark, "bars"))
    _replay_ticks(spark, data_dir, partial(windows.start_price_bars, table=table))
    return table.read_latest(spark, windows.BAR_KEYS)


STREAM_PRICE_BARS_SQL = f"""
WITH {sql.ON_TIME_TICKS}
SELECT symbol, {sql.slot("event_time", 60)} AS bar_start, {sql.FIRST_PRICE} AS open_price,
    max(price) AS high_price, min(price) AS low_price, {sql.LAST_PRICE} AS close_price,
    count(*) AS tick_count
FROM timely GROUP BY ALL"""


def stream_dedup_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream's on-time ticks, dropping redeliveries."""
    table = BatchLog(scratch_folder(spark, "distinct"))
    _replay_ticks(spark, data_dir, partial(windows.start_dedup, table=table))
    return table.read(spark)


def stream_sliding_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-symbol statistics over three-minute windows that slide every minute."""
    table = BatchLog(scratch_folder(spark, "sliding"))
    _replay_ticks(spark, data_dir, partial(windows.start_sliding_stats, table=table))
    return table.read_latest(spark, windows.SLIDING_KEYS)


STREAM_SLIDING_STATS_SQL = f"""
WITH {sql.ON_TIME_TICKS}
SELECT symbol, window_start, count(*) AS tick_count, min(price) AS min_price,
    max(price) AS max_price, avg(price) AS mean_price, stddev_samp(price) AS std_dev
FROM (SELECT *, {sql.slot("event_time", 60)} - to_minutes(unnest([0, 1, 2])) AS window_start
      FROM timely)
GROUP BY ALL"""


def stream_activity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each symbol's ticks, splitting on gaps long enough to expire its baseline."""
    closed_sessions = BatchLog(scratch_folder(spark, "sessions"))
    config = _replay_ticks(
        spark, data_dir, partial(windows.start_sessions, closed=closed_sessions)
    )
    return windows.read_sessions(spark, config, closed_sessions)


STREAM_ACTIVITY_SESSIONS_SQL = f"""
WITH {sql.ON_TIME_TICKS}, {sql.sessions_cte("timely")}
SELECT symbol, min(event_time) AS start_time, max(event_time) AS end_time, count(*) AS tick_count
FROM sessions GROUP BY symbol, session_no"""


def approx_busiest_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters (symbols with about 1% or more of an hour's ticks) in bounded memory."""
    summary = SnapshotTable(scratch_folder(spark, "busiest"))
    _replay_ticks(
        spark, data_dir, partial(monitoring.start_busiest_symbols, summary=summary)
    )
    return monitoring.read_busiest_symbols(spark, summary)


def tap_raw_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's raw text, read by a debug stream that subscribed before it arrived."""
    base_dir = scratch_folder(spark, "tap")
    topic = FolderTopic(f"{base_dir}/topic")
    config = Run(f"{base_dir}/checkpoint", trigger=None)
    new_messages = topic.read_new(spark, config.checkpoint)
    topic.publish(load_table(spark, data_dir, "tick_messages"))
    monitoring.start_debug_stream(
        new_messages, config, "parquet", path=f"{base_dir}/text"
    ).awaitTermination()
    return spark.read.parquet(f"{base_dir}/text")


def archive_topic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the raw topic to a durable archive and return a summary of its contents."""
    archive_dir = scratch_folder(spark, "archive")
    _replay_messages(
        spark, data_dir, partial(monitoring.start_archive, path=archive_dir)
    )
    return monitoring.archive_summary(monitoring.read_archive(spark, archive_dir))


ARCHIVE_TOPIC_STREAM_SQL = f"""
SELECT partition_id, {sql.slot(sql.to_utc("appended_at"), 3600)} AS hour_start,
    count(*) AS message_count, min(log_offset) AS first_offset, max(log_offset) AS last_offset,
    coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes,
    count(*) FILTER (payload IS NULL) AS null_payloads
FROM tick_messages GROUP BY ALL"""


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report throughput, rejected messages and latency per partition and minute."""
    table = BatchLog(scratch_folder(spark, "health"))
    _replay_messages(
        spark, data_dir, partial(monitoring.start_feed_health, table=table)
    )
    return monitoring.read_feed_health(spark, table)


STREAM_FEED_HEALTH_SQL = f"""
WITH {sql.DECODED_MESSAGES}
SELECT partition_id, {sql.slot("appended_at", 60)} AS minute_start, count(*) AS message_count,
    count(*) FILTER (status <> 'ok') AS rejected_count,
    max(epoch_us(appended_at) - epoch_us(event_time)) FILTER (status = 'ok') / 1e6
        AS max_delay_seconds
FROM decoded GROUP BY ALL"""


def stream_headline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the headline KPIs as scored rows arrive."""
    kpi_table = SnapshotTable(scratch_folder(spark, "headline"))
    _replay_scored(spark, data_dir, partial(dashboard.start_kpis, figures=kpi_table))
    return kpi_table.read(spark)


STREAM_HEADLINE_KPIS_SQL = f"WITH {sql.SCORED_ROWS} {sql.HEADLINE_KPIS}"


def stream_watchlist_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts sent to users for new anomalies in their watchlist symbols."""
    watchlists = load_table(spark, data_dir, "watchlists")
    alerts_dir = scratch_folder(spark, "notices")
    job = partial(
        dashboard.start_watchlist_alerts, watchlists=watchlists, table=alerts_dir
    )
    _replay_scored(spark, data_dir, job)
    return dashboard.read_watchlist_alerts(spark, alerts_dir)


STREAM_WATCHLIST_ALERTS_SQL = f"""
WITH {sql.SCORED_ROWS}
SELECT watchlist_id, symbol, {sql.slot("event_time", 60)} AS minute_start,
    min(event_time) AS first_time
FROM scored JOIN (SELECT *, unnest(wanted) AS symbol FROM watchlists) USING (symbol)
WHERE is_anomaly AND (viewed_at IS NULL OR event_time > {sql.to_utc("viewed_at")})
GROUP BY ALL"""
