"""Feed publishing, decoding and data quality queries over `tick_messages` and `ticks`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickscope.jobs import backfill, end_of_day, publish
from tickscope.operators import messages, quality, sketches
from tickscope.operators.ticks import TICK_COLUMNS
from tickscope.plans import sql_parts as sql
from tickscope.plans.inputs import load_table
from tickscope.sources.scratch import scratch_folder
from tickscope.sources.topics import FolderTopic


def publish_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish ticks as serialized messages and return each payload with its decoded fields."""
    topic = FolderTopic(scratch_folder(spark, "topic"))
    ticks = load_table(spark, data_dir, "ticks").select(*TICK_COLUMNS)
    publish.publish_ticks(ticks, topic)
    published = topic.read(spark, headers="tick_id bigint")
    decoded = messages.decode_messages(published, messages.FULL_TIME_RANGE)
    return decoded.select(*TICK_COLUMNS, F.col("payload").cast("string"))


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each raw message into a typed tick, or report why it was quarantined."""
    raw = load_table(spark, data_dir, "tick_messages")
    decoded = backfill.write_decoded_messages(raw, scratch_folder(spark, "decoded"))
    return decoded.select(
        "partition_id", "log_offset", "symbol", "price", "event_time", "status"
    )


DECODE_MESSAGES_SQL = (
    f"WITH {sql.DECODED_MESSAGES} SELECT * EXCLUDE (appended_at) FROM decoded"
)


def backfill_from_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the score table from raw messages and summarize it per symbol and hour."""
    raw = load_table(spark, data_dir, "tick_messages")
    folder = scratch_folder(spark, "backfill")
    return backfill.summarize_by_hour(
        backfill.backfill(raw, f"{folder}/scores", f"{folder}/rejects")
    )


BACKFILL_FROM_MESSAGES_SQL = f"""
WITH {sql.DECODED_MESSAGES}, {sql.rolling_scores_cte("(FROM decoded WHERE status = 'ok')")}
SELECT symbol, {sql.slot("event_time", 3600)} AS hour_start, count(*) AS tick_count,
    count(*) FILTER ({sql.IS_FLAGGED}) AS anomaly_count, max(abs(z)) AS max_abs_z
FROM rolling GROUP BY ALL"""


def messages_to_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily OHLC bars from cleaned messages, with counts of duplicate and rejected ticks."""
    raw = load_table(spark, data_dir, "tick_messages")
    return end_of_day.messages_to_history(raw, scratch_folder(spark, "history"))


MESSAGES_TO_HISTORY_SQL = f"""
WITH {sql.DECODED_MESSAGES},
singles AS (
    SELECT symbol, price, event_time, count(*) AS copies
    FROM decoded WHERE status = 'ok' GROUP BY ALL),
{sql.rolling_scores_cte("(FROM singles WHERE price > 0)")}
SELECT symbol, event_time::DATE AS trade_date, sum(copies - 1)::BIGINT AS duplicate_count,
    count(*) FILTER (NOT kept) AS bad_count, count(*) FILTER (kept) AS kept_count,
    first(price ORDER BY event_time, price) FILTER (kept) AS open_price,
    max(price) FILTER (kept) AS high_price, min(price) FILTER (kept) AS low_price,
    last(price ORDER BY event_time, price) FILTER (kept) AS close_price
FROM (SELECT symbol, price, event_time, copies, NOT {sql.IS_FLAGGED} AS kept FROM rolling
      UNION ALL SELECT *, false FROM singles WHERE price <= 0)
GROUP BY ALL"""


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offset ranges missing from the topic."""
    return messages.offset_gaps(load_table(spark, data_dir, "tick_messages"))


OFFSET_GAPS_SQL = f"""
SELECT partition_id, lag(log_offset) OVER w + 1 AS first_missing, log_offset - 1 AS last_missing,
    log_offset - first_missing AS missing_count,
    {sql.to_utc("lag(appended_at) OVER w")} AS before_at, {sql.to_utc("appended_at")} AS after_at
FROM tick_messages WINDOW w AS (PARTITION BY partition_id ORDER BY log_offset)
QUALIFY missing_count > 0"""


def feed_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null values, invalid values, duplicates and late ticks per symbol."""
    return quality.feed_quality_report(load_table(spark, data_dir, "ticks"))


FEED_QUALITY_REPORT_SQL = """
SELECT coalesce(symbol, '') AS symbol, count(*) AS tick_count,
    count(*) FILTER (price IS NULL) AS null_prices,
    count(*) FILTER (NOT isfinite(price)) AS non_finite_prices,
    count(*) FILTER (isfinite(price) AND price <= 0) AS non_positive_prices,
    count(*) FILTER (event_time IS NULL) AS null_times,
    count(*) - count(DISTINCT (price, event_time)) AS repeat_count,
    count(*) FILTER (epoch_us(received_at) - epoch_us(event_time) > 600000000) AS late_count,
    count(*) FILTER (received_at < event_time) AS early_count
FROM ticks GROUP BY 1"""


def out_of_order_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure out-of-order lag per symbol and count ticks beyond the scoring horizon."""
    return quality.out_of_order_profile(load_table(spark, data_dir, "ticks"))


OUT_OF_ORDER_PROFILE_SQL = f"""
WITH {sql.VALID_TICKS},
lags AS (
    SELECT symbol, greatest(0, max(epoch_us(event_time)) OVER w - epoch_us(event_time)) AS behind
    FROM used
    WINDOW w AS (PARTITION BY symbol ORDER BY batch_no
                 RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT symbol, count(*) AS tick_count, count(*) FILTER (behind > 0) AS out_of_order,
    count(*) FILTER (behind > 300000000) AS beyond_horizon, max(behind) / 1e6 AS max_behind_seconds
FROM lags GROUP BY symbol"""


def stuck_price_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect stale prices: ten or more consecutive ticks at one price over at least a minute."""
    return quality.stuck_price_runs(load_table(spark, data_dir, "ticks"))


STUCK_PRICE_RUNS_SQL = f"""
WITH {sql.VALID_TICKS},
changes AS (SELECT *, price IS DISTINCT FROM lag(price) OVER {sql.TICK_WINDOW_SPEC} AS moved FROM used),
runs AS (SELECT *, sum(moved::INT) OVER {sql.TICK_WINDOW_SPEC} AS run FROM changes)
SELECT symbol, max(tick_id) FILTER (moved) AS first_tick_id, min(event_time) AS start_time,
    max(event_time) AS end_time, price, count(*) AS tick_count
FROM runs GROUP BY symbol, run, price
HAVING tick_count >= 10 AND end_time >= start_time + INTERVAL 60 SECONDS"""


def silent_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find symbols whose ticks have stopped arriving, based on their mean inter-arrival time."""
    return quality.silent_symbols(load_table(spark, data_dir, "ticks"))


SILENT_SYMBOLS_SQL = f"""
WITH {sql.VALID_TICKS}
SELECT symbol, max(received_at) AS last_received_at,
    epoch(last_received_at - min(received_at)) / nullif(count(*) - 1, 0) AS mean_gap_seconds,
    epoch((SELECT max(received_at) FROM used) - last_received_at) AS silent_seconds
FROM used GROUP BY symbol HAVING silent_seconds > 300 AND silent_seconds > 10 * mean_gap_seconds"""


def approx_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of delivery delay per hour."""
    return sketches.approx_delay_percentiles(load_table(spark, data_dir, "ticks"))
