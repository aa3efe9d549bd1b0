"""Query plans for the dashboard reports on the `scored_rows` archive."""

from pyspark.sql import DataFrame, SparkSession

from tickscope.operators import alerts, reports, scored
from tickscope.plans import sql_parts as sql
from tickscope.plans.inputs import load_scored, load_table


def clean_scored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the archive into typed columns and add elapsed minutes and an event-time rank."""
    cleaned_df = scored.clean_scored(load_table(spark, data_dir, "scored_rows"))
    return scored.with_time_rank(scored.with_minutes_elapsed(cleaned_df))


CLEAN_SCORED_ROWS_SQL = f"""
WITH {sql.TYPED_ROWS}
SELECT *, {sql.MINUTES_ELAPSED} AS minutes_elapsed, rank() OVER (ORDER BY event_time) AS time_rank
FROM typed"""


def recent_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last three minutes in time order, with minutes elapsed since the archive start."""
    scored_df = scored.with_minutes_elapsed(load_scored(spark, data_dir))
    return scored.sort_by_time(scored.recent_window(scored_df))


RECENT_WINDOW_SQL = f"""
WITH {sql.SCORED_ROWS}
SELECT * EXCLUDE (age_us), {sql.MINUTES_ELAPSED} AS minutes_elapsed
FROM scored QUALIFY age_us <= 180000000 ORDER BY event_time, symbol, price NULLS FIRST"""


def stored_flag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find archived rows whose anomaly flag contradicts their mean and standard deviation."""
    return scored.stored_flag_audit(load_table(spark, data_dir, "scored_rows"))


STORED_FLAG_AUDIT_SQL = f"""
SELECT symbol, time_text, price, z AS recomputed_z,
    coalesce(lower(is_anomaly) = 'true', false) AS stored_flag, {sql.IS_FLAGGED} AS expected_flag
FROM (SELECT *, average_price AS mean, std_dev AS sd, {sql.Z_SCORE} AS z FROM scored_rows)
WHERE isfinite(price) AND isfinite(mean) AND isfinite(sd) AND stored_flag <> expected_flag"""


def headline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the headline KPIs for each dashboard time window."""
    return reports.kpis(load_scored(spark, data_dir))


HEADLINE_KPIS_SQL = f"""
WITH {sql.SCORED_ROWS}
SELECT window_minutes, total_records, active_stocks,
    (SELECT coalesce(avg(price), 0) FROM scored WHERE {sql.IS_RECENT}) AS avg_price, anomaly_count
FROM (SELECT *, unnest([1, 3, 5, 10, 15, 30]) AS window_minutes FROM ({sql.HEADLINE_KPIS}))"""


def active_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the symbols a user can select in each time window, in sorted order."""
    return reports.active_symbols(load_scored(spark, data_dir))


ACTIVE_SYMBOLS_SQL = f"""
WITH {sql.SCORED_ROWS}, {sql.DASHBOARD_WINDOWS}
SELECT *, row_number() OVER (PARTITION BY window_minutes ORDER BY symbol) - 1 AS position
FROM (SELECT DISTINCT window_minutes, symbol FROM scored JOIN windows ON {sql.IS_RECENT})"""


def symbol_stats_by_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price statistics per symbol and time window."""
    return reports.symbol_stats(load_scored(spark, data_dir))


SYMBOL_STATS_BY_WINDOW_SQL = f"""
WITH {sql.SCORED_ROWS}, {sql.DASHBOARD_WINDOWS}
SELECT window_minutes, symbol,
    {sql.round_to_cents("last(price ORDER BY event_time, price) FILTER (price IS NOT NULL)")} AS latest,
    {sql.round_to_cents("min(price)")} AS min_price, {sql.round_to_cents("max(price)")} AS max_price,
    {sql.round_to_cents("avg(price)")} AS average, {sql.round_to_cents("stddev_samp(price)")} AS std_dev,
    count(price) AS price_count
FROM scored JOIN windows ON {sql.IS_RECENT} GROUP BY window_minutes, symbol"""


def top_symbol_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price statistics for the 15 most active symbols in the last three minutes."""
    return reports.top_symbols(load_scored(spark, data_dir))


TOP_SYMBOL_STATS_SQL = f"""
SELECT (row_number() OVER (ORDER BY price_count DESC, symbol))::INT AS position,
    * EXCLUDE (window_minutes)
FROM ({SYMBOL_STATS_BY_WINDOW_SQL}) WHERE window_minutes = 3 QUALIFY position <= 15"""


def first_anomaly_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the full anomaly history, keeping the first alert per symbol and minute."""
    return alerts.dedup_anomalies(load_scored(spark, data_dir))


FIRST_ANOMALY_PER_MINUTE_SQL = (
    f"WITH {sql.ALERTS} SELECT * EXCLUDE (age_us) FROM alerts"
)


def anomaly_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most recent alerts."""
    return alerts.anomaly_feed(load_scored(spark, data_dir))


ANOMALY_FEED_SQL = f"""
WITH {sql.ALERTS}
SELECT (row_number() OVER (ORDER BY event_time DESC, symbol))::INT AS position,
    symbol, price, z_score, event_time
FROM alerts QUALIFY position <= 20"""


def latest_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest alert for the dashboard banner, if it is under five minutes old."""
    return alerts.latest_alert(load_scored(spark, data_dir))


LATEST_ALERT_SQL = f"""
WITH {sql.ALERTS}
SELECT symbol, price, event_time
FROM (FROM alerts ORDER BY event_time DESC, symbol LIMIT 1) WHERE age_us < 300000000"""


def anomaly_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each symbol's anomalies into episodes."""
    return alerts.anomaly_episodes(load_scored(spark, data_dir))


ANOMALY_EPISODES_SQL = f"""
WITH {sql.SCORED_ROWS}, {sql.sessions_cte("(FROM scored WHERE is_anomaly)")}
SELECT symbol, min(event_time) AS start_time, max(event_time) AS end_time,
    count(*) AS anomaly_count, max(abs(z_score)) AS peak_abs_z,
    min(price) AS low_price, max(price) AS high_price
FROM sessions GROUP BY symbol, session_no"""


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count advancing, declining and flagged symbols per minute."""
    return reports.market_breadth(load_scored(spark, data_dir))


MARKET_BREADTH_SQL = f"""
WITH {sql.SCORED_ROWS},
moves AS (
    SELECT {sql.slot("event_time", 60)} AS minute_start, symbol, bool_or(is_anomaly) AS flagged,
        list(price ORDER BY event_time, price) FILTER (price IS NOT NULL) AS prices
    FROM scored GROUP BY ALL)
SELECT minute_start, count(*) AS symbol_count, count(*) FILTER (flagged) AS flagged_symbols,
    flagged_symbols / symbol_count AS flagged_share,
    count(*) FILTER (prices[-1] > prices[1]) AS advancers,
    count(*) FILTER (prices[-1] < prices[1]) AS decliners
FROM moves GROUP BY minute_start"""


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's maximum peak-to-trough drawdown, excluding anomalies."""
    return reports.max_drawdown(load_scored(spark, data_dir))


MAX_DRAWDOWN_SQL = f"""
WITH {sql.SCORED_ROWS},
falls AS (
    SELECT *, max(price) OVER (PARTITION BY symbol ORDER BY event_time, price) AS peak_price,
        (peak_price - price) / peak_price * 100 AS fall
    FROM scored WHERE NOT is_anomaly AND price > 0)
SELECT symbol, drawdown_pct, peak_price, price AS trough_price, event_time AS trough_time
FROM (SELECT *, max(fall) OVER (PARTITION BY symbol) AS drawdown_pct FROM falls)
WHERE fall >= drawdown_pct - 1e-9
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY event_time, price) = 1"""
