"""Queries that produce the dashboard data for each viewer in `watchlists`."""

from pyspark.sql import DataFrame, SparkSession

from tickscope.operators import alerts, risk, watchlists
from tickscope.operators.scored import filter_anomalies
from tickscope.operators.ticks import filter_symbols
from tickscope.plans import sql_parts as sql
from tickscope.plans.inputs import load_scored, load_table

_CHOSEN = f"""{sql.SCORED_ROWS},
settings AS (
    SELECT watchlist_id, coalesce(wanted, ['EA', 'ETR', 'HOLX', 'IFF', 'K']) AS wanted,
        coalesce(window_minutes, 3) AS window_minutes
    FROM watchlists),
recent AS (
    SELECT * FROM (SELECT *, {sql.MINUTES_ELAPSED} AS minutes_elapsed FROM scored)
    JOIN (SELECT DISTINCT window_minutes FROM settings) ON {sql.IS_RECENT}),
offered AS (
    SELECT watchlist_id, window_minutes, symbol, list_position(wanted, symbol) AS place,
        count(place) OVER (PARTITION BY watchlist_id) AS matches,
        (row_number() OVER (PARTITION BY watchlist_id
                            ORDER BY place NULLS LAST, symbol) - 1)::INT AS position
    FROM settings JOIN (SELECT DISTINCT window_minutes, symbol FROM recent) USING (window_minutes)),
chosen AS (FROM offered WHERE position < if(matches > 0, matches, 5))"""


def _load_resolved_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    watchlists_df = load_table(spark, data_dir, "watchlists")
    return watchlists.resolve_symbols(load_scored(spark, data_dir), watchlists_df)


def resolve_watchlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each watchlist's active symbols, falling back to the first five active overall."""
    return _load_resolved_symbols(spark, data_dir).select(
        "watchlist_id", "position", "symbol"
    )


RESOLVE_WATCHLISTS_SQL = (
    f"WITH {_CHOSEN} SELECT watchlist_id, position, symbol FROM chosen"
)


def watchlist_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each watched symbol's latest price and percent change within the viewer's window."""
    return watchlists.watchlist_changes(_load_resolved_symbols(spark, data_dir))


WATCHLIST_CHANGES_SQL = f"""
WITH {_CHOSEN},
ends AS (
    SELECT window_minutes, symbol,
        first(price ORDER BY event_time, price) FILTER (price IS NOT NULL) AS first_price,
        last(price ORDER BY event_time, price) FILTER (price IS NOT NULL) AS latest_price
    FROM recent GROUP BY ALL)
SELECT watchlist_id, symbol, first_price, latest_price,
    CASE WHEN first_price IS NOT DISTINCT FROM latest_price THEN 0
        WHEN first_price = 0 THEN sign(latest_price) * 'inf'::DOUBLE
        ELSE (latest_price - first_price) / first_price * 100 END AS pct_change,
    if(pct_change >= 0, 'up', 'down') AS direction
FROM chosen JOIN ends USING (window_minutes, symbol)"""


def price_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price chart series, deduplicated across watchlists."""
    watchlists_df = load_table(spark, data_dir, "watchlists")
    recent_df = watchlists.chartable_rows(load_scored(spark, data_dir), watchlists_df)
    return watchlists.price_trends(
        recent_df, watchlists.resolve_symbols(recent_df, watchlists_df)
    )


PRICE_TRENDS_SQL = f"""
WITH {_CHOSEN},
series AS (
    SELECT window_minutes, symbol, count(*) AS list_count
    FROM chosen WHERE position < 5 GROUP BY ALL)
SELECT window_minutes, symbol, event_time, minutes_elapsed, price, list_count
FROM series JOIN recent USING (window_minutes, symbol)
QUALIFY count(*) OVER (PARTITION BY window_minutes, symbol) >= 2"""


def watched_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all anomalies for symbols on any watchlist, without deduplication."""
    watched_symbols = watchlists.watched_symbols(
        load_table(spark, data_dir, "watchlists")
    )
    return filter_symbols(
        filter_anomalies(load_scored(spark, data_dir)), watched_symbols
    )


WATCHED_ANOMALIES_SQL = f"""
WITH {sql.SCORED_ROWS}
SELECT * EXCLUDE (age_us) FROM scored
WHERE is_anomaly AND symbol IN (SELECT unnest(wanted) FROM watchlists)"""


def watchlist_prices_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prices available as of each viewer's last page view."""
    return watchlists.prices_as_viewed(
        load_table(spark, data_dir, "ticks"), load_table(spark, data_dir, "watchlists")
    )


WATCHLIST_PRICES_AS_OF_SQL = f"""
WITH {sql.VALID_TICKS},
watched AS (
    SELECT watchlist_id, {sql.to_utc("viewed_at")} AS viewed_at,
        unnest(list_distinct(wanted)) AS symbol
    FROM watchlists WHERE viewed_at IS NOT NULL),
seen AS (
    SELECT watchlist_id, watched.symbol,
        max(struct_pack(event_time, tick_id, price)) FILTER (tick_id IS NOT NULL) AS tick
    FROM watched LEFT JOIN used ON used.symbol = watched.symbol AND received_at <= viewed_at
    WHERE watched.symbol <> '' GROUP BY ALL)
SELECT watchlist_id, symbol, tick.tick_id, tick.price, tick.event_time FROM seen"""


def watchlist_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each watchlist's daily value at risk and expected shortfall from price history."""
    return risk.watchlist_risk(
        load_table(spark, data_dir, "price_history"),
        load_table(spark, data_dir, "watchlists"),
    )


WATCHLIST_RISK_SQL = rf"""
WITH closes AS (
    SELECT symbol, day, arg_max(number, line_no) AS close
    FROM (SELECT *, try_cast(trade_date AS DATE) AS day, {sql.parse_finite_decimal("price")} AS number
          FROM price_history WHERE regexp_full_match(trade_date, '\d\d\d\d-\d\d-\d\d'))
    WHERE symbol <> '' AND day IS NOT NULL AND number > 0 GROUP BY ALL),
held AS (
    FROM (SELECT watchlist_id, unnest(list_distinct(wanted)) AS symbol FROM watchlists)
    JOIN (SELECT *, 1 - close / lag(close) OVER (PARTITION BY symbol ORDER BY day) AS loss
          FROM closes QUALIFY loss IS NOT NULL) USING (symbol)),
worst AS (
    SELECT watchlist_id, avg(loss) AS lost, count(*) OVER (PARTITION BY watchlist_id) AS days
    FROM held GROUP BY watchlist_id, day
    QUALIFY row_number() OVER (PARTITION BY watchlist_id ORDER BY lost DESC) <= ceil(days / 20))
SELECT watchlist_id, coalesce(max(symbols), 0) AS symbol_count, coalesce(max(days), 0) AS day_count,
    min(lost) AS value_at_risk, avg(lost) AS expected_shortfall
FROM watchlists LEFT JOIN worst USING (watchlist_id)
LEFT JOIN (SELECT watchlist_id, count(DISTINCT symbol) AS symbols FROM held GROUP BY ALL)
    USING (watchlist_id)
GROUP BY watchlist_id"""


def alerts_as_viewed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alert banner active as of each viewer's last page view."""
    return alerts.alerts_as_viewed(
        load_scored(spark, data_dir), load_table(spark, data_dir, "watchlists")
    )


ALERTS_AS_VIEWED_SQL = f"""
WITH {sql.ALERTS}
SELECT watchlist_id, symbol, price, event_time
FROM watchlists
LEFT JOIN alerts ON epoch_us(viewed_at) - epoch_us(event_time) BETWEEN 0 AND 299999999
WHERE viewed_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY watchlist_id ORDER BY event_time DESC, symbol) = 1"""
