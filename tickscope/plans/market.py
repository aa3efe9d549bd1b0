"""Query plans for price series and market statistics derived from `ticks`."""

from pyspark.sql import DataFrame, SparkSession

from tickscope.operators import correlation, market, risk, sketches, thinning
from tickscope.operators.scored import WINDOW_CHOICES
from tickscope.plans import sql_parts as sql
from tickscope.plans.inputs import load_table
from tickscope.sources.scratch import materialize


def price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ticks into 1-, 5- and 30-minute OHLC bars."""
    return market.price_bars(load_table(spark, data_dir, "ticks"))


PRICE_BARS_SQL = f"""
WITH {sql.VALID_TICKS}
SELECT bar_minutes, symbol, {sql.slot("event_time", "bar_minutes * 60")} AS bar_start,
    {sql.FIRST_PRICE} AS open_price, max(price) AS high_price, min(price) AS low_price,
    {sql.LAST_PRICE} AS close_price, count(*) AS tick_count, avg(price) AS mean_price
FROM (SELECT *, unnest([1, 5, 30]) AS bar_minutes FROM used) GROUP BY ALL"""


def filled_minute_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample all symbols to a common minute grid, forward-filling prices for up to 30 minutes."""
    return market.forward_fill_minute_prices(load_table(spark, data_dir, "ticks"))


FILLED_MINUTE_PRICES_SQL = f"""
WITH {sql.VALID_TICKS},
reach AS (
    SELECT *, {sql.slot("event_time", 60)} + to_minutes(unnest(range(31))) AS grid_time FROM used)
SELECT symbol, grid_time, arg_max(price, (event_time, tick_id)) AS price,
    (epoch_us(grid_time) - epoch_us(max(event_time))) / 1e6 AS age_seconds
FROM reach WHERE grid_time BETWEEN event_time AND (SELECT max(event_time) FROM used)
GROUP BY symbol, grid_time"""


def time_weighted_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly time-weighted average price (TWAP) per symbol."""
    return market.time_weighted_price(load_table(spark, data_dir, "ticks"))


TIME_WEIGHTED_PRICE_SQL = f"""
WITH {sql.VALID_TICKS},
spans AS (
    SELECT *, least(lead(event_time) OVER {sql.TICK_WINDOW_SPEC}, event_time + INTERVAL 300 SECONDS) AS until
    FROM used),
pieces AS (
    SELECT *, epoch_us(least(until, hour_start + INTERVAL 1 HOUR))
        - epoch_us(greatest(event_time, hour_start)) AS stood
    FROM (SELECT *, {sql.slot("event_time", 3600)} + to_hours(unnest([0, 1])) AS hour_start
          FROM spans))
SELECT symbol, hour_start, sum(stood) / 1e6 AS covered_seconds,
    sum(stood * price) / sum(stood) AS weighted_price
FROM pieces WHERE stood > 0 GROUP BY ALL"""


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five gainers and top five losers in each three-minute bucket."""
    return market.top_movers(load_table(spark, data_dir, "ticks"))


TOP_MOVERS_SQL = f"""
WITH {sql.POSITIVE_TICKS},
moves AS (
    SELECT {sql.slot("event_time", 180)} AS slot_start, symbol,
        ({sql.LAST_PRICE} - {sql.FIRST_PRICE}) / {sql.FIRST_PRICE} * 100 AS pct_change
    FROM positive GROUP BY ALL)
SELECT slot_start, if(pct_change > 0, 'up', 'down') AS direction,
    (row_number() OVER (PARTITION BY slot_start, direction
                        ORDER BY round(abs(pct_change), 9) DESC, symbol))::INT AS position,
    symbol, pct_change
FROM moves WHERE pct_change <> 0 QUALIFY position <= 5"""


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly realized volatility per symbol from tick-to-tick log returns."""
    return market.realized_volatility(load_table(spark, data_dir, "ticks"))


REALIZED_VOLATILITY_SQL = f"""
WITH {sql.POSITIVE_TICKS},
moves AS (SELECT *, ln(price / lag(price) OVER {sql.TICK_WINDOW_SPEC}) AS move FROM positive)
SELECT symbol, {sql.slot("event_time", 3600)} AS hour_start, count(*) AS return_count,
    sqrt(sum(move * move)) AS realized_vol, max(abs(move)) AS max_abs_return
FROM moves WHERE move IS NOT NULL GROUP BY ALL"""


def trend_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each symbol's price series for charting, keeping every move above 0.2%."""
    return thinning.trend_downsample(load_table(spark, data_dir, "ticks"))


def correlated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find symbol pairs whose five-minute returns have a correlation of at least 0.8."""
    return correlation.correlated_pairs(load_table(spark, data_dir, "ticks"))


_LINKS = f"""{sql.POSITIVE_TICKS},
levels AS (
    SELECT symbol, {sql.slot("event_time", 300)} AS slot, median(price) AS price
    FROM positive GROUP BY ALL),
moves AS (
    SELECT b.symbol, b.slot, ln(b.price / a.price) AS move
    FROM levels a JOIN levels b ON a.symbol = b.symbol AND b.slot = a.slot + INTERVAL 5 MINUTES),
links AS (
    SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS shared_slots,
        corr(a.move, b.move) AS correlation
    FROM moves a JOIN moves b ON a.slot = b.slot AND a.symbol < b.symbol GROUP BY 1, 2
    HAVING shared_slots >= 20 AND correlation >= 0.8 - 1e-9
        AND min(a.move) < max(a.move) AND min(b.move) < max(b.move))"""

CORRELATED_PAIRS_SQL = f"WITH {_LINKS} SELECT * FROM links"


def comoving_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols into the connected components of the correlation graph."""
    return correlation.comoving_groups(load_table(spark, data_dir, "ticks"))


COMOVING_GROUPS_SQL = f"""
WITH RECURSIVE {_LINKS},
hops AS (SELECT symbol_a, symbol_b FROM links UNION SELECT symbol_b, symbol_a FROM links),
reached AS (
    SELECT DISTINCT symbol, symbol AS other FROM positive
    UNION
    SELECT symbol, symbol_b FROM reached JOIN hops ON other = symbol_a)
SELECT symbol, min(other) AS group_symbol, count(*) AS group_size FROM reached GROUP BY symbol"""


def market_adjusted_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each symbol's market beta and flag minutes with idiosyncratic moves."""
    return risk.market_adjusted_moves(load_table(spark, data_dir, "ticks"))


MARKET_ADJUSTED_MOVES_SQL = f"""
WITH {sql.POSITIVE_TICKS},
levels AS (
    SELECT symbol, {sql.slot("event_time", 60)} AS slot, median(price) AS price
    FROM positive GROUP BY ALL),
moves AS (
    SELECT b.symbol, b.slot, ln(b.price / a.price) AS move, if(abs(move) > 1e-9, move, 0) AS y
    FROM levels a JOIN levels b ON a.symbol = b.symbol AND b.slot = a.slot + INTERVAL 1 MINUTE
    WHERE abs(move) <= 0.1 + 1e-9),
markets AS (
    SELECT slot, if(abs(median(y)) > 1e-9, median(y), 0) AS x
    FROM moves GROUP BY slot HAVING count(*) >= 5),
fitted AS (
    SELECT *, regr_slope(y, x) OVER w AS beta, y - regr_intercept(y, x) OVER w - beta * x AS rest
    FROM moves JOIN markets USING (slot) WINDOW w AS (PARTITION BY symbol)
    QUALIFY count(*) OVER w >= 20 AND stddev_pop(x) OVER w > 1e-6 + 1e-9)
SELECT symbol, slot AS minute_start, y AS log_return, x AS market_return, beta,
    if(sd > 1e-6 + 1e-9, rest / sd, 0) AS residual_z, abs(residual_z) > 3 + 1e-9 AS is_own_move
FROM (SELECT *, stddev_pop(rest) OVER (PARTITION BY symbol) AS sd FROM fitted)"""


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate hourly price quantiles per symbol."""
    return sketches.approx_price_quantiles(load_table(spark, data_dir, "ticks"))


def approx_active_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct symbols per minute and dashboard window from stored minute sketches."""
    sketches_df = materialize(
        sketches.minute_summaries(load_table(spark, data_dir, "ticks"))
    )
    return sketches.approx_active_symbols(sketches_df, WINDOW_CHOICES)
