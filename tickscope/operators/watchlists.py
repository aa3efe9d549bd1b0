"""Batch reports across all users' watchlists.

A watchlist has a unique `watchlist_id`, an ordered list of requested symbols (`wanted`), a
`window_minutes` and the time of its last page view (`viewed_at`). Scored rows are pre-aggregated
per symbol and minute before the join to watchlists, to avoid fan-out on high-volume symbols that
many users watch.
"""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickscope.functions.times import MICROSECOND, MINUTE, elapsed, shift, slot_start
from tickscope.operators.reports import timed_price
from tickscope.operators.scored import (
    DEFAULT_WINDOW,
    filter_anomalies,
    with_age,
    with_minutes_elapsed,
)
from tickscope.operators.ticks import TICK_ORDER, has_symbol, filter_valid_ticks
from tickscope.series.asof import lookup_as_of
from tickscope.series.top import top_rows_by
from tickscope.sources.scratch import lookup_table, materialize

# Symbols shown to a user who has not selected any yet.
DEFAULT_SYMBOLS = ("EA", "ETR", "HOLX", "IFF", "K")
# Number of fallback symbols when no requested symbol is active, and maximum series per chart.
FALLBACK_SYMBOL_COUNT = 5
MAX_SERIES = 5

_SERIES_KEYS = ["window_minutes", "symbol"]


def default_watchlist(spark: SparkSession) -> DataFrame:
    """Create a single watchlist that uses the default settings."""
    return spark.range(1, numPartitions=1).select(
        F.col("id").alias("watchlist_id"),
        F.lit(None).cast("array<string>").alias("wanted"),
        F.lit(None).cast("int").alias("window_minutes"),
    )


def resolve_symbols(
    scored: DataFrame, watchlists: DataFrame, default_minutes: int = DEFAULT_WINDOW
) -> DataFrame:
    """Return each watchlist's requested symbols that have rows in its window.

    A watchlist with no matches falls back to the first few active symbols in code point order.
    Each row has a zero-based `position` and the symbol's `row_count`, `first_price` and
    `latest_price` within the window.
    """
    settings = watchlists.select(
        "watchlist_id",
        F.array_distinct(F.coalesce("wanted", F.lit([*DEFAULT_SYMBOLS]))).alias(
            "wanted"
        ),
        F.coalesce("window_minutes", F.lit(default_minutes)).alias("window_minutes"),
    )
    active = lookup_table(
        _active_symbols_by_window(scored, settings.select("window_minutes"))
    )
    position_window = Window.partitionBy("watchlist_id").orderBy("position")
    matched = (
        settings.select("*", F.posexplode("wanted").alias("position", "symbol"))
        .join(active, _SERIES_KEYS)
        .withColumn("position", F.row_number().over(position_window))
    )
    fallback = top_rows_by(
        active, ["window_minutes"], [F.asc("symbol")], FALLBACK_SYMBOL_COUNT
    )
    unmatched = settings.join(matched, "watchlist_id", "left_anti")
    resolved = matched.unionByName(unmatched.join(fallback, "window_minutes"))
    return resolved.withColumn("position", F.col("position") - 1).drop("wanted")


def watchlist_changes(resolved: DataFrame) -> DataFrame:
    """Compute the percent change and its `direction` for each row from `resolve_symbols`.

    The change is 0 if prices are missing or unchanged, and infinite for a move away from zero.
    """
    first = F.col("first_price")
    latest = F.col("latest_price")
    change = (
        F.when(first.eqNullSafe(latest), 0.0)
        .when(first == 0, F.signum(latest) * math.inf)
        .otherwise((latest - first) / first * 100)
    )
    changes = resolved.select(
        "watchlist_id", "symbol", first, latest, change.alias("pct_change")
    )
    return changes.withColumn(
        "direction", F.when(F.col("pct_change") >= 0, "up").otherwise("down")
    )


def chartable_rows(
    scored: DataFrame, watchlists: DataFrame, default_minutes: int = DEFAULT_WINDOW
) -> DataFrame:
    """Materialize rows in any watchlist's window, with `minutes_elapsed`, using only two scans."""
    min_time, max_time = scored.agg(
        *(F.unix_micros(agg_fn("event_time")) for agg_fn in (F.min, F.max))
    ).first()
    min_time, max_time = (
        F.timestamp_micros(F.lit(ts).cast("long")) for ts in (min_time, max_time)
    )
    max_age = watchlists.agg(
        F.max(F.coalesce("window_minutes", F.lit(default_minutes)))
    ).scalar()
    recent = scored.where(elapsed("event_time", max_time, MINUTE) <= max_age)
    minutes_elapsed = elapsed(min_time, "event_time", MINUTE)
    return materialize(recent.withColumn("minutes_elapsed", minutes_elapsed))


def price_trends(
    scored: DataFrame,
    resolved: DataFrame,
    max_series: int = MAX_SERIES,
    min_points: int = 2,
) -> DataFrame:
    """Return recent price points for each watchlist's first `max_series` resolved symbols.

    Series are deduplicated across watchlists, and `list_count` is the number that chart each one.
    A series with fewer than `min_points` is dropped and not replaced by another symbol. An
    existing `minutes_elapsed` column is preserved.
    """
    if "minutes_elapsed" not in scored.columns:
        scored = with_minutes_elapsed(scored)
    series = lookup_table(
        resolved.where(
            (F.col("position") < max_series) & (F.col("row_count") >= min_points)
        )
        .groupBy(*_SERIES_KEYS)
        .agg(F.count("*").alias("list_count"))
    )
    return (
        _within_longest_window(scored, series)
        .join(series, "symbol")
        .where(F.col("age_minutes") <= F.col("window_minutes"))
        .select(*_SERIES_KEYS, "event_time", "minutes_elapsed", "price", "list_count")
    )


def watched_symbols(watchlists: DataFrame) -> DataFrame:
    """Explode each watchlist into one row per distinct symbol, with no default or fallback."""
    symbol = F.explode(F.array_distinct("wanted")).alias("symbol")
    return watchlists.select("watchlist_id", symbol, "viewed_at").where(has_symbol())


def prices_as_viewed(ticks: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Return each watched symbol's latest tick received as of the watchlist's last page view."""
    return lookup_as_of(
        watched_symbols(watchlists).dropna(subset="viewed_at"),
        filter_valid_ticks(ticks),
        ["symbol"],
        asked_at="viewed_at",
        known_at="received_at",
        value=F.struct(*TICK_ORDER, "price"),
    ).select(
        "watchlist_id", "symbol", "found.tick_id", "found.price", "found.event_time"
    )


def unseen_alerts(scored: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Return the `first_time` of an anomaly after the last view, per watchlist, symbol and minute.

    Minutes that start after the view share one aggregate across all users. Only the minute
    containing the view needs a per-user as-of lookup.
    """
    alerts = filter_anomalies(scored).withColumn(
        "minute_start", slot_start("event_time", MINUTE)
    )
    keys = ["symbol", "minute_start"]
    watched = watched_symbols(watchlists)
    viewed_at = F.col("viewed_at")
    minute_alerts = lookup_table(
        alerts.groupBy(*keys).agg(F.min("event_time").alias("first_time"))
    )
    later_minutes = watched.join(minute_alerts, "symbol").where(
        viewed_at.isNull() | (F.col("minute_start") > viewed_at)
    )
    views = watched.dropna(subset="viewed_at").withColumns(
        {
            "minute_start": slot_start(viewed_at, MINUTE),
            "after": shift(viewed_at, MICROSECOND),
        }
    )
    viewed_minutes = lookup_as_of(
        views,
        alerts,
        keys,
        asked_at="after",
        known_at="event_time",
        value=F.col("event_time"),
        look_ahead=True,
    ).withColumnRenamed("found", "first_time")
    columns = ["watchlist_id", *keys, "first_time"]
    return later_minutes.select(*columns).union(
        viewed_minutes.select(*columns).dropna()
    )


def _active_symbols_by_window(scored: DataFrame, windows: DataFrame) -> DataFrame:
    """Return one row per distinct `window_minutes` and symbol with rows in that window."""
    minute_stats = materialize(
        _within_longest_window(scored, windows)
        .groupBy("symbol", "age_minutes")
        .agg(
            F.count("*").alias("row_count"),
            F.min(timed_price()).alias("first"),
            F.max(timed_price()).alias("latest"),
        )
    )
    max_age = minute_stats.agg(F.zeroifnull(F.max("age_minutes"))).scalar()
    window_ages = (
        windows.where(F.col("window_minutes") >= 0)
        .distinct()
        .withColumn("reach", F.least("window_minutes", max_age))
        .select(
            "window_minutes",
            F.explode(F.sequence(F.lit(0), "reach")).alias("age_minutes"),
        )
    )
    return (
        minute_stats.join(window_ages, "age_minutes")
        .groupBy(*_SERIES_KEYS)
        .agg(
            F.sum("row_count").alias("row_count"),
            F.min("first")["price"].alias("first_price"),
            F.max("latest")["price"].alias("latest_price"),
        )
    )


def _within_longest_window(scored: DataFrame, windows: DataFrame) -> DataFrame:
    max_age = windows.agg(F.max("window_minutes")).scalar()
    return with_age(scored).where(F.col("age_minutes") <= max_age)
