"""Build user-facing alerts from flagged rows, deduplicated to one per symbol and minute.

All functions take typed scored rows with a symbol and event time (see `scored.filter_reportable`).
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickscope.functions.times import MINUTE, shift, slot_start
from tickscope.operators.scored import filter_anomalies, max_event_time
from tickscope.series.asof import lookup_as_of
from tickscope.series.folds import max_of
from tickscope.series.ordered import Series
from tickscope.series.top import top_rows

# How long an alert stays on the banner, and how many alerts the anomaly page lists.
BANNER_TTL = timedelta(minutes=5)
FEED_LENGTH = 20


def dedup_anomalies(scored: DataFrame, period: timedelta = MINUTE) -> DataFrame:
    """Keep the earliest flagged row per symbol and period, with the group count as `flagged_rows`.

    Ties are broken by lowest price, then lowest score, with nulls last.
    """
    sort_key = F.struct(
        "event_time",
        F.isnull("price").alias("lacks_price"),
        "price",
        F.isnull("z_score").alias("lacks_score"),
        "z_score",
    )
    return (
        filter_anomalies(scored)
        .groupBy("symbol", slot_start("event_time", period).alias("minute_start"))
        .agg(F.min(sort_key).alias("kept"), F.count("*").alias("flagged_rows"))
        .select("symbol", "minute_start", "kept.*", "flagged_rows")
        .drop("lacks_price", "lacks_score")
    )


def anomaly_feed(scored: DataFrame, k: int = FEED_LENGTH) -> DataFrame:
    """Return the `k` most recent alerts with a 1-based `position`."""
    recent_alerts = top_rows(dedup_anomalies(scored), _newest_first(), k)
    return recent_alerts.select("position", "symbol", "price", "z_score", "event_time")


def latest_alert(
    scored: DataFrame, as_of: datetime | None = None, max_age: timedelta = BANNER_TTL
) -> DataFrame:
    """Return the latest alert for the banner, or no rows if it is at least `max_age` old.

    `as_of` defaults to the maximum event time across all symbols.
    """
    reference_time = max_event_time(scored) if as_of is None else F.lit(as_of)
    return (
        dedup_anomalies(scored)
        .where(F.col("event_time") > shift(reference_time, -max_age))
        .orderBy(*_newest_first())
        .limit(1)
        .select("symbol", "price", "event_time")
    )


def alerts_as_viewed(
    scored: DataFrame, watchlists: DataFrame, max_age: timedelta = BANNER_TTL
) -> DataFrame:
    """Return the active banner alert as of each watchlist's `viewed_at`, or nulls if none."""
    banners = (
        dedup_anomalies(scored)
        .groupBy("event_time")
        .agg(F.min(F.struct("event_time", "symbol", "price")).alias("banner"))
    )
    views = lookup_as_of(
        watchlists.select("watchlist_id", "viewed_at").dropna(subset="viewed_at"),
        banners,
        [],
        asked_at="viewed_at",
        known_at="event_time",
        value=F.col("banner"),
    )
    is_active = F.col("found.event_time") > shift("viewed_at", -max_age)
    return views.withColumn("shown", F.when(is_active, F.col("found"))).select(
        "watchlist_id", "shown.symbol", "shown.price", "shown.event_time"
    )


def anomaly_episodes(
    scored: DataFrame, max_gap: timedelta = timedelta(minutes=5)
) -> DataFrame:
    """Sessionize each symbol's flagged rows into episodes, split at gaps longer than `max_gap`.

    Such a gap cannot occur within a time bucket of width `max_gap`, so rows are pre-aggregated
    per bucket and only the buckets need sorting.
    """

    def summarize(df: DataFrame, group_key: Column) -> DataFrame:
        return df.groupBy("symbol", group_key.alias("_group")).agg(
            F.min("start_time").alias("start_time"),
            F.max("end_time").alias("end_time"),
            F.sum("anomaly_count").alias("anomaly_count"),
            F.max("peak_abs_z").alias("peak_abs_z"),
            F.min("low_price").alias("low_price"),
            F.max("high_price").alias("high_price"),
        )

    anomalies = filter_anomalies(scored).select(
        "symbol",
        F.col("event_time").alias("start_time"),
        F.col("event_time").alias("end_time"),
        F.lit(1).alias("anomaly_count"),
        F.abs("z_score").alias("peak_abs_z"),
        F.col("price").alias("low_price"),
        F.col("price").alias("high_price"),
    )
    buckets = summarize(anomalies, slot_start("start_time", max_gap))
    start = F.col("start_time")
    continues_episode = start <= shift("_end_before", max_gap)
    episodes = (
        Series.of(buckets, ["symbol"], ["start_time"], sized_like=anomalies)
        .previous("_end_before", F.col("end_time"))
        .running("_episode", max_of(F.when(continues_episode, None).otherwise(start)))
        .to_frame()
    )
    return summarize(episodes, F.col("_episode")).drop("_group")


def _newest_first() -> list[Column]:
    return [F.desc("event_time"), F.asc("symbol")]
