"""Dashboard tables updated incrementally from a stream instead of rebuilt on every refresh."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickscope.functions.times import MINUTE, shift
from tickscope.operators.reports import alert_minute
from tickscope.operators.scored import (
    DEFAULT_WINDOW,
    filter_anomalies,
    max_event_time,
    filter_reportable,
)
from tickscope.operators.ticks import TICK_ORDER, filter_valid_ticks
from tickscope.operators.watchlists import unseen_alerts
from tickscope.series.groups import repartitioned_join
from tickscope.sources.scratch import cached, materialize
from tickscope.sources.tables import (
    HOUR_COLUMNS,
    prune_hourly_partitions,
    read_hourly_table,
    upsert_hourly_partitions,
)
from tickscope.streaming.run import Run
from tickscope.streaming.tables import SnapshotTable
from tickscope.streaming.windows import first_occurrences

_ALERT_KEYS = ["watchlist_id", "symbol", "minute_start"]
_ALERT_SCHEMA = (
    "watchlist_id bigint, symbol string, minute_start timestamp, first_time timestamp"
)


def start_latest_prices(
    ticks: DataFrame, run: Run, table: SnapshotTable
) -> StreamingQuery:
    """Upsert each symbol's latest tick, tick count and price range.

    A late tick never overwrites a more recent one.
    """
    tick_stats = filter_valid_ticks(ticks).select(
        "symbol",
        "tick_id",
        "price",
        "event_time",
        F.lit(1).alias("tick_count"),
        F.col("price").alias("low_price"),
        F.col("price").alias("high_price"),
    )

    def upsert(batch_df: DataFrame, batch_id: int) -> None:
        latest_tick = F.max(F.struct(*TICK_ORDER, "price"))
        merged = (
            table.with_earlier(batch_df, batch_id)
            .groupBy("symbol")
            .agg(
                *(
                    latest_tick[name].alias(name)
                    for name in ("tick_id", "price", "event_time")
                ),
                F.sum("tick_count").alias("tick_count"),
                F.min("low_price").alias("low_price"),
                F.max("high_price").alias("high_price"),
            )
        )
        table.write(merged, batch_id)

    return run.for_each_batch(tick_stats, upsert)


def start_kpis(
    scored: DataFrame, run: Run, figures: SnapshotTable, minutes: int = DEFAULT_WINDOW
) -> StreamingQuery:
    """Maintain the single `reports.kpis` row in `figures` from typed scored rows in any order.

    Symbols and alerts are deduplicated in the state store, so distinct counts reduce to sums.
    Prices are aggregated per event time while inside the window, then compacted into one row.
    """
    scored = filter_reportable(scored)
    minute = F.col("alert_minute")
    event_time = F.col("event_time")
    # Each row emits a symbol occurrence (null minute) and, if flagged, an alert occurrence too.
    exploded_minute = F.explode(F.array_distinct(F.array(F.lit(None), alert_minute())))
    occurrences = scored.select("symbol", exploded_minute.alias("alert_minute"))
    distinct_counts = first_occurrences(occurrences, occurrences.columns).select(
        minute.isNull().cast("long").alias("symbols"),
        minute.isNotNull().cast("long").alias("alerts"),
    )
    tick_stats = scored.select(
        event_time,
        F.lit(1).alias("records"),
        F.col("price").alias("price_sum"),
        F.col("price").isNotNull().cast("long").alias("prices"),
    )
    sum_exprs = [
        F.sum(name).alias(name)
        for name in (*tick_stats.columns[1:], *distinct_counts.columns)
    ]
    partial_aggs = SnapshotTable(f"{run.checkpoint}/tallies")

    def update_kpis(batch_df: DataFrame, batch_id: int) -> None:
        with cached(partial_aggs.with_earlier(batch_df, batch_id)) as combined:
            is_recent = event_time >= shift(max_event_time(combined), -minutes * MINUTE)
            rekeyed = combined.withColumn("event_time", F.when(is_recent, event_time))
            partial_aggs.write(rekeyed.groupBy(event_time).agg(*sum_exprs), batch_id)
        figures.write(
            _aggregate_metrics(partial_aggs.read(batch_df.sparkSession)), batch_id
        )

    return run.for_each_batch(
        tick_stats.unionByName(distinct_counts, allowMissingColumns=True),
        update_kpis,
        "update",
    )


def _aggregate_metrics(partial_aggs: DataFrame) -> DataFrame:
    is_recent = F.col("event_time").isNotNull()
    price_sum, price_count = (
        F.sum(F.when(is_recent, F.col(name))) for name in ("price_sum", "prices")
    )
    return partial_aggs.agg(
        F.sum("records").alias("total_records"),
        F.sum("symbols").alias("active_stocks"),
        F.try_divide(price_sum, price_count).alias("avg_price"),
        F.sum("alerts").alias("anomaly_count"),
    ).fillna(0)


def start_watchlist_alerts(
    scored: DataFrame, run: Run, watchlists: DataFrame, table: str
) -> StreamingQuery:
    """Maintain one alert per watchlist, symbol and minute flagged since the list was last viewed.

    New alerts are inserted. An existing alert is updated only if a late row gives it an earlier
    `first_time`.
    """
    minute = F.col("minute_start")

    def upsert_alerts(batch_df: DataFrame, _: int) -> None:
        with cached(batch_df):
            candidates = materialize(unseen_alerts(batch_df, watchlists))
        existing = prune_hourly_partitions(
            read_hourly_table(candidates.sparkSession, table, _ALERT_SCHEMA),
            candidates,
            minute,
            minute,
        )
        existing = existing.withColumnRenamed("first_time", "sent_time")
        # Alerts compress so well that their size on disk is a poor estimate of their memory use.
        joined = repartitioned_join(
            candidates,
            existing,
            _ALERT_KEYS,
            "left",
            candidates.count() + existing.count(),
        )
        is_already_sent = (F.col("sent_time") <= F.col("first_time")).eqNullSafe(True)
        updates = materialize(joined.where(~is_already_sent).drop("sent_time"))
        upsert_hourly_partitions(updates, "minute_start", _ALERT_KEYS, table)

    return run.for_each_batch(
        filter_anomalies(filter_reportable(scored)), upsert_alerts
    )


def read_watchlist_alerts(spark: SparkSession, table: str) -> DataFrame:
    """Read the alerts written by `start_watchlist_alerts`."""
    return read_hourly_table(spark, table, _ALERT_SCHEMA).drop(*HOUR_COLUMNS)
