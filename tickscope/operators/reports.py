"""KPIs and per-symbol statistics.

All functions take typed scored rows with a symbol and an event time (see
`scored.filter_reportable`). These rows have no ID, so event-time ties are broken by price.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickscope.functions.numbers import exceeds, round_half_away
from tickscope.functions.times import MINUTE, slot_start
from tickscope.operators.scored import DEFAULT_WINDOW, WINDOW_CHOICES, with_age
from tickscope.series.folds import max_of
from tickscope.series.ordered import Series
from tickscope.series.top import top_rows
from tickscope.sources.scratch import lookup_table, materialize

# Number of symbols listed on the analytics page.
TOP_SYMBOLS = 15


def timed_price() -> Column:
    """Return a (time, price) struct whose min and max give the first and last non-null price."""
    return F.when(F.col("price").isNotNull(), F.struct("event_time", "price"))


def alert_minute() -> Column:
    """Return the minute bucket in which a flagged row raises an alert, or null for other rows."""
    return F.when(F.col("is_anomaly"), slot_start("event_time", MINUTE))


def kpis(scored: DataFrame, windows: Sequence[int] = WINDOW_CHOICES) -> DataFrame:
    """Compute KPIs, returning one row per time window even if the input is empty.

    Record, symbol and alert counts cover the entire input. Only `avg_price` is limited to the
    window; it is 0 if the window has no prices.
    """
    window_prices = {
        minutes: F.when(F.col("age_minutes") <= minutes, F.col("price"))
        for minutes in windows
    }
    subtotals = (
        with_age(scored)
        .groupBy("symbol", alert_minute().alias("alert_minute"))
        .agg(
            F.count("*").alias("records"),
            *(
                F.sum(price).alias(f"sum_{minutes}")
                for minutes, price in window_prices.items()
            ),
            *(
                F.count(price).alias(f"count_{minutes}")
                for minutes, price in window_prices.items()
            ),
        )
    )

    def build_kpis(minutes: int) -> Column:
        avg_price = F.try_divide(F.sum(f"sum_{minutes}"), F.sum(f"count_{minutes}"))
        return F.struct(
            F.lit(minutes).alias("window_minutes"),
            F.zeroifnull(F.sum("records")).alias("total_records"),
            F.count_distinct("symbol").alias("active_stocks"),
            F.zeroifnull(avg_price).alias("avg_price"),
            F.count("alert_minute").alias("anomaly_count"),
        )

    return subtotals.agg(F.array(*map(build_kpis, window_prices)).alias("rows")).select(
        F.inline("rows")
    )


def active_symbols(
    scored: DataFrame, windows: Sequence[int] = WINDOW_CHOICES
) -> DataFrame:
    """Return the symbols seen in each window, with a zero-based `position` in symbol order."""
    last_seen = scored.groupBy("symbol").agg(F.max("event_time").alias("event_time"))
    active = _explode_windows(materialize(last_seen), windows).select(
        "window_minutes", "symbol"
    )
    return (
        Series.of(active, ["window_minutes"], ["symbol"])
        .numbered("position")
        .to_frame()
    )


def symbol_stats(
    scored: DataFrame, windows: Sequence[int] = WINDOW_CHOICES
) -> DataFrame:
    """Compute statistics of non-null prices per window and active symbol, rounded to cents.

    `std_dev` is the sample standard deviation, so it is null for a single price.
    """
    statistics = {
        "latest": F.max(timed_price())["price"],
        "min_price": F.min("price"),
        "max_price": F.max("price"),
        "average": F.avg("price"),
        "std_dev": F.stddev_samp("price"),
    }
    return (
        _explode_windows(scored, windows)
        .groupBy("window_minutes", "symbol")
        .agg(
            *(round_half_away(value).alias(name) for name, value in statistics.items()),
            F.count("price").alias("price_count"),
        )
    )


def top_symbols(
    scored: DataFrame, minutes: int = DEFAULT_WINDOW, k: int = TOP_SYMBOLS
) -> DataFrame:
    """Return `symbol_stats` for the top `k` symbols by price count, with a one-based `position`."""
    stats = symbol_stats(scored, [minutes]).drop("window_minutes")
    top_stats = top_rows(stats, [F.desc("price_count"), F.asc("symbol")], k)
    return top_stats.select("position", *stats.columns)


def market_breadth(scored: DataFrame) -> DataFrame:
    """Count the advancing, declining and flagged symbols per minute.

    Many symbols flagged at once suggest a market-wide move; a single one suggests a bad tick.
    """
    open_price = F.col("opening")
    close_price = F.col("closing")
    return (
        scored.groupBy(slot_start("event_time", MINUTE).alias("minute_start"), "symbol")
        .agg(
            F.bool_or("is_anomaly").alias("is_flagged"),
            F.min(timed_price())["price"].alias("opening"),
            F.max(timed_price())["price"].alias("closing"),
        )
        .groupBy("minute_start")
        .agg(
            F.count("*").alias("symbol_count"),
            F.count_if("is_flagged").alias("flagged_symbols"),
            (F.count_if("is_flagged") / F.count("*")).alias("flagged_share"),
            F.count_if(close_price > open_price).alias("advancers"),
            F.count_if(close_price < open_price).alias("decliners"),
        )
    )


def max_drawdown(scored: DataFrame) -> DataFrame:
    """Compute each symbol's maximum drawdown in percent and the first trough that reaches it.

    Flagged rows are excluded so that spikes do not count as peaks.
    """
    price, peak = F.col("price"), F.col("peak_price")
    valid_prices = scored.where(~F.col("is_anomaly") & (price > 0)).select(
        "symbol", "event_time", price
    )
    # The first row within tolerance of the maximum drawdown always sets a running maximum, so
    # only running maxima are materialized.
    running_maxima = materialize(
        Series.of(valid_prices, ["symbol"], ["event_time", "price"])
        .running("peak_price", max_of(price))
        .with_column("fall", (peak - price) / peak * 100)
        .running("worst_so_far", max_of(F.col("fall")))
        .to_frame()
        .where(F.col("fall") == F.col("worst_so_far"))
        .groupBy("symbol", "fall")
        .agg(F.min(F.struct("event_time", price, peak)).alias("trough"))
    )
    max_drawdowns = lookup_table(
        running_maxima.groupBy("symbol").agg(F.max("fall").alias("drawdown_pct"))
    )
    return (
        running_maxima.join(max_drawdowns, "symbol")
        .where(~exceeds(F.col("drawdown_pct"), F.col("fall")))
        .groupBy("symbol", "drawdown_pct")
        .agg(F.min("trough").alias("trough"))
        .select(
            "symbol",
            "drawdown_pct",
            "trough.peak_price",
            F.col("trough.price").alias("trough_price"),
            F.col("trough.event_time").alias("trough_time"),
        )
    )


def _explode_windows(scored: DataFrame, windows: Sequence[int]) -> DataFrame:
    """Replicate each row for every window that contains it, adding `window_minutes`."""
    age = F.col("age_minutes")
    return (
        with_age(scored)
        .where(age <= max(windows))
        .withColumn("window_minutes", F.explode(F.lit(sorted(set(windows)))))
        .where(age <= F.col("window_minutes"))
    )
