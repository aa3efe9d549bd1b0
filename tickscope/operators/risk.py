"""Market beta per symbol and one-day risk metrics per watchlist."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickscope.functions.barrier import with_pushdown_barrier
from tickscope.functions.numbers import TOLERANCE, exceeds, parse_number
from tickscope.functions.times import MINUTE, to_micros
from tickscope.operators.correlation import slot_prices, slot_returns
from tickscope.operators.ticks import has_symbol
from tickscope.operators.watchlists import watched_symbols
from tickscope.series.groups import (
    GROUP_ROWS,
    GroupSizeStats,
    spread,
    repartitioned_join,
)
from tickscope.series.quantiles import medians
from tickscope.sources.scratch import lookup_table, materialize

# An absolute one-minute log return above this is treated as a bad tick.
_MAX_RETURN = 0.1
# A series with a standard deviation at or below this is treated as flat.
_FLAT = 1e-6
# For size estimates: roughly this many losses in an array take up as many bytes as one row.
_LOSSES_PER_ROW = 10
# The join key is salted for symbols on more watchlists than this, to limit skew.
_LISTS_PER_PART = 1_000
_PART_KEYS = ["symbol", "part"]
# A level is a loss quantized to a 16-bit integer, rounding up. Losses never exceed 1, but gains
# are unbounded, so larger gains are clamped to the lowest level.
_LEVELS_PER_UNIT = 2**12
_LOWEST_LEVEL = -(2**15)


def market_adjusted_moves(
    ticks: DataFrame,
    min_symbols: int = 5,
    min_minutes: int = 20,
    threshold: float = 3.0,
) -> DataFrame:
    """Estimate each symbol's market `beta` and flag the minutes with idiosyncratic moves.

    `log_return` is the minute-over-minute log return of the median price, and `market_return` is
    its median across at least `min_symbols` symbols. A symbol needs `min_minutes` observations
    over which the market is not flat. `residual_z` is the z-score of its least-squares residual.
    """
    symbol_return = F.col("log_return")
    market_return = F.col("market_return")
    returns = materialize(
        slot_returns(slot_prices(ticks, MINUTE))
        .where(~exceeds(F.abs(symbol_return), _MAX_RETURN))
        .withColumn("log_return", _zero_within_tolerance(symbol_return))
    )
    eligible_buckets = (
        returns.groupBy("slot").count().where(F.col("count") >= min_symbols)
    )
    market_returns = medians(returns, ["slot"], symbol_return, "market_return").join(
        eligible_buckets, "slot", "left_semi"
    )
    market_returns = lookup_table(
        market_returns.withColumn(
            "market_return", _zero_within_tolerance(market_return)
        )
    )

    # Each symbol has one row per minute here, so tick volume cannot skew this window.
    window = Window.partitionBy("symbol")
    is_fitted = (F.count("*").over(window) >= min_minutes) & exceeds(
        F.stddev_pop(market_return).over(window), _FLAT
    )
    beta = F.try_divide(
        F.covar_pop(symbol_return, market_return).over(window),
        F.var_pop(market_return).over(window),
    )
    residual = (
        symbol_return
        - F.avg(symbol_return).over(window)
        - beta * (market_return - F.avg(market_return).over(window))
    )
    residual_std_dev = F.stddev_pop("residual").over(window)
    return (
        returns.join(market_returns, "slot")
        .withColumns({"is_fitted": is_fitted, "beta": beta, "residual": residual})
        .where("is_fitted")
        .select(
            "symbol",
            F.timestamp_micros(F.col("slot") * to_micros(MINUTE)).alias("minute_start"),
            symbol_return,
            market_return,
            "beta",
            F.when(
                exceeds(residual_std_dev, _FLAT), F.col("residual") / residual_std_dev
            )
            .otherwise(0.0)
            .alias("residual_z"),
        )
        .withColumn("is_own_move", exceeds(F.abs("residual_z"), threshold))
    )


def daily_losses(history: DataFrame) -> DataFrame:
    """Compute each symbol's `loss` per `trade_date` as a fraction of its previous close.

    Gains are negative. The close is the date's last positive price in file order. Rows without a
    valid date are skipped.
    """
    trade_date = F.col("trade_date")
    parsed_date = F.when(
        trade_date.rlike(r"^\d{4}-\d\d-\d\d\z"), trade_date.try_cast("date")
    )
    closes = (
        history.withColumns(
            {"trade_date": parsed_date, "price": parse_number(F.col("price"))}
        )
        .where(has_symbol() & trade_date.isNotNull() & (F.col("price") > 0))
        .groupBy("symbol", "trade_date")
        .agg(F.max_by("price", "line_no").alias("close"))
    )
    previous_close = F.lag("close").over(
        Window.partitionBy("symbol").orderBy("trade_date")
    )
    loss = 1 - F.col("close") / previous_close
    return closes.select("symbol", "trade_date", loss.alias("loss")).dropna()


def watchlist_risk(
    history: DataFrame, watchlists: DataFrame, return_period_days: int = 20
) -> DataFrame:
    """Compute the value at risk and expected shortfall of each equally weighted watchlist.

    These are the minimum and mean of the worst `1 / return_period_days` of its daily losses, or
    null if its symbols have no loss data. Quantized loss bounds prune most dates first. Exact
    losses are then shuffled for all dates that could still be in the tail.
    """
    # Array sizes per symbol and per watchlist are bounded by the number of calendar days.
    loss_series = materialize(
        daily_losses(history)
        .groupBy("symbol")
        .agg(F.collect_list(F.struct("trade_date", "loss")).alias("days"))
        .select(
            "symbol", "days.trade_date", "days.loss", F.size("days").alias("loss_count")
        )
    )
    holdings, loss_series, holding_count = _partition_holdings(
        watched_symbols(watchlists).drop("viewed_at"), loss_series
    )
    tail_days = F.ceil(F.col("day_count") / return_period_days).cast("int")
    candidates = materialize(
        _screen_tail_dates(holdings, loss_series, holding_count, tail_days)
    )
    tail_losses = F.slice("losses", 1, tail_days)
    tail_sum = F.reduce(tail_losses, F.lit(0.0), lambda acc, x: acc + x)
    losses = _exact_losses(holdings, loss_series, holding_count, candidates)
    risk_metrics = losses.join(candidates.hint("merge"), "watchlist_id").withColumns(
        {
            "value_at_risk": F.array_min(tail_losses),
            "expected_shortfall": F.try_divide(tail_sum, tail_days),
        }
    )
    return watchlists.join(risk_metrics, "watchlist_id", "left").select(
        "watchlist_id",
        *(F.zeroifnull(name).alias(name) for name in ("symbol_count", "day_count")),
        "value_at_risk",
        "expected_shortfall",
    )


def _partition_holdings(
    holdings: DataFrame, loss_series: DataFrame
) -> tuple[DataFrame, DataFrame, int]:
    """Return holdings salted by `part`, loss series replicated per salt, and the holding count."""
    size_stats = GroupSizeStats.of(holdings, ["symbol"], _LISTS_PER_PART)
    salt_count = F.lit(1).cast("long")
    if size_stats.large is not None:
        holdings, loss_series = (
            rows.join(size_stats.large, "symbol", "left")
            for rows in (holdings, loss_series)
        )
        salt_count = F.coalesce(F.ceil(F.col(GROUP_ROWS) / _LISTS_PER_PART), salt_count)
    return (
        holdings.withColumn(
            "part", F.pmod(F.xxhash64("watchlist_id"), salt_count)
        ).drop(GROUP_ROWS),
        loss_series.withColumn(
            "part", F.explode(F.sequence(F.lit(0), salt_count - 1))
        ).drop(GROUP_ROWS),
        size_stats.small_rows + size_stats.large_rows,
    )


def _screen_tail_dates(
    holdings: DataFrame, loss_series: DataFrame, holding_count: int, tail_days: Column
) -> DataFrame:
    """Return each watchlist's `symbol_count`, `day_count` and candidate tail `dates`.

    A date is pruned only if at least `tail_days` other dates are guaranteed to have larger losses.
    """
    loss_counts = loss_series.select(*_PART_KEYS, "loss_count")
    holding_loss_counts = repartitioned_join(
        holdings, loss_counts, _PART_KEYS, "inner", holding_count
    )
    estimated_rows = (
        holding_count
        + _collect_sum(holding_loss_counts, F.col("loss_count")) // _LOSSES_PER_ROW
    )
    levels = loss_series.select(
        *_PART_KEYS, "trade_date", F.transform("loss", _quantize_loss).alias("level")
    )
    holding_levels = spread(
        repartitioned_join(holdings, levels, _PART_KEYS, "inner", estimated_rows),
        ["watchlist_id"],
        estimated_rows,
    )
    lower_bound = F.when(F.min("day.level") > _LOWEST_LEVEL, F.avg("day.level") - 1)
    watchlist_bounds = (
        holding_levels.select(
            "watchlist_id",
            F.posexplode(F.arrays_zip("trade_date", "level")).alias("place", "day"),
        )
        .groupBy("watchlist_id", "day.trade_date")
        .agg(
            F.count_if(F.col("place") == 0).alias("new_symbols"),
            lower_bound.otherwise(-math.inf).alias("at_least"),
            F.avg("day.level").alias("at_most"),
        )
        .groupBy("watchlist_id")
        .agg(
            F.sum("new_symbols").alias("symbol_count"),
            F.count("*").alias("day_count"),
            F.collect_list(F.struct("trade_date", "at_least", "at_most")).alias("days"),
        )
    )
    cutoff = F.element_at(F.sort_array("days.at_least"), -tail_days)
    candidate_days = F.filter("days", lambda day: day["at_most"] >= F.col("bar"))
    return watchlist_bounds.withColumn("bar", with_pushdown_barrier(cutoff)).select(
        "watchlist_id",
        "symbol_count",
        "day_count",
        candidate_days["trade_date"].alias("dates"),
    )


def _exact_losses(
    holdings: DataFrame,
    loss_series: DataFrame,
    holding_count: int,
    candidates: DataFrame,
) -> DataFrame:
    """Compute each watchlist's exact `losses` on its candidate dates, in descending order."""
    requested_loss_count = _collect_sum(
        candidates, F.col("symbol_count") * F.size("dates")
    )
    estimated_rows = (
        holding_count
        + (requested_loss_count + _collect_sum(loss_series, F.col("loss_count")))
        // _LOSSES_PER_ROW
    )
    holding_dates = repartitioned_join(
        holdings, candidates, ["watchlist_id"], "inner", estimated_rows
    )
    loss = F.get("loss", F.array_position("trade_date", F.col("date")).cast("int") - 1)
    holding_losses = (
        repartitioned_join(
            holding_dates, loss_series, _PART_KEYS, "inner", estimated_rows
        )
        .withColumn("date", F.explode("dates"))
        .select(*_PART_KEYS, "watchlist_id", "date", loss.alias("loss"))
        .groupBy(*_PART_KEYS, "watchlist_id")
        .agg(F.collect_list(F.struct("date", "loss")).alias("days"))
        .select("watchlist_id", "days.date", "days.loss")
    )
    return (
        spread(holding_losses, ["watchlist_id"], estimated_rows)
        .select("watchlist_id", F.inline(F.arrays_zip("date", "loss")))
        .groupBy("watchlist_id", "date")
        .agg(F.avg("loss").alias("loss"))
        .groupBy("watchlist_id")
        .agg(F.sort_array(F.collect_list("loss"), asc=False).alias("losses"))
    )


def _quantize_loss(loss: Column) -> Column:
    return F.ceil(F.greatest(loss * _LEVELS_PER_UNIT, F.lit(_LOWEST_LEVEL))).cast(
        "short"
    )


def _collect_sum(rows: DataFrame, column: Column) -> int:
    return rows.agg(F.sum(column)).first()[0] or 0


def _zero_within_tolerance(log_return: Column) -> Column:
    return F.when(F.abs(log_return) > TOLERANCE, log_return).otherwise(0.0)
