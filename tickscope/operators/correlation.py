"""Find symbols with correlated returns.

Correlation is computed only over the time slots two symbols share, so hash-based pruning would
risk false negatives. To avoid a self-join on symbols, they are grouped into bounded-size blocks by
trading period. Block pairs with too few shared slots are pruned. Each remaining pair (a tile) is
screened with a few matrix products in one task, and only qualifying symbol pairs become rows.
"""

import math
from dataclasses import dataclass
from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickscope.functions.numbers import TOLERANCE
from tickscope.functions.times import time_bucket_index
from tickscope.operators.ticks import filter_positive_ticks
from tickscope.series.components import connected_components, find_component_roots
from tickscope.series.ordered import Series
from tickscope.series.quantiles import medians
from tickscope.sources.scratch import lookup_table, materialize

# Maximum number of elements per matrix in a task, and of symbols per block.
_MAX_CELLS = 4_000_000
_MAX_BLOCK_SYMBOLS = 1_500
# Approximate elements per chunk. Comparing pairs holds about a dozen such matrices in memory.
_CELLS_PER_CHUNK = 100_000
# Relative error allowed for the sums of squares used in screening; an exact check follows.
_SCREEN_MARGIN = 1e-6


@dataclass(frozen=True)
class LinkRule:
    """Criteria for linking two symbols whose returns correlate over enough shared time slots."""

    slot: timedelta = timedelta(minutes=5)
    min_shared_slots: int = 20
    min_correlation: float = 0.8


DEFAULT_LINK_RULE = LinkRule()


def slot_prices(ticks: DataFrame, slot_width: timedelta) -> DataFrame:
    """Materialize the median positive `price` per symbol and `slot`, which is robust to spikes."""
    bucketed = filter_positive_ticks(ticks).withColumn(
        "slot", time_bucket_index("event_time", slot_width)
    )
    return materialize(medians(bucketed, ["symbol", "slot"], F.col("price"), "price"))


def slot_returns(prices: DataFrame) -> DataFrame:
    """Compute `log_return` between consecutive slots, given one `price` per symbol and `slot`.

    Partitioning by symbol is safe under skew, as the time range bounds the rows per symbol.
    """
    window = Window.partitionBy("symbol").orderBy("slot")
    is_consecutive = F.lag("slot").over(window) == F.col("slot") - 1
    log_return = F.when(
        is_consecutive, F.log(F.col("price") / F.lag("price").over(window))
    )
    return prices.select("symbol", "slot", log_return.alias("log_return")).dropna()


def correlated_pairs(ticks: DataFrame, rule: LinkRule = DEFAULT_LINK_RULE) -> DataFrame:
    """Return all symbol pairs that satisfy `rule`, with `symbol_a` < `symbol_b`."""
    return _find_links(slot_prices(ticks, rule.slot), rule, spanning_only=False).select(
        F.least("left", "right").alias("symbol_a"),
        F.greatest("left", "right").alias("symbol_b"),
        "shared_slots",
        "correlation",
    )


def comoving_groups(ticks: DataFrame, rule: LinkRule = DEFAULT_LINK_RULE) -> DataFrame:
    """Label each symbol with the lowest symbol and the size of its connected component."""
    prices = slot_prices(ticks, rule.slot)
    roots = connected_components(_find_links(prices, rule, spanning_only=True))
    members = materialize(
        prices.select("symbol")
        .distinct()
        .join(roots.withColumnRenamed("node", "symbol"), "symbol", "left")
        .select("symbol", F.coalesce("root", "symbol").alias("group_symbol"))
    )
    sizes = lookup_table(
        members.groupBy("group_symbol").agg(F.count("*").alias("group_size"))
    )
    return members.join(sizes, "group_symbol").select(
        "symbol", "group_symbol", "group_size"
    )


def assign_blocks(series: DataFrame) -> DataFrame:
    """Assign each symbol a `block`, grouping symbols whose `slots` cover a similar period.

    Blocks are small enough to bound matrix sizes and to give each core a block pair.
    """
    num_symbols, num_slots = (
        series.select(F.posexplode("slots"))
        .agg(F.count_if(F.col("pos") == 0), F.approx_count_distinct("col"))
        .first()
    )
    num_cores = series.sparkSession.sparkContext.defaultParallelism
    size_limits = (
        _MAX_BLOCK_SYMBOLS,
        _MAX_CELLS / max(num_slots, 1),
        num_symbols / math.sqrt(2 * num_cores),
    )
    slot_ranges = series.withColumns(
        {"first": F.array_min("slots"), "last": F.array_max("slots")}
    )
    ranked = (
        Series.of(slot_ranges, [], ["first", "last", "symbol"])
        .numbered("rank")
        .to_frame()
    )
    block = F.floor(F.col("rank") / max(math.ceil(min(size_limits)), 1))
    return materialize(ranked.select(*series.columns, block.alias("block")))


def overlapping_blocks(series: DataFrame, min_shared_slots: int) -> DataFrame:
    """Return the block pairs (`low` <= `high`) that share at least `min_shared_slots` slots."""
    # Encode each block's slots as a bitmap of 64-bit words and join blocks on the word index.
    slot_bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod("slot", 64).cast("int")
    )
    bitmaps = (
        series.select("block", F.explode("slots").alias("slot"))
        .groupBy("block", F.shiftright("slot", 6))
        .agg(F.bit_or(slot_bit))
    )
    shared_slots = F.sum(F.bit_count(F.col("low_bits").bitwiseAND(F.col("high_bits"))))
    return (
        bitmaps.toDF("low", "word", "low_bits")
        .join(bitmaps.toDF("high", "word", "high_bits"), "word")
        .where(F.col("low") <= F.col("high"))
        .groupBy("low", "high")
        .agg(shared_slots.alias("shared"))
        .where(F.col("shared") >= min_shared_slots)
        .drop("shared")
    )


def _find_links(prices: DataFrame, rule: LinkRule, spanning_only: bool) -> DataFrame:
    """Return the edges of the correlation graph.

    With `spanning_only`, return a reduced edge set with the same connected components.
    """
    points = F.collect_list(F.struct("slot", "log_return"))
    series = materialize(
        slot_returns(prices)
        .groupBy("symbol")
        .agg(points["slot"].alias("slots"), points["log_return"].alias("returns"))
        .where(F.size("slots") >= rule.min_shared_slots)
        .where(F.array_min("returns") < F.array_max("returns"))
    )
    series = assign_blocks(series)
    block_pairs = materialize(overlapping_blocks(series, rule.min_shared_slots))
    tile_blocks = block_pairs.withColumn(
        "block", F.explode(F.array_distinct(F.array("low", "high")))
    )
    tiles = series.join(tile_blocks, "block")

    def process_tile(tile: pd.DataFrame) -> pd.DataFrame:
        return _find_tile_links(tile, rule, spanning_only)

    schema = "left string, right string"
    if not spanning_only:
        schema += ", shared_slots bigint, correlation double"
    # Tiles are small but compute-intensive, so their partitions must not be coalesced.
    num_partitions = min(
        block_pairs.count() + 1, 4 * prices.sparkSession.sparkContext.defaultParallelism
    )
    by_tile = tiles.repartition(num_partitions, "low", "high").groupBy("low", "high")
    return by_tile.applyInPandas(process_tile, schema)


def _find_tile_links(
    tile: pd.DataFrame, rule: LinkRule, spanning_only: bool
) -> pd.DataFrame:
    symbols = tile["symbol"].to_numpy()
    col_index, slots = pd.factorize(np.concatenate(tile["slots"].to_list()))
    returns = np.full((len(tile), len(slots)), np.nan)
    row_index = np.repeat(np.arange(len(tile)), tile["slots"].map(len))
    returns[row_index, col_index] = np.concatenate(tile["returns"].to_list())

    low_rows, high_rows = (
        np.flatnonzero(tile["block"] == tile[side]) for side in ("low", "high")
    )
    chunks = np.array_split(
        low_rows, len(low_rows) * len(high_rows) // _CELLS_PER_CHUNK + 1
    )
    high_returns = returns[high_rows]
    is_candidate = np.concatenate(
        [
            _screen_candidate_pairs(returns[chunk], high_returns, rule)
            for chunk in chunks
        ]
    )
    if np.array_equal(low_rows, high_rows):
        is_candidate = np.triu(is_candidate, 1)
    left, right = (
        rows[index]
        for rows, index in zip(
            (low_rows, high_rows), np.nonzero(is_candidate), strict=True
        )
    )

    shared_slots = np.zeros(len(left), dtype=np.int64)
    correlation = np.zeros(len(left))
    for chunk in np.array_split(
        np.arange(len(left)), len(left) * len(slots) // _CELLS_PER_CHUNK + 1
    ):
        shared_slots[chunk], correlation[chunk] = _correlate(
            returns[left[chunk]], returns[right[chunk]]
        )
    is_linked = correlation >= rule.min_correlation - TOLERANCE

    if spanning_only:
        roots = find_component_roots(left[is_linked], right[is_linked], len(tile))
        links = pd.DataFrame({"left": symbols, "right": symbols[roots]})
        return links[roots != np.arange(len(tile))]
    pairs = {"left": symbols[left], "right": symbols[right]}
    return pd.DataFrame(
        {**pairs, "shared_slots": shared_slots, "correlation": correlation}
    )[is_linked]


def _screen_candidate_pairs(x: np.ndarray, y: np.ndarray, rule: LinkRule) -> np.ndarray:
    """Return a mask of the `x`-by-`y` row pairs that may satisfy `rule`. NaN means missing."""
    has_x = (~np.isnan(x)).astype(float)
    has_y = (~np.isnan(y)).astype(float).T
    x, y = np.nan_to_num(x), np.nan_to_num(y).T
    n = has_x @ has_y
    sum_x, sum_y = x @ has_y, has_x @ y
    squares_x = n * (x**2 @ has_y)
    squares_y = n * (has_x @ y**2)
    scaled_var_x = squares_x - sum_x**2
    scaled_var_y = squares_y - sum_y**2
    min_scaled_cov = (rule.min_correlation - _SCREEN_MARGIN) * np.sqrt(
        np.abs(scaled_var_x * scaled_var_y)
    )
    is_ill_conditioned = (scaled_var_x < _SCREEN_MARGIN * squares_x) | (
        scaled_var_y < _SCREEN_MARGIN * squares_y
    )
    both_nonzero = (squares_x > 0) & (squares_y > 0)
    meets_threshold = n * (x @ y) - sum_x * sum_y >= min_scaled_cov
    return (
        (n >= rule.min_shared_slots)
        & both_nonzero
        & (meets_threshold | is_ill_conditioned)
    )


def _correlate(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return row-wise shared slot counts and Pearson correlations (NaN if a side is constant)."""
    is_shared = ~np.isnan(x + y)
    n = is_shared.sum(axis=1)

    def subtract_mean(values: np.ndarray) -> np.ndarray:
        # Shift by one of the row's own values first, so a constant row becomes exactly zero.
        offset = np.take_along_axis(values, is_shared.argmax(axis=1)[:, None], axis=1)
        shifted = np.where(is_shared, values - offset, 0.0)
        return np.where(is_shared, shifted - (shifted.sum(axis=1) / n)[:, None], 0.0)

    x, y = subtract_mean(x), subtract_mean(y)
    with np.errstate(invalid="ignore"):
        return n, (x * y).sum(axis=1) / np.sqrt(
            (x * x).sum(axis=1) * (y * y).sum(axis=1)
        )
