"""Deadband downsampling for charts: keep ticks outside the band around the last kept price."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickscope.functions.numbers import TOLERANCE
from tickscope.operators.ticks import TICK_ORDER, tick_series, filter_valid_ticks
from tickscope.series.groups import Columns
from tickscope.series.walk import SliceSummarizer, State, stateful_scan


def trend_downsample(ticks: DataFrame, min_move: float = 0.002) -> DataFrame:
    """Keep each series' endpoints and ticks that moved over `min_move` from the last kept price."""
    if not 0 <= min_move < 1:
        raise ValueError(f"min_move must be at least 0 and below 1, got {min_move}")
    columns = ["tick_id", "symbol", "event_time", "price"]
    ticks = filter_valid_ticks(ticks).select(*columns)
    deadband = DeadbandFilter(min_move)
    summarizer = SliceSummarizer(deadband.summarize, deadband.cross)
    flags = stateful_scan(
        tick_series(ticks), "price", deadband.step, "is_kept boolean", summarizer
    )
    last_ticks = ticks.groupBy("symbol").agg(
        F.max(F.struct(*TICK_ORDER, "price")).alias("tick")
    )
    downsampled = flags.where("is_kept").select(*columns)
    return downsampled.unionByName(last_ticks.select("symbol", "tick.*")).distinct()


@dataclass(frozen=True)
class DeadbandFilter:
    """Deadband filter whose state is the reference price, i.e. the last price kept.

    On a trending series, the output depends on the initial state indefinitely. However, a slice's
    output is determined by its first kept tick, and only a few of its running highs and lows are
    candidates for that tick.
    """

    min_move: float

    def step(self, prices: np.ndarray, state: State) -> tuple[Columns, State]:
        """Scan consecutive prices and return the `is_kept` mask and the updated state."""
        is_kept = np.zeros(len(prices), dtype=bool)
        is_kept[0] = not state
        (ref_price,) = state or [float(prices[0])]
        width = self._width(ref_price)
        for index, price in enumerate(prices.tolist()):
            if abs(price - ref_price) > width:
                is_kept[index] = True
                ref_price, width = price, self._width(price)
        return {"is_kept": is_kept}, [ref_price]

    def summarize(self, prices: np.ndarray) -> np.ndarray:
        """Return a slice's candidate first kept prices, followed by the final state for each."""
        highs = np.maximum.accumulate(prices)
        lows = np.minimum.accumulate(prices)
        extrema = np.flatnonzero(
            np.r_[True, (highs[1:] > highs[:-1]) | (lows[1:] < lows[:-1])]
        )
        # No band can contain both the first price and a price beyond this distance from it.
        max_distance = 3 * self._width(prices[0]) / (1 - self.min_move)
        is_out_of_range = np.r_[
            np.abs(prices[extrema] - prices[0]) > max_distance, True
        ]
        candidates = extrema[: is_out_of_range.argmax() + 1]

        last_kept = self._next_kept(prices)
        while ((successors := last_kept[last_kept]) != last_kept).any():
            last_kept = successors
        return np.r_[prices[candidates], prices[last_kept[candidates]]]

    def cross(self, summary: np.ndarray, state: State) -> State:
        """Compute the state after a slice from its summary and the incoming state."""
        first_kept, last_kept = np.split(summary, 2)
        if not state:
            return last_kept[:1].tolist()
        return (
            last_kept[np.abs(first_kept - state[0]) > self._width(state[0])][
                :1
            ].tolist()
            or state
        )

    def _width(self, ref_price: float | np.ndarray) -> float | np.ndarray:
        return self.min_move * abs(ref_price) + TOLERANCE

    def _next_kept(self, prices: np.ndarray) -> np.ndarray:
        """Return the index of the next tick outside each tick's band, or its own index if none."""
        size, width = len(prices), self._width(prices)
        # Sparse table: level k holds the maximum and minimum of the next 2 ** k prices.
        levels = [(prices, prices)]
        while (span := 1 << len(levels) - 1) < size:
            next_idx, (highs, lows) = (
                np.minimum(np.arange(size) + span, size - 1),
                levels[-1],
            )
            levels.append(
                (np.maximum(highs, highs[next_idx]), np.minimum(lows, lows[next_idx]))
            )
        pos = np.arange(size)
        for level, (highs, lows) in reversed(list(enumerate(levels))):
            idx = np.minimum(pos, size - 1)
            pos += ((highs[idx] - prices <= width) & (prices - lows[idx] <= width)) * (
                1 << level
            )
        return np.where(pos < size, pos, np.arange(size))
