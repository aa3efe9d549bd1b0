"""Detect sustained price level shifts that are not visible in any single tick."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickscope.detector import DEFAULT_DETECTOR, Detector
from tickscope.functions.numbers import TOLERANCE
from tickscope.functions.times import MINUTE, slot_start
from tickscope.operators.scoring import raw_rolling_scores
from tickscope.operators.ticks import (
    TICK_COLUMNS,
    filter_positive_ticks,
    tick_series,
    filter_valid_ticks,
)
from tickscope.series.groups import Columns, map_groups
from tickscope.series.quantiles import medians
from tickscope.series.walk import State, stateful_scan


def cusum_drift_alerts(
    ticks: DataFrame,
    detector: Detector = DEFAULT_DETECTOR,
    slack: float = 1.0,
    limit: float = 10.0,
) -> DataFrame:
    """Return the ticks where the two-sided CUSUM of rolling z-scores exceeds `limit` (Page, 1954).

    Scores are clipped to the detector's threshold so a single spike cannot trigger an alert. Each
    tick updates an upward and a downward sum with its score, less `slack`; an alert resets both.
    """
    ticks = filter_valid_ticks(ticks).select(*TICK_COLUMNS)
    bound = F.lit(detector.threshold)
    scores = raw_rolling_scores(ticks, detector).select(
        "tick_id",
        "symbol",
        "event_time",
        F.least(F.greatest("z_score", -bound), bound).alias("z"),
    )
    scan_fn = partial(_accumulate_drift, slack=slack, limit=limit)
    drift = F.col("drift")
    return (
        stateful_scan(
            tick_series(scores, sized_like=ticks), "z", scan_fn, "drift double"
        )
        .where(drift != 0)
        .select(
            "tick_id",
            "symbol",
            "event_time",
            F.when(drift > 0, "up").otherwise("down").alias("direction"),
            F.abs(drift).alias("drift_sum"),
        )
    )


def _accumulate_drift(
    scores: np.ndarray, state: State, slack: float, limit: float
) -> tuple[Columns, State]:
    """Run CUSUM over `scores` and return the `drift` column and the updated state.

    `drift` is the sum that triggered an alert (negative if downward), or 0 if there was no alert.
    """
    up, down = state or (0.0, 0.0)
    limit += TOLERANCE
    drift = np.zeros(len(scores))
    for index, score in enumerate(scores.tolist()):
        up = max(0.0, up + score - slack)
        down = max(0.0, down - score - slack)
        if up > limit or down > limit:
            drift[index] = up if up > limit else -down
            up = down = 0.0
    return {"drift": drift}, [up, down]


def price_level_segments(
    ticks: DataFrame, min_points: int = 5, min_shift: float = 0.005
) -> DataFrame:
    """Split each symbol's per-minute median prices into stable levels by binary segmentation.

    The split point minimizes total squared deviation with at least `min_points` on each side. It
    is accepted if the two means differ by more than `min_shift` times the segment mean. A task
    holds at most one point per symbol and minute, regardless of the tick count.
    """
    keys = ["symbol", "minute"]
    bucketed = filter_positive_ticks(ticks).withColumn(
        "minute", slot_start("event_time", MINUTE)
    )
    return map_groups(
        medians(bucketed, keys, F.col("price"), "price"),
        ["symbol"],
        ["minute"],
        partial(_segment_prices, min_points=min_points, min_shift=min_shift),
        "symbol string, first_minute timestamp, last_minute timestamp, point_count bigint, "
        "mean_price double",
    )


def _segment_prices(
    points: pa.Table, group: np.ndarray, min_points: int, min_shift: float
) -> Columns:
    price = points["price"].to_numpy()
    group_ends = np.cumsum(np.bincount(group))
    pending = list(zip(np.r_[0, group_ends[:-1]], group_ends, strict=True))
    segments = []
    while pending:
        start, stop = pending.pop()
        split = _find_best_split(price[start:stop], min_points, min_shift)
        if split is None:
            segments.append((start, stop))
        else:
            pending += [(start, start + split), (start + split, stop)]
    start, stop = np.array(sorted(segments)).T
    return {
        "symbol": points["symbol"].take(start),
        "first_minute": points["minute"].take(start),
        "last_minute": points["minute"].take(stop - 1),
        "point_count": stop - start,
        "mean_price": np.add.reduceat(price, start) / (stop - start),
    }


def _find_best_split(
    price: np.ndarray, min_points: int, min_shift: float
) -> int | None:
    """Return the best split index, or None if `min_points` or `min_shift` is not satisfied."""
    if len(price) < 2 * min_points:
        return None
    candidates = np.arange(min_points, len(price) - min_points + 1)
    cost = (
        _prefix_squared_deviations(price)[candidates - 1]
        + _prefix_squared_deviations(price[::-1])[len(price) - candidates - 1]
    )
    split = candidates[np.argmax(cost <= cost.min() * (1 + TOLERANCE))]
    is_shift = (
        abs(price[:split].mean() - price[split:].mean()) > min_shift * price.mean()
    )
    return split if is_shift else None


def _prefix_squared_deviations(values: np.ndarray) -> np.ndarray:
    """Return each prefix's sum of squared deviations from its own mean."""
    shifted = values - values[0]
    sum_squares = np.cumsum(shifted**2) - np.cumsum(shifted) ** 2 / np.arange(
        1, len(values) + 1
    )
    return np.maximum(sum_squares, 0.0)
