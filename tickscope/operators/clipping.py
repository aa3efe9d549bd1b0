"""Compute outlier-free baselines by iterative sigma clipping."""

from datetime import timedelta
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickscope.detector import DEFAULT_DETECTOR, Detector
from tickscope.functions.lifetimes import compute_moments_by_position
from tickscope.functions.numbers import TOLERANCE, exceeds
from tickscope.functions.times import slot_start
from tickscope.operators.ticks import filter_valid_ticks
from tickscope.series.groups import Columns, columns_by_name, map_groups, split_by_size
from tickscope.sources.scratch import materialize

_KEYS = ["symbol", "slot_start"]
_SCHEMA = (
    "symbol string, slot_start timestamp, tick_count bigint, kept_count bigint, rounds int, "
    "mean_price double, std_dev double"
)


def sigma_clipped_baseline(
    ticks: DataFrame,
    detector: Detector = DEFAULT_DETECTOR,
    bucket_width: timedelta | None = None,
) -> DataFrame:
    """Compute the sigma-clipped mean and standard deviation per symbol and time bucket.

    Each iteration recomputes the baseline and removes the prices the detector flags, until none
    are flagged. `rounds` counts the iterations that removed at least one price. `bucket_width`
    defaults to the detector's horizon.
    """
    prices = filter_valid_ticks(ticks).select(
        "symbol",
        slot_start("event_time", bucket_width or detector.horizon).alias("slot_start"),
        "price",
    )
    small, large = split_by_size(prices, _KEYS)
    clipped = map_groups(
        small, _KEYS, [], partial(_clip_in_task, detector=detector), _SCHEMA
    )
    return (
        clipped
        if large is None
        else clipped.unionByName(_clip_across_tasks(large, detector))
    )


def _clip_in_task(rows: pa.Table, group: np.ndarray, detector: Detector) -> Columns:
    price = rows["price"].to_numpy()
    tick_count = np.bincount(group)
    rounds = np.zeros(len(tick_count), dtype=np.int32)
    while True:
        moments = compute_moments_by_position(group, price, len(tick_count))
        std_dev = np.sqrt(moments.variance)
        is_volatile = std_dev > detector.min_std + TOLERANCE
        max_deviation = np.where(
            is_volatile, std_dev * (detector.threshold + TOLERANCE), np.inf
        )
        is_outlier = np.abs(price - moments.mean[group]) > max_deviation[group]
        if not is_outlier.any():
            break
        rounds[np.unique(group[is_outlier])] += 1
        group = group[~is_outlier]
        price = price[~is_outlier]
    return {
        **columns_by_name(rows.select(_KEYS).take(np.cumsum(tick_count) - 1)),
        "tick_count": tick_count,
        "kept_count": moments.n,
        "rounds": rounds,
        "mean_price": pa.array(moments.mean, mask=moments.n == 0),
        "std_dev": pa.array(std_dev, mask=moments.n == 0),
    }


def _clip_across_tasks(prices: DataFrame, detector: Detector) -> DataFrame:
    """Sigma-clip groups that are too large for one task.

    Inliers always form a contiguous range, so each iteration is one aggregation within its bounds.
    """
    prices = materialize(prices)
    price = F.col("price")
    mean = F.col("mean_price")
    std_dev = F.col("std_dev")
    low, high = F.col("_low"), F.col("_high")
    inlier_price = F.when(price.between(low, high), price)
    max_deviation = F.when(
        exceeds(std_dev, detector.min_std), std_dev * (detector.threshold + TOLERANCE)
    )
    has_outliers = F.coalesce(
        (F.col("_min") < low) | (F.col("_max") > high), F.lit(False)
    )

    rows = prices.withColumns(
        {"_low": F.lit(-np.inf), "_high": F.lit(np.inf), "rounds": F.lit(0)}
    )
    while True:
        stats = materialize(
            rows.groupBy(*_KEYS, "_low", "_high", "rounds")
            .agg(
                F.count("*").alias("tick_count"),
                F.count(inlier_price).alias("kept_count"),
                F.avg(inlier_price).alias("mean_price"),
                F.stddev_pop(inlier_price).alias("std_dev"),
                F.min(inlier_price).alias("_min"),
                F.max(inlier_price).alias("_max"),
            )
            .withColumns(
                {
                    "_low": F.greatest(low, mean - max_deviation),
                    "_high": F.least(high, mean + max_deviation),
                }
            )
            .withColumn("rounds", F.col("rounds") + has_outliers.cast("int"))
        )
        if stats.where(has_outliers).isEmpty():
            return stats.drop("_low", "_high", "_min", "_max")
        rows = prices.join(stats.select(*_KEYS, "_low", "_high", "rounds"), _KEYS)
