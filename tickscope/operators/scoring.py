"""Batch scoring of historical ticks by event time, independent of arrival order."""

from datetime import timedelta
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickscope.detector import DEFAULT_DETECTOR, Detector, round_statistics
from tickscope.functions.times import slot_start
from tickscope.operators.ticks import TICK_ORDER, tick_series, filter_valid_ticks
from tickscope.series.folds import max_of, moments_of
from tickscope.series.groups import Columns, split_by_size
from tickscope.series.quantiles import medians
from tickscope.series.trailing import SPAN, Aggregates, with_trailing_aggregates
from tickscope.series.walk import State, stateful_scan
from tickscope.sources.scratch import lookup_table

# Scales a median absolute deviation to the standard deviation of a normal distribution.
MAD_TO_STD = 1.4826


def baseline_columns(moments: Column) -> dict[str, Column]:
    """Derive `window_count`, `average_price` and `std_dev` from a window's moments."""
    return {
        "window_count": F.zeroifnull(moments["n"]),
        "average_price": moments["mean"],
        "std_dev": F.sqrt(moments["variance"]),
    }


def raw_rolling_scores(
    ticks: DataFrame,
    detector: Detector = DEFAULT_DETECTOR,
    *,
    earlier_only: bool = False,
    also: Aggregates | None = None,
) -> DataFrame:
    """Return valid ticks with their trailing-window baseline, unrounded score and anomaly flag.

    The window is per symbol and covers `[event_time - horizon, event_time]`, inclusive at both
    ends. `also` specifies additional aggregates over the same window.
    """
    windowed = with_trailing_aggregates(
        filter_valid_ticks(ticks),
        ["symbol"],
        "event_time",
        [detector.horizon],
        {"_moments": (moments_of, F.col("price")), **(also or {})},
        strict=earlier_only,
    )
    baselines = windowed.withColumns(baseline_columns(F.col("_moments")))
    return detector.score(baselines.drop("_moments", SPAN))


def score_rolling(ticks: DataFrame, detector: Detector = DEFAULT_DETECTOR) -> DataFrame:
    """Score every valid tick against its symbol's trailing window, which includes the tick.

    Adds `average_price`, `std_dev` and `z_score`, rounded to two decimals, and `is_anomaly`.
    """
    return round_statistics(raw_rolling_scores(ticks, detector)).drop("window_count")


def score_prior_window(
    ticks: DataFrame, detector: Detector = DEFAULT_DETECTOR
) -> DataFrame:
    """Score every valid tick against strictly earlier ticks, counted in `prior_count`.

    A spike inflates the standard deviation of its own window, which can mask it in a thinly traded
    symbol. Excluding the tick from its baseline prevents this.
    """
    scores = raw_rolling_scores(ticks, detector, earlier_only=True)
    return scores.withColumnRenamed("window_count", "prior_count")


def repair_prices(ticks: DataFrame, detector: Detector = DEFAULT_DETECTOR) -> DataFrame:
    """Add `repaired_price`, forward-filling anomalies with the last non-anomalous price.

    This keeps bad prints out of charts and statistics without dropping ticks. The repaired price
    is null until the symbol's first non-anomalous tick.
    """
    ticks = filter_valid_ticks(ticks)
    scored = raw_rolling_scores(ticks, detector).select(*ticks.columns, "is_anomaly")
    normal_tick = F.when(~F.col("is_anomaly"), F.struct(*TICK_ORDER, "price"))
    series = tick_series(scored, sized_like=ticks).running(
        "_trusted", max_of(normal_tick)
    )
    repaired_price = F.col("_trusted.price").alias("repaired_price")
    return series.to_frame().select(*scored.columns, repaired_price)


def score_robust(
    ticks: DataFrame,
    detector: Detector = DEFAULT_DETECTOR,
    bucket_size: timedelta | None = None,
) -> DataFrame:
    """Score ticks using the median and median absolute deviation per symbol and time bucket.

    Both statistics are robust to outliers, so neighbouring spikes do not mask each other. Buckets
    are one horizon long by default. Adds `median_price`, `mad`, `robust_z` and `is_anomaly`.
    """
    keys = ["symbol", "_slot"]
    bucketed = filter_valid_ticks(ticks).withColumn(
        "_slot", slot_start("event_time", bucket_size or detector.horizon)
    )
    price = F.col("price")
    median_price = F.col("median_price")
    small_df, large_df = split_by_size(bucketed, keys)
    for name, value in (("median_price", price), ("mad", F.abs(price - median_price))):
        small_df = small_df.withColumn(
            name, F.median(value).over(Window.partitionBy(*keys))
        )
        if large_df is not None:
            large_df = large_df.join(
                lookup_table(medians(large_df, keys, value, name)), keys
            )
    return (
        (small_df if large_df is None else small_df.unionByName(large_df))
        .withColumn(
            "robust_z", detector.z_score(price, median_price, F.col("mad") * MAD_TO_STD)
        )
        .withColumn("is_anomaly", detector.flags(F.col("robust_z")))
        .drop("_slot")
    )


def ewma_scores(
    ticks: DataFrame, detector: Detector = DEFAULT_DETECTOR, weight: float = 0.05
) -> DataFrame:
    """Score ticks against an exponentially weighted mean and variance, with no fixed horizon.

    Each tick is scored against the previous baseline, then updates it with smoothing factor
    `weight`. Adds `ewma_price` (the updated mean), the unrounded `z_score` and `is_anomaly`.
    """
    baselines = stateful_scan(
        tick_series(filter_valid_ticks(ticks)),
        "price",
        partial(_update_ewma, weight=weight),
        "ewma_price double, average_price double, std_dev double",
    )
    return detector.score(baselines).drop("average_price", "std_dev")


def _update_ewma(
    prices: np.ndarray, state: State, weight: float
) -> tuple[Columns, State]:
    def compute_ewma(initial: float, values: np.ndarray) -> np.ndarray:
        return (
            pd.Series(np.r_[initial, values])
            .ewm(alpha=weight, adjust=False)
            .mean()
            .to_numpy()
        )

    mean, variance = state or (prices[0], 0.0)
    means = compute_ewma(mean, prices)
    variances = compute_ewma(variance, (1 - weight) * (prices - means[:-1]) ** 2)
    columns = {
        "ewma_price": means[1:],
        "average_price": means[:-1],
        "std_dev": np.sqrt(variances[:-1]),
    }
    return columns, [means[-1], variances[-1]]
