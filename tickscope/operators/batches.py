"""Score ticks with live scoring semantics: one baseline per symbol and arrival batch.

After each batch, a symbol's window contains the ticks received so far that are within one horizon
of its latest event time. Every tick in the batch is scored against that window, including late
ticks that fall outside it. The streaming scorer applies these same functions to each micro-batch.
"""

import math
from collections.abc import Sequence
from datetime import timedelta
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickscope.detector import DEFAULT_DETECTOR, Detector, round_statistics
from tickscope.functions import moments
from tickscope.functions.lifetimes import compute_batch_windows
from tickscope.functions.times import to_micros, shift
from tickscope.operators.scoring import baseline_columns
from tickscope.operators.ticks import filter_valid_ticks
from tickscope.series.folds import max_of
from tickscope.series.groups import (
    GROUP_ROWS,
    GroupSizeStats,
    Columns,
    columns_by_name,
    find_large_groups,
    map_groups,
    max_group_rows,
    split_by_size,
    split_large_groups,
)
from tickscope.series.ordered import Series
from tickscope.series.trailing import TIME_BUCKET, time_bucket, with_time_buckets
from tickscope.sources.scratch import lookup_table, materialize

BATCH_KEYS = ["symbol", "batch_no"]

# Sentinel batch number for replaying ticks retained from earlier batches; below any real batch.
EARLIER_BATCH_NO = -(2**62)

_BASELINE_SCHEMA = (
    "newest_time timestamp, window_count bigint, average_price double, std_dev double"
)


def with_baselines(
    ticks: DataFrame, horizon: timedelta, at_most: float = math.inf
) -> DataFrame:
    """Return valid ticks with their batch's baseline.

    `at_most` is an upper bound on the row count. If small enough, the group size count is skipped.
    """
    small_groups = filter_valid_ticks(ticks)
    large_groups = None
    small_row_count = 0
    if at_most > max_group_rows(ticks.sparkSession):
        sizes = GroupSizeStats.of(small_groups, ["symbol"])
        (small_groups, large_groups), small_row_count = (
            split_large_groups(small_groups, ["symbol"], sizes.large),
            sizes.small_rows,
        )
    rows = _compute_baselines(
        small_groups, ["symbol"], horizon, once_per_batch=False, size=small_row_count
    )
    if large_groups is not None:
        baselines = materialize(_compute_baselines_by_time_range(large_groups, horizon))
        rows = rows.unionByName(large_groups.join(baselines, BATCH_KEYS))
    return rows


def raw_batch_scores(
    ticks: DataFrame, detector: Detector = DEFAULT_DETECTOR
) -> DataFrame:
    """Return valid ticks with their batch's baseline, unrounded z-score and anomaly flag."""
    rows = with_baselines(ticks, detector.horizon)
    return detector.score(rows.drop("newest_time", "window_count"))


def score_batches(ticks: DataFrame, detector: Detector = DEFAULT_DETECTOR) -> DataFrame:
    """Reproduce the live scorer's output by replaying ticks in ascending `batch_no` order.

    Adds `average_price`, `std_dev` and `z_score`, rounded to two decimals, and `is_anomaly`.
    """
    return round_statistics(raw_batch_scores(ticks, detector))


def window_stats(
    ticks: DataFrame, horizon: timedelta = DEFAULT_DETECTOR.horizon
) -> DataFrame:
    """Return the unrounded baseline for each symbol and batch with at least one valid tick."""
    small_groups, large_groups = split_by_size(filter_valid_ticks(ticks), ["symbol"])
    prices = small_groups.select(*BATCH_KEYS, "event_time", "price")
    stats = _compute_baselines(prices, ["symbol"], horizon, once_per_batch=True).drop(
        "event_time", "price"
    )
    if large_groups is not None:
        stats = stats.unionByName(
            _compute_baselines_by_time_range(large_groups, horizon)
        )
    return stats.withColumnsRenamed(
        {"window_count": "tick_count", "average_price": "mean_price"}
    )


def retained_ticks(
    ticks: DataFrame, horizon: timedelta = DEFAULT_DETECTOR.horizon
) -> DataFrame:
    """Return each symbol's current window: ticks within one horizon of its latest event time."""
    latest_times = lookup_table(
        ticks.groupBy("symbol").agg(F.max("event_time").alias("_newest"))
    )
    return (
        ticks.join(latest_times, "symbol")
        .where(F.col("event_time") >= shift("_newest", -horizon))
        .select(*ticks.columns)
    )


def _compute_baselines_by_time_range(ticks: DataFrame, horizon: timedelta) -> DataFrame:
    """Compute per-batch baselines for symbols too large for one task.

    Each batch is assigned to the time bucket of the latest event time seen so far, and needs only
    the ticks in that bucket and the preceding horizon. It is replayed as a marker row with a null
    price. Skewed buckets are salted: ticks are spread across salt values, batch markers are
    replicated to every salt value, and the partial moments are merged.
    """
    keys = ["symbol", TIME_BUCKET]
    latest_times = materialize(
        ticks.groupBy(*BATCH_KEYS).agg(F.max("event_time").alias("_latest"))
    )
    batches = (
        Series.of(latest_times, ["symbol"], ["batch_no"])
        .running("event_time", max_of(F.col("_latest")))
        .to_frame()
        .select(
            *BATCH_KEYS,
            "event_time",
            time_bucket("event_time", horizon).alias(TIME_BUCKET),
        )
    )
    bucketed = with_time_buckets(ticks, "event_time", horizon)

    skewed_buckets = find_large_groups(bucketed, keys)
    if skewed_buckets is not None:
        max_rows = max_group_rows(ticks.sparkSession)
        num_salts = F.coalesce(F.ceil(F.col(GROUP_ROWS) / max_rows), F.lit(1))
        # IDs give redelivered ticks different hashes. Without IDs, the partition ID still spreads
        # them out, and it is stable across task retries.
        salt = F.pmod(F.xxhash64(*ticks.columns, F.spark_partition_id()), num_salts)
        bucketed = bucketed.join(skewed_buckets, keys, "left").withColumn("_lane", salt)
        batches = batches.join(skewed_buckets, keys, "left").select(
            *batches.columns,
            F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("_lane"),
        )
        keys = [*keys, "_lane"]

    rows = bucketed.select(*batches.columns, "price").unionByName(
        batches, allowMissingColumns=True
    )
    n = F.col("window_count")
    partial_moments = F.when(
        n > 0,
        moments.make_moments_struct(n, F.col("average_price"), F.col("std_dev") ** 2),
    )
    return (
        _compute_baselines(rows, keys, horizon, once_per_batch=True)
        .where(F.col("price").isNull())
        .groupBy(*BATCH_KEYS, "newest_time")
        .agg(
            moments.merge_moments_array(F.collect_list(partial_moments)).alias(
                "_moments"
            )
        )
        .withColumns(baseline_columns(F.col("_moments")))
        .drop("_moments")
    )


def _compute_baselines(
    rows: DataFrame,
    keys: Sequence[str],
    horizon: timedelta,
    once_per_batch: bool,
    size: int = 0,
) -> DataFrame:
    """Add the group's end-of-batch baseline to each row.

    With `once_per_batch`, only the first row of each group and batch is returned.
    """
    return map_groups(
        rows,
        keys,
        ["batch_no", "price"],
        partial(
            _add_baselines,
            horizon_micros=to_micros(horizon),
            once_per_batch=once_per_batch,
        ),
        f"{rows.schema.toNullable().toDDL()}, {_BASELINE_SCHEMA}",
        size,
    )


def _add_baselines(
    rows: pa.Table, group: np.ndarray, horizon_micros: int, once_per_batch: bool
) -> Columns:
    batch_no = rows["batch_no"].to_numpy()
    price = rows["price"].to_numpy()
    event_time = rows["event_time"].cast(pa.int64()).to_numpy()
    batch_index, latest_times, window = compute_batch_windows(
        group, batch_no, event_time, price, horizon_micros
    )
    if once_per_batch:
        batch_index, first_rows = np.unique(batch_index, return_index=True)
        rows = rows.take(first_rows)
    return {
        **columns_by_name(rows),
        "newest_time": latest_times[batch_index],
        "window_count": window.n[batch_index],
        "average_price": window.mean[batch_index],
        "std_dev": np.sqrt(window.variance)[batch_index],
    }
