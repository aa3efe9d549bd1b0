"""An hour-partitioned table of unrounded rolling scores that supports upserting late ticks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickscope.detector import DEFAULT_DETECTOR, Detector
from tickscope.functions.times import shift, time_bucket_index
from tickscope.operators.scoring import raw_rolling_scores
from tickscope.operators.ticks import TICK_COLUMNS, filter_valid_ticks
from tickscope.series.folds import sum_of
from tickscope.sources.scratch import cached, lookup_table, materialize
from tickscope.sources.tables import (
    is_concentrated_in_few_hours,
    prune_hourly_partitions,
    read_hourly_table,
    upsert_hourly_partitions,
    write_hourly_partitions,
)

SCORE_SCHEMA = (
    "symbol string, price double, event_time timestamp, window_count bigint, "
    "average_price double, std_dev double, z_score double, is_anomaly boolean"
)


def write_scores(
    ticks: DataFrame, table: str, detector: Detector = DEFAULT_DETECTOR
) -> None:
    """Score the valid ticks and overwrite the hourly partitions they cover."""
    scores = raw_rolling_scores(ticks.select(*TICK_COLUMNS), detector)
    is_skewed = is_concentrated_in_few_hours(filter_valid_ticks(ticks), "event_time")
    write_hourly_partitions(scores, "event_time", table, rebalance=not is_skewed)


def read_scores(spark: SparkSession, table: str) -> DataFrame:
    """Read the stored scores, including `date` and `hour` for partition pruning."""
    return read_hourly_table(spark, table, f"tick_id bigint, {SCORE_SCHEMA}")


def merge_ticks(
    ticks: DataFrame, table: str, detector: Detector = DEFAULT_DETECTOR
) -> DataFrame:
    """Incrementally upsert ticks into the table, with the same result as a full recompute.

    Returns the changes: an 'insert' per new tick and an 'update' per existing tick whose window
    gained a tick. Only time buckets around the incoming ticks are read and rescored. Changes are
    detected by window count, so the merge is idempotent and a rerun completes an interrupted one.
    """
    horizon = detector.horizon
    ticks = materialize(filter_valid_ticks(ticks).select(*TICK_COLUMNS))
    bucket = time_bucket_index("event_time", horizon)
    scan_buckets = ticks.select(
        "symbol", F.explode(F.sequence(bucket - 1, bucket + 1)).alias("block")
    )
    stored_scores = read_scores(ticks.sparkSession, table)
    nearby_scores = (
        prune_hourly_partitions(
            stored_scores,
            ticks,
            shift("event_time", -horizon),
            shift("event_time", horizon),
        )
        .withColumn("block", bucket)
        .join(lookup_table(scan_buckets.distinct()), ["symbol", "block"], "left_semi")
        .select(*TICK_COLUMNS, "z_score", "window_count")
        .withColumnsRenamed({"z_score": "old_z", "window_count": "old_count"})
    )
    incoming_ticks = ticks.withColumn("is_given", F.lit(1))
    old_count = F.col("old_count")
    # Fast path: usually no incoming tick is already stored, which `tick_id` alone can confirm.
    if nearby_scores.join(ticks, "tick_id", "left_semi").isEmpty():
        merged = nearby_scores.unionByName(incoming_ticks, allowMissingColumns=True)
    else:
        merged = nearby_scores.join(incoming_ticks, [*TICK_COLUMNS], "full")
    with cached(merged):
        changes = materialize(
            raw_rolling_scores(
                merged, detector, also={"given": (sum_of, F.col("is_given"))}
            )
            .where((F.col("given") > 0) & ~F.col("window_count").eqNullSafe(old_count))
            .drop("is_given", "given")
        )
    scores = changes.drop("old_z", "old_count")
    upsert_hourly_partitions(scores, "event_time", ["tick_id"], table, balanced=True)
    return changes.select(
        "tick_id",
        "symbol",
        F.when(old_count.isNull(), "insert").otherwise("update").alias("action"),
        "old_z",
        F.col("z_score").alias("new_z"),
        "is_anomaly",
    )
