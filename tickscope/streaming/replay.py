"""Replay a stored table through a streaming job to backfill history or test a change."""

import math
from collections.abc import Callable, Mapping
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickscope.sources import folders
from tickscope.sources.scratch import scratch_folder, scratch_scope
from tickscope.streaming.run import Run

MIN_INCREMENTS_SETTING = "spark.tickscope.replay.minInstalments"

_DEFAULT_MIN_INCREMENTS = 2
# Watermarks evict state only between micro-batches, so batch size scales with cluster size.
_ROWS_PER_CORE = 1_000_000
_ROWS_PER_TASK = 100_000
# With more increments than this, a shuffle is cheaper than a small file per task and increment.
_MAX_FOLDERS_PER_TASK = 8

_REPLAY_SETTINGS = {
    # With artifact isolation, every restart would launch its own Python workers.
    "spark.sql.artifact.isolation.enabled": "false",
    # Evicting expired state can wait until the next increment.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    # The checkpoint is too short-lived to justify a checksum file for each of its files.
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}


class Job(Protocol):
    """A started streaming query, or a wrapper that runs one."""

    def awaitTermination(self) -> object:
        """Block until the job has finished all its work."""


StartJob = Callable[[DataFrame, Run], Job]


def replay(table: DataFrame, arrival_order: Column, start_job: StartJob) -> Run:
    """Stream `table` through a job in `arrival_order`, a non-null integer column.

    Rows are split into a few large increments. Rows with equal `arrival_order` are always in the
    same increment.
    """
    spark = table.sparkSession
    row_count, min_arrival, max_arrival = table.agg(
        F.count("*"), F.min(arrival_order), F.max(arrival_order)
    ).first()
    num_increments = max(
        int(spark.conf.get(MIN_INCREMENTS_SETTING, str(_DEFAULT_MIN_INCREMENTS))),
        math.ceil(row_count / (_ROWS_PER_CORE * spark.sparkContext.defaultParallelism)),
    )
    progress = (
        F.lit(0)
        if min_arrival == max_arrival
        else (arrival_order - float(min_arrival)) / float(max_arrival - min_arrival)
    )
    increment_col = F.least(
        F.floor(progress * num_increments), F.lit(num_increments - 1)
    )
    return replay_increments(
        table,
        increment_col,
        num_increments,
        start_job,
        _settings(spark, row_count / num_increments),
    )


def replay_increments(
    table: DataFrame,
    increment_col: Column,
    num_increments: int,
    start_job: StartJob,
    settings: Mapping[str, str] | None = None,
) -> Run:
    """Stream `table` through a job in `num_increments` parts, indexed from 0 by `increment_col`.

    The job stops after each increment and restarts from its checkpoint. Return the run config that
    points to this checkpoint.
    """
    spark = table.sparkSession
    run = Run(
        scratch_folder(spark, "checkpoint"),
        None,
        {**_REPLAY_SETTINGS, **(settings or {})},
    )
    with scratch_scope(spark):
        staging_dir = scratch_folder(spark, "staged")
        input_dir = scratch_folder(spark, "inbox")
        indexed = table.withColumn("instalment", increment_col)
        if num_increments > _MAX_FOLDERS_PER_TASK:
            indexed = indexed.hint("rebalance", "instalment")
        writer = indexed.write.option("maxRecordsPerFile", _ROWS_PER_TASK)
        writer.partitionBy("instalment").parquet(staging_dir)

        folders.make_dirs(spark, input_dir)
        stream = spark.readStream.schema(table.schema).parquet(
            input_dir, recursiveFileLookup=True
        )
        for index in range(num_increments):
            if folders.exists(spark, f"{staging_dir}/instalment={index}"):
                folders.move(
                    spark, f"{staging_dir}/instalment={index}", f"{input_dir}/{index}"
                )
            elif index == 0:
                # Run one batch even on empty input so the job can create its tables.
                table.limit(0).write.parquet(f"{input_dir}/{index}")
            else:
                continue
            start_job(stream, run).awaitTermination()
    return run


def _settings(spark: SparkSession, rows_per_batch: float) -> dict[str, str]:
    """Return settings that cap shuffle partitions according to the batch size.

    Every partition commits state files, and none are coalesced.
    """
    configured_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    required_partitions = max(math.ceil(rows_per_batch / _ROWS_PER_TASK), 1)
    return {
        "spark.sql.shuffle.partitions": str(
            min(configured_partitions, required_partitions)
        )
    }
