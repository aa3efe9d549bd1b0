"""Compact the scorer's small CSV files so that reports can query the full history."""

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from tickscope.sources.manifest import Manifest
from tickscope.sources.output_folder import list_files, read_lines
from tickscope.sources.scratch import scratch_scope
from tickscope.sources.tables import (
    HOUR_COLUMNS,
    read_hourly_table,
    upsert_hourly_partitions,
)


def compact_output(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Upsert committed CSV files from `folder` into a typed, hour-partitioned table and return it.

    The table checkpoints the last commit record processed, so each run reads only new files and
    rewrites only the affected partitions. A folder with no commit records is always read in full.

    Rows are upserted by file name, so reruns are idempotent, even after a crash. Rows from files
    since removed from the folder are retained. The source folder is not modified.
    """
    source_manifest = Manifest.of(spark, folder)
    checkpoint = Manifest.of(
        spark, f"{table}/_compacted/{sha256(source_manifest.root.encode()).hexdigest()}"
    )
    new_commits = range(checkpoint.position() + 1, source_manifest.record_count())
    rows = read_lines(
        list_files(spark, folder, new_commits).where("is_committed"), folder
    )
    with scratch_scope(spark):
        upsert_hourly_partitions(rows, "event_time", ["file_name"], table)
    if new_commits:
        checkpoint.append(new_commits[-1])
    return read_hourly_table(spark, table, rows.schema.toNullable().toDDL()).drop(
        *HOUR_COLUMNS
    )
