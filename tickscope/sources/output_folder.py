"""The flat folder of CSV files that the scorer writes and the dashboard reads.

The scorer commits its files to a `Manifest`. Without a manifest, readers fall back to listing the
folder and treat files as committed unless a Spark file sink's metadata log omits them.
"""

import math
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime, timedelta
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickscope.detector import SCORED_COLUMNS
from tickscope.functions.times import to_micros
from tickscope.operators.output_files import (
    CSV_HEADER,
    MAX_FILE_AGE,
    MAX_RECENT_FILES,
    is_csv,
    parse_output_files,
    recent_files,
)
from tickscope.operators.scored import with_minutes_elapsed
from tickscope.sources import folders
from tickscope.sources.manifest import Manifest
from tickscope.sources.price_csv import CSV_DIALECT
from tickscope.sources.scratch import materialize

_CSV_OPTIONS = {
    **CSV_DIALECT,
    # Spark's default format would drop the microseconds.
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
    # Keep each file small enough to be validated and parsed as a whole.
    "maxRecordsPerFile": "20000",
}
_ENTRY_COLUMNS = "file_name string, modified_at bigint, is_committed boolean"
_ENTRY = pa.schema(
    {"file_name": "string", "modified_at": "int64", "is_committed": "bool"}
)
_RECORDS_PER_TASK = 200
_TEXT_BYTES_PER_BATCH = 8 << 20


def append_scored(scored_df: DataFrame, folder: str, position: int) -> None:
    """Idempotently append scored ticks to the folder and commit them at `position`.

    Positions must increase between calls, except that the last may be retried after a crash.
    """
    manifest = Manifest.of(scored_df.sparkSession, folder)
    committed_position = manifest.position()
    if committed_position > position:
        raise FileExistsError(
            f"{folder} was written under another checkpoint; use a new folder"
        )
    if committed_position == position:
        return
    if not manifest.record_count():
        # Without an initial record, files from a failed first attempt would count as committed.
        manifest.append(committed_position)
    staging_dir = f"_staging/{uuid4().hex}"
    output_df = scored_df.select(*SCORED_COLUMNS).toDF(*CSV_HEADER)
    output_df.write.options(**_CSV_OPTIONS).csv(f"{folder}/{staging_dir}")
    header_size = len(",".join(CSV_HEADER)) + 1
    part_files = [
        p
        for p in manifest.listing(staging_dir)
        if p.extension == "csv" and p.size > header_size
    ]
    for part_file in part_files:
        manifest.store.move(part_file.path, f"{manifest.root}/{part_file.base_name}")
    manifest.append(position, [part_file.base_name for part_file in part_files])
    manifest.store.delete_dir(f"{manifest.root}/{staging_dir}")


def list_files(
    spark: SparkSession, folder: str, record_range: range | None = None
) -> DataFrame:
    """Return each file's `file_name`, `modified_at` and `is_committed`.

    `record_range` selects the manifest records to read and defaults to all of them.
    """
    manifest = Manifest.of(spark, folder)
    if count := manifest.record_count():
        entries = _files_from_manifest(
            spark, manifest, range(count) if record_range is None else record_range
        )
    else:
        entries = _files_from_listing(spark, manifest, folder)
    return entries.withColumn("modified_at", F.timestamp_micros("modified_at"))


def read_lines(files: DataFrame, folder: str) -> DataFrame:
    """Read the CSV files listed in `files` into typed rows using `parse_output_files`."""
    manifest = Manifest.of(files.sparkSession, folder)

    def read_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, buffered_size, start = [], 0, 0
            for end, name in enumerate(batch["file_name"].to_pylist(), 1):
                texts.append(manifest.read_text(name))
                buffered_size += len(texts[-1] or "")
                if buffered_size >= _TEXT_BYTES_PER_BATCH or end == len(batch):
                    yield batch[start:end].append_column(
                        "file_text", pa.array(texts, pa.string())
                    )
                    texts, buffered_size, start = [], 0, end

    # File names are small but expensive to process, so set the task count instead of using AQE.
    task_count = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    file_names = files.where(is_csv()).select("file_name").repartition(task_count)
    return parse_output_files(
        file_names.mapInArrow(read_files, "file_name string, file_text string")
    )


def read_scored(spark: SparkSession, folder: str) -> DataFrame:
    """Read all committed files into typed rows, matching columns by each file's header.

    Corrupt files are skipped, and a missing folder yields an empty DataFrame.
    """
    return read_lines(list_files(spark, folder).where("is_committed"), folder).drop(
        "file_name"
    )


def load_recent_output(
    spark: SparkSession,
    folder: str,
    as_of: datetime | None = None,
    max_age: timedelta = MAX_FILE_AGE,
    max_files: int = MAX_RECENT_FILES,
) -> DataFrame:
    """Load typed rows from the latest CSV files, committed or not, and add `minutes_elapsed`.

    `as_of` defaults to now; manifest records older than `max_age` are not read. Corrupt files are
    skipped but count toward `max_files`. The result is a snapshot, unaffected by later writes from
    the scorer.
    """
    as_of = as_of or datetime.now(UTC)
    cutoff_micros = to_micros(
        as_of.astimezone(UTC) - max_age - datetime.fromtimestamp(0, UTC)
    )
    files = list_files(
        spark, folder, Manifest.of(spark, folder).records_since(cutoff_micros)
    )
    lines = read_lines(recent_files(files, as_of, max_age, max_files), folder)
    return with_minutes_elapsed(materialize(lines.drop("file_name").hint("rebalance")))


def _files_from_manifest(
    spark: SparkSession, manifest: Manifest, record_range: range
) -> DataFrame:
    def read_records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index in batch["id"].to_pylist():
                yield pa.RecordBatch.from_pylist(manifest.entries(index), _ENTRY)

    task_count = max(1, math.ceil(len(record_range) / _RECORDS_PER_TASK))
    indices = spark.range(
        record_range.start, record_range.stop, numPartitions=task_count
    )
    return indices.mapInArrow(read_records, _ENTRY_COLUMNS)


def _files_from_listing(
    spark: SparkSession, manifest: Manifest, folder: str
) -> DataFrame:
    files = manifest.listing()
    committed_names = {file.base_name for file in files}
    if folders.exists(spark, f"{folder}/_spark_metadata"):
        committed_names = {
            uri.rpartition("/")[2] for uri in spark.read.text(folder).inputFiles()
        }
    columns = [
        [file.base_name for file in files],
        [file.mtime_ns // 1000 for file in files],
        [file.base_name in committed_names for file in files],
    ]
    return spark.createDataFrame(pa.table(columns, schema=_ENTRY))
