"""Output tables for micro-batches. Each batch has its own subfolder, so replays are idempotent."""

from collections import deque
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickscope.sources import folders

BATCH_ID = "batch_id"


def batch_folder(spark: SparkSession, table: str, batch_id: int) -> str:
    """Return a batch's output path, where a retry overwrites any partial output.

    Only the last batch is ever replayed. A later batch in the table must come from another
    checkpoint, so raise `FileExistsError` rather than overwrite that job's rows.
    """
    if any(
        folders.exists(spark, f"{table}/{BATCH_ID}={batch_id + offset}")
        for offset in (1, 2)
    ):
        raise FileExistsError(
            f"{table} was written under another checkpoint; use a new folder"
        )
    return f"{table}/{BATCH_ID}={batch_id}"


def complete_batches(spark: SparkSession, table: str) -> list[int]:
    """Return the ids of the committed batches, identified by their `_SUCCESS` markers."""
    markers = folders.glob_paths(spark, table, f"{BATCH_ID}=*/_SUCCESS")
    return [
        int(marker.split("/")[-2].removeprefix(f"{BATCH_ID}=")) for marker in markers
    ]


def last_batch_id(spark: SparkSession, table: str) -> int:
    """Return the id of the latest committed batch."""
    if not (batch_ids := complete_batches(spark, table)):
        raise FileNotFoundError(f"no batch has been written to {table} yet")
    return max(batch_ids)


class BatchLog:
    """A Parquet table to which each batch appends its new or changed rows."""

    def __init__(self, path: str) -> None:
        self.path = path

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch's rows to its own partition."""
        df.write.mode("overwrite").parquet(
            batch_folder(df.sparkSession, self.path, batch_id)
        )

    def read(self, spark: SparkSession, through_batch: int | None = None) -> DataFrame:
        """Read all batches, or only those up to and including `through_batch`."""
        df = spark.read.parquet(self.path)
        if through_batch is not None:
            df = df.where(F.col(BATCH_ID) <= through_batch)
        return df.drop(BATCH_ID)

    def read_latest(self, spark: SparkSession, keys: Sequence[str]) -> DataFrame:
        """Return the most recently written row for each key."""
        df = spark.read.parquet(self.path)
        values = F.struct(
            *(name for name in df.columns if name not in (*keys, BATCH_ID))
        )
        latest = df.groupBy(*keys).agg(F.max_by(values, BATCH_ID).alias("row"))
        return latest.select(*keys, "row.*")


class SnapshotTable:
    """A small Parquet table that each batch replaces with a snapshot derived from the previous one.

    The latest `retained_versions` snapshots are kept to give concurrent readers time to finish.
    """

    def __init__(self, path: str, retained_versions: int = 3) -> None:
        self.path, self._kept = path, retained_versions
        self._written: deque[str] = deque()

    def before(self, spark: SparkSession, batch_id: int) -> DataFrame | None:
        """Return the previous batch's snapshot, or None for the first batch."""
        return self.version(spark, batch_id - 1) if batch_id > 0 else None

    def with_earlier(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Union `df` with the previous batch's snapshot, if any."""
        previous = self.before(df.sparkSession, batch_id)
        return (
            df
            if previous is None
            else df.unionByName(previous, allowMissingColumns=True)
        )

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch's snapshot and delete any expired snapshot written by this instance."""
        spark = df.sparkSession
        snapshot_path = batch_folder(spark, self.path, batch_id)
        df.write.mode("overwrite").parquet(snapshot_path)
        self._written.append(snapshot_path)
        if len(self._written) > self._kept:
            file_system, expired_path = folders.resolve(spark, self._written.popleft())
            file_system.delete(expired_path, True)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the latest committed snapshot."""
        return self.version(spark, last_batch_id(spark, self.path))

    def newest(self, spark: SparkSession) -> int | None:
        """Return the batch id of the latest committed snapshot, or None if there is none."""
        return max(complete_batches(spark, self.path), default=None)

    def has(self, spark: SparkSession, batch_id: int) -> bool:
        """Return whether a committed snapshot exists for `batch_id`."""
        return folders.exists(spark, f"{self.path}/{BATCH_ID}={batch_id}/_SUCCESS")

    def version(
        self, spark: SparkSession, batch_id: int, schema: StructType | None = None
    ) -> DataFrame:
        """Read the snapshot for `batch_id`. Passing `schema` avoids a schema inference job."""
        reader = spark.read if schema is None else spark.read.schema(schema)
        return reader.parquet(f"{self.path}/{BATCH_ID}={batch_id}")
