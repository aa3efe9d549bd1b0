"""Intermediate tables in shared storage, so that executor failures cause no data loss.

Each process creates its own folder under `spark.checkpoint.dir` and deletes it on exit.
"""

import atexit
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from contextvars import ContextVar
from uuid import uuid4

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickscope.sources import folders

MAX_LOOKUP_ROWS = 20_000

_run_folders: dict[str, str] = {}
_scoped_paths: ContextVar[list[str] | None] = ContextVar("made_in_scope", default=None)


def checkpoint_root(spark: SparkSession) -> str:
    """Return the configured checkpoint folder. Only local sessions fall back to the temp folder."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return f"file://{tempfile.gettempdir()}"


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path, valid until the process or enclosing `scratch_scope` exits."""
    path = f"{_run_folder(spark)}/{prefix}-{uuid4().hex}"
    tracked_paths = _scoped_paths.get()
    if tracked_paths is not None:
        tracked_paths.append(path)
    return path


def materialize(rows: DataFrame) -> DataFrame:
    """Compute `rows` once by writing them to scratch storage and reading them back.

    This truncates the lineage and gives the planner accurate size statistics: in a join, the
    result is broadcast if it is small, and otherwise shuffled with adaptive skew handling.
    """
    spark = rows.sparkSession
    path = scratch_folder(spark, "table")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def lookup_table(summary: DataFrame) -> DataFrame:
    """Compute an aggregate once so that it can be joined back to its source rows.

    Joining the aggregate directly would prevent Spark's skew join optimization.
    """
    with cached(summary):
        lookup_df = broadcast_or_materialize(summary)
    return summary.limit(0) if lookup_df is None else lookup_df


def broadcast_or_materialize(rows: DataFrame) -> DataFrame | None:
    """Eagerly evaluate `rows` for use in a join, returning None if there are no rows.

    Results of up to `MAX_LOOKUP_ROWS` rows get a broadcast hint. Larger ones use `materialize`.
    """
    head = rows.limit(MAX_LOOKUP_ROWS + 1).toArrow()
    if head.num_rows > MAX_LOOKUP_ROWS:
        return materialize(rows)
    if head.num_rows == 0:
        return None
    return F.broadcast(rows.sparkSession.createDataFrame(head, rows.schema))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of the block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch folders created in the block on exit. Required for long-running jobs."""
    tracked_paths: list[str] = []
    token = _scoped_paths.set(tracked_paths)
    try:
        yield
    finally:
        _scoped_paths.reset(token)
        for path in tracked_paths:
            file_system, hadoop_path = folders.resolve(spark, path)
            file_system.delete(hadoop_path, True)


def _run_folder(spark: SparkSession) -> str:
    root = checkpoint_root(spark)
    if root not in _run_folders:
        path = _run_folders[root] = f"{root}/tickscope-{uuid4().hex}"
        file_system, hadoop_path = folders.resolve(spark, path)
        file_system.mkdirs(hadoop_path)

        @atexit.register
        def remove_run_folder() -> None:
            # The JVM may have already shut down.
            with suppress(Py4JError, ConnectionError):
                file_system.delete(hadoop_path, True)

    return _run_folders[root]
