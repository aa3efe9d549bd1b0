"""Checkpoint and trigger configuration for streaming jobs."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tickscope.functions.times import format_interval
from tickscope.session import session_settings
from tickscope.sources import folders
from tickscope.sources.scratch import scratch_scope

# How often the live scorer polls the topic.
POLL_INTERVAL = timedelta(seconds=2)

# On a mounted disk a plain rename is atomic; Spark's default spawns several processes per rename.
_FILE_MANAGER_SETTING = "spark.sql.streaming.checkpointFileManagerClass"
_FILE_SYSTEM_MANAGER_CLASS = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"

# A Python worker holds several copies of an Arrow batch, and rows of packed ticks can be large.
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2 << 20

_ADAPTIVE_SETTING = "spark.sql.adaptive.enabled"

BatchHandler = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class Run:
    """A job's `checkpoint` location, `trigger` interval and job-specific Spark `settings`.

    If `trigger` is None, the job processes all available data and stops. A new run with the same
    checkpoint resumes where the previous one ended.
    """

    checkpoint: str
    trigger: timedelta | None = POLL_INTERVAL
    settings: Mapping[str, str] = field(default_factory=dict)

    def write(
        self,
        stream: DataFrame,
        sink: str,
        options: Mapping[str, str],
        partition_by: Sequence[str] = (),
    ) -> StreamingQuery:
        """Append the stream to a built-in Spark sink."""
        writer = stream.writeStream.format(sink).options(**options)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        return self._start(stream.sparkSession, writer)

    def for_each_batch(
        self, stream: DataFrame, handler: BatchHandler, output_mode: str = "append"
    ) -> StreamingQuery:
        """Call `handler` with each micro-batch and its id. An interrupted batch is replayed."""
        aqe_enabled = stream.sparkSession.conf.get(_ADAPTIVE_SETTING)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(batch_df.sparkSession), _adaptive_execution(
                batch_df.sparkSession, aqe_enabled
            ):
                handler(batch_df, batch_id)

        writer = stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
        return self._start(stream.sparkSession, writer)

    def _start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        if self.trigger is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=format_interval(self.trigger))
        defaults = {
            _BATCH_BYTES_SETTING: spark.conf.get(
                _BATCH_BYTES_SETTING, str(_BATCH_BYTES)
            )
        }
        if folders.is_mounted(spark, self.checkpoint):
            defaults[_FILE_MANAGER_SETTING] = spark.conf.get(
                _FILE_MANAGER_SETTING, _FILE_SYSTEM_MANAGER_CLASS
            )
        # A query copies the session's settings when it starts.
        with session_settings(spark, {**defaults, **self.settings}):
            return writer.option("checkpointLocation", self.checkpoint).start()


@contextmanager
def _adaptive_execution(own_session: SparkSession, enabled: str) -> Iterator[None]:
    """Temporarily restore adaptive query execution (AQE), which Spark disables in stateful queries.

    The batch is already planned when the handler runs. Without AQE, even the smallest shuffle in
    the handler would use one task per state partition. No other query uses this session, so no
    lock is needed.
    """
    previous = own_session.conf.get(_ADAPTIVE_SETTING)
    own_session.conf.set(_ADAPTIVE_SETTING, enabled)
    try:
        yield
    finally:
        own_session.conf.set(_ADAPTIVE_SETTING, previous)
