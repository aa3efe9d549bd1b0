"""Message topics backed by Kafka or by a folder of Parquet files.

Both return messages with the columns of `MESSAGE_SCHEMA`. Extra columns in published messages are
sent as headers and restored if the reader declares them.
"""

import secrets
from dataclasses import dataclass
from typing import Literal
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickscope.sources import folders
from tickscope.sources.manifest import Manifest

MESSAGE_SCHEMA = "partition_id bigint, log_offset bigint, appended_at timestamp, key binary, payload binary"
_MESSAGE_COLUMNS = [field.split()[0] for field in MESSAGE_SCHEMA.split(",")]
# Readers cannot split a small file, so this limits the number of messages decoded per task.
_MESSAGES_PER_FILE = 100_000
# Per-core limits on micro-batch size when processing a backlog.
_MESSAGES_PER_CORE = 1_000_000
_BYTES_PER_CORE = 32 << 20

StartingOffsets = Literal["earliest", "latest"]


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath.

    `options` are passed to the connector's reader, e.g. `kafka.group.id` or `maxOffsetsPerTrigger`.
    """

    servers: str
    name: str
    options: tuple[tuple[str, str], ...] = ()

    def reader_options(self, starting_offsets: StartingOffsets) -> dict[str, str]:
        """Return the connector options. Offsets that the broker no longer retains are skipped."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": starting_offsets,
            "failOnDataLoss": "false",
            **dict(self.options),
        }

    def read_stream(self, spark: SparkSession) -> DataFrame:
        """Stream the topic from the earliest offsets."""
        return self._follow(spark, "earliest")

    def read_new(self, spark: SparkSession, checkpoint: str) -> DataFrame:
        """Stream the topic from the latest offsets, which the connector saves in `checkpoint`."""
        return self._follow(spark, "latest")

    def read(self, spark: SparkSession, headers: str = "") -> DataFrame:
        """Batch-read all messages currently retained by the broker."""
        reader = spark.read.format("kafka").options(**self.reader_options("earliest"))
        return from_kafka_records(
            reader.option("includeHeaders", bool(headers)).load(), headers
        )

    def publish(self, messages: DataFrame) -> None:
        """Publish rows with a `key` and a `payload`. Task retries may produce duplicates."""
        writer = (
            to_kafka_records(messages).write.format("kafka").option("topic", self.name)
        )
        writer.option("kafka.bootstrap.servers", self.servers).save()

    def _follow(
        self, spark: SparkSession, starting_offsets: StartingOffsets
    ) -> DataFrame:
        max_offsets = _MESSAGES_PER_CORE * spark.sparkContext.defaultParallelism
        options = {
            "maxOffsetsPerTrigger": str(max_offsets),
            **self.reader_options(starting_offsets),
        }
        return from_kafka_records(
            spark.readStream.format("kafka").options(**options).load()
        )


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a folder to which messages are appended as Parquet files."""

    path: str

    def read_stream(self, spark: SparkSession) -> DataFrame:
        """Stream the folder, starting from its oldest file."""
        folders.make_dirs(spark, self.path)
        max_bytes = _BYTES_PER_CORE * spark.sparkContext.defaultParallelism
        reader = spark.readStream.schema(MESSAGE_SCHEMA).option(
            "maxBytesPerTrigger", max_bytes
        )
        return reader.parquet(self.path, recursiveFileLookup=True)

    def read_new(self, spark: SparkSession, checkpoint: str) -> DataFrame:
        """Stream the files added after the first call with this `checkpoint`."""
        stream = self.read_stream(spark)
        start_manifest = Manifest.of(spark, f"{checkpoint}/start")
        modified_at = F.unix_micros("_metadata.file_modification_time")
        if not start_manifest.record_count():
            start_manifest.append(
                self.read(spark).agg(F.zeroifnull(F.max(modified_at))).first()[0]
            )
        return stream.where(modified_at > start_manifest.position())

    def read(self, spark: SparkSession, headers: str = "") -> DataFrame:
        """Batch-read all messages currently in the folder."""
        schema = f"{MESSAGE_SCHEMA}, {headers}" if headers else MESSAGE_SCHEMA
        return (
            spark.read.schema(schema)
            .option("recursiveFileLookup", True)
            .parquet(self.path)
        )

    def publish(self, messages: DataFrame) -> None:
        """Append rows with a `payload`, generating any missing broker metadata columns.

        Each write task uses its own topic partition, so publishers need no coordination.
        """
        base_partition_id = F.lit(secrets.randbits(38) << 24).cast("long")
        metadata = {
            "partition_id": base_partition_id + F.spark_partition_id(),
            # The low 33 bits of this ID hold the row number within the task.
            "log_offset": F.monotonically_increasing_id() % 2**33,
            "appended_at": F.current_timestamp(),
        }
        missing = {
            name: value
            for name, value in metadata.items()
            if name not in messages.columns
        }
        writer = messages.withColumns(missing).write.mode("append")
        writer.option("maxRecordsPerFile", _MESSAGES_PER_FILE).parquet(self.path)


Topic = KafkaTopic | FolderTopic


def open_topic(location: str) -> Topic:
    """Open the topic at `kafka://host:port[,host:port]/name[?option=value]` or a folder path."""
    url = urlsplit(location)
    if url.scheme != "kafka":
        return FolderTopic(location)
    name = url.path.strip("/")
    if not (url.netloc and name):
        raise ValueError(f"expected kafka://host:port/topic, got {location}")
    return KafkaTopic(url.netloc, name, tuple(parse_qsl(url.query)))


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to the Kafka sink schema."""
    headers = [
        F.struct(F.lit(name), F.col(name).cast("string").cast("binary"))
        for name in messages.columns
        if name not in _MESSAGE_COLUMNS
    ]
    return messages.select(
        "key",
        F.col("payload").alias("value"),
        F.array(*headers)
        .cast("array<struct<key: string, value: binary>>")
        .alias("headers"),
    )


def from_kafka_records(records: DataFrame, headers: str = "") -> DataFrame:
    """Convert Kafka source rows to messages, extracting the `headers` declared as a DDL string."""
    header_fields = StructType.fromDDL(headers) if headers else []
    header_map = F.map_from_entries("headers")
    return records.select(
        F.col("partition").cast("long").alias("partition_id"),
        F.col("offset").alias("log_offset"),
        F.col("timestamp").alias("appended_at"),
        "key",
        F.col("value").alias("payload"),
        *(
            header_map[f.name].cast("string").try_cast(f.dataType).alias(f.name)
            for f in header_fields
        ),
    )
