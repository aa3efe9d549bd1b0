"""Publish prices and ticks to a topic."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickscope.operators.history import (
    with_simulated_event_time,
    inject_spikes,
    is_valid_record,
)
from tickscope.operators.messages import encode_ticks
from tickscope.operators.shards import select_shard, shard_sizes, with_shards
from tickscope.operators.ticks import has_symbol
from tickscope.sources.price_csv import read_price_records
from tickscope.sources.scratch import materialize, scratch_scope
from tickscope.sources.topics import Topic

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ShardReport:
    """Input and published counts for one shard. Unpublished rows had no valid price."""

    shard: int
    symbol_count: int
    row_count: int
    published_count: int


@dataclass(frozen=True)
class PublishReport:
    """Reports for the non-empty published shards, plus the count of rows assigned to no shard."""

    shards: list[ShardReport]
    rows_without_symbol: int

    @property
    def skipped_count(self) -> int:
        """The number of rows skipped for a missing or invalid symbol or price."""
        invalid_price_count = sum(
            shard.row_count - shard.published_count for shard in self.shards
        )
        return self.rows_without_symbol + invalid_price_count


def publish_ticks(ticks: DataFrame, topic: Topic) -> None:
    """Publish one message per valid tick, keeping its event time. Extra columns become headers."""
    topic.publish(encode_ticks(ticks))


def publish_price_csv(
    spark: SparkSession,
    csv_path: str,
    topic: Topic,
    *,
    shard_index: int | None = None,
    shard_total: int = 1,
    spikes: bool = True,
    paced_from: datetime | None = None,
) -> PublishReport:
    """Publish a price history as ticks with `seq` and `shard` headers.

    All shards are published by default. Set `shard_index` to publish only one, so that multiple
    publishers can share a file without overlap. Event times are the publish time or, if
    `paced_from` is set, simulated times from a fixed-rate feed starting at that timestamp.
    """
    with scratch_scope(spark):
        records = read_price_records(spark, csv_path)
        symbol_counts = materialize(
            records.groupBy("symbol").agg(
                F.count("*").alias("rows"),
                F.count_if(is_valid_record()).alias("usable"),
            )
        )
        if shard_index is None:
            shard_assignments = with_shards(symbol_counts, shard_total)
        else:
            shard_assignments = select_shard(symbol_counts, shard_index, shard_total)
        sharded = records.join(shard_assignments.select("symbol", "shard"), "symbol")

        prices = inject_spikes(sharded, enabled=spikes).drop("is_injected")
        if paced_from is None:
            ticks = prices.withColumn("event_time", F.current_timestamp())
        else:
            ticks = with_simulated_event_time(prices, paced_from)
            ticks = ticks.withColumn("appended_at", F.col("event_time"))
        publish_ticks(ticks, topic)

        missing_symbol_counts = symbol_counts.where(
            ~has_symbol().eqNullSafe(True)
        ).withColumn("shard", F.lit(None))
        by_shard = shard_assignments.unionByName(missing_symbol_counts).groupBy("shard")
        shard_counts = by_shard.agg(
            F.count("*"), F.sum("rows").alias("rows"), F.sum("usable")
        ).collect()
    report = PublishReport(
        shards=[
            ShardReport(*row)
            for row in sorted(row for row in shard_counts if row.shard)
        ],
        rows_without_symbol=sum(row.rows for row in shard_counts if not row.shard),
    )
    log.info(
        "published %s, skipping %d rows: %s",
        csv_path,
        report.skipped_count,
        report.shards,
    )
    return report


def split_history_by_shard(
    history: DataFrame, folder: str, shard_total: int
) -> DataFrame:
    """Write each shard's rows unchanged to `<folder>/shard=<n>` and return the written sizes."""
    sharded = with_shards(history, shard_total)
    sharded.write.partitionBy("shard").parquet(folder)
    written = history.sparkSession.read.schema(sharded.schema).parquet(folder)
    return shard_sizes(written, shard_total, "line_no")
