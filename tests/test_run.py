"""Tests for the runtime configuration of streaming jobs."""

import pyarrow as pa
from pyspark.sql import functions as F

from tickscope.streaming.run import Run


def test_arrow_batch_size_is_bounded_for_large_rows(spark, tmp_path):
    def measure_batch_sizes(batches):
        for batch in batches:
            yield pa.record_batch({"size": [batch.nbytes]})

    df = spark.range(300, numPartitions=1).select(
        F.repeat(F.lit("x"), 100_000).alias("text")
    )
    df.write.parquet(f"{tmp_path}/inbox")
    stream = spark.readStream.schema(df.schema).parquet(f"{tmp_path}/inbox")
    batch_sizes = []
    Run(f"{tmp_path}/checkpoint", None).for_each_batch(
        stream.mapInArrow(measure_batch_sizes, "size long"),
        lambda batch, _: batch_sizes.extend(row.size for row in batch.collect()),
    ).awaitTermination()
    assert sum(batch_sizes) >= 30_000_000 and max(batch_sizes) < 10_000_000


def test_small_shuffle_after_stateful_operator_coalesces_to_one_partition(
    spark, tmp_path
):
    for start in (0, 50):
        spark.range(start, start + 100, 1, 1).write.mode("append").parquet(
            f"{tmp_path}/inbox"
        )
    reader = spark.readStream.schema("id long").option("maxFilesPerTrigger", 1)
    batch_stats = []

    def record_batch_stats(batch, _):
        partition_ids = (
            batch.repartition(F.col("id") + 1).select(F.spark_partition_id()).collect()
        )
        batch_stats.append((len(partition_ids), len(set(partition_ids))))

    stream = reader.parquet(f"{tmp_path}/inbox").distinct()
    Run(f"{tmp_path}/checkpoint", None).for_each_batch(
        stream, record_batch_stats
    ).awaitTermination()
    assert batch_stats == [(100, 1), (50, 1)]
