"""Tests that the live scorer's work scales with batch size and its output is exactly-once."""

import json
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.builders import (
    MESSAGES_SCHEMA,
    TICKS_SCHEMA,
    timestamp_at,
    table,
    parse_tick_rows,
)
from tests.compare import assert_same_rows
from tests.test_streaming import FEW_PARTITIONS, MicroBatchFeeder
from tickscope.jobs.compaction import compact_output
from tickscope.operators.batches import score_batches
from tickscope.sources.manifest import Manifest
from tickscope.sources.output_folder import read_scored
from tickscope.sources.topics import FolderTopic
from tickscope.streaming import scorer
from tickscope.streaming.ledger import Ledger
from tickscope.streaming.run import Run
from tickscope.streaming.tables import BatchLog


def make_message(symbol, price, offset_seconds):
    payload = {
        "symbol": symbol,
        "price": price,
        "timestamp": timestamp_at(offset_seconds).timestamp(),
    }
    return (0, 0, timestamp_at(offset_seconds), json.dumps(payload).encode())


def test_small_batch_work_is_independent_of_idle_state_size(spark, tmp_path):
    def measure_batch_work(num_idle_symbols):
        output = BatchLog(f"{tmp_path}/{num_idle_symbols}/output")
        job = partial(scorer.LiveScorer, sink=output.write)
        feeder = MicroBatchFeeder(spark, f"{tmp_path}/{num_idle_symbols}", job)
        feeder.deliver(
            [
                row
                for n in range(num_idle_symbols)
                for row in parse_tick_rows(f"S{n}", "1@0..9")
            ]
        )
        progress = feeder.deliver(parse_tick_rows("S0", "; 2@10")).query.lastProgress
        state_metrics = progress.stateOperators[0]
        assert state_metrics.numRowsTotal > num_idle_symbols
        return progress.numInputRows, state_metrics.numRowsUpdated

    assert measure_batch_work(5) == measure_batch_work(500) == (1, 2)


def test_burst_is_sharded_automatically_and_later_batches_read_all_shards(
    spark, tmp_path, tiny_tasks
):
    rows = parse_tick_rows("A", "5@0;" + "1@1..200 3@1..200 " * 2 + "; 9@350; 9@1000")
    for batch_no in range(4):
        batch_df = table(spark, TICKS_SCHEMA, rows).where(F.col("batch_no") == batch_no)
        batch_df.coalesce(1).write.mode("append").parquet(f"{tmp_path}/inbox")
    reader = spark.readStream.schema(TICKS_SCHEMA).option("maxFilesPerTrigger", 1)
    output = BatchLog(f"{tmp_path}/output")
    run_config = Run(f"{tmp_path}/state", None, FEW_PARTITIONS)
    scorer.LiveScorer(
        reader.parquet(f"{tmp_path}/inbox"), run_config, output.write
    ).awaitTermination()

    def count_state_shards(batch_id):
        state_df = (
            spark.read.format("statestore")
            .option("batchId", batch_id)
            .load(run_config.checkpoint)
        )
        return state_df.where("key.symbol = 'A'").count()

    scored_df = output.read(spark)
    assert_same_rows(
        scored_df,
        score_batches(table(spark, TICKS_SCHEMA, rows)).select(*scored_df.columns),
    )
    assert (
        count_state_shards(1) >= 6
        and count_state_shards(0) == count_state_shards(3) == 1
    )


def test_slot_split_across_micro_batches_is_scored_and_logged_as_one_batch(
    spark, tmp_path
):
    micro_batches = [
        [make_message("A", 500, 0.1), make_message("B", 7, 0.1)],
        [make_message("A", 100, 0.5)] * 6
        + [(0, 0, timestamp_at(0.5), b"made-up junk")],
        [make_message("A", 100, 1.9)] * 6 + [make_message("A", 100, 301)],
    ]
    topic = FolderTopic(f"{tmp_path}/topic")
    metrics_log = Ledger(BatchLog(f"{tmp_path}/ledger"))
    for rows in micro_batches:
        topic.publish(table(spark, MESSAGES_SCHEMA, rows).coalesce(1))
    stream_df = (
        spark.readStream.schema(MESSAGES_SCHEMA)
        .option("maxFilesPerTrigger", 1)
        .parquet(topic.path)
    )
    run_config = Run(f"{tmp_path}/checkpoint", None, FEW_PARTITIONS)
    scorer.start_message_scorer(
        stream_df, run_config, f"{tmp_path}/out", ledger=metrics_log
    ).awaitTermination()

    score_counts_df = (
        read_scored(spark, f"{tmp_path}/out").groupBy("price", "z_score").count()
    )
    assert_same_rows(
        score_counts_df, [(500, 3.46, 1), (100, -0.29, 12), (100, 0, 1), (7, 0, 1)]
    )
    assert_same_rows(
        metrics_log.read(spark),
        [(timestamp_at(0), 15, 14, 2, 1, 14), (timestamp_at(300), 1, 1, 1, 0, 8)],
    )


def test_open_slot_is_flushed_when_topic_is_idle(spark, tmp_path):
    topic = FolderTopic(f"{tmp_path}/topic")
    output_dir = f"{tmp_path}/out"
    topic.publish(
        table(
            spark, MESSAGES_SCHEMA, [make_message("A", 1, 0), make_message("A", 2, 2)]
        )
    )
    run_config = Run(
        f"{tmp_path}/checkpoint", timedelta(milliseconds=100), FEW_PARTITIONS
    )
    # The late-tick filter triggers an extra no-data micro-batch, which must leave the slot open.
    late_filter = scorer.LatenessLimit(BatchLog(f"{tmp_path}/dropped"))
    live_scorer = scorer.start_message_scorer(
        topic.read_stream(spark), run_config, output_dir, lateness=late_filter
    )
    with ThreadPoolExecutor(1) as pool:
        try:
            live_scorer.query.processAllAvailable()
            assert read_scored(spark, output_dir).count() == 1
            future = pool.submit(live_scorer.awaitTermination)
            deadline = time.monotonic() + 60
            while (
                read_scored(spark, output_dir).count() < 2
                and time.monotonic() < deadline
            ):
                time.sleep(0.5)
        finally:
            live_scorer.query.stop()
    future.result()
    assert read_scored(spark, output_dir).count() == 2


@pytest.mark.parametrize("delivery", [0, 1], ids=["in a micro-batch", "while closing"])
@pytest.mark.parametrize("committed", [False, True], ids=["before", "after"])
def test_crash_during_commit_does_not_duplicate_rows(
    spark, tmp_path, monkeypatch, delivery, committed
):
    output_dir = f"{tmp_path}/out"
    compacted_dir = f"{tmp_path}/compacted"
    original_append = Manifest.append

    def append_with_crash(manifest, position, names):
        if committed or position != delivery:
            original_append(manifest, position, names)
        if position == delivery:
            raise RuntimeError("crash staged by the test")

    feeder = MicroBatchFeeder(
        spark,
        tmp_path,
        partial(scorer.start_message_scorer, folder=output_dir),
        MESSAGES_SCHEMA,
    )
    with monkeypatch.context() as patch, pytest.raises(
        (StreamingQueryException, RuntimeError)
    ):
        patch.setattr(Manifest, "append", append_with_crash)
        feeder.deliver([make_message("A", price, price) for price in range(5)])
    compact_output(spark, output_dir, compacted_dir)
    feeder.restart()

    expected = [(price,) for price in range(5)]
    assert_same_rows(read_scored(spark, output_dir).select("price"), expected)
    assert_same_rows(
        compact_output(spark, output_dir, compacted_dir).select("price"), expected
    )
