"""Tests for state retention and failure recovery in streaming jobs."""

import random
from collections import Counter
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    MESSAGES_SCHEMA,
    SCORED_ROWS_SCHEMA,
    TICKS_SCHEMA,
    WATCHLISTS_SCHEMA,
    timestamp_at,
    iso_timestamp_at,
    table,
    parse_tick_rows,
)
from tests.compare import assert_same_rows, run_sql
from tickscope.operators.batches import score_batches
from tickscope.operators.scored import clean_scored
from tickscope.plans import streams
from tickscope.sources.output_folder import read_scored
from tickscope.sources.topics import FolderTopic
from tickscope.streaming import dashboard, monitoring, scorer, windows
from tickscope.streaming.run import Run
from tickscope.streaming.tables import BatchLog, SnapshotTable

FEW_PARTITIONS = {"spark.sql.shuffle.partitions": "2"}


class MicroBatchFeeder:
    """Feeds rows to a streaming job one micro-batch at a time, restarting it for each batch."""

    def __init__(self, spark, folder, start_job, schema=TICKS_SCHEMA):
        self.spark = spark
        self.schema = schema
        self.start_job = start_job
        self.inbox = f"{folder}/inbox"
        self.run = Run(f"{folder}/checkpoint", None, FEW_PARTITIONS)

    def deliver(self, rows):
        table(self.spark, self.schema, rows).write.mode("append").parquet(self.inbox)
        return self.restart()

    def restart(self):
        stream = self.spark.readStream.schema(self.schema).parquet(self.inbox)
        query = self.start_job(stream, self.run)
        query.awaitTermination()
        return query

    def state_rows(self):
        return self.spark.read.format("statestore").load(self.run.checkpoint).count()


def crash_once_after(sink, crash_batch_id):
    """Wrap a sink so the job fails once, after writing the given batch but before committing it."""
    pending_crashes = [crash_batch_id]

    def write_and_crash(batch_df, batch_id):
        sink(batch_df, batch_id)
        if batch_id in pending_crashes:
            pending_crashes.clear()
            raise RuntimeError("crash staged by the test")

    return write_and_crash


def test_sinks_are_consistent_after_crash_between_writes(spark, tmp_path):
    scored_dir = f"{tmp_path}/everything"
    anomalies_dir = f"{tmp_path}/flagged"
    sink = scorer.routing_sink(
        crash_once_after(scorer.csv_sink(scored_dir), 1), scorer.csv_sink(anomalies_dir)
    )
    feeder = MicroBatchFeeder(
        spark,
        tmp_path,
        lambda ticks, run_config: scorer.LiveScorer(
            ticks.drop("batch_no"), run_config, sink
        ),
    )
    rows = parse_tick_rows(' "A", ', "100@0..9; 500@10 90@-4000")
    feeder.deliver(rows[:10])
    with pytest.raises(StreamingQueryException):
        feeder.deliver(rows[10:])
    feeder.restart()

    written = read_scored(spark, scored_dir)
    assert_same_rows(
        written,
        score_batches(table(spark, TICKS_SCHEMA, rows)).select(*written.columns),
    )
    assert_same_rows(read_scored(spark, anomalies_dir).select("price"), [(500.0,)])
    header = next((tmp_path / "everything").glob("*.csv")).read_text().splitlines()[0]
    assert header == "symbol,price,timestamp,average_price,std_dev,z_score,is_anomaly"


def test_late_tick_filter_counts_dropped_ticks_and_evicts_idle_symbols(spark, tmp_path):
    output = BatchLog(f"{tmp_path}/output")
    dropped = BatchLog(f"{tmp_path}/dropped")
    start_job = partial(
        scorer.LiveScorer, sink=output.write, lateness=scorer.LatenessLimit(dropped)
    )
    feeder = MicroBatchFeeder(spark, tmp_path, start_job)
    feeder.deliver(
        parse_tick_rows("IDLE", "1@99")
        + parse_tick_rows("B", "2@100")
        + parse_tick_rows("A", "9@1000")
    )
    feeder.deliver(parse_tick_rows("B", "; 3@399 4@400"))
    feeder.deliver(parse_tick_rows("B", ";; 6@400"))

    scored = output.read(spark).select("price", "average_price")
    assert_same_rows(scored, [(1, 1), (2, 2), (9, 9), (4, 3), (6, 4)])
    assert_same_rows(dropped.read(spark), [("B", 1)])
    assert_same_rows(
        scorer.read_baselines(spark, feeder.run).select("symbol"), [("A",), ("B",)]
    )


@pytest.mark.parametrize(
    "name", ["score_stream", "stream_drop_late", "scorer_commit_ledger"]
)
def test_scorer_is_exact_when_symbol_is_sharded(spark, awkward_dir, tiny_tasks, name):
    expected = run_sql(awkward_dir, getattr(streams, f"{name.upper()}_SQL"))
    assert_same_rows(getattr(streams, name)(spark, awkward_dir), expected)


def test_replayed_batch_is_not_upserted_twice(spark, tmp_path):
    prices = SnapshotTable(f"{tmp_path}/prices")
    prices.write = crash_once_after(prices.write, 1)
    feeder = MicroBatchFeeder(
        spark, tmp_path, partial(dashboard.start_latest_prices, table=prices)
    )
    feeder.deliver(parse_tick_rows("A", "5@100"))
    with pytest.raises(StreamingQueryException):
        feeder.deliver(parse_tick_rows("A", "7@0", 1))
    feeder.restart()
    assert_same_rows(prices.read(spark), [("A", 0, 5, timestamp_at(100), 2, 5, 7)])


def test_replayed_batch_is_not_counted_twice_in_kpis(spark, tmp_path):
    kpis = SnapshotTable(f"{tmp_path}/figures")
    kpis.write = crash_once_after(kpis.write, 1)

    def start_job(stream, run_config):
        return dashboard.start_kpis(clean_scored(stream), run_config, kpis)

    def make_anomaly_row(symbol, price, second):
        return (symbol, price, iso_timestamp_at(second), None, None, None, "true")

    feeder = MicroBatchFeeder(spark, tmp_path, start_job, SCORED_ROWS_SCHEMA)
    feeder.deliver([make_anomaly_row("A", 1.0, 0), make_anomaly_row("A", 2.0, 20)])
    assert_same_rows(kpis.read(spark), [(2, 1, 1.5, 1)])
    with pytest.raises(StreamingQueryException):
        feeder.deliver(
            [make_anomaly_row("A", 9.0, 10), make_anomaly_row("B", 4.0, 200)]
        )
    feeder.restart()
    assert_same_rows(kpis.read(spark), [(4, 2, 3.0, 2)])


def test_price_bars_tolerate_clock_skew_and_evict_old_state(spark, tmp_path):
    bars = BatchLog(f"{tmp_path}/bars")
    feeder = MicroBatchFeeder(
        spark, tmp_path, partial(windows.start_price_bars, table=bars)
    )
    feeder.deliver(
        parse_tick_rows("A", "1@-5000 2@0")
        + [(8, "FAST", 1.0, timestamp_at(9000), timestamp_at(659), 0)]
    )
    feeder.deliver(
        [
            (9, "A", 3.0, timestamp_at(59), timestamp_at(659), 0),
            (10, "A", 4.0, timestamp_at(58), timestamp_at(659), 0),
        ]
    )

    latest_bars = bars.read_latest(spark, windows.BAR_KEYS).select(
        "bar_start", "tick_count"
    )
    assert_same_rows(
        latest_bars,
        [(timestamp_at(-5040), 1), (timestamp_at(0), 2), (timestamp_at(9000), 1)],
    )
    assert feeder.state_rows() == 2


def test_dedup_retains_state_while_duplicates_can_arrive(spark, tmp_path):
    deduplicated = BatchLog(f"{tmp_path}/kept")
    feeder = MicroBatchFeeder(
        spark, tmp_path, partial(windows.start_dedup, table=deduplicated)
    )
    feeder.deliver(
        [
            (1, "A", 0.0, timestamp_at(0), timestamp_at(-900), 0),
            *parse_tick_rows("B", "1@600", 2),
        ]
    )
    feeder.deliver(
        [
            (0, "A", -0.0, timestamp_at(0), timestamp_at(600), 0),
            *parse_tick_rows("B", "1@5000", 3),
        ]
    )
    assert_same_rows(deduplicated.read(spark).select("tick_id"), [(1,), (2,), (3,)])
    assert feeder.state_rows() == 1


def test_late_tick_merges_two_open_sessions(spark, tmp_path):
    closed_sessions = BatchLog(f"{tmp_path}/closed")
    feeder = MicroBatchFeeder(
        spark, tmp_path, partial(windows.start_sessions, closed=closed_sessions)
    )
    feeder.deliver(parse_tick_rows("A", "1@-3000 1@0 1@600"))
    feeder.deliver([(9, "A", 1.0, timestamp_at(300), timestamp_at(601), 0)])
    assert_same_rows(
        windows.read_sessions(spark, feeder.run, closed_sessions),
        [
            ("A", timestamp_at(-3000), timestamp_at(-3000), 1),
            ("A", timestamp_at(0), timestamp_at(600), 3),
        ],
    )
    assert feeder.state_rows() == 1


def test_heavy_hitters_are_found_with_bounded_state(spark, tmp_path):
    rng = random.Random(3)
    symbols = [f"S{rng.randrange(5000)}" for _ in range(7300)]
    symbols += ["BIG"] * 2550 + ["EDGE"] * 101 + ["SMALL"] * 49
    rng.shuffle(symbols)
    summary = SnapshotTable(f"{tmp_path}/summary")
    feeder = MicroBatchFeeder(
        spark, tmp_path, partial(monitoring.start_busiest_symbols, summary=summary)
    )
    for batch_index in range(3):
        feeder.deliver(
            [
                (0, symbol, None, None, timestamp_at(0), 0)
                for symbol in symbols[batch_index::3]
            ]
        )

    assert summary.read(spark).count() <= monitoring.HEAVY_HITTER_COUNTERS + 1
    heavy_hitters = monitoring.read_busiest_symbols(spark, summary).collect()
    assert {row.symbol for row in heavy_hitters} == {"BIG", "EDGE"}
    for row in heavy_hitters:
        assert row.hour_ticks == 10_000
        assert 0 <= Counter(symbols)[row.symbol] - row.tick_estimate <= 25


def test_debug_stream_skips_existing_messages(spark, tmp_path):
    topic = FolderTopic(f"{tmp_path}/topic")
    topic.publish(table(spark, MESSAGES_SCHEMA, [(0, 0, timestamp_at(0), b"old")]))
    run_config = Run(f"{tmp_path}/checkpoint")
    messages = topic.read_new(spark, run_config.checkpoint)
    query = monitoring.start_debug_stream(
        messages, run_config, "memory", queryName="tapped"
    )
    try:
        topic.publish(table(spark, MESSAGES_SCHEMA, [(0, 1, timestamp_at(0), b"new")]))
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(spark.table("tapped"), [(0, 1, "new")])


def test_new_checkpoint_cannot_overwrite_existing_table(spark, tmp_path):
    log = BatchLog(str(tmp_path))
    for batch_id in (0, 1, 1):
        log.write(spark.range(1), batch_id)
    with pytest.raises(FileExistsError):
        log.write(spark.range(5), 0)
    assert log.read(spark).count() == 2


def test_snapshot_cleanup_only_removes_snapshots_from_current_run(spark, tmp_path):
    SnapshotTable(str(tmp_path)).write(spark.range(1), 0)
    restarted = SnapshotTable(str(tmp_path))
    for batch_id in range(1, 12):
        restarted.write(spark.range(batch_id, numPartitions=1), batch_id)
    assert restarted.read(spark).count() == 11
    assert (tmp_path / "batch_id=0").exists()
    assert not (tmp_path / "batch_id=1").exists()


def test_restarted_debug_stream_reads_messages_published_during_downtime(
    spark, tmp_path
):
    topic = FolderTopic(f"{tmp_path}/topic")
    run_config = Run(f"{tmp_path}/checkpoint", None)
    for offset, payload in enumerate([b"before", b"between", b"later"]):
        topic.publish(
            table(spark, MESSAGES_SCHEMA, [(0, offset, timestamp_at(0), payload)])
        )
        messages = topic.read_new(spark, run_config.checkpoint)
        monitoring.start_debug_stream(
            messages, run_config, "parquet", path=f"{tmp_path}/text"
        ).awaitTermination()
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/text"), [(0, 1, "between"), (0, 2, "later")]
    )


def test_feed_health_counts_all_messages_from_lagging_partition(spark, tmp_path):
    health = BatchLog(f"{tmp_path}/health")
    feeder = MicroBatchFeeder(
        spark,
        tmp_path,
        partial(monitoring.start_feed_health, table=health),
        MESSAGES_SCHEMA,
    )
    future_payload = (
        b'{"symbol":"A","price":1,"timestamp":%d}' % timestamp_at(61).timestamp()
    )
    feeder.deliver([(1, 0, timestamp_at(0), None), (0, 0, timestamp_at(7200), None)])
    feeder.deliver([(0, 1, timestamp_at(7259), None)])
    feeder.deliver(
        [
            (1, 1, timestamp_at(59.5), future_payload),
            (1, 2, timestamp_at(60), future_payload),
        ]
    )
    assert_same_rows(
        monitoring.read_feed_health(spark, health),
        [
            (0, timestamp_at(7200), 2, 2, None),
            (1, timestamp_at(0), 2, 1, -1.5),
            (1, timestamp_at(60), 1, 0, -1),
        ],
    )


def test_watchlist_alert_is_written_once_and_updated_only_for_earlier_event(
    spark, tmp_path
):
    watchlists = table(spark, WATCHLISTS_SCHEMA, [(1, ["A", "A"], 3, timestamp_at(10))])
    alerts_dir = tmp_path / "notices"

    def start_job(stream, run_config):
        return dashboard.start_watchlist_alerts(
            clean_scored(stream), run_config, watchlists, str(alerts_dir)
        )

    def deliver_and_list_files(*seconds):
        feeder.deliver(
            [
                ("A", 1.0, iso_timestamp_at(second), None, None, None, "TRUE")
                for second in seconds
            ]
        )
        return sorted(alerts_dir.rglob("*.parquet"))

    feeder = MicroBatchFeeder(spark, tmp_path, start_job, SCORED_ROWS_SCHEMA)
    assert (
        deliver_and_list_files(30)
        == deliver_and_list_files(10, 40)
        != deliver_and_list_files(11)
    )
    assert_same_rows(
        spark.read.parquet(str(alerts_dir)).select("first_time"), [(timestamp_at(11),)]
    )
