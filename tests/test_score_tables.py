"""Check that score table backfills and merges are idempotent and touch only affected partitions."""

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    MESSAGES_SCHEMA,
    TICKS_SCHEMA,
    timestamp_at,
    table,
    parse_tick_rows,
)
from tests.compare import assert_same_rows
from tickscope.jobs.backfill import backfill, write_decoded_messages
from tickscope.jobs.end_of_day import get_latest_snapshot, messages_to_history
from tickscope.jobs.score_table import merge_ticks, read_scores, write_scores
from tickscope.operators.scoring import raw_rolling_scores
from tickscope.operators.ticks import TICK_COLUMNS
from tickscope.series.groups import ROWS_PER_TASK_SETTING
from tickscope.session import session_settings
from tickscope.sources.price_csv import read_prices
from tickscope.sources.topics import FolderTopic
from tickscope.streaming.monitoring import read_archive, start_archive
from tickscope.streaming.run import Run


def files(folder, hour):
    return sorted(folder.glob(f"date=*/hour={hour}/*.parquet"))


def make_messages_df(spark, *quotes):
    """Build a DataFrame with one message per (price, second), plus one synthetic malformed message."""
    payloads = [
        f'{{"symbol":"A","price":{price},"timestamp":{timestamp_at(second).timestamp()}}}'.encode()
        for price, second in quotes
    ]
    rows = [
        (0, offset, timestamp_at(10), payload)
        for offset, payload in enumerate([b"junk", *payloads])
    ]
    return table(spark, MESSAGES_SCHEMA, rows)


def test_decoding_writes_tick_and_quarantine_tables(spark, tmp_path):
    write_decoded_messages(make_messages_df(spark, (10, 0)), f"{tmp_path}/decoded")
    ticks = spark.read.parquet(f"{tmp_path}/decoded/table=ticks")
    quarantine = spark.read.parquet(f"{tmp_path}/decoded/table=quarantine")
    assert_same_rows(
        ticks.select("symbol", "price", "event_time"), [("A", 10.0, timestamp_at(0))]
    )
    assert_same_rows(quarantine.select("payload", "status"), [(b"junk", "not_json")])


def test_backfill_overwrites_only_target_hour_partition(spark, tmp_path):
    scores_path = tmp_path / "scores"
    rejects_path = str(tmp_path / "rejects")
    backfill(
        make_messages_df(spark, (10, -300), (20, 0), (30, 3600)),
        str(scores_path),
        rejects_path,
    )
    adjacent_files = files(scores_path, 23), files(scores_path, 1)

    updated_messages = make_messages_df(spark, (10, -300), (40, 0), (99, 3600))
    result = backfill(
        updated_messages,
        str(scores_path),
        rejects_path,
        start=timestamp_at(0),
        end=timestamp_at(3600),
    )
    assert_same_rows(
        result.select("price", "average_price"), [(10, 10), (40, 25), (30, 30)]
    )
    assert (files(scores_path, 23), files(scores_path, 1)) == adjacent_files
    assert spark.read.parquet(rejects_path).count() == 1


def test_backfill_requires_hour_aligned_start(spark, tmp_path):
    with pytest.raises(ValueError):
        backfill(
            make_messages_df(spark),
            f"{tmp_path}/scores",
            f"{tmp_path}/rejects",
            start=timestamp_at(1),
        )


def test_merge_matches_full_recompute_and_is_idempotent(spark, tmp_path):
    existing = parse_tick_rows("A", "9@-700 10@-400 11@-101 12@200 13@201 14@7200")
    late = parse_tick_rows("A", "50@-100", 10) + parse_tick_rows("NEW", "5@0", 20)
    write_scores(table(spark, TICKS_SCHEMA, existing), str(tmp_path))
    unaffected_files = files(tmp_path, 2)

    changes = merge_ticks(table(spark, TICKS_SCHEMA, late), str(tmp_path)).select(
        "tick_id", "action"
    )
    assert_same_rows(changes, [(3, "update"), (10, "insert"), (20, "insert")])
    assert merge_ticks(table(spark, TICKS_SCHEMA, late), str(tmp_path)).isEmpty()

    recomputed = raw_rolling_scores(
        table(spark, TICKS_SCHEMA, existing + late).select(*TICK_COLUMNS)
    )
    assert_same_rows(
        read_scores(spark, str(tmp_path)).select(*recomputed.columns), recomputed
    )
    assert files(tmp_path, 2) == unaffected_files


def test_large_partitions_are_written_without_shuffling_by_hour(spark, tmp_path):
    existing = parse_tick_rows("A", "9@-300..-1 10@0..699")
    late = parse_tick_rows("A", "50@-100", 1_000)
    existing += [
        row
        for n in range(8)
        for row in parse_tick_rows(f"S{n}", "5@0..9", 2_000 + 10 * n)
    ]
    with session_settings(spark, {ROWS_PER_TASK_SETTING: "200"}):
        write_scores(table(spark, TICKS_SCHEMA, existing), str(tmp_path))
        # With so little data, a shuffle by hour would have produced a single file.
        assert len(files(tmp_path, 0)) > 1
        assert (
            merge_ticks(table(spark, TICKS_SCHEMA, late), str(tmp_path)).count() == 302
        )
        merged_files = files(tmp_path, 0)
        assert len(merged_files) > 1
        assert merge_ticks(table(spark, TICKS_SCHEMA, late), str(tmp_path)).isEmpty()
    assert files(tmp_path, 0) == merged_files
    recomputed = raw_rolling_scores(
        table(spark, TICKS_SCHEMA, existing + late).select(*TICK_COLUMNS)
    )
    assert_same_rows(
        read_scores(spark, str(tmp_path)).select(*recomputed.columns), recomputed
    )


def test_merge_prunes_unaffected_partitions(spark, tmp_path):
    write_scores(
        table(spark, TICKS_SCHEMA, parse_tick_rows("A", "9@0 10@7200")), str(tmp_path)
    )
    # Corrupted on purpose: reading this file would fail the merge.
    files(tmp_path, 2)[0].write_text("not a Parquet file")
    assert (
        merge_ticks(
            table(spark, TICKS_SCHEMA, parse_tick_rows("A", "8@-1", 5)), str(tmp_path)
        ).count()
        == 2
    )


def test_backfill_reads_only_early_or_late_messages_from_out_of_range_hours(
    spark, tmp_path
):
    arrival_times = F.lit(
        [
            timestamp_at(10),
            timestamp_at(-3900),
            timestamp_at(7199),
            timestamp_at(36_000),
            timestamp_at(36_000),
        ]
    )
    messages = make_messages_df(spark, (10, -300), (30, 3599), (20, 0), (99, 36_000))
    topic = FolderTopic(f"{tmp_path}/topic")
    archive_path = tmp_path / "archive"
    topic.publish(
        messages.withColumn("appended_at", arrival_times[F.col("log_offset")])
    )
    run_config = Run(f"{tmp_path}/checkpoint", None)
    start_archive(
        topic.read_stream(spark), run_config, str(archive_path)
    ).awaitTermination()
    next(archive_path.glob("*/hour=10/stray=0/*.parquet")).write_text(
        "damaged by the test"
    )

    output_paths = f"{tmp_path}/scores", f"{tmp_path}/rejects"
    result = backfill(
        read_archive(spark, str(archive_path)),
        *output_paths,
        start=timestamp_at(0),
        end=timestamp_at(3600),
    )
    assert_same_rows(result.select("price", "average_price"), [(20, 15), (30, 30)])


def test_end_of_day_job_is_idempotent_and_accounts_for_all_messages(spark, tmp_path):
    quotes = [
        *((10, second) for second in range(-10, 0)),
        (50, 0),
        (50, 0),
        (0, 1),
        (12, 400),
    ]
    for _ in range(2):
        daily_summary = messages_to_history(
            make_messages_df(spark, *quotes, (11, 400)), str(tmp_path)
        )
    expected = [
        (timestamp_at(-1).date(), 0, 0, 10, 10, 10, 10, 10),
        (timestamp_at(0).date(), 1, 2, 2, 11, 12, 11, 12),
    ]
    assert_same_rows(daily_summary.drop("symbol"), expected)
    assert spark.read.parquet(f"{tmp_path}/*/messages/table=kept").count() == 12
    snapshot_path = get_latest_snapshot(spark, str(tmp_path))
    assert_same_rows(
        spark.read.parquet(f"{snapshot_path}/messages/table=set_aside").select(
            "log_offset", "status"
        ),
        [(0, "not_json"), (11, "bad"), (12, "duplicate"), (13, "bad")],
    )
    assert_same_rows(
        read_prices(spark, f"{snapshot_path}/closes"), [(0, "A", 10), (1, "A", 12)]
    )
