"""Tests for price CSV reading, spike injection, sharding and publishing."""

import json
import time

import pytest

from tests.builders import table
from tests.compare import assert_same_rows
from tickscope.jobs.publish import (
    ShardReport,
    publish_price_csv,
    split_history_by_shard,
)
from tickscope.operators.history import inject_spikes
from tickscope.operators.messages import decode_ticks
from tickscope.operators.shards import select_shard
from tickscope.session import session_settings
from tickscope.sources.price_csv import read_prices
from tickscope.sources.topics import FolderTopic

NUMBERED_SCHEMA = "seq long, symbol string, price string"
RECORDS = [
    ("K", "60.00"),
    ("EA", "1.005"),
    ("IFF", "80.00"),
    ("ETR", "100.001"),
    ("HOLX", "N/A"),
    ("", "121.00"),
    ("K", " -6.1e1 "),
]


@pytest.fixture
def records(spark):
    rows = [(seq, *record) for seq, record in enumerate(RECORDS)]
    return table(spark, NUMBERED_SCHEMA, rows)


def test_numbers_rows_in_file_order_and_uses_per_file_headers(spark, tmp_path):
    (tmp_path / "b [2].csv").write_text('price,Price,symbol\n3,"two\nlines",C\n4,,\n')
    (tmp_path / "a.csv").write_text('symbol,price\r\n" A,""",1\r\n\r\nB,x\r\n')
    assert_same_rows(
        read_prices(spark, str(tmp_path)),
        [(0, ' A,"', 1.0), (1, "B", None), (2, "C", 3.0), (3, None, 4.0)],
    )


def test_preserves_row_order_across_file_splits(spark, tmp_path, tiny_tasks):
    path = tmp_path / "prices.csv"
    path.write_text("symbol,price\n" + "".join(f"A,{n}\n" for n in range(2000)))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        assert_same_rows(
            read_prices(spark, str(path)), [(n, "A", n) for n in range(2000)]
        )


def test_missing_column_error_names_file_and_column(spark, tmp_path):
    (tmp_path / "a.csv").write_text("symbol,close\nA,1\n")
    with pytest.raises(ValueError, match="a.csv has no column price"):
        read_prices(spark, str(tmp_path))


def test_injects_spikes_by_row_number_with_decimal_rounding(records):
    assert_same_rows(
        inject_spikes(records, every=3).drop("symbol"),
        [
            (0, 60.0, False),
            (1, 1.01, False),
            (2, 80.0, False),
            (3, 500.01, True),
            (6, -305, True),
        ],
    )
    assert inject_spikes(records, every=4).where("is_injected").isEmpty()
    assert inject_spikes(records, every=3, enabled=False).where("is_injected").isEmpty()


def test_spike_injection_handles_extreme_prices(spark):
    prices_df = table(spark, NUMBERED_SCHEMA, [(1, "A", "1e40"), (2, "A", "1e-99")])
    assert_same_rows(
        inject_spikes(prices_df, every=1).select("price"), [(5e40,), (0.0,)]
    )


def test_shards_are_assigned_round_robin_by_symbol_rank(records):
    def get_shard_seqs(index, total):
        return sorted(row.seq for row in select_shard(records, index, total).collect())

    assert [get_shard_seqs(index, 3) for index in (1, 2, 3)] == [[1, 2], [0, 3, 6], [4]]
    assert get_shard_seqs(1, 1) == [0, 1, 2, 3, 4, 6]
    with pytest.raises(ValueError):
        select_shard(records, 4, 3)


def test_empty_shard_is_reported(records, tmp_path):
    history_df = records.withColumnRenamed("seq", "line_no").where("symbol = 'K'")
    shard_stats_df = split_history_by_shard(history_df, str(tmp_path / "shards"), 2)
    assert_same_rows(shard_stats_df, [(1, 1, 2, 0, 6), (2, 0, 0, None, None)])


def test_sharded_publishers_send_each_valid_row_once(spark, tmp_path):
    path = tmp_path / "prices.csv"
    topic = FolderTopic(str(tmp_path / "topic"))
    path.write_text(
        "symbol,price\n" + "".join(",".join(record) + "\n" for record in RECORDS)
    )
    start_time = time.time()
    first_report, second_report = (
        publish_price_csv(spark, str(path), topic, shard_index=index, shard_total=2)
        for index in (1, 2)
    )
    assert (first_report.shards, first_report.skipped_count) == (
        [ShardReport(1, 3, 4, 3)],
        2,
    )
    assert (second_report.shards, second_report.skipped_count) == (
        [ShardReport(2, 2, 2, 2)],
        1,
    )

    messages_df = topic.read(spark, headers="seq long, shard int")
    assert_same_rows(
        decode_ticks(messages_df).select("seq", "shard", "price"),
        [(0, 1, 60.0), (1, 1, 1.01), (2, 2, 80.0), (3, 2, 100.0), (6, 1, -61.0)],
    )
    payload = json.loads(messages_df.first().payload)
    assert [*payload] == ["symbol", "price", "timestamp"]
    assert start_time <= payload["timestamp"] <= time.time()


def test_reads_multiline_fields_across_file_splits(spark, tmp_path, tiny_tasks):
    parsed_by_raw = {
        "A": "A",
        '5" disk': '5" disk',
        '"two\r\nlines"': "two\r\nlines",
        '"x"",\n' + "\nlong" * 900 + '\n"': 'x",\n' + "\nlong" * 900 + "\n",
    }
    raw_fields = [[*parsed_by_raw][n % 3 if n != 700 else 3] for n in range(1500)]
    path = tmp_path / "prices.csv"
    templates = ['"a\nb",{},{}\r\n', ",{},{}\n"]
    records = (templates[n % 2].format(field, n) for n, field in enumerate(raw_fields))
    path.write_bytes(("remark,symbol,price\r\n" + "".join(records)).encode())
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        expected = [(n, parsed_by_raw[field], n) for n, field in enumerate(raw_fields)]
        assert_same_rows(read_prices(spark, str(path)), expected)
