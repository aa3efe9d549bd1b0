"""Tests for the wire format and topics. The malformed payloads are synthetic."""

from datetime import UTC, datetime, timedelta
from unittest.mock import Mock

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
from tickscope.operators.messages import (
    decode_messages,
    decode_ticks,
    encode_ticks,
    offset_gaps,
)
from tickscope.sources.topics import (
    FolderTopic,
    KafkaTopic,
    from_kafka_records,
    open_topic,
    to_kafka_records,
)


def from_epoch_micros(micros):
    return datetime.fromtimestamp(0, UTC) + timedelta(microseconds=micros)


def make_payload(symbol=b'"A"', price=b"2", timestamp=b"1"):
    return b'{"symbol":%s,"price":%s,"timestamp":%s}' % (symbol, price, timestamp)


EPOCH_PLUS_ONE_SECOND = from_epoch_micros(1_000_000)
NOT_JSON = (None, None, None, "not_json")
DECODE_CASES = {
    make_payload(): ("A", 2.0, EPOCH_PLUS_ONE_SECOND, "ok"),
    b" \n" + make_payload() + b"\n": ("A", 2.0, EPOCH_PLUS_ONE_SECOND, "ok"),
    make_payload(symbol=b"7"): ("7", 2.0, EPOCH_PLUS_ONE_SECOND, "ok"),
    make_payload(symbol=b"1.50"): ("1.50", 2.0, EPOCH_PLUS_ONE_SECOND, "ok"),
    make_payload(symbol=b"7203.0"): ("7203.0", 2.0, EPOCH_PLUS_ONE_SECOND, "ok"),
    make_payload(symbol=b"1e999"): ("1e999", 2.0, EPOCH_PLUS_ONE_SECOND, "ok"),
    b'{"a\\"1":{"symbol":1000},"price":-Infinity,"symbol":1e3}': (
        "1e3",
        None,
        None,
        "no_price",
    ),
    make_payload(symbol=b"-7.5"): ("-7.5", 2.0, EPOCH_PLUS_ONE_SECOND, "ok"),
    make_payload(symbol=b'" \\u00c9"'): (" É", 2.0, EPOCH_PLUS_ONE_SECOND, "ok"),
    make_payload(symbol=b'"true"'): ("true", 2.0, EPOCH_PLUS_ONE_SECOND, "ok"),
    make_payload(symbol=b"true"): (None, 2.0, EPOCH_PLUS_ONE_SECOND, "no_symbol"),
    make_payload(symbol=b'["A"]'): (None, 2.0, EPOCH_PLUS_ONE_SECOND, "no_symbol"),
    make_payload(symbol=b'""', price=b"null"): (
        None,
        None,
        EPOCH_PLUS_ONE_SECOND,
        "no_symbol",
    ),
    make_payload(price=b'"1.5"'): ("A", None, EPOCH_PLUS_ONE_SECOND, "no_price"),
    make_payload(price=b"true"): ("A", None, EPOCH_PLUS_ONE_SECOND, "no_price"),
    make_payload(price=b"NaN"): ("A", None, EPOCH_PLUS_ONE_SECOND, "no_price"),
    make_payload(price=b"-Infinity"): ("A", None, EPOCH_PLUS_ONE_SECOND, "no_price"),
    make_payload(price=b"1e999"): ("A", None, EPOCH_PLUS_ONE_SECOND, "no_price"),
    make_payload(timestamp=b"0"): ("A", 2.0, from_epoch_micros(0), "ok"),
    make_payload(timestamp=b"1e-300"): ("A", 2.0, from_epoch_micros(0), "ok"),
    make_payload(timestamp=b"9e9"): ("A", 2.0, from_epoch_micros(9 * 10**15), "ok"),
    make_payload(timestamp=b"8999999999.000001"): (
        "A",
        2.0,
        from_epoch_micros(8999999999000001),
        "ok",
    ),
    make_payload(timestamp=b"1.0000006"): (
        "A",
        2.0,
        from_epoch_micros(1_000_001),
        "ok",
    ),
    make_payload(timestamp=b"-1"): ("A", 2.0, None, "no_time"),
    make_payload(timestamp=b"1741046400000"): ("A", 2.0, None, "no_time"),
    make_payload(timestamp=b'"1"'): ("A", 2.0, None, "no_time"),
    b"{}": (None, None, None, "no_symbol"),
    None: NOT_JSON,
    b"": NOT_JSON,
    b"null": NOT_JSON,
    b"7": NOT_JSON,
    b"{'symbol':'A'}": NOT_JSON,
    make_payload(price=b"01"): NOT_JSON,
    make_payload(symbol=b'"\t"'): NOT_JSON,
    make_payload()[:-1]: NOT_JSON,
    make_payload() + b" x": NOT_JSON,
    make_payload() + b"," + make_payload(): NOT_JSON,
    make_payload() + b"]}": NOT_JSON,
    b"[" + make_payload() + b"]": NOT_JSON,
    make_payload(symbol=b'"\xc3"'): NOT_JSON,
}


@pytest.fixture(scope="module")
def decoded(spark):
    decoded_df = decode_messages(
        table(spark, "payload binary", [(payload,) for payload in DECODE_CASES])
    )
    return {
        row.pop("payload"): tuple(row.values())
        for row in decoded_df.toArrow().to_pylist()
    }


@pytest.fixture
def ticks(spark):
    rows = parse_tick_rows('A"\U0001d419', "1.5@0..2")
    return table(spark, TICKS_SCHEMA, rows).select(
        "tick_id", "symbol", "price", "event_time"
    )


@pytest.mark.parametrize("payload", DECODE_CASES)
def test_decodes_payload(decoded, payload):
    assert decoded[payload] == DECODE_CASES[payload]


def test_nonzero_starting_offset_is_not_a_gap(spark):
    rows = [
        (0, 5, timestamp_at(0), None),
        (0, 6, timestamp_at(1), None),
        (0, 9, timestamp_at(2), None),
        (1, 40, timestamp_at(0), None),
    ]
    assert_same_rows(
        offset_gaps(table(spark, MESSAGES_SCHEMA, rows)),
        [(0, 7, 8, 2, timestamp_at(1), timestamp_at(2))],
    )


def test_detects_gaps_between_long_contiguous_offset_ranges(spark):
    missing_ranges = [
        (-1, -1),
        (2048, 2050),
        (5000, 8191),
        (10239, 10239),
        (12289, 13310),
    ]
    offsets = set(range(-1030, 15000)).difference(
        *(range(low, high + 1) for low, high in missing_ranges)
    )
    gaps_df = offset_gaps(
        table(spark, MESSAGES_SCHEMA, [(0, n, timestamp_at(n), None) for n in offsets])
    )
    assert_same_rows(
        gaps_df,
        [
            (0, a, b, b - a + 1, timestamp_at(a - 1), timestamp_at(b + 1))
            for a, b in missing_ranges
        ],
    )


def test_folder_topic_assigns_unique_contiguous_offsets_across_publishers(
    spark, ticks, tmp_path
):
    topic = FolderTopic(str(tmp_path))
    for _ in range(2):
        topic.publish(encode_ticks(ticks))
    messages_df = topic.read(spark, headers="tick_id long")
    assert_same_rows(
        decode_ticks(messages_df).select(*ticks.columns), ticks.union(ticks)
    )
    assert messages_df.select("partition_id", "log_offset").distinct().count() == 6
    assert offset_gaps(messages_df).isEmpty()


def test_ticks_round_trip_through_kafka_records(ticks):
    records_df = to_kafka_records(encode_ticks(ticks))
    assert records_df.dtypes == [
        ("key", "binary"),
        ("value", "binary"),
        ("headers", "array<struct<key:string,value:binary>>"),
    ]
    broker_columns = {
        "partition": F.lit(0),
        "offset": F.lit(1),
        "timestamp": F.lit(timestamp_at(0)),
    }
    messages_df = from_kafka_records(
        records_df.withColumns(broker_columns), headers="tick_id long"
    )
    assert_same_rows(decode_ticks(messages_df).select(*ticks.columns), ticks)
    assert to_kafka_records(encode_ticks(ticks.drop("tick_id"))).first().headers == []


def test_open_topic_parses_uris():
    topic = open_topic("kafka://one:9092,two:9092/ticks?kafka.group.id=scorers")
    assert isinstance(topic, KafkaTopic)
    assert topic.reader_options("earliest") == {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "subscribe": "ticks",
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
        "kafka.group.id": "scorers",
    }
    assert open_topic("hdfs:///feeds/ticks") == FolderTopic("hdfs:///feeds/ticks")
    with pytest.raises(ValueError):
        open_topic("kafka://one:9092")


def make_io_stub(load_result=None):
    """Return a Spark reader or writer stub that records its format and options in `settings`."""
    stub = Mock(settings={})

    def record_settings(**settings):
        stub.settings.update(settings)
        return stub

    stub.format = lambda name: record_settings(format=name)
    stub.option = lambda name, value: record_settings(**{name: value})
    stub.options, stub.load.return_value = record_settings, load_result
    return stub


def test_kafka_topic_configures_connector_for_reads_and_writes(
    spark, ticks, monkeypatch
):
    topic = KafkaTopic("one:9092", "ticks")
    writer = make_io_stub()
    written_dfs = []
    monkeypatch.setattr(
        type(ticks), "write", property(lambda df: written_dfs.append(df) or writer)
    )
    topic.publish(encode_ticks(ticks))
    connection_options = {"format": "kafka", "kafka.bootstrap.servers": "one:9092"}
    assert writer.settings == {**connection_options, "topic": "ticks"}
    writer.save.assert_called_once_with()

    broker_columns = {
        "partition": F.lit(0),
        "offset": F.lit(1),
        "timestamp": F.lit(timestamp_at(0)),
    }
    subscription_options = {
        **connection_options,
        "subscribe": "ticks",
        "failOnDataLoss": "false",
    }
    rate_limit_options = {
        "maxOffsetsPerTrigger": str(1_000_000 * spark.sparkContext.defaultParallelism)
    }
    for read_fn, starting_offsets, extra_options in [
        (topic.read_stream, "earliest", rate_limit_options),
        (
            lambda session: topic.read_new(session, "checkpoint"),
            "latest",
            rate_limit_options,
        ),
        (
            lambda session: topic.read(session, "tick_id long"),
            "earliest",
            {"includeHeaders": True},
        ),
    ]:
        reader = make_io_stub(written_dfs[0].withColumns(broker_columns))
        messages_df = read_fn(
            Mock(read=reader, readStream=reader, sparkContext=spark.sparkContext)
        )
        assert reader.settings == {
            **subscription_options,
            "startingOffsets": starting_offsets,
            **extra_options,
        }
        assert_same_rows(
            decode_ticks(messages_df).select(*ticks.columns[1:]), ticks.drop("tick_id")
        )
