"""The wire format: one UTF-8 JSON object per tick, with `symbol`, `price` and `timestamp`.

Encoding and decoding support both batch and streaming DataFrames.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickscope.functions.barrier import with_pushdown_barrier
from tickscope.functions.numbers import finite_or_null, round_half_away
from tickscope.functions.times import HOUR, to_micros
from tickscope.operators.ticks import filter_valid_ticks
from tickscope.series.ordered import Series
from tickscope.sources.scratch import lookup_table

# Ranges in epoch seconds. A producer timestamp outside the first is assumed to use another unit,
# such as milliseconds; the second covers every timestamp that `encode_ticks` accepts.
PLAUSIBLE_TIME_RANGE = (0.0, 9e9)
FULL_TIME_RANGE = (-3e11, 3e11)

# Nearly all messages arrive within this interval of their event time.
MAX_EXPECTED_DELAY = HOUR

# Fast path: nearly all messages use the publishers' standard layout with no escapes. Splitting
# those is several times cheaper than parsing them, so only the rest go to the JSON parser.
_NUMBER_PATTERN = r"-?(0|[1-9]\d*+)(\.\d++)?"
_PLAIN_MESSAGE_PATTERN = rf'^\{{"symbol": ?"[^"\\\x00-\x1f]++", ?"price": ?{_NUMBER_PATTERN}, ?"timestamp": ?{_NUMBER_PATTERN}\}}\z'

# Spark's JSON parser ignores anything after the first value. Inside an envelope, trailing text
# either causes a syntax error or prevents the following checksum from being read. Variants
# preserve JSON types, so "1.5" and true are not mistaken for numbers.
_ENVELOPE_SCHEMA = (
    "body array<struct<symbol: variant, price: variant, timestamp: variant>>, "
    "checksum bigint, error string"
)
_JSON_OPTIONS = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "error"}
# Captures the text from the end of the last match to the next unquoted number, then the number.
_NEXT_NUMBER_PATTERN = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++|-(?!\d))*+)(-?\d[\d.eE+-]*+)'
)

# Number of offsets per block in the completeness check.
_OFFSET_BLOCK_SIZE = 1024


def encode_ticks(ticks: DataFrame) -> DataFrame:
    """Replace each valid tick's symbol, price and event time with a message `key` and `payload`.

    The price is rounded to cents and the timestamp keeps microsecond precision. Messages are keyed
    by symbol so that the broker preserves per-symbol ordering.
    """
    seconds = F.unix_micros("event_time") * F.lit(Decimal("0.000001"))
    price = round_half_away(F.col("price"))
    body = F.struct("symbol", price.alias("price"), seconds.alias("timestamp"))
    message = {
        "key": F.col("symbol").cast("binary"),
        "payload": F.to_json(body).cast("binary"),
    }
    return (
        filter_valid_ticks(ticks)
        .withColumns(message)
        .drop("symbol", "price", "event_time")
    )


def decode_messages(
    messages: DataFrame, time_range: tuple[float, float] = PLAUSIBLE_TIME_RANGE
) -> DataFrame:
    """Parse each `payload` into `symbol`, `price` and `event_time`, and add a `status`.

    An invalid field becomes null without affecting the others. The status is the first match among
    'not_json', 'no_symbol', 'no_price', 'no_time' and 'ok'.
    """
    text = F.col("_text")
    is_plain = F.col("_is_plain")
    fields = F.when(is_plain, _extract_plain_fields(text)).otherwise(
        _extract_envelope_fields(F.col("_parsed"), text)
    )
    typed_columns = {
        "symbol": F.col("_fields.symbol"),
        "price": finite_or_null(F.col("_fields.price").try_cast("double")),
        "event_time": _parse_event_time(F.col("_fields.seconds"), time_range),
    }
    status = (
        F.when(F.col("_fields").isNull(), "not_json")
        .when(F.col("symbol").isNull(), "no_symbol")
        .when(F.col("price").isNull(), "no_price")
        .when(F.col("event_time").isNull(), "no_time")
        .otherwise("ok")
    )
    return (
        messages.withColumn(
            "_text", F.try_validate_utf8(F.col("payload").cast("string"))
        )
        .withColumn("_is_plain", text.rlike(_PLAIN_MESSAGE_PATTERN))
        .withColumn("_parsed", _parse_envelope(F.when(~is_plain, text)))
        .withColumn("_fields", with_pushdown_barrier(fields))
        .withColumns(typed_columns)
        .select(*messages.columns, *typed_columns, status.alias("status"))
    )


def decode_ticks(messages: DataFrame) -> DataFrame:
    """Decode valid messages into ticks, keeping all input columns except `key` and `payload`."""
    return (
        decode_messages(messages)
        .where(F.col("status") == "ok")
        .drop("key", "payload", "status")
    )


def is_outside_expected_delay() -> Column:
    """Return whether a decoded message arrived more than `MAX_EXPECTED_DELAY` early or late."""
    abs_delay_micros = F.abs(F.unix_micros("appended_at") - F.unix_micros("event_time"))
    return (abs_delay_micros > to_micros(MAX_EXPECTED_DELAY)).eqNullSafe(True)


def payload_text(messages: DataFrame) -> DataFrame:
    """Return each message's partition, offset and raw text, replacing invalid bytes with U+FFFD."""
    text = F.make_valid_utf8(F.col("payload").cast("string"))
    return messages.select("partition_id", "log_offset", text.alias("payload_text"))


def offset_gaps(messages: DataFrame) -> DataFrame:
    """Find the missing offset ranges in each partition, which a loss-tolerant consumer skips.

    Offsets must be unique within their partition. They are first counted in blocks, so only the
    first and last offsets of a complete block are shuffled and sorted.
    """
    previous = F.col("_before")
    offset = F.col("log_offset")
    block_start = F.col("_block")
    block_keys = ["partition_id", "_block"]
    offsets = messages.select(
        "partition_id",
        offset,
        "appended_at",
        (offset - F.pmod(offset, _OFFSET_BLOCK_SIZE)).alias("_block"),
    )
    incomplete_blocks = lookup_table(
        offsets.groupBy(*block_keys).count().where(F.col("count") < _OFFSET_BLOCK_SIZE)
    )
    is_complete = F.col("count").isNull()
    candidates = offsets.join(incomplete_blocks, block_keys, "left").where(
        ~is_complete | (offset - block_start).isin(0, _OFFSET_BLOCK_SIZE - 1)
    )
    return (
        Series.of(candidates, ["partition_id"], ["log_offset"])
        .previous("_before", F.struct(offset, "appended_at"))
        .to_frame()
        .where(
            (offset > previous["log_offset"] + 1)
            & (~is_complete | (offset == block_start))
        )
        .select(
            "partition_id",
            (previous["log_offset"] + 1).alias("first_missing"),
            (offset - 1).alias("last_missing"),
            (offset - previous["log_offset"] - 1).alias("missing_count"),
            previous["appended_at"].alias("before_at"),
            F.col("appended_at").alias("after_at"),
        )
    )


def _fields_struct(symbol: Column, price: Column, seconds: Column) -> Column:
    """Build a struct of a message's symbol and the JSON text of its price and timestamp."""
    return F.struct(
        symbol.alias("symbol"), price.alias("price"), seconds.alias("seconds")
    )


def _extract_plain_fields(text: Column) -> Column:
    tokens = F.split(text, '"')
    price, seconds = (F.btrim(F.get(tokens, index), F.lit(": ,}")) for index in (6, 8))
    return _fields_struct(F.get(tokens, 3), price, seconds)


def _parse_envelope(text: Column) -> Column:
    checksum = F.xxhash64(text).cast("string")
    envelope = F.concat(
        F.lit('{"body":['), text, F.lit('],"checksum":'), checksum, F.lit("}")
    )
    return F.from_json(envelope, _ENVELOPE_SCHEMA, _JSON_OPTIONS)


def _extract_envelope_fields(envelope: Column, text: Column) -> Column:
    """Return the fields of a parsed envelope, or null unless it contains exactly one object."""
    body = F.get(envelope["body"], 0)
    is_single_object = (
        envelope["error"].isNull()
        & (envelope["checksum"] == F.xxhash64(text))
        & (F.size(envelope["body"]) == 1)
        & body.isNotNull()
    )
    symbol_json = F.to_json(body["symbol"])
    # Parsing loses number formatting (1.50 vs. 1.5), so re-parse a numeric symbol as a string.
    quoted_json = F.regexp_replace(text, _NEXT_NUMBER_PATTERN, '$1"$2"')
    raw_symbol = F.from_json(quoted_json, "symbol string")["symbol"]
    is_number = F.schema_of_variant(body["symbol"]).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    is_nonempty_string = symbol_json.startswith('"') & (symbol_json != '""')
    symbol = F.when(is_number, raw_symbol).when(
        is_nonempty_string, body["symbol"].cast("string")
    )
    fields = _fields_struct(
        symbol, F.to_json(body["price"]), F.to_json(body["timestamp"])
    )
    return F.when(is_single_object, fields)


def _parse_event_time(seconds_text: Column, time_range: tuple[float, float]) -> Column:
    seconds = seconds_text.try_cast("double")
    # Parse as a decimal because a double loses microsecond precision for large timestamps.
    exact_seconds = F.when(F.abs(seconds) < 1e-7, 0).otherwise(
        seconds_text.try_cast("decimal(18,6)")
    )
    event_time = F.timestamp_micros((exact_seconds * 1_000_000).cast("long"))
    return F.when(seconds.between(*time_range), event_time)
