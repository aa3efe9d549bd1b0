"""Schemas and helpers for building small test tables."""

from collections.abc import Iterable
from datetime import UTC, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

TICKS_SCHEMA = (
    "tick_id long, symbol string, price double, event_time timestamp, received_at timestamp, "
    "batch_no long"
)
MESSAGES_SCHEMA = (
    "partition_id long, log_offset long, appended_at timestamp, payload binary"
)
SCORED_ROWS_SCHEMA = (
    "symbol string, price double, time_text string, average_price double, std_dev double, "
    "z_score double, is_anomaly string"
)
WATCHLISTS_SCHEMA = (
    "watchlist_id long, wanted array<string>, window_minutes int, viewed_at timestamp"
)
FILES_SCHEMA = (
    "file_name string, modified_at timestamp, is_committed boolean, file_text string"
)
CSV_HEADER = "symbol,price,timestamp,average_price,std_dev,z_score,is_anomaly"


def timestamp_at(seconds: float) -> datetime:
    """Return the timestamp `seconds` after the test data's base time, 2025-03-04 00:00 UTC."""
    return datetime(2025, 3, 4, tzinfo=UTC) + timedelta(seconds=seconds)


def iso_timestamp_at(seconds: float) -> str:
    """Return `timestamp_at(seconds)` in the ISO 8601 format written by the scorer."""
    return timestamp_at(seconds).isoformat().replace("+00:00", "Z")


def make_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from tuples and a DDL schema. Requires an active SparkSession."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, arrow_schema)


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from tuples and a DDL schema."""
    return spark.createDataFrame(make_arrow_table(schema, rows))


def parse_tick_rows(symbol: str, spec: str, first_id: int = 0) -> list[tuple]:
    """Parse ticks from "price@second" or "price@first..last", with ";" between arrival batches."""
    rows = []
    for batch_no, batch in enumerate(spec.split(";")):
        for item in batch.split():
            price, time_range = item.split("@")
            first, _, last = time_range.partition("..")
            for second in range(int(first), int(last or first) + 1):
                event_time = timestamp_at(second)
                rows.append(
                    (
                        first_id + len(rows),
                        symbol,
                        float(price),
                        event_time,
                        event_time,
                        batch_no,
                    )
                )
    return rows
