"""Timestamp arithmetic in UTC, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_ISO_TIMESTAMP_PATTERN = (
    r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)\z"
)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // MICROSECOND


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for triggers, watermarks and time windows."""
    return f"{to_micros(duration)} microseconds"


def shift(timestamp: Column | str, duration: timedelta) -> Column:
    """Add `duration` to `timestamp`."""
    return F.timestamp_micros(F.unix_micros(timestamp) + to_micros(duration))


def slot_start(timestamp: Column | str, length: timedelta) -> Column:
    """Return the start of the epoch-aligned bucket containing `timestamp`."""
    epoch_micros = F.unix_micros(timestamp)
    return F.timestamp_micros(epoch_micros - F.pmod(epoch_micros, to_micros(length)))


def time_bucket_index(timestamp: Column | str, length: timedelta) -> Column:
    """Return the index of the bucket containing `timestamp`, counted from the epoch."""
    return F.call_function(
        "div", F.unix_micros(slot_start(timestamp, length)), F.lit(to_micros(length))
    )


def elapsed(start: Column | str, end: Column | str, unit: timedelta = SECOND) -> Column:
    """Return the time from `start` to `end` as a fractional number of `unit`."""
    return (F.unix_micros(end) - F.unix_micros(start)) / to_micros(unit)


def parse_instant(text: Column) -> Column:
    """Parse a full ISO-8601 timestamp with a time zone; return null for anything else.

    A plain cast would read a truncated string such as "2025-03" as a date and assume missing zones.
    """
    return F.when(text.rlike(_ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def date_and_hour(timestamp: Column | str) -> dict[str, Column]:
    """Return the UTC `date` and `hour` partition columns for a timestamp."""
    return {
        "date": F.date_from_unix_date(time_bucket_index(timestamp, DAY).cast("int")),
        "hour": F.pmod(time_bucket_index(timestamp, HOUR), 24).cast("int"),
    }
