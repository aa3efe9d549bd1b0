"""Convert the scorer's text output into the typed DataFrame used by all reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickscope.detector import (
    DEFAULT_DETECTOR,
    SCORED_COLUMNS,
    STATISTIC_COLUMNS,
    Detector,
)
from tickscope.functions.barrier import with_pushdown_barrier
from tickscope.functions.numbers import finite_or_null, is_finite
from tickscope.functions.times import MINUTE, elapsed, parse_instant, shift
from tickscope.operators.ticks import has_symbol
from tickscope.series.folds import sum_of
from tickscope.series.ordered import Series

# The dashboard's available time windows and its default, in minutes.
WINDOW_CHOICES = (1, 3, 5, 10, 15, 30)
DEFAULT_WINDOW = 3


def parse_flag(text: Column) -> Column:
    """Parse 'true' (case-insensitive) as true and anything else, including null, as false."""
    return F.lower(text.cast("string")).eqNullSafe("true")


def clean_scored(rows: DataFrame) -> DataFrame:
    """Cast stored rows to the scored schema, dropping any whose `time_text` is not a full timestamp.

    Non-finite numbers become null. A missing `z_score` column defaults to 0, and a missing
    `is_anomaly` column defaults to false. Unknown columns pass through.
    """
    defaults = {
        "average_price": None,
        "std_dev": None,
        "z_score": 0.0,
        "is_anomaly": False,
    }
    missing_columns = {
        name: F.lit(value)
        for name, value in defaults.items()
        if name not in rows.columns
    }
    numeric_columns = ("price", *STATISTIC_COLUMNS)
    typed_columns = {
        name: finite_or_null(F.col(name).try_cast("double")) for name in numeric_columns
    }
    extra_columns = [
        name for name in rows.columns if name not in ("time_text", *SCORED_COLUMNS)
    ]
    return (
        rows.withColumns(missing_columns)
        .withColumns({**typed_columns, "is_anomaly": parse_flag(F.col("is_anomaly"))})
        .withColumn(
            "event_time", with_pushdown_barrier(parse_instant(F.col("time_text")))
        )
        .where(F.col("event_time").isNotNull())
        .select(*extra_columns, *SCORED_COLUMNS)
    )


def filter_reportable(scored: DataFrame) -> DataFrame:
    """Keep the typed rows that have a symbol and an event time, as reports require."""
    return scored.where(has_symbol() & F.col("event_time").isNotNull())


def with_minutes_elapsed(scored: DataFrame) -> DataFrame:
    """Add `minutes_elapsed` since the earliest row of any symbol, used as the chart time axis."""
    min_time = scored.agg(F.min("event_time")).scalar()
    return scored.withColumn("minutes_elapsed", elapsed(min_time, "event_time", MINUTE))


def with_time_rank(scored: DataFrame) -> DataFrame:
    """Add `time_rank`: one plus the number of rows with an earlier event time, as in SQL RANK."""
    return (
        Series.of(
            scored.withColumn("_instant", F.unix_micros("event_time")), [], ["_instant"]
        )
        .running("time_rank", sum_of(F.lit(1)), strict=True)
        .with_column("time_rank", F.col("time_rank") + 1)
        .to_frame()
        .drop("_instant")
    )


def sort_by_time(scored: DataFrame) -> DataFrame:
    """Sort rows by event time for export, breaking ties by symbol, then price."""
    return scored.orderBy("event_time", "symbol", "price")


def filter_anomalies(scored: DataFrame) -> DataFrame:
    """Keep the rows flagged as anomalies."""
    return scored.where("is_anomaly")


def max_event_time(scored: DataFrame) -> Column:
    """Return the latest event time across all symbols, which reports use as the current time."""
    return scored.agg(F.max("event_time")).scalar()


def recent_window(scored: DataFrame, minutes: int = DEFAULT_WINDOW) -> DataFrame:
    """Keep the rows at most `minutes` older than the latest event time across all symbols."""
    return scored.where(
        F.col("event_time") >= shift(max_event_time(scored), -minutes * MINUTE)
    )


def with_age(scored: DataFrame) -> DataFrame:
    """Add `age_minutes`: the row's age as of the latest event time, rounded up to whole minutes."""
    age = F.ceil(elapsed("event_time", max_event_time(scored), MINUTE))
    return scored.withColumn("age_minutes", age)


def stored_flag_audit(
    rows: DataFrame, detector: Detector = DEFAULT_DETECTOR
) -> DataFrame:
    """Find raw stored rows whose flag differs from the one recomputed from their own statistics."""
    price = F.col("price")
    mean = F.col("average_price")
    std_dev = F.col("std_dev")
    return (
        rows.where(is_finite(price) & is_finite(mean) & is_finite(std_dev))
        .select(
            "symbol",
            "time_text",
            price,
            detector.z_score(price, mean, std_dev).alias("recomputed_z"),
            parse_flag(F.col("is_anomaly")).alias("stored_flag"),
        )
        .withColumn("expected_flag", detector.flags(F.col("recomputed_z")))
        .where(F.col("stored_flag") != F.col("expected_flag"))
    )
