"""Select, validate and parse the scorer's CSV files.

These functions take a DataFrame with one row per file: `file_name`, `modified_at`, `file_text`
(null if unreadable) and, for the audit, `is_committed`. Each file has its own header.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickscope.detector import STATISTIC_COLUMNS
from tickscope.functions.barrier import with_pushdown_barrier
from tickscope.functions.csv_text import split_fields, split_records
from tickscope.functions.numbers import parse_number
from tickscope.functions.times import parse_instant, shift
from tickscope.operators.scored import clean_scored
from tickscope.series.top import top_rows

# The header of a complete output file.
CSV_HEADER = (
    "symbol",
    "price",
    "timestamp",
    "average_price",
    "std_dev",
    "z_score",
    "is_anomaly",
)

# Limits on the files read by a dashboard refresh. The age limit is exclusive.
MAX_RECENT_FILES = 500
MAX_FILE_AGE = timedelta(minutes=30)


def is_csv() -> Column:
    """Return whether the file name ends in '.csv' (case-sensitive)."""
    return F.col("file_name").endswith(".csv")


def recent_files(
    files: DataFrame,
    as_of: datetime | None = None,
    max_age: timedelta = MAX_FILE_AGE,
    max_files: int = MAX_RECENT_FILES,
) -> DataFrame:
    """Return the latest CSV files modified less than `max_age` before `as_of`.

    Adds a one-based `position`. `as_of` defaults to the latest modification time of any file.
    """
    reference_time = (
        files.agg(F.max("modified_at")).scalar() if as_of is None else F.lit(as_of)
    )
    candidates = files.where(
        is_csv() & (F.col("modified_at") > shift(reference_time, -max_age))
    )
    return top_rows(candidates, [F.desc("modified_at"), F.asc("file_name")], max_files)


def parse_output_files(files: DataFrame) -> DataFrame:
    """Parse well-formed CSV files into typed rows, each with its `file_name`.

    Columns are matched by each file's header, and missing columns are null. A line with more
    fields than the header indicates corruption, so the whole file is skipped.
    """
    header_indexes = [_header_index(name).alias(name) for name in CSV_HEADER]
    lines = (
        _with_lines(files.where(is_csv()))
        .where(~_has_extra_fields())
        .select("file_name", "_lines", *header_indexes)
        .select("file_name", *CSV_HEADER, F.explode("_lines").alias("_line"))
    )
    raw_rows = lines.select(
        "file_name",
        *(_field_at(F.col("_line"), F.col(name)).alias(name) for name in CSV_HEADER),
    )
    numeric_columns = {
        name: parse_number(F.col(name)) for name in ("price", *STATISTIC_COLUMNS)
    }
    return clean_scored(
        raw_rows.withColumns(numeric_columns).withColumnRenamed(
            "timestamp", "time_text"
        )
    )


def audit_output_files(files: DataFrame) -> DataFrame:
    """Report each file's `status` and, if it can be parsed, line and header quality metrics.

    Readers skip files that are 'not_csv', 'unreadable', 'empty' or 'malformed'. An 'uncommitted'
    file is left over from a failed attempt, and readers that ignore the commit log double-count it.
    """
    header, lines = F.col("_header"), F.col("_lines")
    status = (
        F.when(~is_csv(), "not_csv")
        .when(F.col("file_text").isNull(), "unreadable")
        .when(header.isNull(), "empty")
        .when(_has_extra_fields(), "malformed")
        .when(~F.col("is_committed"), "uncommitted")
        .otherwise("ok")
    )
    bad_time_lines = F.filter(
        lines, lambda line: parse_instant(_field_by_name(line, "timestamp")).isNull()
    )
    metrics = {
        "line_count": F.size(lines).cast("long"),
        "bad_time_lines": F.size(bad_time_lines).cast("long"),
        "missing_columns": F.size(F.array_except(F.lit([*CSV_HEADER]), header)),
    }
    is_parsed = F.col("status").isin("uncommitted", "ok")
    return (
        _with_lines(files)
        .withColumn("status", status)
        .select(
            "file_name",
            "status",
            *(
                F.when(is_parsed, metric).alias(name)
                for name, metric in metrics.items()
            ),
        )
    )


def _with_lines(files: DataFrame) -> DataFrame:
    """Add each file's `_header` and data `_lines`, as arrays of fields."""
    records = F.transform(split_records(F.col("file_text")), split_fields)
    return files.withColumn("_records", with_pushdown_barrier(records)).withColumns(
        {
            "_header": F.get("_records", 0),
            "_lines": F.filter("_records", lambda _, index: index > 0),
        }
    )


def _has_extra_fields() -> Column:
    return F.exists("_lines", lambda line: F.size(line) > F.size("_header"))


def _field_by_name(line: Column, name: str) -> Column:
    """Return the value of column `name` in `line`, or null if it is missing or empty."""
    return _field_at(line, _header_index(name))


def _header_index(name: str) -> Column:
    return F.array_position("_header", name).cast("int") - 1


def _field_at(line: Column, index: Column) -> Column:
    value = F.get(line, index)
    return F.when(value != "", value)
