"""Readers for price history CSV files with a header. Only `symbol` and `price` are used."""

import csv
from collections import Counter
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tickscope.functions.csv_text import ends_in_quotes
from tickscope.operators.history import cast_price_records
from tickscope.series.folds import max_of, sum_of
from tickscope.series.ordered import Series
from tickscope.sources import folders
from tickscope.sources.scratch import lookup_table, materialize
from tickscope.sources.tables import empty_table

# RFC 4180: quotes are escaped by doubling, and whitespace is part of the field.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_PRICE_COLUMNS = ("symbol", "price")
_SPLIT_KEYS = ["_file", "_split"]


def read_price_records(spark: SparkSession, path: str) -> DataFrame:
    """Read `symbol` and `price` as strings from a CSV file or folder, with row number `seq`.

    `seq` starts at 0 and continues across files in file name order. Columns are resolved from each
    file's header; a ValueError is raised if either is missing.
    """
    layouts = _find_layouts(spark, path)
    if not layouts:
        return empty_table(spark, "symbol string, price string, seq bigint")
    if len(layouts) == 1:
        return _number_in_file_order(_read_layout(spark, layouts[0], [path]))
    layout_dfs = (
        _read_layout(
            spark, layout, [folders.escape_glob(unquote(uri)) for uri in layout.files]
        )
        for layout in layouts
    )
    return _number_in_file_order(reduce(DataFrame.union, layout_dfs))


def read_prices(spark: SparkSession, path: str) -> DataFrame:
    """Read price records and cast the prices. Invalid values become null; no rows are dropped."""
    return cast_price_records(read_price_records(spark, path))


def _find_layouts(spark: SparkSession, path: str) -> list[Row]:
    """Group files by header and by whether they contain multiline quoted fields.

    The result is safe to collect, since Spark has already listed these file names on the driver.
    """
    line = F.col("value")
    has_open_quote = ends_in_quotes(line)
    return (
        _with_file_order(spark.read.text(path), line)
        .where(has_open_quote | ((F.col("_split") == 0) & (F.trim(line) != "")))
        .groupBy("_file")
        .agg(
            F.min(F.struct("_split", "_row", line))["value"].alias("header"),
            F.bool_or(has_open_quote).alias("spans_lines"),
        )
        .groupBy("header", "spans_lines")
        .agg(F.collect_list("_file").alias("files"))
        .collect()
    )


def _read_layout(spark: SparkSession, layout: Row, paths: list[str]) -> DataFrame:
    names = next(csv.reader([layout.header]))
    if missing := [name for name in _PRICE_COLUMNS if name not in names]:
        raise ValueError(
            f"{layout.files[0]} has no column {' or '.join(missing)}: found {names}"
        )
    # Spark rejects duplicate column names, even if they differ in case.
    name_counts = Counter(name.lower() for name in names)
    columns = [
        name if name_counts[name.lower()] == 1 else f"_c{n}"
        for n, name in enumerate(names)
    ]
    schema = StructType([StructField(name, StringType()) for name in columns])
    fields = [F.col(columns[names.index(name)]).alias(name) for name in _PRICE_COLUMNS]
    if not layout.spans_lines:
        return _with_file_order(
            spark.read.schema(schema).options(**CSV_DIALECT).csv(paths), *fields
        )

    # Use a line separator absent from the data so that embedded newlines do not end a record.
    options = {**CSV_DIALECT, "header": "false", "lineSep": "\uffff"}
    records = _read_multiline_records(spark, paths).withColumn(
        "_cells", F.from_csv("value", schema.toDDL(), options)
    )
    sorted_df = records.repartition(*_SPLIT_KEYS).sortWithinPartitions(
        *_SPLIT_KEYS, "_row"
    )
    return sorted_df.select("_cells.*", *_SPLIT_KEYS).select(
        *fields, *_SPLIT_KEYS, F.monotonically_increasing_id().alias("_row")
    )


def _read_multiline_records(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read the data records of multiline CSV files, each with its start position.

    Spark's CSV reader would use a single task per file, so the lines are read in splits instead.
    Each line toggles, resets or preserves the open-quote state, which is tracked with running
    aggregates. Only the few lines that belong to multiline records then need to be grouped.
    """
    text = F.col("value")
    position = F.struct("_split", "_row")
    lines = materialize(_with_file_order(spark.read.text(paths, lineSep="\n"), text))
    open_if_unquoted = ends_in_quotes(text)
    open_if_quoted = ends_in_quotes(F.concat(F.lit('"'), text))
    toggle = (open_if_unquoted & ~open_if_quoted).cast("int")
    toggle_count = F.col("_flipped")
    reset_state = F.when(
        open_if_unquoted == open_if_quoted, open_if_unquoted.cast("int")
    )
    reset_marker = F.when(
        reset_state.isNotNull(),
        F.struct(position, (reset_state - toggle_count).alias("base")),
    )
    has_open_quote = F.pmod(toggle_count + F.zeroifnull("_fix.base"), 2) == 1
    flagged_lines = materialize(
        Series.of(lines, ["_file"], ["_split", "_row"])
        .running("_flipped", sum_of(toggle))
        .running("_fix", max_of(reset_marker))
        .to_frame()
        .select(*lines.columns, has_open_quote.alias("_goes_on"))
    )
    record_lines = materialize(
        Series.of(flagged_lines, ["_file"], ["_split", "_row"])
        .previous("_continues", F.col("_goes_on"))
        .running(
            "_start", max_of(F.when(~F.col("_continues").eqNullSafe(True), position))
        )
        .to_frame()
    )
    is_single_line = ~F.col("_goes_on") & (F.col("_start") == position)
    record_text = F.array_join(
        F.array_sort(F.collect_list(F.struct(position, text)))["value"], "\n"
    )
    records = (
        record_lines.where(~is_single_line)
        .groupBy("_file", "_start")
        .agg(record_text.alias("value"))
        .union(record_lines.where(is_single_line).select("_file", "_start", text))
        .withColumn("value", F.regexp_replace(text, r"\r\z", ""))
        .where(F.trim(text) != "")
    )
    headers = lookup_table(
        records.groupBy("_file").agg(F.min("_start").alias("_start"))
    )
    return records.join(headers, ["_file", "_start"], "left_anti").select(
        "_file", "_start.*", text
    )


def _with_file_order(df: DataFrame, *columns: Column) -> DataFrame:
    return df.select(
        *columns,
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_row"),
    )


def _number_in_file_order(records: DataFrame) -> DataFrame:
    """Assign `seq` in file order.

    Row IDs are consecutive within a split, so a per-split offset avoids shuffling the records.
    """
    # Materialize first: another scan could assign splits to tasks differently and change the IDs.
    records = materialize(records)
    splits = records.groupBy(*_SPLIT_KEYS).agg(
        F.count("*").alias("size"), F.max("_row").alias("last")
    )
    offsets = (
        Series.of(splits, [], _SPLIT_KEYS)
        .running("end", sum_of(F.col("size")))
        .to_frame()
        .select(*_SPLIT_KEYS, (F.col("end") - 1 - F.col("last")).alias("offset"))
    )
    seq = F.col("_row") + F.col("offset")
    return records.join(lookup_table(offsets), _SPLIT_KEYS).select(
        *_PRICE_COLUMNS, seq.alias("seq")
    )
