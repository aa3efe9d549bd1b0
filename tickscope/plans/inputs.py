"""Loaders for the input tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tickscope.operators.scored import clean_scored, filter_reportable
from tickscope.sources.splits import read_with_row_splits


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, which may be a file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `ticks` with input splits sized by row count, for trailing-window queries."""
    return read_with_row_splits(spark, f"{data_dir}/ticks.parquet")


def load_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `scored_rows` as typed columns, keeping rows with a symbol and a parseable timestamp."""
    return filter_reportable(clean_scored(load_table(spark, data_dir, "scored_rows")))
