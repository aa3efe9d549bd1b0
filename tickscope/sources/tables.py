"""Parquet tables partitioned by date and hour."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickscope.functions.times import HOUR, date_and_hour, time_bucket_index
from tickscope.series.groups import spread, repartitioned_join, required_task_count
from tickscope.sources import folders
from tickscope.sources.scratch import cached

HOUR_COLUMNS = ["date", "hour"]

# Above this many hours, a shuffle is cheaper than writing one small file per task and hour.
_MAX_HOURS_PER_TASK = 24


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame that the optimizer knows to be empty."""
    return spark.createDataFrame([], schema).limit(0)


def write_hourly_partitions(
    df: DataFrame, time_column: str, path: str, *, rebalance: bool = True
) -> None:
    """Write `df` partitioned by UTC date and hour, overwriting only the partitions it contains.

    Rebalancing writes a low-volume hour to one file and distributes a high-volume hour across many
    tasks. It can be skipped if `is_concentrated_in_few_hours` is true and the rows are already
    distributed across enough tasks.
    """
    df = df.withColumns(date_and_hour(time_column))
    (
        (df.hint("rebalance", *HOUR_COLUMNS) if rebalance else df)
        .write.mode("overwrite")
        .options(partitionOverwriteMode="dynamic", compression="zstd")
        .partitionBy(*HOUR_COLUMNS)
        .parquet(path)
    )


def is_concentrated_in_few_hours(df: DataFrame, time_column: str) -> bool:
    """Return whether `df` needs multiple tasks, each of which can fill one file per hour."""
    hour = time_bucket_index(time_column, HOUR)
    row_count, hour_count = df.agg(F.count("*"), F.count_distinct(hour)).first()
    return hour_count <= _MAX_HOURS_PER_TASK and required_task_count(
        df.sparkSession, row_count
    ) > max(hour_count, 1)


def read_hourly_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a table partitioned by date and hour. A missing table yields an empty DataFrame."""
    schema = f"{schema}, date date, hour int"
    if not folders.exists(spark, path):
        return empty_table(spark, schema)
    return spark.read.schema(schema).parquet(path)


def prune_hourly_partitions(
    table_df: DataFrame, ranges_df: DataFrame, start: Column, end: Column
) -> DataFrame:
    """Prune a table to the hourly partitions overlapping any [`start`, `end`] in `ranges_df`."""
    hour_range = F.sequence(
        time_bucket_index(start, HOUR), time_bucket_index(end, HOUR)
    )
    # The partition filter receives at most one index per calendar hour.
    hours = (
        ranges_df.select(F.explode(hour_range).alias("number"))
        .agg(F.collect_set("number"))
        .scalar()
    )
    partition_filter = F.array_contains(
        hours, F.unix_date("date").cast("long") * 24 + F.col("hour")
    )
    return table_df.where(partition_filter).drop(*HOUR_COLUMNS)


def upsert_hourly_partitions(
    df: DataFrame,
    time_column: str,
    keys: Sequence[str],
    path: str,
    *,
    balanced: bool = False,
) -> None:
    """Upsert `df` into an hourly table, matching on `keys` within the affected partitions.

    Only those partitions are read and rewritten, and the operation is idempotent. Set `balanced`
    if the rows are already distributed across enough tasks, which may avoid a shuffle.
    """
    spark, time = df.sparkSession, F.col(time_column)
    with cached(df):
        existing_df = df.limit(0)
        if folders.exists(spark, path):
            existing_df = prune_hourly_partitions(
                read_hourly_table(spark, path, df.schema.toDDL()), df, time, time
            )
        combined_df = df.unionByName(existing_df)
        row_count = combined_df.count()
        unmatched_df = repartitioned_join(
            existing_df, df.select(*keys), keys, "left_anti", row_count
        )
        is_concentrated = required_task_count(
            spark, row_count
        ) > 1 and is_concentrated_in_few_hours(combined_df, time_column)
        updates_df = (
            spread(df, keys, row_count) if is_concentrated and not balanced else df
        )
        write_hourly_partitions(
            updates_df.unionByName(unmatched_df),
            time_column,
            path,
            rebalance=not is_concentrated,
        )
