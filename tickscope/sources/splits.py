"""Parquet reads with a roughly constant row count per task, regardless of table size.

Spark splits files by compressed size, which can assign up to ten million ticks to one task. A task
that shuffles its rows to more than 200 partitions first buffers them all in memory.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickscope.series.groups import rows_per_task
from tickscope.sources.scratch import scratch_folder
from tickscope.sources.tables import empty_table

# A task that only writes shuffle output can hold this many times the rows of a sort task.
_SORTS_PER_SCAN = 2


def read_with_row_splits(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file or folder with splits sized by row count. Row groups are not split."""
    df = spark.read.parquet(path)
    return _read_parquet(spark, path, df.schema, df.count())


def materialize_with_row_splits(
    df: DataFrame, row_count: int | None = None
) -> DataFrame:
    """Like `materialize`, but with splits sized by row count. Pass `row_count` to skip a count."""
    spark = df.sparkSession
    path = scratch_folder(spark, "table")
    df.write.option("maxRecordsPerFile", rows_per_task(spark)).parquet(path)
    if row_count is None:
        row_count = spark.read.schema(df.schema).parquet(path).count()
    return _read_parquet(spark, path, df.schema, row_count)


def _read_parquet(
    spark: SparkSession, path: str, schema: StructType, row_count: int
) -> DataFrame:
    task_count = math.ceil(row_count / (_SORTS_PER_SCAN * rows_per_task(spark)))
    if task_count <= spark.sparkContext.defaultParallelism:
        return spark.read.schema(schema).parquet(path)
    # Files are split at execution time using the config of the session that opened them. A separate
    # session applies the split settings to this table without affecting the caller's other tables.
    read_session = spark.newSession()
    split_conf = {
        "spark.sql.files.minPartitionNum": str(task_count),
        "spark.sql.files.openCostInBytes": "1",
    }
    for name, value in (
        spark.conf.getAll | split_conf
    ).items() - read_session.conf.getAll.items():
        read_session.conf.set(name, value)
    # A union inherits the session of its first DataFrame.
    return empty_table(spark, schema).union(
        read_session.read.schema(schema).parquet(path)
    )
