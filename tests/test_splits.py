"""Tests for reading Parquet tables with input splits sized by row count."""

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tickscope.series.groups import ROWS_PER_TASK_SETTING
from tickscope.session import session_settings
from tickscope.sources.splits import read_with_row_splits, materialize_with_row_splits


def test_small_splits_preserve_rows_and_session_config(spark, tmp_path):
    path = str(tmp_path / "values.parquet")
    values = [n % 7 or None for n in range(3000)]
    pq.write_table(pa.table({"value": values}), path, row_group_size=500)
    with session_settings(spark, {ROWS_PER_TASK_SETTING: "50"}):
        df = read_with_row_splits(spark, path)
    assert_same_rows(df, [(value,) for value in values])
    assert_same_rows(
        df.groupBy(F.spark_partition_id()).count().select("count"), [(500,)] * 6
    )
    assert df.sparkSession is spark
    assert spark.read.parquet(path).rdd.getNumPartitions() == 1


def test_empty_dataframe_can_be_materialized(spark):
    materialized = materialize_with_row_splits(spark.range(5).where("id < 0"))
    assert (materialized.columns, materialized.count()) == (["id"], 0)
