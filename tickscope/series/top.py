"""Top-k queries. Spark applies the limit within each partition before shuffling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_rows(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """Return the top `k` rows by `order`, with a 1-based `position` column."""
    top_df = df.orderBy(*order).limit(k)
    return top_df.withColumn("position", F.row_number().over(Window.orderBy(*order)))


def top_rows_by(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int
) -> DataFrame:
    """Return the top `k` rows per group by `order`, with a 1-based `position` column."""
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("position", position).where(F.col("position") <= k)
