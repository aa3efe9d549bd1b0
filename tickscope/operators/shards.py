"""Sharding of symbols across producers. Shards are numbered from 1 and never share a symbol."""

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickscope.operators.ticks import has_symbol
from tickscope.series.folds import sum_of
from tickscope.series.ordered import Series
from tickscope.sources.scratch import lookup_table, materialize


def assign_shards(df: DataFrame, num_shards: int) -> DataFrame:
    """Assign the distinct symbols, sorted by code point, to shards round-robin."""
    _validate_shard(1, num_shards)
    symbols = df.where(has_symbol()).select("symbol").distinct()
    ranked = Series.of(symbols, [], ["symbol"]).numbered("symbol_rank").to_frame()
    return ranked.withColumn(
        "shard", (F.col("symbol_rank") % num_shards + 1).cast("int")
    )


def with_shards(df: DataFrame, num_shards: int) -> DataFrame:
    """Add a `shard` column, dropping rows without a symbol."""
    shards = lookup_table(assign_shards(df, num_shards).select("symbol", "shard"))
    return df.where(has_symbol()).join(shards, "symbol").select(*df.columns, "shard")


def select_shard(df: DataFrame, shard_id: int, num_shards: int) -> DataFrame:
    """Return the rows of one shard. If `num_shards` is 1, this is every row with a symbol."""
    _validate_shard(shard_id, num_shards)
    return with_shards(df, num_shards).where(F.col("shard") == shard_id)


def shard_sizes(sharded: DataFrame, num_shards: int, line_column: str) -> DataFrame:
    """Return the symbol count, row count and line range of every shard, including empty ones."""
    sizes = sharded.groupBy("shard").agg(
        F.count_distinct("symbol").alias("symbol_count"),
        F.count("*").alias("row_count"),
        F.min(line_column).alias("first_line"),
        F.max(line_column).alias("last_line"),
    )
    shard_ids = sharded.sparkSession.range(1, num_shards + 1, numPartitions=1)
    shards = shard_ids.select(F.col("id").cast("int").alias("shard"))
    return shards.join(sizes, "shard", "left").fillna(0, ["symbol_count", "row_count"])


def balanced_shards(df: DataFrame, num_shards: int) -> DataFrame:
    """Assign symbols to shards by `row_count` to balance the load.

    Each shard is seeded with one of the `num_shards` largest symbols. The remaining symbols fill
    the shards in order, up to an equal target size. A shard exceeds the target by at most the row
    count of its last symbol.
    """
    _validate_shard(1, num_shards)
    row_count = F.col("row_count")
    counts = materialize(
        df.where(has_symbol()).groupBy("symbol").agg(F.count("*").alias("row_count"))
    )
    total_rows = counts.agg(F.zeroifnull(F.sum(row_count))).first()[0]
    target_size = -(-total_rows // num_shards)
    top_symbols = counts.orderBy(row_count.desc()).limit(num_shards).collect()
    boundaries = list(
        accumulate(max(target_size - row.row_count, 0) for row in top_symbols)
    )

    rank = F.col("_rank")
    offset = (
        F.col("_rows_so_far") - row_count - sum(row.row_count for row in top_symbols)
    )
    full_shards = F.size(
        F.filter(F.lit(boundaries).cast("array<long>"), lambda end: end <= offset)
    )
    shard = F.when(rank < num_shards, rank).otherwise(full_shards) + 1
    return (
        Series.of(
            counts.withColumn("_busiest_first", -row_count),
            [],
            ["_busiest_first", "symbol"],
        )
        .numbered("_rank")
        .running("_rows_so_far", sum_of(row_count))
        .to_frame()
        .select("symbol", row_count, shard.cast("int").alias("shard"))
    )


def _validate_shard(shard_id: int, num_shards: int) -> None:
    if not 1 <= shard_id <= num_shards:
        raise ValueError(f"there is no shard {shard_id} of {num_shards}")
