"""Queries that prepare `price_history` for publishing."""

from pyspark.sql import DataFrame, SparkSession

from tickscope.jobs import publish
from tickscope.operators import history, shards
from tickscope.plans import sql_parts as sql
from tickscope.plans.inputs import load_table
from tickscope.sources.scratch import scratch_folder


def inject_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a labelled backtest table by multiplying every 900th historical price by five."""
    records = load_table(spark, data_dir, "price_history").select(
        "line_no", "symbol", "price"
    )
    spiked = history.inject_spikes(history.number_records(records))
    return spiked.select("seq", "symbol", "price", "is_injected")


INJECT_SPIKES_SQL = (
    f"WITH {sql.SPIKED_PRICES} SELECT seq, symbol, price, is_injected FROM spiked"
)


def assign_shards(spark: SparkSession, data_dir: str, total: int = 3) -> DataFrame:
    """Assign the symbols in the price history to `total` producers round-robin."""
    return shards.assign_shards(load_table(spark, data_dir, "price_history"), total)


ASSIGN_SHARDS_SQL = """
SELECT symbol, row_number() OVER (ORDER BY symbol) - 1 AS symbol_rank,
    (symbol_rank % 3 + 1)::INT AS shard
FROM (SELECT DISTINCT symbol FROM price_history WHERE symbol <> '')"""


def split_history_by_shard(
    spark: SparkSession, data_dir: str, total: int = 3
) -> DataFrame:
    """Write each producer's shard of the history to its own directory and return shard sizes."""
    records = load_table(spark, data_dir, "price_history")
    return publish.split_history_by_shard(
        records, scratch_folder(spark, "shards"), total
    )


SPLIT_HISTORY_BY_SHARD_SQL = f"""
SELECT shard, count(DISTINCT symbol) AS symbol_count, count(line_no) AS row_count,
    min(line_no) AS first_line, max(line_no) AS last_line
FROM (SELECT unnest([1, 2, 3]) AS shard)
LEFT JOIN (price_history JOIN ({ASSIGN_SHARDS_SQL}) USING (symbol)) USING (shard)
GROUP BY shard"""


def balanced_shards(spark: SparkSession, data_dir: str, total: int = 8) -> DataFrame:
    """Assign the symbols in the price history to `total` producers, balanced by row count."""
    return shards.balanced_shards(load_table(spark, data_dir, "price_history"), total)
