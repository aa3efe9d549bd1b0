"""Per-batch scorer metrics: messages read, ticks committed and ticks retained."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickscope.functions.times import to_micros
from tickscope.series.folds import sum_of
from tickscope.series.ordered import Series
from tickscope.sources.scratch import materialize
from tickscope.streaming.run import POLL_INTERVAL
from tickscope.streaming.tables import BatchLog
from tickscope.streaming.window_state import is_counter_row

_COUNT_COLUMNS = (
    "message_count",
    "committed_count",
    "symbols_touched",
    "anomaly_count",
)


@dataclass(frozen=True)
class Ledger:
    """A metrics table with one row per batch, computed from the same rows the scorer commits.

    Each row stores the change in retained ticks rather than the total, so writes do not depend on
    previous rows. Messages that arrive after their batch was closed produce an additional row for
    that batch, in which their symbols are counted again.
    """

    table: BatchLog

    def record(self, scored: DataFrame, delivery_id: int) -> None:
        """Write the metrics for one delivery of scored ticks and counter rows."""
        batch_start = F.timestamp_micros(F.col("batch_no") * to_micros(POLL_INTERVAL))
        batch_metrics = scored.groupBy(batch_start.alias("batch_start")).agg(
            F.sum("messages").alias("message_count"),
            F.count_if(~is_counter_row()).alias("committed_count"),
            F.count_distinct(F.when(~is_counter_row(), F.col("symbol"))).alias(
                "symbols_touched"
            ),
            F.count_if("is_anomaly").alias("anomaly_count"),
            F.zeroifnull(F.sum("window_change")).alias("retained_change"),
        )
        self.table.write(batch_metrics, delivery_id)

    def read(self, spark: SparkSession) -> DataFrame:
        """Return one row per batch, with the `retained_count` across all symbols after it."""
        sum_exprs = (
            F.sum(name).alias(name) for name in (*_COUNT_COLUMNS, "retained_change")
        )
        batch_metrics = materialize(
            self.table.read(spark).groupBy("batch_start").agg(*sum_exprs)
        )
        series = Series.of(batch_metrics, [], ["batch_start"])
        running_totals = series.running(
            "retained_count", sum_of(F.col("retained_change"))
        )
        return running_totals.to_frame().drop("retained_change")
