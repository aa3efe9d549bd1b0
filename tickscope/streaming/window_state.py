"""Keep a rolling window of recent ticks per symbol in Spark's state store.

A micro-batch loads state only for the symbols it contains. Their retained ticks are emitted along
with the new ones, ready for the table operators to score.

To handle skew, each symbol is split into one or more shards (the `lane` column), each with its own
state key. A task that sees a burst spreads it across additional shards immediately, and a symbol
whose window exceeds its shards' capacity is allocated more for the next batch. A small table in the
checkpoint records the shard counts of multi-shard symbols, so that all their shards are loaded.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from datetime import timedelta
from functools import partial
from uuid import uuid4

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tickscope.functions.numbers import is_finite
from tickscope.functions.times import format_interval, to_micros
from tickscope.operators.batches import retained_ticks
from tickscope.operators.ticks import has_symbol
from tickscope.series.groups import max_group_rows
from tickscope.sources import folders

# Sentinel symbol for counter rows. A counter row summarizes a subset of one batch's input rows,
# valid or not: `tick_id` holds the row count and `event_time` the latest event time.
COUNTER_SYMBOL = ""

# The stateful operator has high per-row overhead, so its input and state hold ticks packed as bytes.
_TICK_DTYPE = np.dtype(
    [("batch_no", "<i8"), ("instant", "<i8"), ("price", "<f8"), ("tick_id", "<i8")]
)
_TICK_ARRAY = (
    "array<struct<batch_no: long, instant: long, price: double, tick_id: long>>"
)
_NO_TIME = -(2**55)
_CHUNK_ROWS = 100_000
# Spark batches the operator's output by row count, so cap the ticks per row to bound batch size.
_TICKS_PER_PACKED_ROW = 16


class WindowState:
    """Per-symbol window state for the streaming job that uses `checkpoint`.

    If `forget_after` is set, a shard expires once its latest tick lags that far behind the latest
    tick across all symbols. Otherwise idle symbols never expire.
    """

    def __init__(
        self,
        spark: SparkSession,
        checkpoint: str,
        horizon: timedelta,
        forget_after: timedelta | None = None,
    ) -> None:
        self._spark, self._checkpoint = spark, checkpoint
        self._horizon = horizon
        self._forget_after = forget_after
        self._lanes_path = f"{checkpoint}/lanes"
        self._lanes_view = f"lanes_{uuid4().hex}"
        self._lane_rows = max_group_rows(spark)
        self._tasks = spark.sparkContext.defaultParallelism

    def advance(self, stream: DataFrame) -> DataFrame:
        """Update the state and return valid new ticks, their symbols' windows, and counter rows.

        `stream` must have a `batch_no` column. `is_new` is false for ticks retained from earlier
        micro-batches, some of which may be stale. The micro-batch handler must call `note_lanes`
        if `may_need_lanes` is true for any row.
        """
        folders.make_dirs(self._spark, self._lanes_path)
        allocations = self._spark.read.schema("symbol string, lanes long").parquet(
            self._lanes_path
        )
        allocations.createOrReplaceTempView(self._lanes_view)
        # The table is small: a few rows for each symbol that was ever too large for one task.
        shard_counts = (
            allocations.coalesce(1).groupBy("symbol").agg(F.max("lanes").alias("lanes"))
        )

        is_valid = (
            has_symbol() & F.col("event_time").isNotNull() & is_finite(F.col("price"))
        )
        packed = (
            stream.join(F.broadcast(shard_counts), "symbol", "left")
            .select(
                F.when(is_valid, F.col("symbol")).alias("symbol"),
                F.coalesce("lanes", F.lit(1)).alias("lanes"),
                "batch_no",
                F.when(is_valid, F.unix_micros("event_time"))
                .otherwise(_NO_TIME)
                .alias("instant"),
                "price",
                (F.col("tick_id") if "tick_id" in stream.columns else F.lit(0)).alias(
                    "tick_id"
                ),
            )
            .mapInArrow(
                partial(_pack_shards, lane_rows=self._lane_rows, tasks=self._tasks),
                "symbol string, lane long, lanes long, clock long, ticks binary",
            )
            .withColumn("clock", F.timestamp_micros("clock"))
        )
        expires = self._forget_after is not None
        if expires:
            # `clock` is set only on counter rows, so the watermark never drops a tick.
            packed = packed.withWatermark("clock", format_interval(self._forget_after))
        updated_shards = packed.groupBy("symbol", "lane").applyInPandasWithState(
            partial(
                _update_shard_state,
                horizon_micros=to_micros(self._horizon),
                expires=expires,
            ),
            "symbol string, lane long, lanes long, retained long, first long, ticks binary",
            "ticks binary",
            "append",
            (
                GroupStateTimeout.EventTimeTimeout
                if expires
                else GroupStateTimeout.NoTimeout
            ),
        )
        is_over_capacity = (
            F.col("first") + F.octet_length("ticks") / _TICK_DTYPE.itemsize
            > self._lane_rows
        )
        may_need_shards = (F.col("lane") >= F.col("lanes")) | is_over_capacity
        ticks = _unpack_ticks(
            updated_shards.withColumn("may_need_lanes", may_need_shards & has_symbol())
        )
        is_new = F.col("first") + F.col("place") >= F.col("retained")
        return ticks.withColumn("is_new", is_new).drop("first", "place", "retained")

    def note_lanes(self, window_ticks: DataFrame) -> None:
        """Record the shards a micro-batch created, and allocate more where windows need them."""
        required_shards = F.greatest(
            F.max("lane") + 1, F.ceil(2 * F.count("*") / self._lane_rows)
        )
        by_symbol = window_ticks.where(has_symbol()).groupBy(
            "symbol", F.col("lanes").alias("had")
        )
        increased_counts = by_symbol.agg(required_shards.alias("lanes")).where(
            F.col("lanes") > F.col("had")
        )
        if allocations := increased_counts.drop("had").collect():
            allocations_df = self._spark.createDataFrame(allocations).coalesce(1)
            allocations_df.write.mode("append").parquet(self._lanes_path)
            self._spark.catalog.refreshTable(self._lanes_view)

    def read(self) -> DataFrame:
        """Return the ticks in every symbol's window as of the last micro-batch."""
        state = self._spark.read.format("statestore").load(self._checkpoint)
        shards = state.select("key.symbol", "value.groupState.ticks").where(
            has_symbol()
        )
        return retained_ticks(_unpack_ticks(shards).drop("place"), self._horizon)


def is_counter_row() -> Column:
    """Return whether a row is a counter row rather than a tick."""
    return F.col("symbol") == COUNTER_SYMBOL


def _unpack_ticks(shards: DataFrame) -> DataFrame:
    """Explode the packed `ticks` column into one row per tick, with its index in `place`."""

    @F.arrow_udf(_TICK_ARRAY)
    def unpack(packed: pa.Array) -> pa.Array:
        blobs = packed.to_pylist()
        ticks = np.frombuffer(b"".join(blobs), _TICK_DTYPE)
        offsets = np.cumsum([0, *map(len, blobs)]) // _TICK_DTYPE.itemsize
        structs = pa.StructArray.from_arrays(
            [ticks[name] for name in _TICK_DTYPE.names], _TICK_DTYPE.names
        )
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), structs)

    ticks = shards.select("*", F.posexplode(unpack("ticks")).alias("place", "tick"))
    event_time = F.timestamp_micros(F.nullif("tick.instant", F.lit(_NO_TIME)))
    return ticks.select("*", "tick.*", event_time.alias("event_time")).drop(
        "ticks", "tick", "instant"
    )


def _pack_shards(
    batches: Iterable[pa.RecordBatch], lane_rows: int, tasks: int
) -> Iterator[pa.RecordBatch]:
    """Pack each input chunk into one row of counters plus one row per symbol and shard.

    Each shard's payload ends with the symbol's latest tick, used only to set the eviction cutoff.
    """
    # Assume that concurrent tasks each see a similar number of ticks per symbol.
    task_quota = max(lane_rows // tasks, 1)
    seen_counts = Counter()
    for rotation, chunk in enumerate(
        _iter_pandas_chunks(batches), TaskContext.get().partitionId()
    ):
        ticks = np.rec.fromarrays(
            [chunk[name] for name in _TICK_DTYPE.names], _TICK_DTYPE
        )
        ticks = ticks.view(_TICK_DTYPE, np.ndarray)
        stats = chunk.groupby("batch_no")["instant"].agg(["max", "size"])
        counters = np.rec.fromarrays(
            [stats.index, stats["max"], stats["size"], stats["size"]], _TICK_DTYPE
        )
        latest_micros = int(stats["max"].max())
        rows = [
            (
                COUNTER_SYMBOL,
                0,
                1,
                latest_micros if latest_micros > 0 else None,
                counters.tobytes() + _serialize_latest_tick(counters),
            )
        ]

        shard_counts = chunk["lanes"].to_numpy()
        for symbol, indices in chunk.groupby("symbol").indices.items():
            symbol_ticks, num_shards = ticks.take(indices), int(
                shard_counts[indices[0]]
            )
            shards, trailer = _distribute_to_shards(
                symbol_ticks, seen_counts[symbol], num_shards, task_quota, rotation
            ), _serialize_latest_tick(symbol_ticks)
            rows += [
                (symbol, shard_id, num_shards, None, shard_ticks.tobytes() + trailer)
                for shard_id, shard_ticks in enumerate(shards)
            ]
            seen_counts[symbol] += len(symbol_ticks)
        types = (pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
        columns = [
            pa.array(column, arrow_type)
            for column, arrow_type in zip(zip(*rows), types)
        ]
        yield pa.record_batch(
            columns, names=["symbol", "lane", "lanes", "clock", "ticks"]
        )


def _distribute_to_shards(
    ticks: np.ndarray, seen_count: int, num_shards: int, task_quota: int, rotation: int
) -> list[np.ndarray]:
    """Split a symbol's ticks by shard, sending each at most `task_quota` ticks from this task.

    `seen_count` is the number of the symbol's ticks that this task has already distributed. The
    existing `num_shards` shards are filled round-robin, then overflow shards sequentially. Twice as
    many shards are returned as are filled, so that those created only by busier tasks also receive
    the eviction cutoff.
    """
    within_quota = ticks[: max(num_shards * task_quota - seen_count, 0)]
    overflow_starts = range(
        num_shards * task_quota, 2 * (seen_count + len(ticks)), task_quota
    )
    return [
        *(
            within_quota[(shard_id + rotation) % num_shards :: num_shards]
            for shard_id in range(num_shards)
        ),
        *(
            ticks[max(start - seen_count, 0) : max(start + task_quota - seen_count, 0)]
            for start in overflow_starts
        ),
    ]


def _serialize_latest_tick(ticks: np.ndarray) -> bytes:
    return ticks[ticks["instant"].argmax()].tobytes()


def _iter_pandas_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _CHUNK_ROWS:
            yield pa.Table.from_batches(buffer).to_pandas()
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer).to_pandas()


def _update_shard_state(
    key: tuple,
    chunks: Iterator[pd.DataFrame],
    state: GroupState,
    horizon_micros: int,
    expires: bool,
) -> Iterator[pd.DataFrame]:
    """Add new ticks to a shard's window, and yield its previous and new ticks as packed rows.

    Only the window and one chunk are held in memory at a time, regardless of micro-batch size.
    """
    if state.hasTimedOut:
        state.remove()
        return
    retained = np.frombuffer(state.get[0] if state.exists else b"", _TICK_DTYPE)
    pending, window_ticks, emitted_count, latest_micros = (
        retained,
        retained[:0],
        0,
        _NO_TIME,
    )
    for chunk in chunks:
        incoming = [np.frombuffer(blob, _TICK_DTYPE) for blob in chunk["ticks"]]
        if not incoming:
            continue
        ticks = np.concatenate([pending, *(part[:-1] for part in incoming)])
        latest_micros = max(latest_micros, *(part["instant"][-1] for part in incoming))
        latest_micros = ticks["instant"].max(initial=latest_micros)
        cutoff_micros = max(latest_micros - horizon_micros, _NO_TIME + 1)
        window_ticks = np.concatenate(
            [part[part["instant"] >= cutoff_micros] for part in (window_ticks, ticks)]
        )

        shard_metadata = (*key, chunk["lanes"].iat[0], len(retained))
        packed_rows = [
            (
                *shard_metadata,
                emitted_count + start,
                ticks[start : start + _TICKS_PER_PACKED_ROW].tobytes(),
            )
            for start in range(0, len(ticks), _TICKS_PER_PACKED_ROW)
        ]
        yield pd.DataFrame(
            packed_rows,
            columns=["symbol", "lane", "lanes", "retained", "first", "ticks"],
        )
        pending, emitted_count = retained[:0], emitted_count + len(ticks)

    if len(window_ticks):
        state.update((window_ticks.tobytes(),))
        if expires:
            state.setTimeoutTimestamp(
                max(int(latest_micros) // 1000, state.getCurrentWatermarkMs(), 1)
            )
    else:
        state.remove()
