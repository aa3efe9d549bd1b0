"""Pack many small records into one row to reduce shuffle overhead.

A word or an anchor is smaller than the overhead of a shuffled row, so the records from each text
block are packed into one compressed row (a bundle) per shard before the shuffle. A very large
corpus has so many shards that each bundle would hold a single record. In that case records are
first grouped by a coarser key, then shuffled and regrouped until the key is the shard id.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tickscope.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    mix64,
    lengths_to_offsets,
    find_run_offsets,
)

FAN_OUT_SETTING = "spark.tickscope.llm.bundlesPerBlock"
BUNDLE_SCHEMA = (
    "shard long, shards binary, records binary, sizes binary, strings binary"
)

_DEFAULT_FAN_OUT = 4_096
_SIZE, _SHARD = np.dtype("<u4"), np.dtype("<u8")
_COMPRESSION_LEVEL = 3
_MAX_TASKS = 100_000


@dataclass(frozen=True)
class Sharding:
    """Routes records to about `count` shards, with at most about `fan_out` bundles per block."""

    count: int
    fan_out: int
    step: int = 1

    @classmethod
    def of(cls, docs: DataFrame, bytes_per_shard: int) -> Self:
        """Choose enough shards that each covers at most `bytes_per_shard` bytes of `text`."""
        spark = docs.sparkSession
        total_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        num_shards = max(
            spark.sparkContext.defaultParallelism, -(-total_bytes // bytes_per_shard)
        )
        return cls(
            num_shards, int(spark.conf.get(FAN_OUT_SETTING, str(_DEFAULT_FAN_OUT)))
        )

    def bundle(
        self, shards: np.ndarray, records: np.ndarray, strings: pa.Array | None = None
    ) -> pa.RecordBatch:
        """Pack records and their strings into `BUNDLE_SCHEMA` rows by their target `shards`."""
        shards = shards.astype(_SHARD)
        keys = shards if self._is_last else mix64(shards) % self.fan_out**self.step
        order = np.argsort(keys, kind="stable")
        run_offsets = find_run_offsets(keys[order])
        ranges = list(pairwise(run_offsets))

        def compress_runs(values: np.ndarray) -> pa.Array:
            return pa.array(
                [compress(values[start:end]) for start, end in ranges], pa.binary()
            )

        sizes = string_data = nulls = pa.nulls(len(ranges), pa.binary())
        if strings is not None:
            data, offsets = flatten_bytes(strings.take(order))
            blobs = [
                zstandard.compress(data[offsets[a] : offsets[b]], _COMPRESSION_LEVEL)
                for a, b in ranges
            ]
            sizes = compress_runs(np.diff(offsets).astype(_SIZE))
            string_data = pa.array(blobs, pa.binary())
        return pa.record_batch(
            {
                "shard": keys[order[run_offsets[:-1]]].astype(np.int64),
                "shards": nulls if self._is_last else compress_runs(shards[order]),
                "records": compress_runs(records[order]),
                "sizes": sizes,
                "strings": string_data,
            }
        )

    def refined(self, bundles: DataFrame, dtype: np.dtype) -> DataFrame:
        """Shuffle and regroup bundles as needed until each belongs to a single `shard`."""
        if self._is_last:
            return bundles
        next_level = replace(self, step=self.step + 1)

        def regroup(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                strings = (
                    None if batch["strings"].null_count else unbundle_strings(batch)
                )
                shards = unbundle_records(batch, _SHARD, "shards")
                yield next_level.bundle(shards, unbundle_records(batch, dtype), strings)

        rebalanced_df = bundles.hint("rebalance", "shard").sortWithinPartitions("shard")
        return next_level.refined(
            rebalanced_df.mapInArrow(regroup, BUNDLE_SCHEMA), dtype
        )

    def grouped(self, df: DataFrame) -> GroupedData:
        """Group by `shard`, partitioning directly by id to avoid the skew of hash partitioning."""
        keyed_df = df.withColumn("shard", F.col("shard").cast("int"))
        return keyed_df.repartitionById(min(self.count, _MAX_TASKS), "shard").groupBy(
            "shard"
        )

    @property
    def _is_last(self) -> bool:
        return self.fan_out**self.step >= self.count


def compress(records: np.ndarray) -> bytes:
    """Compress fixed-size records after transposing them into byte planes (a byte shuffle)."""
    planes = (
        np.ascontiguousarray(records)
        .view(np.uint8)
        .reshape(len(records), records.itemsize)
        .T
    )
    return zstandard.compress(planes.tobytes(), 1)


def decompress(blob: bytes, dtype: np.dtype) -> np.ndarray:
    """Decompress the output of `compress` into records of `dtype`."""
    planes = np.frombuffer(zstandard.decompress(blob), np.uint8).reshape(
        dtype.itemsize, -1
    )
    return np.stack(list(planes), axis=1).reshape(-1).view(dtype)


def unbundle_records(
    bundles: pa.Table | pa.RecordBatch, dtype: np.dtype, column: str = "records"
) -> np.ndarray:
    """Decompress and concatenate the records of all bundles."""
    return np.concatenate([decompress(blob.as_py(), dtype) for blob in bundles[column]])


def unbundle_strings(bundles: pa.Table | pa.RecordBatch) -> pa.Array:
    """Decompress the strings of all bundles, in the same order as their records."""
    data = b"".join(zstandard.decompress(blob.as_py()) for blob in bundles["strings"])
    return to_binary_array(
        data, lengths_to_offsets(unbundle_records(bundles, _SIZE, "sizes"))
    )
