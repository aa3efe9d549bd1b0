"""Per-shard memory usage does not grow with micro-batch size."""

from unittest.mock import Mock

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext

from tickscope.streaming.window_state import (
    _TICK_DTYPE,
    _update_shard_state,
    _pack_shards,
)


def test_shard_emits_ticks_incrementally_in_small_blobs():
    ticks = np.zeros(5_000, _TICK_DTYPE)
    ticks["instant"] = np.arange(len(ticks))
    retained, *pending_chunks = np.split(ticks, 5)
    state = Mock(hasTimedOut=False, exists=True, get=(retained.tobytes(),))

    def iter_chunks():
        while pending_chunks:
            chunk = pending_chunks.pop(0)
            yield pd.DataFrame(
                {"lanes": [1], "ticks": [chunk.tobytes() + chunk[-1].tobytes()]}
            )

    frames = _update_shard_state(
        ("A", 0), iter_chunks(), state, horizon_micros=1_499, expires=False
    )
    first_frame = next(frames)
    assert len(pending_chunks) == 3
    blobs = pd.concat([first_frame, *frames])["ticks"]
    assert blobs.map(len).max() <= 1_024
    assert b"".join(blobs) == ticks.tobytes()
    state.update.assert_called_once_with((ticks[-1_500:].tobytes(),))


def test_hot_symbol_spanning_many_chunks_gets_more_shards(monkeypatch):
    monkeypatch.setattr(TaskContext, "get", lambda: Mock(partitionId=lambda: 0))
    ids = np.arange(500_000)
    ticks = pd.DataFrame(
        {"symbol": np.where(ids % 10, None, "A"), "instant": ids, "tick_id": ids}
    )
    batches = pa.table(ticks.assign(lanes=1, batch_no=0, price=1.0)).to_batches(10_000)
    packed = pa.Table.from_batches(
        _pack_shards(batches, lane_rows=30_000, tasks=2)
    ).to_pandas()
    shards = [
        np.concatenate(
            [np.frombuffer(blob, _TICK_DTYPE)["tick_id"][:-1] for blob in blobs]
        )
        for _, blobs in packed[packed["symbol"] == "A"].groupby("lane")["ticks"]
    ]
    assert max(map(len, shards)) == 15_000
    assert np.array_equal(np.sort(np.concatenate(shards)), ids[::10])
