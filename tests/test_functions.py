"""Tests for column expressions and NumPy helpers."""

import csv
import io
import math
from datetime import date, timedelta
from itertools import product
from statistics import fmean, pvariance

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.builders import timestamp_at, table
from tickscope.functions.csv_text import split_fields, split_records
from tickscope.functions.lifetimes import compute_batch_windows
from tickscope.functions.numbers import parse_number, round_half_away
from tickscope.functions.times import date_and_hour, parse_instant, slot_start


def evaluate(spark, data_type, column_fn, values):
    df = table(spark, f"value {data_type}", [(value,) for value in values])
    return df.select(column_fn(F.col("value"))).toArrow().column(0).to_pylist()


def test_rounds_half_away_from_zero_despite_float_error(spark):
    cases = {
        0.125: 0.13,
        1.005: 1.01,
        -2.675: -2.68,
        1.004999: 1.0,
        1e300: 1e300,
        None: None,
    }
    assert evaluate(spark, "double", round_half_away, cases) == [*cases.values()]


def test_rounding_does_not_return_negative_zero(spark):
    assert math.copysign(1, *evaluate(spark, "double", round_half_away, [-0.001])) == 1


def test_parse_number_accepts_only_finite_decimals(spark):
    valid = {" 5.5 ": 5.5, "-.5": -0.5, "+7.": 7.0, "9.9150e+01": 99.15}
    invalid = [
        "",
        "NaN",
        "inf",
        "1e999",
        "1d",
        "0x1p3",
        "$9.50",
        "1,234.50",
        "\t1",
        "1\n",
        None,
    ]
    assert evaluate(spark, "string", parse_number, valid) == [*valid.values()]
    assert evaluate(spark, "string", parse_number, invalid) == [None] * len(invalid)


def test_parse_instant_requires_full_timestamp_with_time_zone(spark):
    valid = [
        "2025-03-04T00:00:01.5Z",
        "2025-03-04T05:30:01.500+05:30",
        "2025-03-03T19:00:01.5-0500",
    ]
    invalid = [
        "2025-03-04",
        "2025-03-04T00:00:01",
        "2025-03-04T00:00Z",
        "2025-02-30T00:00:00Z",
        "now",
    ]
    assert (
        evaluate(spark, "string", parse_instant, valid + invalid)
        == [timestamp_at(1.5)] * 3 + [None] * 5
    )


def test_time_buckets_and_partitions_use_utc_before_and_after_epoch(spark):
    def truncate_to_hour(timestamp):
        return slot_start(timestamp, timedelta(hours=1))

    def to_partition_struct(timestamp):
        return F.struct(
            *(column.alias(name) for name, column in date_and_hour(timestamp).items())
        )

    timestamps = [timestamp_at(-1), timestamp_at(-timestamp_at(0).timestamp() - 1)]
    bucket_starts = [timestamp - timedelta(seconds=3599) for timestamp in timestamps]
    assert evaluate(spark, "timestamp", truncate_to_hour, timestamps) == bucket_starts
    assert evaluate(spark, "timestamp", to_partition_struct, timestamps) == [
        {"date": date(2025, 3, 3), "hour": 23},
        {"date": date(1969, 12, 31), "hour": 23},
    ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\n\n"])
def test_splitting_round_trips_csv_writer_output(spark, line_end):
    fields = ["", " a ", '"', ",", "x\r\ny", '""a,"', "$1\\", "é" * 20_000 + '"']
    rows = [list(row) for row in product(fields, repeat=2)]
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_end).writerows(rows)

    def parse_csv(value):
        return F.transform(split_records(value), split_fields)

    assert evaluate(spark, "string", parse_csv, [buffer.getvalue()]) == [rows]


PRICES = st.sampled_from([0.1, 100.01, 100.02, -3.0, 1e15])
TICK = st.tuples(st.integers(0, 2), st.integers(0, 40), st.integers(-10, 30), PRICES)


@settings(deadline=None, database=None)
@given(st.lists(TICK, min_size=1, max_size=80))
def test_batch_windows_match_brute_force(ticks):
    ticks.sort(key=lambda tick: tick[:2])
    steps, max_times, windows = compute_batch_windows(
        *map(np.array, zip(*ticks)), horizon=5
    )
    for (group, batch, _, _), step in zip(ticks, steps):
        received = [tick for tick in ticks if tick[0] == group and tick[1] <= batch]
        assert max_times[step] == max(time for _, _, time, _ in received)
        prices = [
            price for _, _, time, price in received if time >= max_times[step] - 5
        ]
        assert windows.n[step] == len(prices)
        assert windows.mean[step] == pytest.approx(fmean(prices), rel=1e-12)
        assert windows.variance[step] == pytest.approx(
            pvariance(prices), rel=1e-9, abs=0
        )
