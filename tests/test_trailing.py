"""Tests for trailing window aggregates over skewed time buckets."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import timestamp_at, table
from tests.compare import assert_same_rows
from tickscope.functions.times import SECOND
from tickscope.series.folds import moments_of, sum_of
from tickscope.series.trailing import SPAN, with_trailing_aggregates


@pytest.mark.parametrize("spans, strict", [((60, 300, 900), False), ((300,), True)])
def test_skewed_time_bucket_is_aggregated_exactly_in_one_shuffle(
    spark, tiny_tasks, capsys, spans, strict
):
    rng = random.Random(0)
    seconds = np.array([rng.randrange(-900, 900) for _ in range(900)])
    prices = np.array([round(rng.gauss(100, 1), 2) for _ in seconds])
    prices[0] = 1e12
    rows = [
        (n, "HOT", price, timestamp_at(int(seconds[n])))
        for n, price in enumerate(prices)
    ]
    windowed_df = with_trailing_aggregates(
        table(spark, "id long, symbol string, price double, time timestamp", rows),
        ["symbol"],
        "time",
        [span * SECOND for span in spans],
        {"moments": (moments_of, F.col("price")), "ids": (sum_of, F.col("id"))},
        strict=strict,
    )
    windowed_df.explain()
    # One shuffle for the regular time buckets and one for the skewed ones.
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 2

    expected = []
    for n, second in enumerate(seconds):
        for span in spans:
            ids_in_window = np.flatnonzero(
                (seconds >= second - span) & (seconds <= second - strict)
            )
            moments = (
                (prices[ids_in_window].mean(), prices[ids_in_window].var())
                if len(ids_in_window)
                else (None, None)
            )
            expected.append(
                (n, span * 10**6, ids_in_window.sum(), len(ids_in_window), *moments)
            )
    count = F.zeroifnull("moments.n").alias("n")
    actual = windowed_df.select(
        "id", SPAN, "ids", count, "moments.mean", "moments.variance"
    )
    assert_same_rows(actual, expected)
