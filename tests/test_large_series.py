"""Scalability tests: passes, scans, tiles and files opened must not grow faster than the data."""

import math
import random
import tracemalloc
from contextlib import contextmanager
from itertools import combinations
from uuid import uuid4

import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.builders import (
    TICKS_SCHEMA,
    WATCHLISTS_SCHEMA,
    timestamp_at,
    table,
    parse_tick_rows,
)
from tests.compare import assert_same_rows
from tickscope.operators import correlation, watchlists
from tickscope.operators.batches import score_batches
from tickscope.operators.scoring import score_rolling
from tickscope.operators.thinning import DeadbandFilter, trend_downsample


@contextmanager
def counted_jobs(spark):
    """Yield a list that is populated on exit with the IDs of the Spark jobs run in the block."""
    sc = spark.sparkContext
    group_id = uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    yield job_ids
    sc.setLocalProperty("spark.jobGroup.id", None)
    job_ids += sc.statusTracker().getJobIdsForGroup(group_id)


def with_read_counter(df):
    """Return a pass-through DataFrame and an accumulator that counts the rows read from it."""
    accumulator = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            accumulator.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), accumulator


@given(
    st.lists(st.integers(-30, 30), min_size=1, max_size=40),
    st.integers(-30, 30) | st.none(),
)
def test_deadband_summary_gives_same_state_as_sequential_scan(prices, last_kept_price):
    deadband = DeadbandFilter(0.2)
    prices = np.array(prices, float)
    state = [] if last_kept_price is None else [float(last_kept_price)]
    assert (
        deadband.cross(deadband.summarize(prices), state)
        == deadband.step(prices, state)[1]
    )


def test_trend_downsample_is_exact_with_stable_job_count_at_10x_input(
    spark, tiny_tasks
):
    def count_jobs(size):
        prices = 100 * np.exp(0.0003 * np.arange(size))
        ticks_df = table(
            spark,
            TICKS_SCHEMA,
            [
                (n, "A", p, timestamp_at(n), timestamp_at(n), 0)
                for n, p in enumerate(prices)
            ],
        )
        with counted_jobs(spark) as job_ids:
            kept_ids = trend_downsample(ticks_df).toArrow()["tick_id"].to_pylist()
        # It takes seven steps of 0.03% to exceed the 0.2% threshold.
        assert sorted(kept_ids) == [*range(0, size - 1, 7), size - 1]
        return len(job_ids)

    assert count_jobs(15_000) <= count_jobs(1_500) + 2


@pytest.mark.parametrize("score", [score_rolling, score_batches])
def test_scoring_hot_symbol_scans_input_at_most_three_times(spark, tiny_tasks, score):
    rows = parse_tick_rows("HOT", "1@0..400; 2@0..400") + parse_tick_rows(
        "B", "1@0..99"
    )
    ticks_df, rows_read = with_read_counter(table(spark, TICKS_SCHEMA, rows))
    assert len(score(ticks_df).collect()) == len(rows)
    assert rows_read.value <= 3 * len(rows)


def test_chart_series_scan_input_twice(spark):
    scored_df, rows_read = with_read_counter(
        table(spark, TICKS_SCHEMA, parse_tick_rows("A", "1@0 2@539..541 3@600"))
    )
    watchlists_df = table(spark, WATCHLISTS_SCHEMA, [(1, ["A"], 1, None)])
    recent_df = watchlists.chartable_rows(scored_df, watchlists_df)
    trends_df = watchlists.price_trends(
        recent_df, watchlists.resolve_symbols(recent_df, watchlists_df)
    )
    assert_same_rows(trends_df.select("minutes_elapsed"), [(9,), (541 / 60,), (10,)])
    assert rows_read.value == 2 * 5


def test_correlations_with_gaps_match_brute_force(spark):
    rng, rows, returns = random.Random(1), [], {}
    trends = np.cumsum(
        [[rng.gauss(0, 0.01) for _ in range(130)] for _ in range(2)], axis=1
    )
    for symbol_index in range(30):
        first_slot = rng.randrange(0, 90, 15)
        log_prices = np.full(130, np.nan)
        for slot in rng.sample(range(first_slot, first_slot + 44), 41):
            log_prices[slot] = trends[symbol_index % 2, slot] + rng.gauss(0, 0.003)
            rows.append(
                (
                    0,
                    f"S{symbol_index:02}",
                    math.exp(log_prices[slot]),
                    timestamp_at(300 * slot),
                    timestamp_at(0),
                    0,
                )
            )
        returns[f"S{symbol_index:02}"] = np.diff(log_prices)

    expected_pairs = []
    groups = {symbol: {symbol} for symbol in returns}
    for a, b in combinations(returns, 2):
        overlap = ~np.isnan(returns[a] + returns[b])
        corr = (
            np.corrcoef(returns[a][overlap], returns[b][overlap])[0, 1]
            if sum(overlap) >= 20
            else 0
        )
        if corr >= 0.8:
            expected_pairs.append((a, b, overlap.sum(), corr))
            groups.update(dict.fromkeys(merged := groups[a] | groups[b], merged))
    ticks_df = table(spark, TICKS_SCHEMA, rows)
    assert len(expected_pairs) > 10
    assert_same_rows(correlation.correlated_pairs(ticks_df), expected_pairs)
    expected_groups = [
        (symbol, min(group), len(group)) for symbol, group in groups.items()
    ]
    assert_same_rows(correlation.comoving_groups(ticks_df), expected_groups)


def test_block_pairs_with_insufficient_overlap_are_pruned(spark):
    starts_df = table(spark, "symbol string, start long", zip("ABCD", [50, 61, 50, 61]))
    series_df = correlation.assign_blocks(
        starts_df.selectExpr("symbol", "sequence(start, start + 29) slots")
    )
    assert_same_rows(correlation.overlapping_blocks(series_df, 20), [(0, 0), (1, 1)])
    assert correlation.overlapping_blocks(series_df, 19).count() == 3


def test_comparing_two_full_blocks_has_bounded_peak_memory():
    returns = np.random.default_rng(0).normal(size=(1_500, 60))
    tile = pd.DataFrame(
        {"symbol": range(3_000), "returns": [*returns, *returns]}
    ).assign(
        slots=[np.arange(60)] * 3_000, block=np.repeat([0, 1], 1_500), low=0, high=1
    )
    tracemalloc.start()
    try:
        links = correlation._find_tile_links(
            tile, correlation.DEFAULT_LINK_RULE, spanning_only=True
        )
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert links.to_numpy().tolist() == [[1_500 + n, n] for n in range(1_500)]
    assert peak_bytes < 40_000_000
