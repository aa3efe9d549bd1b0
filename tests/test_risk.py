"""Tests for risk metrics across many watchlists with overlapping symbols."""

import re

import numpy as np

from tests.builders import WATCHLISTS_SCHEMA, table
from tests.compare import assert_same_rows
from tickscope.operators import risk
from tickscope.operators.risk import watchlist_risk
from tickscope.series.groups import ROWS_PER_TASK_SETTING
from tickscope.session import session_settings


def test_avoids_shuffling_daily_watchlist_rows(spark, capsys):
    closes = [
        ("A", 1, 100),
        ("A", 2, 50),
        ("A", 3, 50),
        ("B", 1, 10),
        ("B", 2, 9),
        ("B", 4, 18),
    ]
    rows = [
        (day, f"2024-01-0{day}", symbol, str(price)) for symbol, day, price in closes
    ]
    history = table(
        spark, "line_no long, trade_date string, symbol string, price string", rows
    )
    cases = [
        (["A", "B", "A"], (2, 3, 0.3, 0.3)),
        (["B", None, "C"], (1, 2, 0.1, 0.1)),
        (None, (0, 0, None, None)),
    ] * 10
    watchlists = table(
        spark,
        WATCHLISTS_SCHEMA,
        [(n, case[0], 1, None) for n, case in enumerate(cases)],
    )
    with session_settings(spark, {ROWS_PER_TASK_SETTING: "10"}):
        risk_metrics = watchlist_risk(history, watchlists)
    risk_metrics.explain()
    assert not re.search(
        "Exchange hashpartitioning.*trade_date", capsys.readouterr().out
    )
    assert_same_rows(risk_metrics, [(n, *case[1]) for n, case in enumerate(cases)])


def make_history_df(spark, closes):
    """Build a price history DataFrame from a symbol-by-day matrix of closes, skipping NaNs."""
    rows = [
        (day, str(np.datetime64("2024-01-01") + day), f"S{symbol}", repr(float(close)))
        for (symbol, day), close in np.ndenumerate(closes)
        if not np.isnan(close)
    ]
    return table(
        spark, "line_no long, trade_date string, symbol string, price string", rows
    )


def make_watchlists_df(spark, symbol_lists):
    """Build a watchlists DataFrame from lists of numeric symbol IDs."""
    rows = [
        (n, [f"S{symbol}" for symbol in symbol_ids], 1, None)
        for n, symbol_ids in enumerate(symbol_lists)
    ]
    return table(spark, WATCHLISTS_SCHEMA, rows)


def test_shuffle_size_is_under_one_double_per_symbol_and_day(spark, monkeypatch):
    closes = np.random.default_rng(0).uniform(90, 110, (20, 201))
    shuffle_bytes, original_spread = [], risk.spread

    def spy_spread(df, *args):
        shuffle_bytes.append(df.toArrow().nbytes)
        return original_spread(df, *args)

    monkeypatch.setattr(risk, "spread", spy_spread)
    watchlists = make_watchlists_df(spark, np.arange(20).reshape(10, 2))
    assert (
        watchlist_risk(make_history_df(spark, closes), watchlists)
        .where("day_count = 200")
        .count()
        == 10
    )
    assert 0 < sum(shuffle_bytes) < closes.nbytes


def test_prefilter_retains_all_tail_loss_days(spark):
    rng = np.random.default_rng(0)
    closes = rng.uniform(90, 110, (8, 90))
    # Edge cases: constant price, moves far below one quantization step, only extreme gains,
    # a single extreme gain, and missing days.
    closes[0] = 100
    closes[1:3] = rng.uniform(99.999, 100.001, (2, 90))
    closes[3] = np.cumprod(rng.uniform(10, 30, 90))
    closes[4, 40] = 1e6
    closes[5, rng.random(90) < 0.6] = np.nan
    losses = np.full(closes.shape, np.nan)
    for symbol, prices in enumerate(closes):
        days = np.flatnonzero(~np.isnan(prices))
        losses[symbol, days[1:]] = 1 - prices[days[1:]] / prices[days[:-1]]

    symbol_lists = [
        rng.choice(7, rng.integers(1, 5), replace=False) for _ in range(200)
    ]
    symbol_lists += [(7, n % 7) for n in range(1_100)]
    expected = []
    for n, symbol_ids in enumerate(symbol_lists):
        daily_losses = np.sort(
            np.ma.masked_invalid(losses[list(symbol_ids)]).mean(axis=0).compressed()
        )
        tail_losses = daily_losses[-len(daily_losses) // 20 :]
        expected.append(
            (
                n,
                len(symbol_ids),
                len(daily_losses),
                tail_losses.min(),
                tail_losses.mean(),
            )
        )
    with session_settings(spark, {ROWS_PER_TASK_SETTING: "2000"}):
        risk_metrics = watchlist_risk(
            make_history_df(spark, closes), make_watchlists_df(spark, symbol_lists)
        )
    assert_same_rows(risk_metrics, expected)
