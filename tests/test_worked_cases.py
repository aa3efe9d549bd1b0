"""Boundary-case query tests with small inputs and hand-computed expected results."""

from math import e, exp, inf, log, nan, sqrt

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    FILES_SCHEMA,
    SCORED_ROWS_SCHEMA,
    TICKS_SCHEMA,
    WATCHLISTS_SCHEMA,
    make_arrow_table,
    timestamp_at,
    iso_timestamp_at,
    parse_tick_rows,
)
from tests.compare import assert_same_rows
from tickscope.plans.catalog import all_queries

SCHEMAS = {
    "ticks": TICKS_SCHEMA,
    "spike_labels": "tick_id long, is_spike boolean",
    "price_history": "line_no long, trade_date string, symbol string, price string",
    "scored_rows": SCORED_ROWS_SCHEMA,
    "watchlists": WATCHLISTS_SCHEMA,
    "sink_files": FILES_SCHEMA,
}
# After ten equal prices, a different price has an absolute z-score of sqrt(10) and is flagged.
SPIKE = "10@0..9 50@10"


@pytest.fixture
def run(spark, tmp_path, request):
    """Return a runner for the query the test is named after, taking tables as lists of rows."""

    def run_query(**tables):
        for name, rows in tables.items():
            pq.write_table(
                make_arrow_table(SCHEMAS[name], rows), tmp_path / f"{name}.parquet"
            )
        return all_queries()[request.node.name.removeprefix("test_")].run(
            spark, str(tmp_path)
        )

    return run_query


def make_ticks(**tick_specs):
    """Build tick rows from per-symbol specs, with IDs starting at 0, 1000, 2000 and so on."""
    return [
        row
        for symbol_index, (symbol, spec) in enumerate(tick_specs.items())
        for row in parse_tick_rows(symbol, spec, 1000 * symbol_index)
    ]


def scored(symbol, price, second, is_anomaly="false", z_score=None):
    return (symbol, price, iso_timestamp_at(second), None, None, z_score, is_anomaly)


def test_score_robust(run):
    result = (
        run(ticks=make_ticks(A="1@0 2@1 4@2 20@299 7@300"))
        .where("tick_id >= 3")
        .drop("symbol")
    )
    assert_same_rows(
        result, [(3, 3, 1.5, 17 / 1.5 / 1.4826, True), (4, 7, 0, 0, False)]
    )


def test_repaired_prices(run):
    result = run(ticks=make_ticks(A=f"{SPIKE} 11@11", B="10@0..8 50@9")).where(
        "price > 10"
    )
    assert_same_rows(
        result.select("tick_id", "repaired_price"), [(10, 10), (11, 11), (1009, 50)]
    )


def test_backtest_injected_spikes(run):
    history = [
        (n, None, "B" if n == 1800 else "A", "60" if n == 99 else "10")
        for n in range(1801)
    ]
    assert_same_rows(
        run(price_history=history), [("A", 1800, 1, 0, 1), ("B", 1, 0, 1, 0)]
    )


def test_detector_sweep(run):
    # The 60-second window holds ten ticks, so the z-score is exactly 3. The stddev is about 0.03.
    result = run(
        ticks=make_ticks(A="10@0..9 10.1@61"), spike_labels=[(0, False), (10, True)]
    )
    configs_with_hit = result.where("hits = 1").select(
        "horizon_seconds", "min_std", "threshold"
    )
    long_horizon_configs = [
        (horizon, 0.01, threshold)
        for horizon in (300, 900)
        for threshold in (2, 2.5, 3)
    ]
    assert_same_rows(
        configs_with_hit, [(60, 0.01, 2), (60, 0.01, 2.5), *long_horizon_configs]
    )
    assert (
        result.where(
            "misses = 1 AND precision_rate IS NULL AND recall_rate = 0"
        ).count()
        == 16
    )


def test_missed_spike_reasons(run):
    rows = make_ticks(
        A="10@0..8 50@9",
        B="10@0..9 10.1@10",
        C=f"{SPIKE} 50@11",
        D="7@0..4 9@5..9 10@10",
    )
    result = run(
        ticks=rows, spike_labels=[(n, True) for n in (9, 1010, 2010, 2011, 3010)]
    )
    assert_same_rows(
        result.select("tick_id", "reason"),
        [
            (9, "few_ticks"),
            (1010, "low_volatility"),
            (2011, "masked"),
            (3010, "too_small"),
        ],
    )


def test_batch_rolling_disagreement(run):
    assert_same_rows(
        run(ticks=make_ticks(A="50@0 10@1..10", B=f"{SPIKE} 50@11", C=SPIKE)),
        [(0, "A", 0, sqrt(10), "batch"), (1010, "B", sqrt(10), sqrt(5), "rolling")],
    )


def test_anomaly_aftermath(run):
    result = run(
        ticks=make_ticks(A=f"{SPIKE} 29@70", B=f"{SPIKE} 30@70", C=f"{SPIKE} 10@71")
    )
    assert_same_rows(
        result.select("symbol", "price_before", "price_after", "outcome"),
        [
            ("A", 10, 29, "reverted"),
            ("B", 10, 30, "persisted"),
            ("C", 10, None, "unknown"),
        ],
    )


def test_calibrated_thresholds(run):
    test_period = "10@3600..3604 50@3605"
    result = run(
        ticks=make_ticks(A=f"10@1..200 {test_period}", B=f"10@1..199 {test_period}")
    )
    assert_same_rows(result, [("A", 200, 6, 2, 1, 0), ("B", 199, 6, 3, 0, 0)])


def test_resume_after_outage(run):
    result = run(ticks=make_ticks(A="1@-10 3@0 5@290", B="1@1199 3@1200"))
    expected = [(0, 1), (1, 3), (2, 3), (1000, 1), (1001, 2)]
    assert_same_rows(result.select("tick_id", "average_price"), expected)


def test_stream_retained_history(run):
    assert_same_rows(
        run(ticks=make_ticks(A="1@0 2@1; 4@301; 9@0", IDLE="5@-900")),
        [
            ("A", 2, timestamp_at(1), timestamp_at(301), 3, 1),
            ("IDLE", 1, timestamp_at(-900), timestamp_at(-900), 5, 0),
        ],
    )


def test_stream_sliding_stats(run):
    late_ticks = [
        (8, "A", 3.0, timestamp_at(179), timestamp_at(779), 0),
        (9, "A", 99.0, timestamp_at(179), timestamp_at(780), 0),
    ]
    result = run(ticks=make_ticks(A="1@0 5@180") + late_ticks).select(
        "window_start", "mean_price", "std_dev"
    )
    one_tick_windows = [
        (timestamp_at(start), price, None)
        for start, price in [(-120, 1), (-60, 1), (180, 5)]
    ]
    two_tick_windows = [
        (timestamp_at(start), mean, sqrt(2))
        for start, mean in [(0, 2), (60, 4), (120, 4)]
    ]
    assert_same_rows(result, one_tick_windows + two_tick_windows)


def test_stored_flag_audit(run):
    cases = [
        (13, 1, "true"),
        (14, 1, "true "),
        (14, 1, "TRUE"),
        (99, 0.05, "1"),
        (1, nan, "true"),
    ]
    result = run(
        scored_rows=[
            (None, price, "", 10, std_dev, 0, flag) for price, std_dev, flag in cases
        ]
    )
    assert_same_rows(
        result.select("recomputed_z", "stored_flag"), [(3, True), (4, False)]
    )


def test_active_symbols(run):
    seconds = {"B": 0, "a": -60, "A": -60.001, "OLD": -1801, "": 999}
    result = run(
        scored_rows=[scored(symbol, None, second) for symbol, second in seconds.items()]
    )
    assert_same_rows(
        result.where("window_minutes IN (1, 30)"),
        [(1, "B", 0), (1, "a", 1), (30, "A", 0), (30, "B", 1), (30, "a", 2)],
    )


def test_anomaly_episodes(run):
    rows = [scored("A", 2, 0, "true", -5), scored("A", 1, 300, "true", 4)]
    rows += [scored("A", 9, 450), scored("A", None, 601, "true")]
    assert_same_rows(
        run(scored_rows=rows),
        [
            ("A", timestamp_at(0), timestamp_at(300), 2, 5, 1, 2),
            ("A", timestamp_at(601), timestamp_at(601), 1, None, None, None),
        ],
    )


def test_market_breadth(run):
    rows = [scored("A", 1, 0), scored("A", 2, 59, "true"), scored("A", 0, 60)]
    rows += [
        scored("B", 2, 1),
        scored("B", 1, 2),
        scored("B", None, 3),
        scored("C", None, 3),
    ]
    expected = [(timestamp_at(0), 3, 1, 1 / 3, 1, 1), (timestamp_at(60), 1, 0, 0, 0, 0)]
    assert_same_rows(run(scored_rows=rows), expected)


def test_max_drawdown(run):
    rows = [
        scored("A", price, second) for second, price in enumerate([10, 5, 20, 10, 0])
    ]
    rows += [scored("A", 1, 9, "true"), scored("UP", 1, 0), scored("UP", 2, 1)]
    assert_same_rows(
        run(scored_rows=rows),
        [("A", 50, 10, 5, timestamp_at(1)), ("UP", 0, 1, 1, timestamp_at(0))],
    )


def test_watched_anomalies(run):
    rows = [scored("A", 1, 0, "true")] * 2 + [
        scored("A", 2, 0),
        scored("a", 3, 0, "true"),
    ]
    result = run(
        scored_rows=rows,
        watchlists=[(1, ["A", "A"], 3, None), (2, ["A", None], 3, None)],
    )
    assert_same_rows(result.select("price"), [(1,), (1,)])


def test_watchlist_prices_as_of(run):
    rows = [
        (1, "A", 1.0, timestamp_at(5), timestamp_at(10), 0),
        (2, "A", 2.0, timestamp_at(4), timestamp_at(10), 0),
    ]
    rows += [(3, "A", 3.0, timestamp_at(6), timestamp_at(11), 0)]
    result = run(
        ticks=rows,
        watchlists=[(1, ["A", "B", ""], 3, timestamp_at(10)), (2, ["A"], 3, None)],
    )
    assert_same_rows(
        result, [(1, "A", 1, 1, timestamp_at(5)), (1, "B", None, None, None)]
    )


def test_alerts_as_viewed(run):
    rows = [
        scored("B", 1, 0, "true"),
        scored("A", 2, 0, "true"),
        scored("A", 3, 59, "true"),
    ]
    watchlists = [
        (n, None, 3, timestamp_at(second)) for n, second in enumerate([-1, 0, 299, 300])
    ]
    result = run(scored_rows=rows, watchlists=watchlists).select(
        "watchlist_id", "price"
    )
    assert_same_rows(result, [(0, None), (1, 2), (2, 2), (3, None)])


def test_watchlist_risk(run):
    closes = ["100", "50", *["40"] * 20]
    history = [
        (day, f"2024-01-{day:02}", "A", price) for day, price in enumerate(closes, 1)
    ]
    history += [(0, "2024-01-02", "A", "1"), (30, "2024-02-30", "A", "1")]
    history += [(31, "2023-01-01", "B", "10"), (32, "2024-01-02", "B", " 1.5e1 ")]
    watchlists = [
        (1, ["A", "A"], 3, None),
        (2, ["A", "B", "C"], 3, None),
        (3, None, 3, None),
    ]
    assert_same_rows(
        run(price_history=history, watchlists=watchlists),
        [(1, 1, 21, 0.2, 0.35), (2, 2, 21, 0, 0.1), (3, 0, 0, None, None)],
    )


def test_sink_folder_audit(run):
    text = f"timestamp,symbol\n{iso_timestamp_at(0)},A\n\n2025-03,B"
    files = {
        "a.CSV": text,
        "b.csv": None,
        "c.csv": "\n",
        "d.csv": f"{text},",
        "e.csv": text,
    }
    rows = [(name, timestamp_at(0), True, text) for name, text in files.items()]
    rows += [("f.csv", timestamp_at(0), False, "x")]
    skipped = [
        (status, None, None, None)
        for status in ("not_csv", "unreadable", "empty", "malformed")
    ]
    expected = [*skipped, ("ok", 2, 1, 5), ("uncommitted", 0, 0, 7)]
    assert_same_rows(run(sink_files=rows).drop("file_name"), expected)


def test_feed_quality_report(run):
    quotes = [(nan, 600), (nan, 601), (-inf, -1), (0.0, 0), (None, 0)]
    rows = [
        (0, None, price, timestamp_at(0), timestamp_at(arrival), 0)
        for price, arrival in quotes
    ]
    result = run(ticks=[*rows, (0, "", None, None, timestamp_at(0), 0)])
    assert_same_rows(result, [("", 6, 2, 3, 1, 1, 1, 1, 1)])


def test_out_of_order_profile(run):
    result = run(ticks=make_ticks(A="1@400 1@0; 1@400 1@100 1@99 1@900"))
    assert_same_rows(result, [("A", 6, 2, 1, 301)])


def test_stuck_price_runs(run):
    rows = make_ticks(A="2@-1 1@0..8 nan@9 1@60", BRIEF="1@0..59", FEW="1@0..7 1@99")
    assert_same_rows(
        run(ticks=rows), [("A", 1, timestamp_at(0), timestamp_at(60), 1, 10)]
    )


def test_silent_symbols(run):
    rows = make_ticks(
        LIVE="1@401",
        A="1@70 1@100",
        RECENT="1@100 1@101",
        SLOW="1@69 1@100",
        ONCE="1@0",
    )
    assert_same_rows(run(ticks=rows), [("A", timestamp_at(100), 30, 301)])


def test_price_bars(run):
    result = (
        run(ticks=make_ticks(A="2@0 9@0 1@59 4@60"))
        .where("bar_minutes < 30")
        .drop("symbol")
    )
    assert_same_rows(
        result,
        [
            (1, timestamp_at(0), 2, 9, 1, 1, 3, 4),
            (1, timestamp_at(60), 4, 4, 4, 4, 1, 4),
            (5, timestamp_at(0), 2, 9, 1, 4, 4, 4),
        ],
    )


def test_filled_minute_prices(run):
    forward_filled = [
        ("A", timestamp_at(60 * minute), 2, 60 * minute) for minute in range(31)
    ]
    result = run(ticks=make_ticks(A="1@0 2@0", B="3@1861 4@1921"))
    assert_same_rows(result, [*forward_filled, ("B", timestamp_at(1920), 3, 59)])


def test_time_weighted_price(run):
    result = run(ticks=make_ticks(A="9@-100 1@-100 6@1000"))
    assert_same_rows(
        result, [("A", timestamp_at(-3600), 100, 1), ("A", timestamp_at(0), 500, 4)]
    )


def test_top_movers(run):
    gainers = {symbol: f"{n}@0 {n * 1.1}@179" for n, symbol in enumerate("FEDCBA", 1)}
    result = run(
        ticks=make_ticks(**gainers, DOWN="2@0 1@1 0@2 5@180", FLAT="1@0 2@1 1@2")
    )
    expected = [("up", rank, symbol, 10) for rank, symbol in enumerate("ABCDE", 1)]
    assert_same_rows(result.drop("slot_start"), [*expected, ("down", 1, "DOWN", -50)])


def test_realized_volatility(run):
    result = run(ticks=make_ticks(A=f"1@-1 {e**3}@0 0@1 {e**-1}@3599"))
    assert_same_rows(result, [("A", timestamp_at(0), 2, 5, 4)])


def test_next_return_forecast(run):
    def make_alternating_prices(minutes):
        return " ".join(f"{1 + n % 2}@{3600 - 60 * n}" for n in range(minutes + 1))

    assert_same_rows(
        run(
            ticks=make_ticks(
                A=make_alternating_prices(22), B=make_alternating_prices(21)
            )
        ),
        [("A", 20, 1, -1, 0, 0, log(2))],
    )


def test_market_adjusted_moves(run):
    def make_prices(beta, last_jump=0.0, minutes=20):
        log_prices = (
            0.01 * beta * (n % 2) + last_jump * (n == minutes)
            for n in range(minutes + 1)
        )
        return " ".join(
            f"{exp(log_price)}@{60 * n}" for n, log_price in enumerate(log_prices)
        )

    market = dict.fromkeys("ABC", make_prices(1))
    rows = make_ticks(
        **market, WILD=make_prices(2), OWN=make_prices(0, 0.05), BAD=make_prices(1, 0.2)
    )
    result = run(ticks=rows)
    betas = result.groupBy("symbol").max("beta")
    assert_same_rows(betas, [("A", 1), ("B", 1), ("C", 1), ("WILD", 2), ("OWN", -0.25)])
    idiosyncratic_moves = result.where("is_own_move").select(
        "symbol", "minute_start", "residual_z"
    )
    assert_same_rows(idiosyncratic_moves, [("OWN", timestamp_at(1200), sqrt(18))])
