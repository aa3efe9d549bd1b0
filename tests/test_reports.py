"""Tests for dashboard reports, using a dataset small enough to verify by hand."""

import math

import pytest

from tests.builders import (
    SCORED_ROWS_SCHEMA,
    WATCHLISTS_SCHEMA,
    timestamp_at,
    iso_timestamp_at,
    table,
)
from tests.compare import assert_same_rows
from tickscope.operators import alerts, reports
from tickscope.operators.scored import (
    filter_anomalies,
    sort_by_time,
    clean_scored,
    recent_window,
    filter_reportable,
)
from tickscope.operators.ticks import filter_symbols
from tickscope.operators.watchlists import (
    resolve_symbols,
    price_trends,
    watchlist_changes,
)

ROWS = [
    ("AAA", 90.0, iso_timestamp_at(0), 90.0, 0.0, 0.0, "false"),
    ("BBB", 200.0, iso_timestamp_at(60), 60.0, 40.0, 3.5, "TRUE"),
    ("AAA", 100.0, iso_timestamp_at(420), 100.0, 0.0, 0.0, "false"),
    ("BBB", 50.0, iso_timestamp_at(450), 50.0, 0.0, 0.0, "true "),
    ("AAA", 110.0, iso_timestamp_at(490), 100.4, 3.0, 3.2, "true"),
    ("AAA", 105.0, iso_timestamp_at(530), 101.9, 1.0, 3.1, "true"),
    ("BBB", 40.0, iso_timestamp_at(540), 45.0, 5.0, -1.0, "false"),
    ("CCC", 7.0, iso_timestamp_at(600), 7.0, 0.0, 0.0, None),
    ("DDD", 1.0, "junk", 1.0, 0.0, 0.0, "true"),
    ("", 1.0, iso_timestamp_at(900), 1.0, 0.0, 0.0, "true"),
]


def make_reportable_df(spark, rows):
    return filter_reportable(clean_scored(table(spark, SCORED_ROWS_SCHEMA, rows)))


@pytest.fixture(scope="module")
def scored(spark):
    return make_reportable_df(spark, ROWS)


@pytest.fixture(scope="module")
def chosen(spark, scored):
    rows = [(1, ["CCC", "ZZZ", None, "AAA", "CCC"], 3, None), (2, None, None, None)]
    return resolve_symbols(scored, table(spark, WATCHLISTS_SCHEMA, rows))


def test_missing_score_and_flag_columns_get_defaults(spark):
    df = table(
        spark,
        "symbol string, price double, time_text string",
        [("A", math.nan, iso_timestamp_at(0))],
    )
    assert_same_rows(
        clean_scored(df), [("A", None, timestamp_at(0), None, None, 0.0, False)]
    )


def test_filters(scored):
    assert filter_anomalies(scored).count() == 3
    assert filter_symbols(scored, "BBB").count() == 3
    assert filter_symbols(scored, ["BBB", "CCC", "bbb"]).count() == 4


def test_recent_window_start_is_inclusive(scored):
    prices = [row.price for row in sort_by_time(recent_window(scored, 3)).collect()]
    assert prices == [100, 50, 110, 105, 40, 7]


def test_kpi_window_applies_only_to_mean_price(scored):
    assert_same_rows(
        reports.kpis(scored, [1, 3]), [(1, 8, 3, 23.5, 2), (3, 8, 3, 412 / 6, 2)]
    )


def test_top_symbols(scored):
    assert_same_rows(
        reports.top_symbols(scored),
        [
            (1, "AAA", 105, 100, 110, 105, 5.0, 3),
            (2, "BBB", 40, 40, 50, 45, 7.07, 2),
            (3, "CCC", 7, 7, 7, 7, None, 1),
        ],
    )


def test_anomaly_feed_returns_first_anomaly_per_minute(scored):
    expected = [
        (1, "AAA", 110.0, 3.2, timestamp_at(490)),
        (2, "BBB", 200.0, 3.5, timestamp_at(60)),
    ]
    assert_same_rows(alerts.anomaly_feed(scored), expected)


@pytest.mark.parametrize(("as_of", "rows"), [(0, 1), (789.999999, 1), (790, 0)])
def test_latest_alert_expires_at_five_minutes(scored, as_of, rows):
    assert_same_rows(
        alerts.latest_alert(scored, timestamp_at(as_of)),
        [("AAA", 110.0, timestamp_at(490))] * rows,
    )


def test_watchlists_preserve_order_or_use_default_symbols(chosen):
    expected = [
        (1, 0, "CCC"),
        (1, 1, "AAA"),
        (2, 0, "AAA"),
        (2, 1, "BBB"),
        (2, 2, "CCC"),
    ]
    assert_same_rows(chosen.select("watchlist_id", "position", "symbol"), expected)


def test_watchlist_changes(chosen):
    assert_same_rows(
        watchlist_changes(chosen).where("watchlist_id = 2").drop("watchlist_id"),
        [
            ("AAA", 100, 105, 5, "up"),
            ("BBB", 50, 40, -20, "down"),
            ("CCC", 7, 7, 0, "up"),
        ],
    )


def test_price_trends_exclude_single_point_series(scored, chosen):
    series = (
        price_trends(scored, chosen)
        .groupBy("symbol", "list_count")
        .min("minutes_elapsed")
    )
    assert_same_rows(series, [("AAA", 2, 7.0), ("BBB", 1, 7.5)])


def test_pct_change_from_zero_or_null_price(spark):
    prices = {"A": (0.0, 0.0), "B": (0.0, 1.0), "C": (0.0, -1.0), "D": (None, None)}
    rows = [
        (symbol, price, iso_timestamp_at(second), None, None, None, None)
        for symbol, price_pair in prices.items()
        for second, price in enumerate(price_pair)
    ]
    resolved = resolve_symbols(
        make_reportable_df(spark, rows),
        table(spark, WATCHLISTS_SCHEMA, [(1, [], 1, None)]),
    )
    assert_same_rows(
        watchlist_changes(resolved).select("symbol", "pct_change", "direction"),
        [
            ("A", 0, "up"),
            ("B", math.inf, "up"),
            ("C", -math.inf, "down"),
            ("D", 0, "up"),
        ],
    )
