"""Check queries with no SQL equivalent against brute-force Python reference implementations."""

import json
import math
from collections import Counter, defaultdict
from datetime import timedelta
from decimal import ROUND_HALF_UP, Decimal
from statistics import fmean, median, pstdev, pvariance

import pyarrow.parquet as pq
import pytest

from tests.builders import timestamp_at
from tests.compare import assert_same_rows, run_sql
from tickscope.plans import feed, history, market, scoring, sql_parts, streams

FLOAT_TOLERANCE = 1e-9


def read_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def slot(timestamp, minutes):
    return timestamp - (timestamp - timestamp_at(0)) % timedelta(minutes=minutes)


def grouped(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def group_by_symbol(rows):
    return grouped(rows, lambda row: row["symbol"]).items()


def read_valid_ticks(data_dir):
    """Return valid ticks with their rolling z-score `z`, ordered by event time and tick ID."""
    statement = f"WITH {sql_parts.VALID_TICKS}, {sql_parts.rolling_scores_cte('used')} FROM rolling"
    return run_sql(data_dir, f"{statement} ORDER BY event_time, tick_id").to_pylist()


@pytest.fixture(scope="module")
def ticks(awkward_dir):
    return read_valid_ticks(awkward_dir)


def assert_is_quantile(estimate, values, quantile, rank_error):
    assert estimate in values
    assert sum(value < estimate for value in values) <= (quantile + rank_error) * len(
        values
    )
    assert sum(value <= estimate for value in values) >= (quantile - rank_error) * len(
        values
    )


def test_ewma_scores(spark, awkward_dir, ticks, tiny_tasks):
    expected = []
    for symbol, series in group_by_symbol(ticks):
        mean, variance = series[0]["price"], 0.0
        for tick in series:
            residual = tick["price"] - mean
            std_dev = math.sqrt(variance)
            z = residual / std_dev if std_dev > 0.05 + FLOAT_TOLERANCE else 0.0
            mean = mean + 0.05 * residual
            variance = 0.95 * (variance + 0.05 * residual * residual)
            expected.append(
                (tick["tick_id"], symbol, mean, z, abs(z) > 3 + FLOAT_TOLERANCE)
            )
    assert_same_rows(scoring.ewma_scores(spark, awkward_dir), expected)


def test_cusum_drift_alerts(spark, awkward_dir, ticks, tiny_tasks):
    expected = []
    for symbol, series in group_by_symbol(ticks):
        sums = {"up": 0.0, "down": 0.0}
        for tick in series:
            z = min(max(tick["z"], -3), 3)
            sums = {
                "up": max(0, sums["up"] + z - 1),
                "down": max(0, sums["down"] - z - 1),
            }
            direction = max(sums, key=sums.get)
            if sums[direction] > 10 + FLOAT_TOLERANCE:
                alert = (
                    tick["tick_id"],
                    symbol,
                    tick["event_time"],
                    direction,
                    sums[direction],
                )
                expected.append(alert)
                sums = {"up": 0.0, "down": 0.0}
    assert {alert[3] for alert in expected} == {"up", "down"}
    assert_same_rows(scoring.cusum_drift_alerts(spark, awkward_dir), expected)


def test_trend_downsample(spark, awkward_dir, ticks, tiny_tasks):
    expected = []
    for symbol, series in group_by_symbol(ticks):
        last_emitted = None
        for tick in series:
            price = tick["price"]
            if (
                last_emitted is None
                or tick is series[-1]
                or abs(price - last_emitted)
                > 0.002 * abs(last_emitted) + FLOAT_TOLERANCE
            ):
                last_emitted = price
                expected.append((tick["tick_id"], symbol, tick["event_time"], price))
    assert_same_rows(market.trend_downsample(spark, awkward_dir), expected)


def test_sigma_clipped_baseline(spark, awkward_dir, ticks, tiny_tasks):
    expected = []
    for key, group in grouped(
        ticks, lambda t: (t["symbol"], slot(t["event_time"], 5))
    ).items():
        prices, passes = [tick["price"] for tick in group], 0
        while True:
            mean, std_dev = fmean(prices), pstdev(prices)
            is_flat = std_dev <= 0.05 + FLOAT_TOLERANCE
            inliers = [
                price
                for price in prices
                if is_flat or abs(price - mean) / std_dev <= 3 + FLOAT_TOLERANCE
            ]
            if inliers == prices:
                break
            prices, passes = inliers, passes + 1
        expected.append((*key, len(group), len(prices), passes, mean, std_dev))
    assert max(row[4] for row in expected) > 1
    assert_same_rows(scoring.sigma_clipped_baseline(spark, awkward_dir), expected)


def test_price_level_segments(spark, awkward_dir, ticks, tiny_tasks):
    def split_segments(points):
        prices = [price for _, price in points]
        costs = {
            split: sum(
                pvariance(side) * len(side) for side in (prices[:split], prices[split:])
            )
            for split in range(5, len(points) - 4)
        }
        best_splits = [
            split
            for split, cost in costs.items()
            if cost <= min(costs.values()) * (1 + FLOAT_TOLERANCE)
        ]
        for split in best_splits[:1]:
            if abs(fmean(prices[:split]) - fmean(prices[split:])) > 0.005 * fmean(
                prices
            ):
                return split_segments(points[:split]) + split_segments(points[split:])
        return [(points[0][0], points[-1][0], len(points), fmean(prices))]

    expected = []
    for symbol, series in group_by_symbol(tick for tick in ticks if tick["price"] > 0):
        minute_groups = grouped(
            series, lambda tick: slot(tick["event_time"], 1)
        ).items()
        points = [
            (minute, median(tick["price"] for tick in group))
            for minute, group in minute_groups
        ]
        expected += [(symbol, *segment) for segment in split_segments(points)]
    assert_same_rows(scoring.price_level_segments(spark, awkward_dir), expected)


def test_published_ticks_round_trip_with_prices_rounded_to_cents(
    spark, awkward_dir, ticks
):
    published = feed.publish_ticks(spark, awkward_dir).toArrow()
    expected = []
    for tick in ticks:
        rounded_price = Decimal(repr(tick["price"])).quantize(
            Decimal("0.01"), ROUND_HALF_UP
        )
        expected.append(
            (tick["tick_id"], tick["symbol"], float(rounded_price), tick["event_time"])
        )
    assert_same_rows(published.drop_columns("payload"), expected)
    for row in published.to_pylist():
        expected_fields = {"symbol": row["symbol"], "price": row["price"]}
        assert json.loads(row["payload"]) == {
            **expected_fields,
            "timestamp": row["event_time"].timestamp(),
        }


def test_tap_decodes_all_payloads_as_text(spark, awkward_dir):
    def decode_payload(payload):
        return None if payload is None else payload.decode(errors="replace")

    messages = read_rows(awkward_dir, "tick_messages")
    expected = [
        (row["partition_id"], row["log_offset"], decode_payload(row["payload"]))
        for row in messages
    ]
    assert_same_rows(streams.tap_raw_payloads(spark, awkward_dir), expected)


def test_stream_deduplicates_on_time_ticks(spark, awkward_dir, ticks):
    on_time = [
        t for t in ticks if t["received_at"] - t["event_time"] <= timedelta(minutes=10)
    ]
    ticks_by_key = grouped(
        on_time, lambda tick: (tick["symbol"], tick["event_time"], tick["price"])
    )
    deduplicated = streams.stream_dedup_ticks(spark, awkward_dir).toArrow()
    assert_same_rows(deduplicated.drop_columns("tick_id"), list(ticks_by_key))
    for row in deduplicated.to_pylist():
        *key, tick_id = row.values()
        assert tick_id in [tick["tick_id"] for tick in ticks_by_key[tuple(key)]]


@pytest.mark.parametrize("total", [1, 3, 8, 40])
def test_balanced_shards_have_bounded_load(spark, awkward_dir, total):
    records = read_rows(awkward_dir, "price_history")
    counts = Counter(record["symbol"] for record in records if record["symbol"])
    rows = history.balanced_shards(spark, awkward_dir, total).toArrow().to_pylist()
    assert sorted((row["symbol"], row["row_count"]) for row in rows) == sorted(
        counts.items()
    )
    max_excess_load = sum(sorted(counts.values(), reverse=True)[total : total + 1])
    for shard, members in grouped(rows, lambda row: row["shard"]).items():
        load = sum(member["row_count"] for member in members)
        assert 1 <= shard <= total
        assert len(members) == 1 or load <= counts.total() / total + max_excess_load


def test_approx_price_quantiles(spark, larger_dir):
    hourly_groups = grouped(
        read_valid_ticks(larger_dir), lambda t: (t["symbol"], slot(t["event_time"], 60))
    )
    rows = market.approx_price_quantiles(spark, larger_dir).toArrow().to_pylist()
    assert len(rows) == len(hourly_groups)
    for row in rows:
        prices = [
            tick["price"] for tick in hourly_groups[row["symbol"], row["hour_start"]]
        ]
        assert row["tick_count"] == len(prices)
        for column, quantile in [("p01", 0.01), ("p50", 0.5), ("p99", 0.99)]:
            assert_is_quantile(row[column], prices, quantile, 0.005)


def test_approx_delay_percentiles(spark, larger_dir):
    timestamped_ticks = [
        tick for tick in read_rows(larger_dir, "ticks") if tick["event_time"]
    ]
    hourly_groups = grouped(
        timestamped_ticks, lambda tick: slot(tick["received_at"], 60)
    )
    rows = feed.approx_delay_percentiles(spark, larger_dir).toArrow().to_pylist()
    assert len(rows) == len(hourly_groups)
    for row in rows:
        group = hourly_groups[row["hour_start"]]
        delays = [
            (tick["received_at"] - tick["event_time"]).total_seconds() for tick in group
        ]
        assert (row["tick_count"], row["max_delay"]) == (len(delays), max(delays))
        for column, quantile in [("p50", 0.5), ("p99", 0.99), ("p999", 0.999)]:
            assert_is_quantile(row[column], delays, quantile, 0.0005)


def test_approx_active_symbols(spark, awkward_dir, ticks):
    minute_groups = grouped(ticks, lambda tick: slot(tick["event_time"], 1))
    rows = market.approx_active_symbols(spark, awkward_dir).toArrow().to_pylist()
    assert len(rows) == 6 * len(minute_groups)
    for row in rows:
        starts = [
            row["minute_start"] - timedelta(minutes=n)
            for n in range(row["window_minutes"])
        ]
        symbols = [
            tick["symbol"] for start in starts for tick in minute_groups.get(start, [])
        ]
        assert row["tick_count"] == len(symbols)
        assert row["symbol_estimate"] == pytest.approx(
            len(set(symbols)), rel=0.05, abs=2
        )
