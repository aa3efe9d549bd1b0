"""Generate a small dataset of edge cases.

All data is synthetic, including the corrupted payloads and malformed files. Most timestamps are
whole seconds, so ties and exact boundary values are common. The data is skewed: one symbol has
about half of the rows, many of them in a single burst or as duplicates of a single tick.
"""

import csv
import io
import json
import math
import random
from itertools import accumulate
from pathlib import Path

import pyarrow.parquet as pq

from tests.builders import (
    CSV_HEADER,
    FILES_SCHEMA,
    MESSAGES_SCHEMA,
    SCORED_ROWS_SCHEMA,
    TICKS_SCHEMA,
    WATCHLISTS_SCHEMA,
    make_arrow_table,
    timestamp_at,
    iso_timestamp_at,
)

TINY_TASK_ROWS = 150

EDGE_CASE_SYMBOLS = ["hot", " HOT", 'A,"B', "\U0001d419", "Ｚ", "two\nlines", "#K", "K"]
FIRST_SECOND, LAST_SECOND = -3900, 4200

BAD_PAYLOADS = [
    None,
    b"",
    b"nope",
    b'{"symbol": "HOT", "pri',
    b'{"symbol": "\xff", "price": 1, "timestamp": 1}',
    b'[{"symbol": "HOT", "price": 1, "timestamp": 1}]',
    b'{"symbol": 7001, "price": 2, "timestamp": 1741046400, "more": {"price": 3}}',
    b'{"symbol": true, "price": 2, "timestamp": 1741046400}',
    b'{"symbol": "HOT", "price": "1.5", "timestamp": 1741046400}',
    b'{"symbol": "HOT", "price": 1.5, "timestamp": 1741046400000}',
    b'{"Symbol": "HOT", "Price": 1.5, "Timestamp": 1741046400}',
]
BAD_PRICE_CELLS = [
    None,
    "",
    " 7.125 ",
    "0",
    "-2.675",
    "1.005e1",
    "N/A",
    "NaN",
    "inf",
    "1,234",
]
BAD_TIMES = [None, "", "n/a", "2025-03", "2025-03-04T00:00:00", "2025-02-30T00:00:00Z"]


def write_tables(folder: Path) -> None:
    """Generate all tables and write them to `folder` as Parquet files."""
    rng = random.Random(7)
    ticks = _generate_ticks(rng)
    scored_rows = _generate_scored_rows(rng, ticks)
    tables = {
        "ticks": (TICKS_SCHEMA, ticks),
        "spike_labels": (
            "tick_id long, is_spike boolean",
            _generate_labels(rng, ticks),
        ),
        "tick_messages": (MESSAGES_SCHEMA, _generate_messages(rng, ticks)),
        "price_history": (
            "line_no long, trade_date string, symbol string, price string, remark string",
            _generate_history(rng, ticks),
        ),
        "scored_rows": (SCORED_ROWS_SCHEMA, scored_rows),
        "sink_files": (FILES_SCHEMA, _generate_files(rng, scored_rows)),
        "watchlists": (WATCHLISTS_SCHEMA, _generate_watchlists(rng)),
    }
    for name, (schema, rows) in tables.items():
        pq.write_table(
            make_arrow_table(schema, rng.sample(rows, len(rows))),
            folder / f"{name}.parquet",
        )


def _generate_quotes(rng: random.Random) -> list[tuple]:
    """Rows of symbol, price and second."""

    def generate_random_walk(
        symbol: str, count: int, price: float, decimals: int
    ) -> list[tuple]:
        rows = []
        for second in sorted(
            rng.randint(FIRST_SECOND, LAST_SECOND) for _ in range(count)
        ):
            price *= math.exp(rng.gauss(0, 0.002))
            spike_factor = rng.choices([1, 1.02, 5], [96, 2, 2])[0]
            rows.append((symbol, round(price * spike_factor, decimals), second))
        return rows

    quotes = generate_random_walk("HOT", 900, 100.0, 2) + generate_random_walk(
        "FINE", 140, 50.0, 11
    )
    quotes += [("HOT", 99.5, 600)] * 250
    quotes += [("HOT", round(rng.gauss(100, 1), 3), 1799 + n / 100) for n in range(320)]
    for symbol in EDGE_CASE_SYMBOLS:
        quotes += generate_random_walk(
            symbol, rng.randint(1, 60), rng.choice([0.4, 30.0]), 4
        )
    market_log_levels = list(
        accumulate(rng.gauss(0, 0.01) for _ in range(FIRST_SECOND, LAST_SECOND, 60))
    )
    for symbol, noise in [("EA", 0.001), ("ETR", 0.004), ("IFF", 0.02), ("LOOSE", 0.1)]:
        for minute, log_level in enumerate(market_log_levels):
            price = round(40 * math.exp(log_level + rng.gauss(0, noise)), 2)
            quotes += [(symbol, price, FIRST_SECOND + 60 * minute)] * (
                rng.random() < 0.9
            )
    quotes += [("STUCK", 12.345, second) for second in range(0, 61, 6)]
    quotes += [
        ("GAPS", 5.0 + n, second) for n, second in enumerate([0, 300, 600.000001, 900])
    ]
    quotes += [
        ("HOT", price, 2000 + 40 * n)
        for n, price in enumerate([0.0, -1.0, 1e9, 999999.99])
    ]
    quotes += [("HOT", price, 100) for price in (None, math.nan, math.inf, -math.inf)]
    quotes += [("RAMP", 20 + n / 10, 3000 + n) for n in range(40)]
    quotes += [("ZERO", 0.0, LAST_SECOND - 9)]
    return quotes + [(None, 1.0, 5), ("", 1.0, 5), ("HOT", 1.0, None)]


def _generate_ticks(rng: random.Random) -> list[tuple]:
    rows = []
    quotes = _generate_quotes(rng)
    for tick_id, (symbol, price, second) in zip(
        rng.sample(range(10**6), len(quotes)), quotes
    ):
        delay = rng.choice(
            [0, 1] if rng.random() < 0.85 else [40, 299, 300, 600, 601, 2000, -20]
        )
        arrival_second = (second or 0) + delay
        event_time = None if second is None else timestamp_at(second)
        rows.append(
            (
                tick_id,
                symbol,
                price,
                event_time,
                timestamp_at(arrival_second),
                int(arrival_second // 2),
            )
        )
    # Clock skew: one producer is 15 minutes ahead, and another reports a pre-epoch timestamp.
    rows.append((-1, "FAST", 3.0, timestamp_at(1800), timestamp_at(900), 450))
    rows.append((-2, "HOT", 3.0, timestamp_at(-1.8e9), timestamp_at(0), 0))
    return rows


def _generate_labels(rng: random.Random, ticks: list[tuple]) -> list[tuple]:
    return [
        (tick_id, (price or 0) > 300 or rng.random() < 0.1)
        for tick_id, _, price, *_ in ticks
        if rng.random() < 0.4
    ]


def _generate_messages(rng: random.Random, ticks: list[tuple]) -> list[tuple]:
    messages = [
        (timestamp_at(rng.randint(0, 3000)), payload) for payload in BAD_PAYLOADS
    ]
    for _, symbol, price, event_time, received_at, _ in ticks:
        body = {
            "symbol": symbol,
            "price": price,
            "timestamp": event_time and event_time.timestamp(),
        }
        messages.append(
            (received_at, json.dumps(body, ensure_ascii=rng.random() < 0.5).encode())
        )
    offsets, rows = [0, 17, 2**31], []
    for appended_at, payload in sorted(messages, key=lambda message: message[0]):
        partition = rng.choice([0, 0, 1, 2])
        offsets[partition] += rng.choices([1, 2, 500], [96, 2, 2])[0]
        rows.append((partition, offsets[partition], appended_at, payload))
    return rows


def _generate_history(rng: random.Random, ticks: list[tuple]) -> list[tuple]:
    remarks = [None, None, 'said "no", twice', "back\\slash", "first\nsecond"]
    return [
        (
            3 * row_index - 50,
            rng.choice(["2024-01-02", None]),
            symbol,
            rng.choice(BAD_PRICE_CELLS) if rng.random() < 0.05 else str(price),
            rng.choice(remarks),
        )
        for row_index, (_, symbol, price, *_) in enumerate(ticks)
    ]


def _generate_scored_rows(rng: random.Random, ticks: list[tuple]) -> list[tuple]:
    rows = []
    for _, symbol, price, event_time, *_ in ticks:
        time_text = (
            rng.choice(BAD_TIMES)
            if event_time is None or rng.random() < 0.02
            else event_time.isoformat()
        )
        anomaly_flag = rng.choices(
            ["false", "true", "TRUE", "true ", "1", None], [70, 20, 4, 2, 2, 2]
        )[0]
        z_score = rng.choice([None, math.nan, 3.5, -4.25, 0.5])
        price = None if rng.random() < 0.03 else price
        rows.append(
            (
                symbol,
                price,
                time_text,
                100.0,
                rng.choice([0.05, 0.5, math.nan]),
                z_score,
                anomaly_flag,
            )
        )
    recent_rows = [
        ("ZERO", 2.0, iso_timestamp_at(LAST_SECOND - 1)),
        ("BLANK", None, "2025-03-04T06:39:00.5+05:30"),
    ]
    return rows + rows[:20] + [(*row, None, None, None, "true") for row in recent_rows]


def _generate_files(rng: random.Random, scored_rows: list[tuple]) -> list[tuple]:
    header, files = CSV_HEADER.split(","), []
    for file_index in range(620):
        column_indices = rng.choices([range(7), [2, 0, 1, 6], [0, 1]], [90, 7, 3])[0]
        lines = [
            [line[i] for i in column_indices]
            for line in [header, *rng.sample(scored_rows, 2)]
        ]
        lines[-1] = rng.choices(
            [lines[-1], lines[-1][:3], [*lines[-1], ""], []], [91, 3, 3, 3]
        )[0]
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator=rng.choice(["\n", "\r\n"])).writerows(lines)
        files.append(
            (
                f"part {file_index}"
                + rng.choices([".csv", ".CSV", ".csv.tmp"], [96, 2, 2])[0],
                timestamp_at(rng.randrange(0, 1900, 10)),
                rng.random() < 0.9,
                rng.choices(
                    [buffer.getvalue(), "", "\n", None, CSV_HEADER], [88, 3, 3, 3, 3]
                )[0],
            )
        )
    return [
        *files,
        (
            "_hidden%41.csv",
            timestamp_at(1890),
            True,
            f"{CSV_HEADER}\nHOT,1,{iso_timestamp_at(0)}",
        ),
    ]


def _generate_watchlists(rng: random.Random) -> list[tuple]:
    symbols = [
        *EDGE_CASE_SYMBOLS,
        "HOT",
        "HOT",
        "EA",
        "ETR",
        "FINE",
        "ZERO",
        "BLANK",
        "NONE",
        "",
        None,
    ]
    return [
        (
            watchlist_id,
            (
                None
                if watchlist_id % 11 == 0
                else rng.choices(symbols, k=rng.choice([0, 1, 3, 14]))
            ),
            rng.choice([None, 1, 3, 30, 0, 7, -1, 10**6]),
            rng.choice(
                [
                    None,
                    timestamp_at(600),
                    timestamp_at(-5000),
                    timestamp_at(rng.randint(FIRST_SECOND, 4600)),
                ]
            ),
        )
        for watchlist_id in range(200)
    ]
