"""DuckDB SQL fragments shared by the queries in this package."""


def round_to_cents(expr: str) -> str:
    """Return SQL that rounds to two decimals, half away from zero, with a 1e-9 tolerance."""
    return f"(sign({expr}) * floor((abs({expr}) + 1e-9) * 100 + 0.5) / 100 + 0)"


def slot(timestamp: str, seconds: int | str) -> str:
    """Return SQL that floors `timestamp` to an epoch-aligned time bucket of width `seconds`."""
    return f"time_bucket(to_seconds({seconds}), {timestamp}, TIMESTAMP '1970-01-01')"


def to_utc(timestamp: str) -> str:
    """Return SQL that converts `timestamp` to a timezone-naive UTC timestamp."""
    return f"make_timestamp(epoch_us({timestamp}))"


def finite_or_null(expr: str) -> str:
    """Return SQL that replaces NaN and infinite values with null."""
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def parse_iso_timestamp(expr: str) -> str:
    """Return SQL that parses a full ISO-8601 string with a time zone to UTC (null if invalid)."""
    pattern = (
        r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)"
    )
    parsed = to_utc(f"try_cast({expr} AS TIMESTAMPTZ)")
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN {parsed} END"


def parse_finite_decimal(expr: str) -> str:
    """Return SQL that parses a decimal string to a finite double (null if invalid)."""
    pattern = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"
    parsed = finite_or_null(f"try_cast({expr} AS DOUBLE)")
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN {parsed} END"


Z_SCORE = "CASE WHEN sd > 0.05 + 1e-9 THEN (price - mean) / sd ELSE 0 END"
IS_FLAGGED = "abs(z) > 3 + 1e-9"
ROUNDED_SCORES = f"""symbol, price, event_time, {round_to_cents("mean")} AS average_price,
    {round_to_cents("sd")} AS std_dev, {round_to_cents("z")} AS z_score, {IS_FLAGGED} AS is_anomaly"""

FIRST_PRICE = "first(price ORDER BY event_time, tick_id)"
LAST_PRICE = "last(price ORDER BY event_time, tick_id)"
TICK_WINDOW_SPEC = "(PARTITION BY symbol ORDER BY event_time, tick_id)"

VALID_TICKS = f"""used AS (
    SELECT tick_id, symbol, price, batch_no,
        {to_utc("event_time")} AS event_time, {to_utc("received_at")} AS received_at
    FROM ticks WHERE symbol <> '' AND event_time IS NOT NULL AND isfinite(price))"""

POSITIVE_TICKS = f"{VALID_TICKS}, positive AS (SELECT * FROM used WHERE price > 0)"

ON_TIME_TICKS = f"""{VALID_TICKS},
timely AS (SELECT * FROM used WHERE received_at <= event_time + INTERVAL 10 MINUTES)"""


def rolling_scores_cte(source: str, cte_name: str = "rolling") -> str:
    """Return a CTE that adds `n`, `mean`, `sd` and `z` over a trailing five-minute window."""
    return f"""{cte_name} AS (
    SELECT *, {Z_SCORE} AS z FROM (
        SELECT *, count(*) OVER w AS n, avg(price) OVER w AS mean, stddev_pop(price) OVER w AS sd
        FROM {source}
        WINDOW w AS (PARTITION BY symbol ORDER BY event_time
                     RANGE INTERVAL 300 SECONDS PRECEDING)))"""


def batch_scores_ctes(source: str) -> str:
    """Return CTEs for window statistics per symbol and batch (`baselines`) and the scored ticks."""
    return f"""anchors AS (
    SELECT symbol, batch_no,
        max(max(event_time)) OVER (PARTITION BY symbol ORDER BY batch_no) AS newest_time
    FROM {source} GROUP BY symbol, batch_no),
baselines AS (
    SELECT a.symbol, a.batch_no, newest_time, count(*) AS n, avg(price) AS mean,
        stddev_pop(price) AS sd
    FROM (SELECT *, {slot("newest_time", 300)} - to_seconds(unnest([0, 300])) AS block
          FROM anchors) a
    JOIN {source} t ON t.symbol = a.symbol AND {slot("t.event_time", 300)} = a.block
    WHERE t.batch_no <= a.batch_no AND t.event_time >= newest_time - INTERVAL 300 SECONDS
    GROUP BY ALL),
batched AS (SELECT *, {Z_SCORE} AS z FROM {source} JOIN baselines USING (symbol, batch_no))"""


def sessions_cte(source: str) -> str:
    """Return a CTE that adds a per-symbol `session_no`, incremented on gaps over five minutes."""
    return f"""sessions AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 300 SECONDS) OVER (
        PARTITION BY symbol ORDER BY event_time) AS session_no
    FROM (SELECT *, event_time - lag(event_time) OVER (PARTITION BY symbol ORDER BY event_time) gap
          FROM {source}))"""


DECODED_MESSAGES = f"""objects AS (
    SELECT partition_id, log_offset, {to_utc("appended_at")} AS appended_at,
        CASE WHEN json_valid(text) AND regexp_matches(text, '^\\s*[{{]') THEN text END AS body
    FROM (SELECT *, try(decode(payload)) AS text FROM tick_messages)),
fields AS (
    SELECT *,
        CASE WHEN json_type(body, '$.symbol') IN ('VARCHAR', 'DOUBLE', 'BIGINT', 'UBIGINT')
            THEN nullif(body ->> '$.symbol', '') END AS symbol,
        {parse_finite_decimal("(body -> '$.price')::VARCHAR")} AS price,
        {parse_finite_decimal("(body -> '$.timestamp')::VARCHAR")} AS seconds
    FROM objects),
decoded AS (
    SELECT partition_id, log_offset, appended_at, symbol, price,
        CASE WHEN seconds BETWEEN 0 AND 9e9
            THEN make_timestamp(round(seconds * 1e6)::BIGINT) END AS event_time,
        CASE WHEN body IS NULL THEN 'not_json' WHEN symbol IS NULL THEN 'no_symbol'
            WHEN price IS NULL THEN 'no_price' WHEN event_time IS NULL THEN 'no_time'
            ELSE 'ok' END AS status
    FROM fields)"""

TYPED_ROWS = f"""typed AS (
    SELECT * FROM (
        SELECT symbol, {finite_or_null("price")} AS price, {parse_iso_timestamp("time_text")} AS event_time,
            {finite_or_null("average_price")} AS average_price, {finite_or_null("std_dev")} AS std_dev,
            {finite_or_null("z_score")} AS z_score,
            coalesce(lower(is_anomaly) = 'true', false) AS is_anomaly
        FROM scored_rows)
    WHERE event_time IS NOT NULL)"""

SCORED_ROWS = f"""{TYPED_ROWS},
scored AS (
    SELECT *, epoch_us(max(event_time) OVER ()) - epoch_us(event_time) AS age_us
    FROM typed WHERE symbol <> '')"""

ALERTS = f"""{SCORED_ROWS},
alerts AS (
    SELECT symbol, {slot("event_time", 60)} AS minute_start, event_time, price, z_score,
        count(*) OVER (PARTITION BY symbol, minute_start) AS flagged_rows, age_us
    FROM scored WHERE is_anomaly
    QUALIFY row_number() OVER (PARTITION BY symbol, minute_start
                               ORDER BY event_time, price NULLS LAST, z_score NULLS LAST) = 1)"""

IS_RECENT = "age_us <= window_minutes * 60000000::BIGINT"
DASHBOARD_WINDOWS = (
    "windows AS (SELECT unnest([1, 3, 5, 10, 15, 30]) AS window_minutes)"
)
MINUTES_ELAPSED = "(epoch_us(event_time) - epoch_us(min(event_time) OVER ())) / 6e7"

HEADLINE_KPIS = f"""SELECT count(*) AS total_records, count(DISTINCT symbol) AS active_stocks,
    coalesce(avg(price) FILTER (age_us <= 180000000), 0) AS avg_price,
    count(DISTINCT (symbol, {slot("event_time", 60)})) FILTER (is_anomaly) AS anomaly_count
FROM scored"""

PRICE_RECORDS = f"""records AS (
    SELECT row_number() OVER (ORDER BY line_no) - 1 AS seq, nullif(symbol, '') AS symbol,
        price AS cell, {parse_finite_decimal("price")} AS price
    FROM price_history)"""

SPIKED_PRICES = f"""{PRICE_RECORDS},
spiked AS (
    SELECT seq, symbol, seq > 0 AND seq % 900 = 0 AS is_injected,
        round(try_cast(cell AS DECIMAL(28, 12)) * if(is_injected, 5, 1), 2)::DOUBLE AS price
    FROM records WHERE symbol IS NOT NULL AND records.price IS NOT NULL)"""

PACED_TICKS = f"""{SPIKED_PRICES},
paced AS (
    SELECT *, TIMESTAMP '2025-01-01' + to_microseconds(seq * 200000) AS event_time,
        seq // 10 AS batch_no
    FROM spiked)"""
