"""Detector evaluation and tuning queries over `ticks`, `spike_labels` and `price_history`."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tickscope.operators import evaluation
from tickscope.plans import sql_parts as sql
from tickscope.plans.history import inject_spikes
from tickscope.plans.inputs import load_table, load_ticks

# Train/test cutoff: ticks before this time are used for training and the rest for testing.
TRAIN_UNTIL = datetime(2025, 3, 4, 1, tzinfo=UTC)


def backtest_injected_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hits, misses and false alarms per symbol on the price history with injected spikes."""
    return evaluation.backtest_injected_spikes(inject_spikes(spark, data_dir))


BACKTEST_INJECTED_SPIKES_SQL = f"""
WITH {sql.PACED_TICKS}, {sql.rolling_scores_cte("paced")}
SELECT symbol, count(*) AS tick_count,
    count(*) FILTER (is_injected AND {sql.IS_FLAGGED}) AS hits,
    count(*) FILTER (is_injected AND NOT {sql.IS_FLAGGED}) AS misses,
    count(*) FILTER (NOT is_injected AND {sql.IS_FLAGGED}) AS false_alarms
FROM rolling GROUP BY symbol"""


def detector_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall on the labelled ticks for 24 detector configurations."""
    return evaluation.detector_sweep(
        load_ticks(spark, data_dir), load_table(spark, data_dir, "spike_labels")
    )


DETECTOR_SWEEP_SQL = f"""
WITH {sql.VALID_TICKS},
baselines AS (
    SELECT tick_id, horizon_seconds, price,
        avg(price) OVER w AS mean, stddev_pop(price) OVER w AS sd
    FROM (SELECT *, unnest([60, 300, 900]) AS horizon_seconds FROM used)
    WINDOW w AS (PARTITION BY symbol, horizon_seconds ORDER BY event_time
                 RANGE to_seconds(horizon_seconds) PRECEDING)),
horizons AS (SELECT unnest([60, 300, 900]) AS horizon_seconds),
gates AS (SELECT *, unnest([0.01, 0.05])::DOUBLE AS min_std FROM horizons),
settings AS (SELECT *, unnest([2, 2.5, 3, 4])::DOUBLE AS threshold FROM gates),
verdicts AS (
    SELECT *, sd > min_std + 1e-9 AND abs(price - mean) / sd > threshold + 1e-9 AS flagged
    FROM settings LEFT JOIN (baselines JOIN spike_labels USING (tick_id)) USING (horizon_seconds))
SELECT horizon_seconds, min_std, threshold,
    count(*) FILTER (is_spike AND flagged) AS hits,
    count(*) FILTER (is_spike AND NOT flagged) AS misses,
    count(*) FILTER (NOT is_spike AND flagged) AS false_alarms,
    hits / nullif(hits + false_alarms, 0) AS precision_rate,
    hits / nullif(hits + misses, 0) AS recall_rate
FROM verdicts GROUP BY horizon_seconds, min_std, threshold"""


def missed_spike_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each confirmed spike the detector missed, with the reason."""
    return evaluation.missed_spike_reasons(
        load_ticks(spark, data_dir), load_table(spark, data_dir, "spike_labels")
    )


MISSED_SPIKE_REASONS_SQL = f"""
WITH {sql.VALID_TICKS},
labelled AS (
    SELECT *, count(*) FILTER (is_spike) OVER (
        PARTITION BY symbol ORDER BY event_time RANGE INTERVAL 300 SECONDS PRECEDING) AS spikes
    FROM used LEFT JOIN spike_labels USING (tick_id)),
{sql.rolling_scores_cte("labelled")}
SELECT tick_id, symbol, n AS window_count, z AS z_score,
    CASE WHEN n < 11 THEN 'few_ticks' WHEN sd <= 0.05 + 1e-9 THEN 'low_volatility'
        WHEN spikes > 1 THEN 'masked' ELSE 'too_small' END AS reason
FROM rolling WHERE is_spike AND NOT {sql.IS_FLAGGED}"""


def batch_rolling_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ticks flagged by either live or historical scoring, but not both."""
    return evaluation.batch_rolling_disagreement(load_ticks(spark, data_dir))


BATCH_ROLLING_DISAGREEMENT_SQL = f"""
WITH {sql.VALID_TICKS}, {sql.rolling_scores_cte("used")}, {sql.batch_scores_ctes("used")}
SELECT tick_id, r.symbol, r.z AS rolling_z, b.z AS batch_z,
    if(abs(r.z) > 3 + 1e-9, 'rolling', 'batch') AS flagged_by
FROM rolling r JOIN batched b USING (tick_id)
WHERE (abs(r.z) > 3 + 1e-9) <> (abs(b.z) > 3 + 1e-9)"""


def anomaly_aftermath(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify whether the price had reverted or persisted one minute after each anomaly."""
    return evaluation.anomaly_aftermath(load_ticks(spark, data_dir))


ANOMALY_AFTERMATH_SQL = f"""
WITH {sql.VALID_TICKS}, {sql.rolling_scores_cte("used")},
around AS (
    SELECT tick_id, symbol, price, z,
        arg_max(price, (event_time, tick_id)) OVER (
            w RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS price_before,
        arg_max(price, (event_time, tick_id)) OVER (
            w RANGE BETWEEN 1 FOLLOWING AND 60000000 FOLLOWING) AS price_after
    FROM rolling WINDOW w AS (PARTITION BY symbol ORDER BY epoch_us(event_time)))
SELECT tick_id, symbol, price, price_before, price_after,
    CASE WHEN price_before IS NULL OR price_after IS NULL THEN 'unknown'
        WHEN abs(price_after - price) - abs(price_after - price_before) > 1e-9 THEN 'reverted'
        ELSE 'persisted' END AS outcome
FROM around WHERE {sql.IS_FLAGGED}"""


def calibrated_thresholds(
    spark: SparkSession, data_dir: str, train_until: datetime = TRAIN_UNTIL
) -> DataFrame:
    """Fit per-symbol thresholds that flag about 0.5% of ticks and compare them to the fixed one."""
    return evaluation.calibrated_thresholds(load_ticks(spark, data_dir), train_until)


CALIBRATED_THRESHOLDS_SQL = f"""
WITH {sql.VALID_TICKS}, {sql.rolling_scores_cte("used")},
split AS (SELECT *, event_time < TIMESTAMP '{TRAIN_UNTIL:%F %T}' AS trains FROM rolling),
learned AS (
    SELECT symbol, count(*) FILTER (trains) AS train_count,
        list_sort(list(abs(z)) FILTER (trains)) AS sizes,
        if(train_count < 200, 3, greatest(2, sizes[(199 * train_count + 199) // 200])) AS threshold
    FROM split GROUP BY symbol)
SELECT symbol, train_count, count(*) FILTER (NOT trains) AS test_count, threshold,
    count(*) FILTER (NOT trains AND abs(z) > threshold + 1e-9) AS learned_alerts,
    count(*) FILTER (NOT trains AND {sql.IS_FLAGGED}) AS fixed_alerts
FROM split JOIN learned USING (symbol) GROUP BY symbol, train_count, threshold"""
