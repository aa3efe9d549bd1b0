"""Query plans for anomaly scoring on the `ticks` table."""

from pyspark.sql import DataFrame, SparkSession

from tickscope.detector import SCORED_COLUMNS
from tickscope.jobs import score_table
from tickscope.operators import batches, clipping, drift, scoring
from tickscope.operators.ticks import TICK_COLUMNS, is_late
from tickscope.plans import sql_parts as sql
from tickscope.plans.inputs import load_table, load_ticks
from tickscope.sources.scratch import scratch_folder


def score_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each tick against its symbol's trailing five minutes, regardless of arrival order."""
    return scoring.score_rolling(load_ticks(spark, data_dir).select(*TICK_COLUMNS))


SCORE_ROLLING_SQL = f"""
WITH {sql.VALID_TICKS}, {sql.rolling_scores_cte("used")}
SELECT tick_id, {sql.ROUNDED_SCORES} FROM rolling"""


def score_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce the live scorer's output for each tick from the recorded micro-batches."""
    ticks = load_table(spark, data_dir, "ticks").select(*TICK_COLUMNS, "batch_no")
    return batches.score_batches(ticks).select("tick_id", "batch_no", *SCORED_COLUMNS)


SCORE_BATCHES_SQL = f"""
WITH {sql.VALID_TICKS}, {sql.batch_scores_ctes("used")}
SELECT tick_id, batch_no, {sql.ROUNDED_SCORES} FROM batched"""


def batch_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce the live scorer's baseline for each symbol after each batch containing it."""
    return batches.window_stats(load_table(spark, data_dir, "ticks"))


BATCH_WINDOW_STATS_SQL = f"""
WITH {sql.VALID_TICKS}, {sql.batch_scores_ctes("used")}
SELECT symbol, batch_no, newest_time, n AS tick_count, mean AS mean_price, sd AS std_dev
FROM baselines"""


def score_prior_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each tick against earlier ticks only, so a spike cannot skew its own baseline."""
    scores = scoring.score_prior_window(load_ticks(spark, data_dir))
    return scores.select("tick_id", "symbol", "prior_count", "z_score", "is_anomaly")


SCORE_PRIOR_WINDOW_SQL = f"""
WITH {sql.VALID_TICKS},
prior_windows AS (
    SELECT *, count(*) OVER w AS n, avg(price) OVER w AS mean, stddev_pop(price) OVER w AS sd
    FROM used
    WINDOW w AS (PARTITION BY symbol ORDER BY epoch_us(event_time)
                 RANGE BETWEEN 300000000 PRECEDING AND 1 PRECEDING))
SELECT tick_id, symbol, n AS prior_count, z AS z_score, {sql.IS_FLAGGED} AS is_anomaly
FROM (SELECT *, {sql.Z_SCORE} AS z FROM prior_windows)"""


def repaired_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a repaired price for charting, forward-filling anomalies from the last unflagged tick."""
    return scoring.repair_prices(load_ticks(spark, data_dir).select(*TICK_COLUMNS))


REPAIRED_PRICES_SQL = f"""
WITH {sql.VALID_TICKS}, {sql.rolling_scores_cte("used")}
SELECT tick_id, symbol, price, event_time, {sql.IS_FLAGGED} AS is_anomaly,
    last_value(if(is_anomaly, NULL, price) IGNORE NULLS) OVER {sql.TICK_WINDOW_SPEC} AS repaired_price
FROM rolling"""


def score_robust(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each tick using the median and median absolute deviation of its five-minute bucket."""
    scores = scoring.score_robust(load_table(spark, data_dir, "ticks"))
    return scores.select(
        "tick_id", "symbol", "median_price", "mad", "robust_z", "is_anomaly"
    )


SCORE_ROBUST_SQL = f"""
WITH {sql.VALID_TICKS},
slotted AS (SELECT *, {sql.slot("event_time", 300)} AS slot FROM used),
centred AS (SELECT *, median(price) OVER (PARTITION BY symbol, slot) AS mean FROM slotted),
spread AS (
    SELECT *, median(abs(price - mean)) OVER (PARTITION BY symbol, slot) AS mad, 1.4826 * mad AS sd
    FROM centred)
SELECT tick_id, symbol, mean AS median_price, mad, z AS robust_z, {sql.IS_FLAGGED} AS is_anomaly
FROM (SELECT *, {sql.Z_SCORE} AS z FROM spread)"""


def ewma_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each tick against an exponentially weighted mean and variance."""
    scores = scoring.ewma_scores(
        load_table(spark, data_dir, "ticks").select(*TICK_COLUMNS)
    )
    return scores.select("tick_id", "symbol", "ewma_price", "z_score", "is_anomaly")


def sigma_clipped_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five-minute baselines per symbol, sigma-clipping until no outliers remain."""
    return clipping.sigma_clipped_baseline(load_table(spark, data_dir, "ticks"))


def cusum_drift_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sustained drift using cumulative sums (CUSUM) of the rolling z-scores."""
    return drift.cusum_drift_alerts(load_ticks(spark, data_dir))


def price_level_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each symbol's history into segments with a stable price level."""
    return drift.price_level_segments(load_table(spark, data_dir, "ticks"))


def merge_late_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert ticks more than ten minutes late into a score table and return the changed rows."""
    ticks = load_table(spark, data_dir, "ticks")
    table_path = scratch_folder(spark, "scores")
    score_table.write_scores(ticks.where(~is_late()), table_path)
    return score_table.merge_ticks(ticks.where(is_late()), table_path)


MERGE_LATE_TICKS_SQL = f"""
WITH {sql.ON_TIME_TICKS}, {sql.rolling_scores_cte("timely", "stored")}, {sql.rolling_scores_cte("used", "merged")}
SELECT tick_id, merged.symbol, if(stored.n IS NULL, 'insert', 'update') AS action,
    stored.z AS old_z, merged.z AS new_z, abs(merged.z) > 3 + 1e-9 AS is_anomaly
FROM merged LEFT JOIN stored USING (tick_id)
WHERE merged.n IS DISTINCT FROM stored.n"""
