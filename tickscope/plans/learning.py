"""Query plans for the models trained on `ticks` and `spike_labels`."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tickscope.models import clusters, forecast, regimes, spikes
from tickscope.plans import sql_parts as sql
from tickscope.plans.evaluation import TRAIN_UNTIL
from tickscope.plans.inputs import load_table, load_ticks
from tickscope.sources.scratch import scratch_folder


def spike_classifier(
    spark: SparkSession, data_dir: str, train_until: datetime = TRAIN_UNTIL
) -> DataFrame:
    """Predict each tick's spike probability, training on the labels before `train_until`."""
    return spikes.classify_spikes(
        load_table(spark, data_dir, "ticks"),
        load_table(spark, data_dir, "spike_labels"),
        train_until,
        scratch_folder(spark, "classifier"),
    )


def unsupervised_outlier_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an unsupervised outlier score for each tick."""
    return spikes.outlier_scores(load_table(spark, data_dir, "ticks"))


def next_return_forecast(
    spark: SparkSession, data_dir: str, train_until: datetime = TRAIN_UNTIL
) -> DataFrame:
    """Fit a next-minute return model per symbol and evaluate it against a zero-return baseline."""
    return forecast.next_return_forecast(
        load_table(spark, data_dir, "ticks"), train_until
    )


NEXT_RETURN_FORECAST_SQL = f"""
WITH {sql.POSITIVE_TICKS},
closes AS (
    SELECT symbol, {sql.slot("event_time", 60)} AS slot, {sql.LAST_PRICE} AS price
    FROM positive GROUP BY ALL),
examples AS (
    SELECT a.symbol, ln(b.price / a.price) AS x, ln(c.price / b.price) AS y,
        c.slot < TIMESTAMP '{TRAIN_UNTIL:%F %T}' AS trains
    FROM closes a
    JOIN closes b ON b.symbol = a.symbol AND b.slot = a.slot + INTERVAL 1 MINUTE
    JOIN closes c ON c.symbol = a.symbol AND c.slot = a.slot + INTERVAL 2 MINUTES),
lines AS (
    SELECT symbol, count(*) AS train_count, regr_slope(y, x) AS slope,
        regr_intercept(y, x) AS intercept
    FROM examples WHERE trains GROUP BY symbol HAVING train_count >= 20 AND var_pop(x) > 1e-12)
SELECT symbol, train_count, count(y) AS test_count, slope, intercept,
    sqrt(avg((y - intercept - slope * x) ^ 2)) AS test_rmse, sqrt(avg(y ^ 2)) AS naive_rmse
FROM lines LEFT JOIN (FROM examples WHERE NOT trains) USING (symbol)
GROUP BY symbol, train_count, slope, intercept"""


def symbol_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols into four clusters by activity, price level and volatility."""
    return clusters.symbol_clusters(load_table(spark, data_dir, "ticks"))


def volatility_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each symbol's minutes as calm or turbulent using a hidden Markov model."""
    return regimes.volatility_regimes(load_ticks(spark, data_dir))


def regime_aware_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each tick against both its symbol's regime volatility and the fixed anomaly rule."""
    return regimes.regime_aware_alerts(load_ticks(spark, data_dir))
