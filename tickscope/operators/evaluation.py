"""Evaluate and tune the detector.

`labels` is a table of `tick_id` and `is_spike`, with at most one label per tick.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickscope.detector import DEFAULT_DETECTOR, Detector
from tickscope.functions.numbers import exceeds
from tickscope.functions.times import MICROSECOND, MINUTE, SECOND, to_micros, shift
from tickscope.operators.batches import raw_batch_scores
from tickscope.operators.history import with_simulated_event_time
from tickscope.operators.scoring import baseline_columns, raw_rolling_scores
from tickscope.operators.ticks import TICK_COLUMNS, TICK_ORDER, filter_valid_ticks
from tickscope.series.asof import lookup_as_of
from tickscope.series.folds import moments_of, sum_of
from tickscope.series.groups import repartitioned_join, required_task_count
from tickscope.series.quantiles import order_statistic
from tickscope.series.trailing import SPAN, with_trailing_aggregates
from tickscope.sources.scratch import cached, lookup_table, materialize

# Approximate number of labels in a hash table that use as much memory as one sorted tick.
_VERDICTS_PER_ROW = 4


def with_labels(ticks: DataFrame, labels: DataFrame) -> DataFrame:
    """Add `is_spike`, which is null for unlabelled ticks."""
    # Grouping tells Spark the join key is unique, so queries that use no labels skip the join.
    unique_labels = labels.groupBy("tick_id").agg(
        F.bool_or("is_spike").alias("is_spike")
    )
    label_count = labels.count()
    if required_task_count(ticks.sparkSession, label_count // _VERDICTS_PER_ROW) <= 1:
        return ticks.join(F.broadcast(unique_labels), "tick_id", "left")
    # Materialize to avoid repeating the shuffle on every downstream pass.
    return materialize(
        repartitioned_join(
            ticks, unique_labels, ["tick_id"], "left", ticks.count() + label_count
        )
    )


def outcome_counts(is_spike: Column, is_flagged: Column) -> list[Column]:
    """Return aggregate expressions that count a detector's `hits`, `misses` and `false_alarms`."""
    return [
        F.count_if(is_spike & is_flagged).alias("hits"),
        F.count_if(is_spike & ~is_flagged).alias("misses"),
        F.count_if(~is_spike & is_flagged).alias("false_alarms"),
    ]


def with_rates(outcomes: DataFrame) -> DataFrame:
    """Add `precision_rate` and `recall_rate` to outcome counts, null where undefined."""
    hits = F.col("hits")
    return outcomes.withColumns(
        {
            "precision_rate": F.try_divide(hits, hits + F.col("false_alarms")),
            "recall_rate": F.try_divide(hits, hits + F.col("misses")),
        }
    )


def backtest_injected_spikes(
    spiked: DataFrame, detector: Detector = DEFAULT_DETECTOR
) -> DataFrame:
    """Replay the output of `inject_spikes` as a feed and count detection outcomes per symbol."""
    outcomes = outcome_counts(F.col("is_injected"), F.col("is_anomaly"))
    # Caching blocks column pruning, so select first to avoid sorting and caching free-text columns.
    simulated = with_simulated_event_time(spiked).select(
        "symbol", "price", "event_time", "is_injected"
    )
    with cached(simulated) as ticks:
        by_symbol = raw_rolling_scores(ticks, detector).groupBy("symbol")
        return materialize(by_symbol.agg(F.count("*").alias("tick_count"), *outcomes))


def detector_sweep(
    ticks: DataFrame,
    labels: DataFrame,
    horizons_seconds: Sequence[int] = (60, 300, 900),
    min_stds: Sequence[float] = (0.01, 0.05),
    thresholds: Sequence[float] = (2.0, 2.5, 3.0, 4.0),
) -> DataFrame:
    """Evaluate every combination in the parameter grid against the labelled ticks.

    Only the horizon affects a tick's window, so the other parameters share one aggregation.
    """
    windows = with_trailing_aggregates(
        with_labels(filter_valid_ticks(ticks).select(*TICK_COLUMNS), labels),
        ["symbol"],
        "event_time",
        [seconds * SECOND for seconds in horizons_seconds],
        {"_moments": (moments_of, F.col("price"))},
    )
    baselines = windows.withColumns(baseline_columns(F.col("_moments"))).withColumn(
        "horizon_seconds", (F.col(SPAN) / to_micros(SECOND)).cast("int")
    )

    def build_trial(min_std: float, threshold: float) -> Column:
        detector = Detector(min_std=min_std, threshold=threshold)
        z_score = detector.z_score(
            F.col("price"), F.col("average_price"), F.col("std_dev")
        )
        return F.struct(
            F.lit(float(min_std)).alias("min_std"),
            F.lit(float(threshold)).alias("threshold"),
            *outcome_counts(F.col("is_spike"), detector.flags(z_score)),
        )

    trials = F.array(
        *(build_trial(*params) for params in product(min_stds, thresholds))
    )
    # An unlabelled row per horizon keeps every combination in the result, even without labels.
    horizons = F.explode(F.lit([*horizons_seconds])).alias("horizon_seconds")
    placeholders = ticks.sparkSession.range(1, numPartitions=1).select(horizons)
    return with_rates(
        baselines.where(F.col("is_spike").isNotNull())
        .unionByName(placeholders, allowMissingColumns=True)
        .groupBy("horizon_seconds")
        .agg(trials.alias("trials"))
        .select("horizon_seconds", F.inline("trials"))
    )


def missed_spike_reasons(
    ticks: DataFrame, labels: DataFrame, detector: Detector = DEFAULT_DETECTOR
) -> DataFrame:
    """Return the false negatives, each with the first `reason` that applies.

    - 'few_ticks': the window has too few ticks for any to be flagged.
    - 'low_volatility': the standard deviation does not exceed the detector's `min_std`.
    - 'masked': another labelled spike inflated the window's standard deviation.
    - 'too_small': none of the above.
    """
    is_spike = F.col("is_spike")
    reason = (
        F.when(F.col("window_count") < detector.min_ticks_to_flag, "few_ticks")
        .when(~exceeds(F.col("std_dev"), detector.min_std), "low_volatility")
        .when(F.col("_spikes") > 1, "masked")
        .otherwise("too_small")
    )
    spikes_in_window = {"_spikes": (sum_of, is_spike.cast("int"))}
    labelled = with_labels(ticks.select(*TICK_COLUMNS), labels.where(is_spike))
    return (
        raw_rolling_scores(labelled, detector, also=spikes_in_window)
        .where(is_spike & ~F.col("is_anomaly"))
        .select("tick_id", "symbol", "window_count", "z_score", reason.alias("reason"))
    )


def batch_rolling_disagreement(
    ticks: DataFrame, detector: Detector = DEFAULT_DETECTOR
) -> DataFrame:
    """Return the ticks flagged by live (`batch`) or historical (`rolling`) scoring but not both."""
    flagged_by_rolling = F.col("is_anomaly")
    batch_scores = raw_batch_scores(ticks.select(*TICK_COLUMNS, "batch_no"), detector)
    with cached(
        batch_scores.select(*TICK_COLUMNS, F.col("z_score").alias("batch_z"))
    ) as batch_scores:
        return materialize(
            raw_rolling_scores(batch_scores, detector)
            .where(flagged_by_rolling != detector.flags(F.col("batch_z")))
            .select(
                "tick_id",
                "symbol",
                F.col("z_score").alias("rolling_z"),
                "batch_z",
                F.when(flagged_by_rolling, "rolling")
                .otherwise("batch")
                .alias("flagged_by"),
            )
            .hint("rebalance")
        )


def anomaly_aftermath(
    ticks: DataFrame,
    detector: Detector = DEFAULT_DETECTOR,
    lookahead: timedelta = MINUTE,
) -> DataFrame:
    """Classify each flagged tick as 'reverted' or 'persisted' by the price `lookahead` later.

    The price has reverted if it is closer to the preceding price than to the flagged one. The
    outcome is 'unknown' if there is no earlier price, or no later price within `lookahead`.
    """
    ticks = filter_valid_ticks(ticks).select(*TICK_COLUMNS)
    flagged = (
        raw_rolling_scores(ticks, detector).where("is_anomaly").select(*TICK_COLUMNS)
    )
    lookup_times = F.array(
        shift("event_time", -MICROSECOND), shift("event_time", lookahead)
    )
    as_of_prices = lookup_as_of(
        materialize(flagged.hint("rebalance")).withColumn(
            "_moment", F.explode(lookup_times)
        ),
        ticks,
        ["symbol"],
        asked_at="_moment",
        known_at="event_time",
        value=F.struct(*TICK_ORDER, "price"),
    )
    time = F.col("event_time")
    matched = F.col("found")
    before = F.col("price_before")
    after = F.col("price_after")
    outcome = (
        F.when(before.isNull() | after.isNull(), "unknown")
        .when(exceeds(F.abs(after - F.col("price")), F.abs(after - before)), "reverted")
        .otherwise("persisted")
    )
    return (
        as_of_prices.groupBy("tick_id", "symbol", "price")
        .agg(
            F.max(F.when(matched["event_time"] < time, matched["price"])).alias(
                "price_before"
            ),
            F.max(F.when(matched["event_time"] > time, matched["price"])).alias(
                "price_after"
            ),
        )
        .withColumn("outcome", outcome)
    )


def calibrated_thresholds(
    ticks: DataFrame,
    train_until: datetime,
    detector: Detector = DEFAULT_DETECTOR,
    ticks_per_alert: int = 200,
    min_threshold: float = 2.0,
) -> DataFrame:
    """Calibrate a threshold per symbol on ticks before `train_until` and evaluate it on the rest.

    The threshold targets an alert rate of 1 / `ticks_per_alert`. Symbols with fewer than
    `ticks_per_alert` training ticks fall back to the detector's threshold.
    """
    is_training = F.col("is_training")
    abs_z = F.col("size")
    quantile = F.greatest("quantile", F.lit(float(min_threshold)))
    scores = raw_rolling_scores(ticks, detector).select(
        "symbol",
        (F.col("event_time") < train_until).alias("is_training"),
        F.abs("z_score").alias("size"),
    )
    with cached(scores):
        training = scores.where(is_training)
        quantiles = order_statistic(
            training,
            ["symbol"],
            abs_z,
            lambda n: n - F.floor(n / ticks_per_alert),
            "quantile",
        )
        counts = materialize(
            scores.join(lookup_table(quantiles), "symbol", "left")
            .groupBy("symbol", quantile.alias("quantile"))
            .agg(
                F.count_if(is_training).alias("train_count"),
                F.count_if(~is_training).alias("test_count"),
                F.count_if(~is_training & exceeds(abs_z, quantile)).alias(
                    "quantile_alerts"
                ),
                F.count_if(~is_training & detector.flags(abs_z)).alias("fixed_alerts"),
            )
        )

    def calibrated_or_default(col_name: str, default: Column) -> Column:
        return F.when(
            F.col("train_count") >= ticks_per_alert, F.col(col_name)
        ).otherwise(default)

    return counts.select(
        "symbol",
        "train_count",
        "test_count",
        calibrated_or_default("quantile", F.lit(detector.threshold)).alias("threshold"),
        calibrated_or_default("quantile_alerts", F.col("fixed_alerts")).alias(
            "learned_alerts"
        ),
        "fixed_alerts",
    )
