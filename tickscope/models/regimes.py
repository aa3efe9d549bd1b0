"""Calm and turbulent volatility regimes from a two-state hidden Markov model of minute returns.

One model is fitted per symbol over all its minutes, so group size is bounded by the time range
regardless of tick volume. Returns are zero-mean Gaussian with one variance per state, fitted by
expectation maximisation until the parameters converge.
"""

import logging

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickscope.detector import DEFAULT_DETECTOR, Detector
from tickscope.functions.times import MINUTE, elapsed, to_micros, slot_start
from tickscope.operators.scoring import raw_rolling_scores
from tickscope.operators.ticks import (
    TICK_COLUMNS,
    filter_positive_ticks,
    filter_valid_ticks,
)
from tickscope.series.groups import (
    Columns,
    map_groups,
    sized_shuffle_partitions,
    spread,
    repartitioned_join,
    required_task_count,
)
from tickscope.series.quantiles import medians
from tickscope.sources.scratch import materialize
from tickscope.sources.splits import materialize_with_row_splits

log = logging.getLogger(__name__)

_MINUTE_KEYS = ["symbol", "minute_start"]

# Priors as pseudo-observations: states last about 20 minutes, and their variances lie well below
# and well above the symbol's typical variance. They dominate only where data is scarce.
_PRIOR_TRANSITIONS = np.array([[19.0, 1.0], [1.0, 19.0]])[..., None]
_PRIOR_VARIANCES = np.array([[0.5], [4.0]])
_PRIOR_WEIGHT = 2.0
_INITIAL_STATE_PROBS = np.array([[0.8], [0.2]])

# Returns are clipped at this multiple of the typical one, so a bad print cannot form its own state.
_MAX_RETURN = 5.0
# A symbol is labelled calm throughout unless the ratio of its state variances exceeds this.
_MIN_VARIANCE_RATIO = 2.0
# A fit has converged once no parameter changes by more than this fraction in an iteration.
_CONVERGENCE_TOLERANCE = 1e-4


def volatility_regimes(ticks: DataFrame) -> DataFrame:
    """Label each minute in which a symbol has ticks as 'calm' or 'turbulent'.

    `log_return` is the log change in median price since the previous minute with ticks.
    `regime_volatility` is the standard deviation of one-minute returns in the minute's `regime`,
    and can be used to scale an alert threshold.
    """
    prices = _minute_prices(ticks, ticks.count())
    return _label_regimes(prices, prices.count())


def regime_aware_alerts(
    ticks: DataFrame, detector: Detector = DEFAULT_DETECTOR
) -> DataFrame:
    """Score each valid tick against both its regime's volatility and the fixed rule.

    `regime_z` is the tick's return from `base_price`, the median of the symbol's latest earlier
    minute, divided by the standard deviation expected over that gap. Where it is undefined, the
    alert falls back to the fixed rule. Alert counts per regime are logged for both rules.
    """
    ticks = filter_valid_ticks(ticks).select(*TICK_COLUMNS, _minute_start())
    symbol_window = Window.partitionBy("symbol").orderBy("minute_start")
    quote = F.when(F.col("price").isNotNull(), F.struct("minute_start", "price"))
    base_quote = F.last(quote, True).over(
        symbol_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_unpriced = F.col("price") <= 0
    unpriced = ticks.where(is_unpriced).select(*_MINUTE_KEYS).distinct()
    tick_count, unpriced_count = ticks.agg(
        F.count("*"), F.count_if(is_unpriced)
    ).first()
    prices = _minute_prices(ticks, tick_count)
    minute_count = prices.count() + unpriced_count
    regimes = _label_regimes(prices, minute_count)
    labelled = repartitioned_join(
        prices, regimes, _MINUTE_KEYS, "inner", 2 * minute_count
    )
    all_minutes = repartitioned_join(
        labelled, unpriced, _MINUTE_KEYS, "full", minute_count
    )
    minutes = materialize_with_row_splits(
        spread(all_minutes, ["symbol"], minute_count).select(
            *_MINUTE_KEYS,
            "regime",
            "regime_volatility",
            base_quote["price"].alias("base_price"),
            elapsed(base_quote["minute_start"], "minute_start", MINUTE).alias("gap"),
        )
    )
    price_return = F.col("price") / F.col("base_price") - 1
    regime_z = F.try_divide(price_return, F.col("regime_volatility") * F.sqrt("gap"))
    fixed_alert = F.col("is_anomaly")
    regime_alert = F.coalesce(detector.flags(regime_z), fixed_alert)
    flagged_by = F.when(regime_alert & fixed_alert, "both").when(regime_alert, "regime")
    scores = raw_rolling_scores(ticks, detector)
    # The minutes table can be small enough on disk to be broadcast, yet still large in memory.
    is_small = required_task_count(ticks.sparkSession, tick_count + minute_count) <= 1
    scored_ticks = scores.join(
        minutes if is_small else minutes.hint("merge"), _MINUTE_KEYS
    ).select(
        *TICK_COLUMNS,
        "regime",
        "regime_volatility",
        "base_price",
        regime_z.alias("regime_z"),
        regime_alert.alias("regime_alert"),
        fixed_alert.alias("fixed_alert"),
        flagged_by.when(fixed_alert, "fixed").otherwise("neither").alias("flagged_by"),
    )
    with sized_shuffle_partitions(ticks.sparkSession, tick_count + minute_count):
        alerts = materialize(scored_ticks)
    for counts in alerts_per_regime(alerts).collect():
        log.info(
            "regime %s: %d ticks, %d alerts by regime, %d by the fixed rule", *counts
        )
    return alerts


def alerts_per_regime(alerts: DataFrame) -> DataFrame:
    """Count ticks and each rule's alerts per regime in the output of `regime_aware_alerts`."""
    return alerts.groupBy("regime").agg(
        F.count("*").alias("tick_count"),
        F.count_if("regime_alert").alias("regime_alerts"),
        F.count_if("fixed_alert").alias("fixed_alerts"),
    )


def _minute_start() -> Column:
    return slot_start("event_time", MINUTE).alias("minute_start")


def _minute_prices(ticks: DataFrame, tick_count: int) -> DataFrame:
    """Materialize the median positive price per symbol and minute."""
    minutes = filter_positive_ticks(ticks).select("symbol", "price", _minute_start())
    # `medians` counts its groups first, and there can be nearly as many minutes as ticks.
    with sized_shuffle_partitions(ticks.sparkSession, tick_count):
        prices = medians(minutes, _MINUTE_KEYS, F.col("price"), "price")
    return materialize_with_row_splits(prices)


def _label_regimes(prices: DataFrame, row_count: int) -> DataFrame:
    return map_groups(
        prices,
        ["symbol"],
        ["minute_start"],
        _label_minutes,
        "symbol string, minute_start timestamp, log_return double, regime string, "
        "turbulent_probability double, regime_volatility double",
        row_count,
    )


def _label_minutes(minutes: pa.Table, group: np.ndarray) -> Columns:
    is_first = np.diff(group, prepend=-1) != 0
    log_return = np.diff(np.log(minutes["price"].to_numpy()), prepend=np.nan)
    gap = np.diff(
        minutes["minute_start"].cast(pa.int64()).to_numpy(), prepend=0
    ) / to_micros(MINUTE)
    abs_return = np.abs(log_return) / np.sqrt(np.where(is_first, np.nan, gap))
    scale = (
        pd.Series(abs_return)
        .where(abs_return > 0)
        .groupby(group)
        .quantile(0.68)
        .to_numpy()
    )
    squared_returns = (
        np.nan_to_num(np.minimum(abs_return / scale[group], _MAX_RETURN)) ** 2
    )

    state_probs, variances = _fit_hmm(squared_returns, group, is_first)
    turbulent_state = variances.argmax(axis=0)[group]
    has_two_regimes = (
        variances.max(axis=0) > _MIN_VARIANCE_RATIO * variances.min(axis=0)
    ) & (scale > 0)
    probability = np.choose(turbulent_state, state_probs) * has_two_regimes[group]
    is_turbulent = probability > 0.5
    variance = variances[
        np.where(is_turbulent, turbulent_state, 1 - turbulent_state), group
    ]
    return {
        "symbol": minutes["symbol"],
        "minute_start": minutes["minute_start"],
        "log_return": pa.array(log_return, mask=is_first),
        "regime": np.where(is_turbulent, "turbulent", "calm"),
        "turbulent_probability": probability,
        "regime_volatility": np.sqrt(variance) * np.nan_to_num(scale)[group],
    }


def _fit_hmm(
    squared_returns: np.ndarray, group: np.ndarray, is_first: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit state probabilities per minute and state variances per group, with states on axis 0.

    A group stops updating once it has converged, so its fit is independent of the other groups.
    """
    is_active = np.ones(is_first.sum(), dtype=bool)
    state_probs = np.empty((2, len(squared_returns)))
    variances = np.repeat(_PRIOR_VARIANCES, len(is_active), axis=-1)
    counts = np.repeat(_PRIOR_TRANSITIONS, len(is_active), axis=-1)
    while is_active.any():
        row_mask = is_active[group]
        old_params = (variances[:, is_active], counts[..., is_active])
        state_probs[:, row_mask], *new_params = _em_step(
            squared_returns[row_mask], is_first[row_mask], *old_params
        )
        variances[:, is_active], counts[..., is_active] = new_params
        ratios = np.vstack(
            [new_params[0] / old_params[0], *(new_params[1] / old_params[1])]
        )
        is_active[is_active] = np.abs(ratios - 1).max(axis=0) > _CONVERGENCE_TOLERANCE
    return state_probs, variances


def _em_step(
    squared_returns: np.ndarray,
    is_first: np.ndarray,
    variances: np.ndarray,
    counts: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run one EM iteration and return state probabilities, variances and transition counts."""
    starts = np.flatnonzero(is_first)
    group = np.cumsum(is_first) - 1
    max_group_size = np.bincount(group).max()
    variance = variances[:, group]
    neg_log_likelihood = (squared_returns / variance + np.log(variance)) / 2
    likelihood = np.exp(neg_log_likelihood.min(axis=0) - neg_log_likelihood)
    transitions = (counts / counts.sum(axis=1, keepdims=True))[..., group]
    # A group's first step does not depend on the previous state, which keeps groups independent.
    steps = np.where(is_first, _INITIAL_STATE_PROBS, transitions * likelihood)

    forward = _running_products(steps, max_group_size).sum(axis=0)
    backward = _running_products(steps.swapaxes(0, 1)[..., ::-1], max_group_size).sum(
        axis=0
    )[:, ::-1]
    pair_probs = (
        np.roll(forward, 1, axis=1)[:, None] * steps * np.roll(backward, -1, axis=1)
    )
    pair_probs /= pair_probs.sum(axis=(0, 1))
    state_probs = pair_probs.sum(axis=0)

    responsibilities = state_probs * ~is_first
    counts = _PRIOR_TRANSITIONS + np.add.reduceat(
        pair_probs * ~is_first, starts, axis=-1
    )
    weight = _PRIOR_WEIGHT + np.add.reduceat(responsibilities, starts, axis=-1)
    sum_squares = _PRIOR_WEIGHT * _PRIOR_VARIANCES + np.add.reduceat(
        responsibilities * squared_returns, starts, -1
    )
    return state_probs, sum_squares / weight, counts


def _running_products(matrices: np.ndarray, min_span: int) -> np.ndarray:
    """Return scaled running products over at least `min_span` 2x2 matrices along the last axis.

    A prefix scan that doubles the span takes a few array operations instead of one per minute.
    """
    products, span = matrices.copy(), 1
    while span < min_span:
        earlier = products[..., :-span]
        later = products[..., span:]
        combined = earlier[:, :1] * later[0] + earlier[:, 1:] * later[1]
        products[..., span:] = combined / combined.sum(axis=(0, 1))
        span *= 2
    return products
