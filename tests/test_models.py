"""Model quality tests, evaluated against ground truth not seen during training."""

import math
import random
from itertools import accumulate

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.builders import TICKS_SCHEMA, timestamp_at, table, parse_tick_rows
from tests.compare import assert_same_rows, run_sql
from tickscope.models.clusters import PROFILE_FEATURES, symbol_clusters
from tickscope.models.regimes import regime_aware_alerts, volatility_regimes
from tickscope.models.spikes import classify_spikes
from tickscope.plans import learning, sql_parts
from tickscope.plans.evaluation import TRAIN_UNTIL
from tickscope.plans.inputs import load_table


def roc_area(scores, is_spike):
    positives = scores[is_spike].to_numpy()[:, None]
    negatives = scores[~is_spike].to_numpy()
    return (positives > negatives).mean() + (positives == negatives).mean() / 2


@pytest.fixture(scope="module")
def labels(spark, larger_dir):
    return load_table(spark, larger_dir, "spike_labels")


@pytest.fixture(scope="module")
def classified(spark, larger_dir, labels, tmp_path_factory):
    model_dir = tmp_path_factory.mktemp("classifier")
    ticks = load_table(spark, larger_dir, "ticks")
    return classify_spikes(ticks, labels, TRAIN_UNTIL, str(model_dir)), model_dir


def test_classifier_outperforms_fixed_rule_on_holdout(spark, labels, classified):
    scores, model_dir = classified
    holdout = scores.join(labels, "tick_id").where("NOT in_training").toPandas()
    auc = roc_area(holdout["spike_probability"], holdout["is_spike"])
    assert auc >= 0.9
    assert scores.where("spike_probability BETWEEN 0 AND 1").count() == scores.count()

    reported = dict(
        spark.read.parquet(f"{model_dir}/quality")
        .select("method", "roc_area")
        .collect()
    )
    assert reported["model"] == pytest.approx(auc)
    assert reported["model"] > reported["fixed_rule"]


def test_holdout_labels_do_not_affect_scores(
    spark, larger_dir, labels, classified, tmp_path
):
    ticks = load_table(spark, larger_dir, "ticks")
    train_labels = labels.join(
        ticks.where(F.col("event_time") < TRAIN_UNTIL), "tick_id", "left_semi"
    )
    assert_same_rows(
        classify_spikes(ticks, train_labels, TRAIN_UNTIL, str(tmp_path)), classified[0]
    )


def test_unsupervised_outlier_scores_detect_spikes(spark, larger_dir, labels):
    scores = learning.unsupervised_outlier_scores(spark, larger_dir)
    labelled = scores.join(labels, "tick_id").toPandas()
    assert roc_area(labelled["outlier_score"], labelled["is_spike"]) >= 0.9


def test_outlier_scores_are_finite_and_independent_of_partitioning(
    spark, awkward_dir, request
):
    baseline = (
        learning.unsupervised_outlier_scores(spark, awkward_dir)
        .toArrow()
        .sort_by("tick_id")
    )
    request.getfixturevalue("tiny_tasks")
    repartitioned = (
        learning.unsupervised_outlier_scores(spark, awkward_dir)
        .toArrow()
        .sort_by("tick_id")
    )
    assert np.isfinite(baseline["outlier_score"]).all()
    assert baseline.to_pylist() == repartitioned.to_pylist()


def test_symbols_are_assigned_to_nearest_centroid(spark, larger_dir):
    clustered = learning.symbol_clusters(spark, larger_dir)
    profiles_sql = f"""
        WITH {sql_parts.POSITIVE_TICKS}
        SELECT symbol, ln(count(*)) AS log_ticks, avg(ln(price)) AS log_price,
            median(move) AS typical_move
        FROM (SELECT *, abs(ln(price / lag(price) OVER {sql_parts.TICK_WINDOW_SPEC})) AS move FROM positive)
        GROUP BY symbol HAVING count(*) >= 20"""
    assert_same_rows(clustered.drop("cluster"), run_sql(larger_dir, profiles_sql))

    symbols = clustered.toPandas()
    features = symbols[[*PROFILE_FEATURES]].apply(
        lambda values: (values - values.mean()) / values.std(ddof=0)
    )
    centroids = features.groupby(symbols["cluster"]).mean()
    distances = np.linalg.norm(
        features.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert [*centroids.index] == [0, 1, 2, 3]
    assert (distances.argmin(axis=1) == symbols["cluster"]).all()


def test_identical_symbols_share_one_cluster(spark):
    rows = (
        parse_tick_rows("A", "5@1..20")
        + parse_tick_rows("B", "5@1..20", 20)
        + parse_tick_rows("C", "9@1", 40)
    )
    clustered = symbol_clusters(table(spark, TICKS_SCHEMA, rows))
    assert_same_rows(clustered.select("symbol", "cluster"), [("A", 0), ("B", 0)])


def test_regimes_detect_injected_high_volatility_period(spark):
    rng = random.Random(5)
    volatilities = {
        "SPELL": [0.001] * 100 + [0.005] * 50 + [0.001] * 90,
        "STEADY": [0.02] * 240,
        "FROZEN": [0.0] * 30,
        "ONCE": [0.0],
    }
    # The high-volatility period spans an epoch week boundary, two days after `timestamp_at(0)`.
    rows = [
        (
            0,
            symbol,
            50 * math.exp(level),
            timestamp_at(60 * (2 * 1440 - 125 + minute)),
            timestamp_at(0),
            0,
        )
        for symbol, scales in volatilities.items()
        for minute, level in enumerate(
            accumulate(rng.gauss(0, scale) for scale in scales)
        )
    ]
    regimes = (
        volatility_regimes(table(spark, TICKS_SCHEMA, rows))
        .orderBy("minute_start")
        .toPandas()
    )
    assert len(regimes) == len(rows)
    assert regimes["turbulent_probability"].between(0, 1).all()

    switching = regimes[regimes["symbol"] == "SPELL"]
    assert switching["log_return"].isna().sum() == 1
    assert (switching["regime"].iloc[123:128] == "turbulent").all()
    true_volatility = pd.Series(volatilities["SPELL"], switching.index)
    assert (
        (switching["regime"] == "turbulent") == (true_volatility > 0.001)
    ).mean() > 0.95
    assert (switching["regime_volatility"] / true_volatility).between(
        0.7, 1.3
    ).mean() > 0.95
    assert (regimes.drop(switching.index)["regime"] == "calm").mean() > 0.95


def test_regime_alerts_scale_with_time_gap_and_fall_back_to_fixed_rule(spark):
    ticks = table(
        spark,
        TICKS_SCHEMA,
        parse_tick_rows("A", "10@0..10 50@11 10.1@60 10.3@61 -1@300"),
    )
    alerts = regime_aware_alerts(ticks).orderBy("tick_id").collect()
    assert [row.flagged_by for row in alerts[10:]] == [
        "neither",
        "both",
        *["neither"] * 3,
    ]
    assert [row.base_price for row in alerts[11:]] == [
        None,
        10,
        10,
        pytest.approx(10.2),
    ]
    volatility = (
        volatility_regimes(ticks).orderBy("minute_start").collect()[1].regime_volatility
    )
    assert alerts[13].regime_z == pytest.approx(0.03 / volatility)
    assert (alerts[14].regime, alerts[14].regime_z) == (None, None)

    sparse_alerts = regime_aware_alerts(
        table(spark, TICKS_SCHEMA, parse_tick_rows("A", "10@0 11@240"))
    )
    after_gap = sparse_alerts.where("tick_id = 1").first()
    assert after_gap.regime_z == pytest.approx(0.1 / after_gap.regime_volatility / 2)
