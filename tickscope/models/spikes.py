"""Supervised and unsupervised models for detecting price spikes."""

import math
from datetime import datetime
from itertools import product

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickscope.detector import DEFAULT_DETECTOR, Detector
from tickscope.models.features import FEATURES, MAX_NOISE_UNITS, with_spike_features
from tickscope.operators.evaluation import outcome_counts, with_labels, with_rates
from tickscope.operators.scoring import raw_rolling_scores
from tickscope.operators.ticks import TICK_COLUMNS
from tickscope.series.folds import sum_of
from tickscope.series.ordered import Series
from tickscope.sources.scratch import materialize


def classify_spikes(
    ticks: DataFrame,
    labels: DataFrame,
    train_until: datetime,
    folder: str,
    detector: Detector = DEFAULT_DETECTOR,
) -> DataFrame:
    """Train on labelled ticks before `train_until` and predict a spike probability for every tick.

    The model is saved to `<folder>/model`. Later labels are used only for the holdout metrics in
    `<folder>/quality`, which compare the model with the fixed rule. Spikes are overrepresented in
    the labels, so the probabilities rank ticks well but are biased upward.
    """
    ticks = ticks.select(*TICK_COLUMNS)
    examples = materialize(with_labels(with_spike_features(ticks), labels))
    is_labelled = F.col("is_spike").isNotNull()
    before_cutoff = F.col("event_time") < train_until
    train_classifier(examples.where(is_labelled & before_cutoff)).save(
        f"{folder}/model"
    )
    scored = with_spike_probability(
        examples, LogisticRegressionModel.load(f"{folder}/model")
    )

    eval_ticks = ticks.where(F.col("event_time") >= train_until - detector.horizon)
    rule_scores = raw_rolling_scores(eval_ticks, detector)
    holdout = scored.where(is_labelled & ~before_cutoff).join(rule_scores, "tick_id")
    _evaluate_holdout(holdout).write.parquet(f"{folder}/quality")
    in_training = (is_labelled & before_cutoff).alias("in_training")
    return scored.select("tick_id", "symbol", in_training, "spike_probability")


def train_classifier(examples: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression to rows with `FEATURES` and `is_spike`."""
    # Add one synthetic example per class so the fit is well defined even with few or no labels.
    extreme_value = F.col("id") * math.log1p(MAX_NOISE_UNITS)
    prior = examples.sparkSession.range(2, numPartitions=1).select(
        *(extreme_value.alias(name) for name in FEATURES),
        (F.col("id") == 1).alias("is_spike"),
    )
    training = examples.select(*prior.columns).union(prior).hint("rebalance")
    return LogisticRegression(regParam=1e-3, tol=1e-5).fit(
        training.select(
            _feature_vector(), F.col("is_spike").cast("double").alias("label")
        )
    )


def with_spike_probability(
    features: DataFrame, model: LogisticRegressionModel
) -> DataFrame:
    """Add the model's `spike_probability` to rows with `FEATURES`."""
    predictions = model.transform(features.select("*", _feature_vector()))
    probability = vector_to_array(F.col("probability"))[1]
    return predictions.select(*features.columns, probability.alias("spike_probability"))


def area_under_roc(scores: DataFrame, key: str) -> DataFrame:
    """Compute the exact ROC AUC (`roc_area`) of `score` against `is_spike` for each `key`.

    The result is null unless both classes are present.
    """
    positives = F.col("spikes")
    negatives = F.col("others")
    counts = scores.groupBy(key, "score").agg(
        F.count_if("is_spike").alias("spikes"),
        F.count_if(~F.col("is_spike")).alias("others"),
    )
    ranked = Series.of(counts, [key], ["score"], sized_like=scores).running(
        "up_to", sum_of(negatives)
    )
    u_statistic = F.sum(positives * (F.col("up_to") - negatives / 2))
    pair_count = F.sum(positives).cast("double") * F.sum(negatives)
    return (
        ranked.to_frame()
        .groupBy(key)
        .agg(F.try_divide(u_statistic, pair_count).alias("roc_area"))
    )


def outlier_scores(ticks: DataFrame) -> DataFrame:
    """Compute an unsupervised outlier score for each tick, comparable across symbols.

    All features measure deviation from normal behaviour and increase together on a spike. The
    first principal component captures that shared direction, and `outlier_score` is the tick's
    projection onto it, in standard deviations.
    """
    features = materialize(
        with_spike_features(ticks).select("tick_id", "symbol", *FEATURES)
    )
    products = [F.col(a) * F.col(b) for a, b in product(FEATURES, repeat=2)]
    averages = features.agg(
        *(F.zeroifnull(F.avg(term)) for term in (*FEATURES, *products))
    ).first()
    # Round so that floating-point summation order does not affect the scores.
    means, *mean_products = np.round(averages, 6).reshape(-1, len(FEATURES))
    eigenvalues, eigenvectors = np.linalg.eigh(mean_products - np.outer(means, means))
    weights = np.abs(eigenvectors[:, -1]) / math.sqrt(max(eigenvalues[-1], 1e-6))
    terms = zip(FEATURES, means.tolist(), weights.tolist(), strict=True)
    score = sum((F.col(name) - mean) * weight for name, mean, weight in terms)
    return features.select("tick_id", "symbol", score.alias("outlier_score"))


def _feature_vector() -> Column:
    return array_to_vector(F.array(*FEATURES)).alias("features")


def _evaluate_holdout(holdout: DataFrame) -> DataFrame:
    def make_prediction(method: str, score: Column, is_flagged: Column) -> Column:
        return F.struct(
            F.lit(method).alias("method"),
            score.alias("score"),
            is_flagged.alias("is_flagged"),
        )

    probability = F.col("spike_probability")
    method_predictions = F.array(
        make_prediction("model", probability, probability > 0.5),
        make_prediction("fixed_rule", F.abs("z_score"), F.col("is_anomaly")),
    )
    predictions = materialize(holdout.select("is_spike", F.inline(method_predictions)))
    counts = outcome_counts(F.col("is_spike"), F.col("is_flagged"))
    outcomes = predictions.groupBy("method").agg(*counts)
    return with_rates(outcomes).join(area_under_roc(predictions, "method"), "method")
