"""Clustering of similar symbols so that they can share detector settings."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickscope.functions.numbers import TOLERANCE
from tickscope.operators.market import with_log_returns
from tickscope.series.quantiles import medians
from tickscope.sources.scratch import cached, materialize

PROFILE_FEATURES = ("log_ticks", "log_price", "typical_move")

_MAX_ITERATIONS = 300
_MAX_SEEDS = 20


def symbol_profiles(ticks: DataFrame, min_ticks: int = 20) -> DataFrame:
    """Compute activity, price level and median absolute return for symbols with enough ticks."""
    with cached(
        with_log_returns(ticks).select("symbol", "price", "log_return")
    ) as returns:
        symbol_stats = returns.groupBy("symbol").agg(
            F.count("*").alias("ticks"), F.avg(F.log("price")).alias("log_price")
        )
        return materialize(
            symbol_stats.where(F.col("ticks") >= min_ticks)
            .join(
                medians(returns, ["symbol"], F.abs("log_return"), "typical_move"),
                "symbol",
            )
            .select(
                "symbol", F.log("ticks").alias("log_ticks"), "log_price", "typical_move"
            )
        )


def symbol_clusters(ticks: DataFrame, k: int = 4, min_ticks: int = 20) -> DataFrame:
    """Add a `cluster` from 0 to `k` - 1 to `symbol_profiles` by k-means on standardised features."""
    profiles = symbol_profiles(ticks, min_ticks)
    *feature_stats, distinct_count = profiles.agg(
        *(F.struct(F.avg(name), F.stddev_pop(name)) for name in PROFILE_FEATURES),
        F.count_distinct(*PROFILE_FEATURES),
    ).first()
    k = min(k, distinct_count)
    if k < 2:
        return profiles.withColumn("cluster", F.lit(0))

    standardised = [
        (F.col(name) - mean) / stddev if stddev > TOLERANCE * abs(mean) else F.lit(0.0)
        for name, (mean, stddev) in zip(PROFILE_FEATURES, feature_stats, strict=True)
    ]
    points = profiles.withColumn("features", array_to_vector(F.array(*standardised)))
    # K-means occasionally leaves a cluster empty or fails to converge; retry with another seed.
    for seed in range(_MAX_SEEDS):
        kmeans = KMeans(
            k=k, seed=seed, maxIter=_MAX_ITERATIONS, tol=1e-3, predictionCol="cluster"
        )
        model = kmeans.fit(points)
        if model.summary.numIter < _MAX_ITERATIONS and all(model.summary.clusterSizes):
            return model.transform(points).drop("features")
    raise RuntimeError(
        f"k-means found no {k} stable clusters from {_MAX_SEEDS} starts; try fewer"
    )
