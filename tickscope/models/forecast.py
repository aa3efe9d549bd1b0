"""A per-symbol AR(1) model of minute returns, fitted and evaluated in a single aggregation."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickscope.functions.times import MINUTE, to_micros, time_bucket_index
from tickscope.operators.correlation import slot_returns
from tickscope.operators.ticks import last_price, filter_positive_ticks

# Below this variance of the predictor, a slope would be fitted to rounding noise.
_MIN_VARIANCE = 1e-12


def next_return_forecast(
    ticks: DataFrame, train_until: datetime, min_examples: int = 20
) -> DataFrame:
    """Regress each minute's log return on the previous one, training on data before `train_until`.

    `test_rmse` is the model's error on the remaining minutes, and `naive_rmse` is the error of a
    no-change baseline. Symbols with fewer than `min_examples` training examples are dropped.
    """
    closes = (
        filter_positive_ticks(ticks)
        .groupBy("symbol", time_bucket_index("event_time", MINUTE).alias("slot"))
        .agg(last_price().alias("price"))
    )
    # Each symbol has at most one row per minute here, regardless of its tick volume.
    symbol_window = Window.partitionBy("symbol").orderBy("slot")
    is_consecutive = F.lag("slot").over(symbol_window) == F.col("slot") - 1
    examples = slot_returns(closes).select(
        "symbol",
        F.when(is_consecutive, F.lag("log_return").over(symbol_window)).alias("x"),
        F.col("log_return").alias("y"),
        (F.timestamp_micros(F.col("slot") * to_micros(MINUTE)) < train_until).alias(
            "is_training"
        ),
    )
    train_x, train_y = (F.when(F.col("is_training"), F.col(name)) for name in "xy")
    test_x, test_y = (F.when(~F.col("is_training"), F.col(name)) for name in "xy")
    slope = F.regr_slope(train_y, train_x)
    intercept = F.regr_intercept(train_y, train_x)
    bias = F.avg(test_y) - intercept - slope * F.avg(test_x)
    explained_variance = 2 * slope * F.covar_pop(
        test_x, test_y
    ) - slope**2 * F.var_pop(test_x)
    residual_variance = F.var_pop(test_y) - explained_variance
    return (
        examples.dropna()
        .groupBy("symbol")
        .agg(
            F.count(train_x).alias("train_count"),
            F.count(test_x).alias("test_count"),
            slope.alias("slope"),
            intercept.alias("intercept"),
            F.sqrt(F.abs(residual_variance) + bias**2).alias("test_rmse"),
            F.sqrt(F.avg(test_y**2)).alias("naive_rmse"),
            F.var_pop(train_x).alias("x_variance"),
        )
        .where(
            (F.col("train_count") >= min_examples)
            & (F.col("x_variance") > _MIN_VARIANCE)
        )
        .drop("x_variance")
    )
