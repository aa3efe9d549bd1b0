"""Features for detecting bad prints, derived only from prices and timestamps."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickscope.operators.scoring import score_robust
from tickscope.operators.ticks import filter_valid_ticks
from tickscope.series.folds import max_of, min_of
from tickscope.series.ordered import Series

FEATURES = ("off_level", "jump_in", "jump_out", "isolation", "reversal")

# Minimum noise as a fraction of the price, so that a constant price still has a nonzero scale.
_NOISE_FLOOR = 1e-4
# Distances are clipped at this many noise units, since larger moves carry no additional signal.
MAX_NOISE_UNITS = 1e3


def with_spike_features(ticks: DataFrame) -> DataFrame:
    """Return valid ticks with `FEATURES`: log-scaled distances in units of local price noise.

    `off_level` is the distance from the median of the tick's time bucket; `jump_in` and `jump_out`
    are the distances from the previous and next prices. `isolation` is the median of these three,
    and `reversal` is the part of the move that immediately reverted. Neighbours must be strictly
    earlier or later, so a redelivered spike is not masked by its own duplicate.
    """
    ticks = filter_valid_ticks(ticks)
    quote = F.struct("_instant", "price")
    timestamped = ticks.withColumn("_instant", F.unix_micros("event_time"))
    neighbours = (
        Series.of(timestamped, ["symbol"], ["_instant"])
        .running("_before", max_of(quote), strict=True)
        .running("_after", min_of(quote), strict=True, backward=True)
        .to_frame()
    )
    price = F.col("price")
    median_price = F.col("median_price")
    prev_diff, next_diff = (
        price - F.coalesce(f"{side}.price", median_price)
        for side in ("_before", "_after")
    )
    off_level = F.abs(price - median_price)
    min_jump = F.least(F.abs(prev_diff), F.abs(next_diff))
    max_jump = F.greatest(F.abs(prev_diff), F.abs(next_diff))
    distances = {
        "off_level": off_level,
        "jump_in": F.abs(prev_diff),
        "jump_out": F.abs(next_diff),
        "isolation": F.greatest(min_jump, F.least(max_jump, off_level)),
        "reversal": F.when(prev_diff * next_diff > 0, min_jump).otherwise(0.0),
    }
    noise = F.col("mad") + _NOISE_FLOOR * F.greatest(F.abs(median_price), F.abs(price))

    def scale_distance(distance: Column) -> Column:
        return F.log1p(
            F.least(F.zeroifnull(F.try_divide(distance, noise)), F.lit(MAX_NOISE_UNITS))
        )

    return score_robust(neighbours).select(
        *ticks.columns,
        *(scale_distance(distances[name]).alias(name) for name in FEATURES),
    )
