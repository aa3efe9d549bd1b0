"""Z-score anomaly detection shared by all scorers, audits and backtests."""

import math
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickscope.functions.numbers import exceeds, round_half_away

STATISTIC_COLUMNS = ("average_price", "std_dev", "z_score")
SCORED_COLUMNS = ("symbol", "price", "event_time", *STATISTIC_COLUMNS, "is_anomaly")


@dataclass(frozen=True)
class Detector:
    """Flags prices more than `threshold` standard deviations from their symbol's baseline.

    `horizon` is the baseline's lookback window. The z-score is 0 when the standard deviation is at
    most `min_std`; otherwise a one-cent move on a nearly flat price would be flagged.
    """

    horizon: timedelta = timedelta(minutes=5)
    min_std: float = 0.05
    threshold: float = 3.0

    def __post_init__(self) -> None:
        if self.horizon <= timedelta(0):
            raise ValueError(f"horizon must be positive, got {self.horizon}")
        if self.min_std < 0 or self.threshold < 0:
            raise ValueError("min_std and threshold must not be negative")

    @property
    def min_ticks_to_flag(self) -> int:
        """The minimum window size needed to flag a tick within it, since |z| <= sqrt(n - 1)."""
        return math.floor(self.threshold**2) + 2

    def z_score(self, price: Column, centre: Column, scale: Column) -> Column:
        """Return `(price - centre) / scale`, or 0 if `scale` is null or at most `min_std`."""
        z_score = F.when(
            exceeds(scale, self.min_std), (price - centre) / scale
        ).otherwise(0.0)
        return F.nanvl(z_score, F.lit(0.0))

    def flags(self, z_score: Column) -> Column:
        """Return whether the absolute z-score exceeds the anomaly threshold."""
        return exceeds(F.abs(z_score), self.threshold)

    def score(self, df: DataFrame) -> DataFrame:
        """Add `z_score` and `is_anomaly`, computed from `price`, `average_price` and `std_dev`."""
        z_score = self.z_score(F.col("price"), F.col("average_price"), F.col("std_dev"))
        return df.withColumn("z_score", z_score).withColumn(
            "is_anomaly", self.flags(F.col("z_score"))
        )


DEFAULT_DETECTOR = Detector()


def round_statistics(scored: DataFrame) -> DataFrame:
    """Round the statistic columns for output. `is_anomaly` still reflects the unrounded values."""
    return scored.withColumns(
        {name: round_half_away(F.col(name)) for name in STATISTIC_COLUMNS}
    )
