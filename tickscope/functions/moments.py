"""Mergeable count, mean and variance aggregates for prices.

Moments are a struct of `n`, `mean` and the population `variance`; the last two are null for an
empty set. They are only merged (Chan, Golub and LeVeque, 1979), never subtracted: removing an
extreme outlier from a sum of squares would leave more rounding error than real variance.
"""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

_MOMENTS_TYPE = "struct<n: bigint, mean: double, variance: double>"

# Relative tolerance below which a difference between means is treated as summation error.
_SUMMATION_TOLERANCE = 1e-13


def make_moments_struct(n: Column, mean: Column, variance: Column) -> Column:
    """Build a moments struct from a count, mean and variance."""
    # The cast pins field nullability. If the optimiser can change it, it may treat one column as
    # two distinct columns and prune fields that are still in use.
    return F.struct(n, mean, variance).cast(_MOMENTS_TYPE)


def pool(left: Column, right: Column) -> Column:
    """Merge the moments of two disjoint sets. Either side may be empty or null."""
    left_mean = left["mean"]
    right_mean = right["mean"]
    n = left["n"] + right["n"]
    right_weight = F.try_divide(right["n"], n)
    left_weight = F.try_divide(left["n"], n)
    delta = right_mean - left_mean
    delta = F.when(
        F.abs(delta) > F.abs(left_mean) * _SUMMATION_TOLERANCE, delta
    ).otherwise(0.0)
    within_variance = left["variance"] * left_weight + right["variance"] * right_weight
    merged = make_moments_struct(
        n,
        left_mean + delta * right_weight,
        within_variance + delta * left_weight * delta * right_weight,
    )
    return (
        F.when(left_mean.isNull(), right)
        .when(right_mean.isNull(), left)
        .otherwise(merged)
    )


def merge_moments_array(moments: Column) -> Column:
    """Merge an array of moments into a single struct."""
    return F.aggregate(moments, F.lit(None).cast(_MOMENTS_TYPE), pool)


def pool_over(part: Column, frame: WindowSpec) -> Column:
    """Merge moments over a window frame, which must start at the first row of its partition."""
    # Centre the sums on the first set's mean. That set is in every frame, limiting cancellation.
    reference = F.first(part["mean"], ignorenulls=True).over(frame)
    delta = part["mean"] - F.coalesce(reference, part["mean"])
    n = F.sum(part["n"]).over(frame)
    mean_delta = F.try_divide(F.sum(part["n"] * delta).over(frame), n)
    mean_square = F.try_divide(
        F.sum(part["n"] * (part["variance"] + delta * delta)).over(frame), n
    )
    return make_moments_struct(
        F.coalesce(n, F.lit(0)),
        reference + mean_delta,
        F.abs(mean_square - mean_delta * mean_delta),
    )
