"""As-of joins that avoid a per-key cross product of requests and events."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickscope.series.folds import max_of, min_of
from tickscope.series.ordered import Series


def lookup_as_of(
    requests_df: DataFrame,
    events_df: DataFrame,
    keys: Sequence[str],
    *,
    asked_at: str,
    known_at: str,
    value: Column,
    look_ahead: bool = False,
) -> DataFrame:
    """Add `found`: the maximum `value` among the key's events known at or before each request.

    With `look_ahead`, use the minimum `value` among events known at or after the request. The
    result is null if no event matches. Requests and events are unioned into one timeline, and the
    lookup is computed as a running maximum or minimum over it.
    """
    request_rows = requests_df.select(
        *keys,
        F.col(asked_at).alias("_time"),
        F.struct(*requests_df.columns).alias("_request"),
    )
    event_rows = events_df.select(
        *keys, F.col(known_at).alias("_time"), value.alias("_value")
    )
    timeline = Series.of(
        request_rows.unionByName(event_rows, allowMissingColumns=True), keys, ["_time"]
    )
    aggregator = (min_of if look_ahead else max_of)(F.col("_value"))
    return (
        timeline.running("found", aggregator, backward=look_ahead)
        .to_frame()
        .where(F.col("_request").isNotNull())
        .select("_request.*", "found")
    )
