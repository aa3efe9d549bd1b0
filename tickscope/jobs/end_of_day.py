"""End-of-day job that turns raw messages into a clean, publishable daily price history."""

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickscope.detector import DEFAULT_DETECTOR, Detector
from tickscope.functions.times import date_and_hour
from tickscope.operators.messages import decode_messages
from tickscope.operators.scoring import raw_rolling_scores
from tickscope.sources.manifest import Manifest
from tickscope.sources.price_csv import CSV_DIALECT
from tickscope.sources.scratch import materialize, scratch_scope

_MESSAGE_POSITION_COLUMNS = ("partition_id", "log_offset")
_TICK_COLUMNS = ["symbol", "price", "event_time"]
_TICK_STATUSES = ("duplicate", "bad", "kept")


def messages_to_history(
    messages: DataFrame, folder: str, detector: Detector = DEFAULT_DETECTOR
) -> DataFrame:
    """Validate and deduplicate messages, and return daily status counts and OHLC bars per symbol.

    Results go to a new snapshot subfolder, visible to `get_latest_snapshot` once complete.
    `messages/table=kept` holds the clean ticks. `messages/table=set_aside` holds rejected messages
    with the reason in `status`: the decoding status, 'duplicate' for all but the first of identical
    ticks, or 'bad' for a price that is non-positive or flagged by `detector`. `closes` is a price
    CSV of daily closes.

    Rerunning with the same messages and detector writes nothing.
    """
    spark = messages.sparkSession
    manifest = Manifest.of(messages.sparkSession, folder)
    digest = F.bit_xor(F.xxhash64(*_MESSAGE_POSITION_COLUMNS, F.lit(repr(detector))))
    input_count, fingerprint = messages.agg(F.count("*"), F.zeroifnull(digest)).first()
    if manifest.position() != fingerprint:
        snapshot_name = f"edition-{uuid4().hex}"
        _write_snapshot(messages, input_count, f"{folder}/{snapshot_name}", detector)
        manifest.append(fingerprint, [snapshot_name])
    return spark.read.parquet(f"{get_latest_snapshot(spark, folder)}/days")


def get_latest_snapshot(spark: SparkSession, folder: str) -> str:
    """Return the path of the latest committed snapshot."""
    manifest = Manifest.of(spark, folder)
    (entry,) = manifest.entries(manifest.record_count() - 1)
    return f"{folder}/{entry['file_name']}"


def _write_snapshot(
    messages: DataFrame, input_count: int, snapshot_path: str, detector: Detector
) -> None:
    spark = messages.sparkSession
    status = F.col("status")
    with scratch_scope(spark):
        destination = F.when(status == "kept", "kept").otherwise("set_aside")
        classified = _classify_messages(messages, detector).withColumn(
            "table", destination
        )
        classified.write.partitionBy("table").parquet(f"{snapshot_path}/messages")
    written = spark.read.schema(classified.schema).parquet(f"{snapshot_path}/messages")
    if (output_count := written.count()) != input_count:
        raise RuntimeError(
            f"read {input_count} messages, but kept or set aside {output_count}"
        )

    _summarize_by_day(written.where(status.isin(*_TICK_STATUSES))).write.parquet(
        f"{snapshot_path}/days"
    )
    daily_summary = spark.read.parquet(f"{snapshot_path}/days")
    closes = daily_summary.select(
        "trade_date", "symbol", F.col("close_price").alias("price")
    ).dropna()
    closes.orderBy("trade_date", "symbol").write.options(**CSV_DIALECT).csv(
        f"{snapshot_path}/closes"
    )


def _classify_messages(messages: DataFrame, detector: Detector) -> DataFrame:
    """Decode messages, giving valid ones a status from `_TICK_STATUSES` and a null payload."""
    is_valid = F.col("status") == "ok"
    position = F.struct(*_MESSAGE_POSITION_COLUMNS)
    decoded = decode_messages(messages.select(*_MESSAGE_POSITION_COLUMNS, "payload"))
    decoded = materialize(
        decoded.withColumn("payload", F.when(~is_valid, F.col("payload")))
    )
    # Duplicates are combined map-side; only the few anomalous or duplicated ticks are joined back.
    deduplicated = materialize(
        decoded.where(is_valid)
        .groupBy(*_TICK_COLUMNS)
        .agg(F.min(position).alias("first"), F.count("*").alias("copies"))
    )
    is_positive = F.col("price") > 0
    scored = raw_rolling_scores(deduplicated.where(is_positive), detector)
    flagged_ticks = materialize(
        scored.unionByName(deduplicated.where(~is_positive), allowMissingColumns=True)
        .where(F.col("is_anomaly") | (F.col("copies") > 1))
        .select(*_TICK_COLUMNS, "first", "is_anomaly")
    )
    status = (
        F.when(~is_valid, F.col("status"))
        .when(position != F.col("first"), "duplicate")
        .when(~is_positive | F.col("is_anomaly"), "bad")
        .otherwise("kept")
    )
    joined = decoded.join(flagged_ticks, _TICK_COLUMNS, "left")
    return joined.withColumn("status", status).select(*decoded.columns)


def _summarize_by_day(ticks: DataFrame) -> DataFrame:
    def null_if_rejected(value: Column) -> Column:
        return F.when(F.col("status") == "kept", value)

    timestamped_price = null_if_rejected(F.struct("event_time", "price"))
    price = null_if_rejected(F.col("price"))
    return ticks.groupBy(
        "symbol", date_and_hour("event_time")["date"].alias("trade_date")
    ).agg(
        *(
            F.count_if(F.col("status") == status).alias(f"{status}_count")
            for status in _TICK_STATUSES
        ),
        F.min(timestamped_price)["price"].alias("open_price"),
        F.max(price).alias("high_price"),
        F.min(price).alias("low_price"),
        F.max(timestamped_price)["price"].alias("close_price"),
    )
