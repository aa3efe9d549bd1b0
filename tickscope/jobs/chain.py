"""End-to-end pipeline: publish a price history, score it as a stream and generate alerts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tickscope.detector import DEFAULT_DETECTOR, Detector
from tickscope.functions.times import time_bucket_index
from tickscope.jobs.publish import publish_price_csv
from tickscope.operators.alerts import dedup_anomalies
from tickscope.operators.history import FEED_START
from tickscope.operators.scored import filter_reportable
from tickscope.sources import folders
from tickscope.sources.output_folder import read_scored
from tickscope.sources.topics import FolderTopic
from tickscope.streaming.replay import replay
from tickscope.streaming.run import POLL_INTERVAL
from tickscope.streaming.scorer import start_message_scorer


def history_to_alerts(
    spark: SparkSession,
    csv_path: str,
    work_folder: str,
    *,
    spikes: bool = True,
    detector: Detector = DEFAULT_DETECTOR,
) -> DataFrame:
    """Replay a price history as a live feed and return alerts deduplicated by symbol and minute.

    Messages and scored CSV files remain in the `topic` and `scored` subfolders of `work_folder`,
    which must not contain a previous run.
    """
    topic = FolderTopic(f"{work_folder}/topic")
    scored_folder = f"{work_folder}/scored"
    if folders.exists(spark, topic.path):
        raise FileExistsError(
            f"{work_folder} holds an earlier run, whose ticks would count twice"
        )
    publish_price_csv(spark, csv_path, topic, spikes=spikes, paced_from=FEED_START)

    # The files were all written at once, so order the replay by message timestamp.
    start_scorer = partial(
        start_message_scorer, folder=scored_folder, detector=detector
    )
    replay(
        topic.read(spark), time_bucket_index("appended_at", POLL_INTERVAL), start_scorer
    )

    alerts = dedup_anomalies(filter_reportable(read_scored(spark, scored_folder)))
    return alerts.select("symbol", "minute_start", "event_time", "price")
