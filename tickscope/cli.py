"""Detect and report anomalies in price ticks.

A TOPIC is kafka://host:port/name or a folder. Times are ISO-8601, in UTC unless they name a zone.
"""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tickscope.detector import DEFAULT_DETECTOR, Detector
from tickscope.jobs.backfill import backfill
from tickscope.jobs.chain import history_to_alerts
from tickscope.jobs.compaction import compact_output
from tickscope.jobs.dashboard import refresh_dashboard
from tickscope.jobs.end_of_day import messages_to_history
from tickscope.jobs.publish import publish_price_csv
from tickscope.operators.scored import DEFAULT_WINDOW
from tickscope.plans.catalog import all_queries
from tickscope.session import build_session
from tickscope.sources.scratch import scratch_folder
from tickscope.sources.topics import open_topic
from tickscope.streaming.ledger import Ledger
from tickscope.streaming.monitoring import (
    read_archive,
    start_archive,
    start_debug_stream,
)
from tickscope.streaming.run import POLL_INTERVAL, Run
from tickscope.streaming.scorer import LatenessLimit, start_message_scorer
from tickscope.streaming.tables import BatchLog

Command = Callable[[SparkSession, Namespace], None]


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tickscope").setLevel(logging.INFO)
    settings = dict(setting.split("=", 1) for setting in args.conf)
    args.command(
        SparkSession.getActiveSession() or build_session(args.master, settings), args
    )


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Send a price CSV to a topic as tick messages."""
    publish_price_csv(
        spark,
        args.csv,
        open_topic(args.topic),
        shard_index=args.shard_index,
        shard_total=args.shard_total,
        spikes=args.spikes,
    )


def _score(spark: SparkSession, args: Namespace) -> None:
    """Score a topic's ticks as they arrive, and append them to a CSV folder."""
    start_message_scorer(
        open_topic(args.topic).read_stream(spark),
        Run(args.checkpoint, args.trigger),
        args.folder,
        anomaly_folder=args.anomaly_folder,
        detector=_detector(args),
        lateness=LatenessLimit(BatchLog(args.drop_late)) if args.drop_late else None,
        ledger=Ledger(BatchLog(args.ledger)) if args.ledger else None,
    ).awaitTermination()


def _tap(spark: SparkSession, args: Namespace) -> None:
    """Print every new payload of a topic, unparsed."""
    run = Run(scratch_folder(spark, "tap"), args.trigger)
    start_debug_stream(
        open_topic(args.topic).read_new(spark, run.checkpoint), run
    ).awaitTermination()


def _archive(spark: SparkSession, args: Namespace) -> None:
    """Copy a topic's raw messages into a durable archive."""
    messages = open_topic(args.topic).read_stream(spark)
    start_archive(
        messages, Run(args.checkpoint, args.trigger), args.archive
    ).awaitTermination()


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Rebuild hours of the score table from archived messages."""
    messages = read_archive(spark, args.archive)
    backfill(
        messages, args.table, args.quarantine, args.start, args.end, _detector(args)
    )


def _end_of_day(spark: SparkSession, args: Namespace) -> None:
    """Turn archived messages into clean ticks and a price CSV of daily closes."""
    days = messages_to_history(
        read_archive(spark, args.archive), args.folder, _detector(args)
    )
    _deliver(days, args.output)


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Add the scorer's committed CSV files to one typed table."""
    compact_output(spark, args.folder, args.table)


def _dashboard(spark: SparkSession, args: Namespace) -> None:
    """Write every dashboard report from the scorer's newest files."""
    watchlists = spark.read.parquet(args.watchlists) if args.watchlists else None
    refresh_dashboard(
        spark,
        args.folder,
        args.reports,
        as_of=args.as_of,
        minutes=args.minutes,
        watchlists=watchlists,
    ).show()


def _chain(spark: SparkSession, args: Namespace) -> None:
    """Publish a price CSV, score it as a stream and derive the alerts."""
    alerts = history_to_alerts(
        spark, args.csv, args.work_folder, spikes=args.spikes, detector=_detector(args)
    )
    _deliver(alerts, args.output)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query on a data folder."""
    _deliver(all_queries()[args.name].run(spark, args.data_dir), args.output)


def build_parser() -> ArgumentParser:
    """The parser for all commands."""
    parser = ArgumentParser(prog="tickscope", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit names one")
    parser.add_argument("--conf", action="append", default=[], metavar="SETTING=VALUE")
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Command, paths: str, *options: ArgumentParser) -> ArgumentParser:
        name = command.__name__[1:].replace("_", "-")
        summary = command.__doc__
        subparser = commands.add_parser(
            name, help=summary, description=summary, parents=options
        )
        subparser.set_defaults(command=command)
        for path in paths.split():
            subparser.add_argument(path, metavar=path.upper())
        return subparser

    detector, trigger, spikes, output = (
        ArgumentParser(add_help=False) for _ in range(4)
    )
    detector.add_argument("--horizon", type=_seconds, metavar="SECONDS")
    detector.add_argument("--min-std", type=float)
    detector.add_argument("--threshold", type=float)
    detector.set_defaults(**vars(DEFAULT_DETECTOR))
    trigger.add_argument(
        "--trigger", type=_seconds, default=POLL_INTERVAL, metavar="SECONDS"
    )
    trigger.add_argument(
        "--once",
        dest="trigger",
        action="store_const",
        help="stop when no input is left",
    )
    spikes.add_argument("--no-spikes", dest="spikes", action="store_false")
    output.add_argument(
        "--output", help="new Parquet folder for the result; else a preview"
    )

    publish = add(_publish, "csv topic", spikes)
    publish.add_argument(
        "--shard-index", type=int, help="from 1; by default all shards"
    )
    publish.add_argument("--shard-total", type=int, default=1)

    score = add(_score, "topic folder checkpoint", trigger, detector)
    score.add_argument("--anomaly-folder", help="also append flagged ticks here")
    score.add_argument(
        "--drop-late", metavar="TABLE", help="drop stale ticks and count them here"
    )
    score.add_argument("--ledger", metavar="TABLE", help="account for every batch here")

    add(_tap, "topic", trigger)
    add(_archive, "topic archive checkpoint", trigger)

    rebuild = add(_backfill, "archive table quarantine", detector)
    rebuild.add_argument("--start", type=_instant, help="first hour to rebuild")
    rebuild.add_argument("--end", type=_instant, help="first hour not to rebuild")

    add(_end_of_day, "archive folder", detector, output)
    add(_compact, "folder table")

    dashboard = add(_dashboard, "folder reports")
    dashboard.add_argument("--as-of", type=_instant, help="by default the present")
    dashboard.add_argument(
        "--minutes", type=int, default=DEFAULT_WINDOW, help="time window"
    )
    dashboard.add_argument("--watchlists", help="Parquet table of viewers' settings")

    add(_chain, "csv work_folder", spikes, detector, output)

    query = add(_query, "", output)
    query.add_argument(
        "name", choices=sorted(all_queries()), metavar="NAME", help="%(choices)s"
    )
    query.add_argument("data_dir", metavar="DATA_DIR")
    return parser


def _detector(args: Namespace) -> Detector:
    return Detector(args.horizon, args.min_std, args.threshold)


def _deliver(result: DataFrame, output: str | None) -> None:
    if output is None:
        result.show(truncate=False)
    else:
        result.write.parquet(output)


def _seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _instant(text: str) -> datetime:
    time = datetime.fromisoformat(text)
    return time if time.tzinfo else time.replace(tzinfo=UTC)
