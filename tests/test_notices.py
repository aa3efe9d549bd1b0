"""Tests for watchlist alert fan-out across many watchlists."""

from functools import partial

from tests.builders import WATCHLISTS_SCHEMA, timestamp_at, table
from tests.compare import assert_same_rows
from tests.test_streaming import MicroBatchFeeder
from tests.test_task_sizes import get_stage_task_counts
from tickscope.series.groups import ROWS_PER_TASK_SETTING
from tickscope.session import session_settings
from tickscope.streaming import dashboard


def test_alert_comparison_task_count_scales_with_alert_count(spark, tmp_path):
    watchlists = table(
        spark, WATCHLISTS_SCHEMA, [(n, ["A"], 1, None) for n in range(100)]
    )
    alerts_path = f"{tmp_path}/notices"
    job = partial(
        dashboard.start_watchlist_alerts, watchlists=watchlists, table=alerts_path
    )
    feeder = MicroBatchFeeder(
        spark, tmp_path, job, "symbol string, event_time timestamp, is_anomaly boolean"
    )
    with session_settings(spark, {ROWS_PER_TASK_SETTING: "100"}):
        feeder.deliver(
            [("A", timestamp_at(second), True) for second in range(30, 600, 60)]
        )
        query = feeder.deliver(
            [("A", timestamp_at(second), True) for second in (5, *range(100, 600, 60))]
        )
    job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup(str(query.runId))
    # 1,000 candidate alerts are compared with 1,000 already sent, at 100 rows per task.
    assert max(get_stage_task_counts(spark, job_ids)) >= 20
    first_per_minute = [
        (timestamp_at(second - second % 60), timestamp_at(second))
        for second in (5, *range(90, 600, 60))
    ]
    assert_same_rows(
        dashboard.read_watchlist_alerts(spark, alerts_path),
        [
            (n, "A", *alert_times)
            for n in range(100)
            for alert_times in first_per_minute
        ],
    )
