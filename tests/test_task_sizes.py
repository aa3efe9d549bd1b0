"""Task count, not task size, grows with row count, regardless of the session's partition count."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.builders import TICKS_SCHEMA, timestamp_at, table
from tests.compare import assert_same_rows, run_sql
from tests.test_large_series import counted_jobs
from tickscope.models import regimes
from tickscope.operators import evaluation, scoring
from tickscope.operators.ticks import tick_series
from tickscope.plans.catalog import all_queries
from tickscope.plans.inputs import load_table
from tickscope.series.folds import max_of
from tickscope.series.groups import ROWS_PER_TASK_SETTING
from tickscope.session import session_settings

# Query name -> (table it sorts, number of sort stages).
SORTS = {
    "missed_spike_reasons": ("ticks", 1),
    "anomaly_aftermath": ("ticks", 2),
    "batch_rolling_disagreement": ("ticks", 2),
    "cusum_drift_alerts": ("ticks", 2),
    "repaired_prices": ("ticks", 2),
    "score_prior_window": ("ticks", 1),
    "score_rolling": ("ticks", 1),
    "regime_aware_alerts": ("ticks", 1),
    "backtest_injected_spikes": ("price_history", 1),
}


def get_stage_task_counts(spark, job_ids):
    """Return the task count of each stage that ran in the given jobs."""
    tracker = spark.sparkContext.statusTracker()
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    stage_infos = filter(None, map(tracker.getStageInfo, stage_ids))
    return [
        stage.numTasks
        for stage in stage_infos
        if stage.numCompletedTasks or stage.numActiveTasks
    ]


@pytest.mark.parametrize("name", SORTS)
def test_sort_task_count_scales_with_row_count(spark, awkward_dir, name):
    query, (source_table, num_sort_stages) = all_queries()[name], SORTS[name]
    rows_per_task = load_table(spark, awkward_dir, source_table).count() // 24
    with session_settings(
        spark, {ROWS_PER_TASK_SETTING: str(rows_per_task)}
    ), counted_jobs(spark) as job_ids:
        result = query.run(spark, awkward_dir).toArrow()
    expected = (
        run_sql(awkward_dir, query.sql) if query.sql else query.run(spark, awkward_dir)
    )
    assert_same_rows(result, expected)
    assert (
        sum(num_tasks >= 16 for num_tasks in get_stage_task_counts(spark, job_ids))
        >= num_sort_stages
    )


def make_steady_ticks(spark, num_symbols, num_seconds):
    """Build a DataFrame with one tick per second for each symbol."""
    rows = [
        (
            n,
            f"S{n % num_symbols}",
            100.0 + n % 7,
            timestamp_at(n // num_symbols),
            timestamp_at(n // num_symbols),
            0,
        )
        for n in range(num_symbols * num_seconds)
    ]
    return table(spark, TICKS_SCHEMA, rows)


def test_large_label_join_is_parallelized(spark):
    ticks = make_steady_ticks(spark, 20, 100)
    labels = ticks.where("tick_id < 1000").selectExpr(
        "tick_id", "tick_id < 300 AS is_spike"
    )
    with session_settings(spark, {ROWS_PER_TASK_SETTING: "100"}), counted_jobs(
        spark
    ) as job_ids:
        labelled = (
            evaluation.with_labels(ticks, labels)
            .select("tick_id", "is_spike")
            .toArrow()
        )
    assert_same_rows(
        labelled, [(n, n < 300 if n < 1000 else None) for n in range(2000)]
    )
    assert max(get_stage_task_counts(spark, job_ids)) >= 30


def test_struct_aggregate_sort_across_slices_is_parallelized(spark, tiny_tasks):
    ticks = make_steady_ticks(spark, 1, 2000)
    latest = max_of(F.when(F.col("tick_id") % 500 == 0, F.struct("tick_id", "price")))
    with session_settings(spark, {ROWS_PER_TASK_SETTING: "100"}), counted_jobs(
        spark
    ) as job_ids:
        df = tick_series(ticks).running("latest", latest).to_frame()
        actual = df.select("tick_id", F.col("latest.tick_id").alias("latest")).toArrow()
    assert_same_rows(actual, [(n, n - n % 500) for n in range(2000)])
    # One stage for the windows, and one to propagate partial aggregates between slices.
    assert (
        sum(num_tasks >= 20 for num_tasks in get_stage_task_counts(spark, job_ids)) >= 2
    )


def test_partition_count_accounts_for_window_row_replication(spark):
    with session_settings(spark, {ROWS_PER_TASK_SETTING: "200"}):
        scores = scoring.score_prior_window(make_steady_ticks(spark, 400, 5))
    assert_same_rows(
        scores.select("tick_id", "prior_count"), [(n, n // 400) for n in range(2000)]
    )
    assert scores.rdd.getNumPartitions() >= 20


def test_large_time_bucket_is_split_across_tasks(spark):
    ticks = make_steady_ticks(spark, 1, 3000)
    with session_settings(spark, {ROWS_PER_TASK_SETTING: "1000"}):
        scores = (
            scoring.score_rolling(ticks)
            .withColumn("task", F.spark_partition_id())
            .toArrow()
        )
    assert_same_rows(scores.drop_columns("task"), scoring.score_rolling(ticks))
    assert scores["task"].to_pandas().value_counts().max() <= 1000


def test_window_assignment_from_single_file_is_parallelized(spark, tmp_path):
    ticks = make_steady_ticks(spark, 500, 4)
    pq.write_table(ticks.toArrow(), tmp_path / "ticks.parquet", row_group_size=50)
    with session_settings(spark, {ROWS_PER_TASK_SETTING: "100"}), counted_jobs(
        spark
    ) as job_ids:
        scores = all_queries()["score_rolling"].run(spark, str(tmp_path)).toArrow()
    assert_same_rows(
        scores, scoring.score_rolling(ticks.drop("received_at", "batch_no"))
    )
    # Stages: count rows per time bucket, shuffle the rows, and evaluate the windows.
    assert (
        sum(num_tasks >= 10 for num_tasks in get_stage_task_counts(spark, job_ids)) >= 3
    )


def test_sharding_of_skewed_time_buckets_is_parallelized(spark):
    ticks = make_steady_ticks(spark, 1, 2000)
    with session_settings(spark, {ROWS_PER_TASK_SETTING: "100"}):
        scores_df = scoring.score_rolling(ticks)
    with counted_jobs(spark) as job_ids:
        scores = scores_df.toArrow()
    assert_same_rows(scores, scoring.score_rolling(ticks))
    # Stages: shard the materialized rows and evaluate the windows.
    assert (
        sum(num_tasks >= 10 for num_tasks in get_stage_task_counts(spark, job_ids)) >= 2
    )


def test_median_and_regime_joins_are_parallelized(spark):
    ticks = make_steady_ticks(spark, 500, 4).withColumn(
        "event_time", F.timestamp_seconds(F.floor(F.col("tick_id") / 500) * 60)
    )
    with session_settings(spark, {ROWS_PER_TASK_SETTING: "100"}), counted_jobs(
        spark
    ) as job_ids:
        alerts = regimes.regime_aware_alerts(ticks)
    assert_same_rows(alerts, regimes.regime_aware_alerts(ticks))
    # Stages: medians, model fitting, three joins, base prices and trailing windows.
    assert (
        sum(num_tasks >= 20 for num_tasks in get_stage_task_counts(spark, job_ids)) >= 7
    )


def test_regime_join_splits_skewed_minute_across_tasks(spark):
    is_hot_key = F.col("tick_id") % 2 == 0
    ticks = make_steady_ticks(spark, 100, 40).withColumn(
        "symbol", F.when(is_hot_key, "BUSY").otherwise(F.col("symbol"))
    )
    with session_settings(spark, {ROWS_PER_TASK_SETTING: "500"}):
        alerts = regimes.regime_aware_alerts(ticks)
    assert_same_rows(alerts, regimes.regime_aware_alerts(ticks))
    # Each join task writes one file, and the skewed minute has 2,000 ticks.
    rows_per_file = alerts.groupBy(F.input_file_name()).count()
    assert rows_per_file.agg(F.max("count")).first()[0] <= 1000


def test_minute_aggregation_and_model_fitting_are_parallelized(spark):
    ticks = make_steady_ticks(spark, 2000, 1)
    with session_settings(spark, {ROWS_PER_TASK_SETTING: "100"}), counted_jobs(
        spark
    ) as job_ids:
        minute_regimes = regimes.volatility_regimes(ticks).toArrow()
    assert_same_rows(minute_regimes, regimes.volatility_regimes(ticks))
    # Stages: counts, medians and model fitting.
    assert (
        sum(num_tasks >= 20 for num_tasks in get_stage_task_counts(spark, job_ids)) >= 3
    )


def test_backtest_prunes_unused_text_columns_before_sorting(spark):
    rows = [(n, "A", 500.0 if n == 20 else 100.0, n == 20) for n in range(30)]
    spiked_df = table(
        spark, "seq long, symbol string, price double, is_injected boolean", rows
    )
    spiked_df = spiked_df.repartition(2).withColumn(
        "remark", F.raise_error("read").cast("string")
    )
    assert_same_rows(
        evaluation.backtest_injected_spikes(spiked_df), [("A", 30, 1, 0, 0)]
    )
