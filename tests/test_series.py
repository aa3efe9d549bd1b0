"""Series primitives return the same results whether or not a group is split across tasks."""

import random
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.awkward import TINY_TASK_ROWS
from tests.builders import table
from tests.compare import assert_same_rows
from tickscope.series.components import connected_components
from tickscope.series.folds import max_of, moments_of, sum_of
from tickscope.series.groups import (
    MAX_GROUP_ROWS_SETTING,
    find_large_groups,
    map_groups,
)
from tickscope.series.ordered import SLICE, Series
from tickscope.series.quantiles import medians
from tickscope.series.walk import stateful_scan
from tickscope.session import session_settings


@pytest.fixture(scope="module")
def rows(spark):
    """Skewed data with one large and one small key. A third of the rows share one time value."""
    rng = random.Random(1)
    values = [
        (
            n,
            "big" if n % 20 else "small",
            rng.randrange(500) if n % 3 else 250,
            rng.gauss(0, 9),
        )
        for n in range(1500)
    ]
    return table(spark, "id long, key string, time long, value double", values)


def test_small_series_are_not_sliced(rows):
    assert find_large_groups(rows, ["key"]) is None
    assert not Series.of(rows, ["key"], ["time"]).has_cuts


def test_only_tied_slice_exceeds_row_limit(rows, tiny_tasks):
    sizes = (
        Series.of(rows, ["key"], ["time"]).rows.groupBy("key", SLICE).count().collect()
    )
    oversized = [size for size in sizes if size["count"] > TINY_TASK_ROWS]
    assert len(sizes) > 10
    assert [size[SLICE] % 2 for size in oversized] == [1]


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize(
    ("backward", "strict"), [(False, False), (True, False), (True, True)]
)
def test_running_moments_match_native_window(rows, tiny_tasks, keys, backward, strict):
    value = F.when(F.col("time") > 100, F.col("value"))
    series = Series.of(rows, keys, ["time"])
    actual = series.running(
        "all", moments_of(value), backward=backward, strict=strict
    ).to_frame()
    window = Window.partitionBy(*keys).orderBy(F.desc("time") if backward else "time")
    frame = window.rangeBetween(Window.unboundedPreceding, -1 if strict else 0)
    expected = rows.withColumn("all", moments_of(value).of_rows(frame))
    assert_same_rows(actual.select("id", "all.*"), expected.select("id", "all.*"))


def test_chained_operations_match_native_window(rows, tiny_tasks):
    value = F.col("value")
    window = Window.partitionBy("key").orderBy("time", "id")
    actual = (
        Series.of(rows, ["key"], ["time", "id"])
        .previous("before", value)
        .following("after", value)
        .running("rise", max_of(value - F.col("before")))
    )
    expected = (
        rows.withColumn("before", F.lag(value).over(window))
        .withColumn("after", F.lead(value).over(window))
        .withColumn("rise", F.max(value - F.col("before")).over(window))
    )
    assert_same_rows(actual.to_frame(), expected)


def test_query_plan_stays_small_with_many_slices(rows, capsys):
    with session_settings(rows.sparkSession, {MAX_GROUP_ROWS_SETTING: "10"}):
        numbered = Series.of(rows, ["key"], ["id"]).numbered("position")
    numbered.rows.where(F.col(SLICE) > 3).select("id").explain()
    assert len(capsys.readouterr().out) < 10_000
    position = F.row_number().over(Window.partitionBy("key").orderBy("id")) - 1
    assert_same_rows(numbered.to_frame(), rows.withColumn("position", position))


def test_running_sum_of_empty_frame_is_zero(rows):
    series = Series.of(rows, [], ["id"]).running(
        "total", sum_of(F.col("id")), strict=True
    )
    assert_same_rows(
        series.to_frame().where("id < 3").select("total"), [(0,), (0,), (1,)]
    )


def test_medians_are_exact(rows, tiny_tasks):
    df = rows.withColumn("part", F.col("id") % 2)
    expected = df.groupBy("key", "part").agg(F.median("value").alias("middle"))
    assert_same_rows(medians(df, ["key", "part"], F.col("value"), "middle"), expected)


def test_stateful_scan_is_exact_when_state_depends_on_full_history(spark, tiny_tasks):
    def cumulative_sum(values, state):
        totals = sum(state) + np.cumsum(values)
        return {"total": totals}, [totals[-1]]

    values = [float(n % 7) for n in range(280)]
    df = table(spark, "id long, value double", enumerate(values))
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "16"}
    ):
        actual = stateful_scan(
            Series.of(df, [], ["id"]), "value", cumulative_sum, "total double"
        )
        assert_same_rows(actual.drop("value"), list(enumerate(accumulate(values))))


def test_map_groups_passes_complete_groups(spark):
    def count_group_rows(_, group):
        return {"size": np.bincount(group)}

    df = spark.range(900_000).select(F.floor(F.col("id") / 30_000).alias("key"))
    assert_same_rows(
        map_groups(df, ["key"], [], count_group_rows, "size long"), [(30_000,)] * 30
    )


def test_connected_components_of_long_chains(spark, tiny_tasks):
    nodes = random.Random(2).sample(range(300), 300)
    chains = [nodes[start : start + 20] for start in range(0, 300, 20)]
    edges = [pair for chain in chains for pair in zip(chain, chain[1:])] + [(7, 7)]
    expected = [
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    ]
    assert_same_rows(
        connected_components(table(spark, "a long, b long", edges)), expected
    )
