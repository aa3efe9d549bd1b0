"""Boundary tests for the anomaly rule, with hand-computed expected values."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.builders import TICKS_SCHEMA, table, parse_tick_rows
from tests.compare import assert_same_rows
from tickscope.detector import STATISTIC_COLUMNS, Detector
from tickscope.operators.batches import score_batches, window_stats
from tickscope.operators.scoring import (
    raw_rolling_scores,
    score_prior_window,
    score_rolling,
)
from tickscope.plans import scoring

# Case name -> (input ticks, last tick's live mean, standard deviation, z-score and anomaly flag).
CASES = {
    "single": ("100@0", (100.0, 0.0, 0.0, False)),
    "spike": ("100@0..9; 500@10", (136.36, 114.99, 3.16, True)),
    "same batch": ("100@0..9 500@10", (136.36, 114.99, 3.16, True)),
    "exactly three": ("100@0..8; 500@9", (140.0, 120.0, 3.0, False)),
    "drop": ("100@0..9; 20@10", (92.73, 23.0, -3.16, True)),
    "below the gate": ("100@0..18; 100.2@19", (100.01, 0.04, 0.0, False)),
    "on the gate": ("100.1@0; 100.2@1", (100.15, 0.05, 0.0, False)),
    "two spikes mask": ("100@0..9; 500@10 500@11", (166.67, 149.07, 2.24, False)),
    "on the horizon": ("10@0; 20@300", (15.0, 5.0, 1.0, False)),
    "past the horizon": ("10@0; 20@300; 30@301", (25.0, 5.0, 1.0, False)),
    "absurd price expired": ("1e200@0; 20@300; 30@301", (25.0, 5.0, 1.0, False)),
    "late, in window": ("100@1000; 102@1001; 110@900", (104.0, 4.32, 1.39, False)),
    "late, outside window": ("100@1000; 102@1001; 110@0", (101.0, 1.0, 9.0, True)),
}


@pytest.fixture(scope="module")
def ticks(spark):
    rows = []
    for name, (tick_spec, _) in CASES.items():
        rows += parse_tick_rows(name, tick_spec, first_id=len(rows))
    return table(spark, TICKS_SCHEMA, rows)


def collect_scores_by_case(scored):
    """Return each tick's statistics and anomaly flag, grouped by case in arrival order."""
    by_case = {name: [] for name in CASES}
    for row in (
        scored.orderBy("tick_id")
        .select("symbol", *STATISTIC_COLUMNS, "is_anomaly")
        .collect()
    ):
        by_case[row.symbol].append(tuple(row)[1:])
    return by_case


@pytest.fixture(scope="module")
def live(ticks):
    return collect_scores_by_case(score_batches(ticks))


@pytest.fixture(scope="module")
def rolling(ticks):
    return collect_scores_by_case(score_rolling(ticks))


@pytest.mark.parametrize("name", CASES)
def test_live_scores_match_expected(live, name):
    assert live[name][-1] == CASES[name][1]


@pytest.mark.parametrize(
    "name", [name for name in CASES if not name.startswith("late")]
)
def test_rolling_scores_match_live_for_in_order_ticks(rolling, name):
    assert rolling[name][-1] == CASES[name][1]


def test_only_live_scoring_includes_later_ticks_in_batch(live, rolling):
    assert (live["same batch"][0][2], rolling["same batch"][0][2]) == (-0.32, 0.0)
    assert (live["two spikes mask"][-2][3], rolling["two spikes mask"][-2][3]) == (
        False,
        True,
    )


def test_prior_window_flags_anomalies_with_few_ticks(spark):
    scored = score_prior_window(
        table(spark, TICKS_SCHEMA, parse_tick_rows("A", "10@0 12@1 50@2 11@2"))
    )
    assert_same_rows(
        scored.select("tick_id", "prior_count", "z_score", "is_anomaly"),
        [
            (0, 0, 0.0, False),
            (1, 1, 0.0, False),
            (2, 2, 39.0, True),
            (3, 2, 0.0, False),
        ],
    )


def test_constant_prices_have_exactly_zero_std_dev(spark):
    rows = parse_tick_rows("A", "0.1@280..299; 0.1@300..310") + parse_tick_rows(
        "B", "1.1e18@280..310", 100
    )
    ticks = table(spark, TICKS_SCHEMA, rows)
    for stats in (window_stats(ticks), raw_rolling_scores(ticks)):
        assert stats.agg(F.max("std_dev")).first()[0] == 0


def test_custom_detector_settings_are_applied(spark):
    ticks = table(spark, TICKS_SCHEMA, parse_tick_rows("A", "99@0; 1@1; 1@2; 1.03@3"))
    detector = Detector(horizon=timedelta(seconds=2), min_std=0.01, threshold=1.4)
    for scored in (score_rolling(ticks, detector), score_batches(ticks, detector)):
        assert_same_rows(
            scored.where("is_anomaly").select("tick_id", "z_score"), [(3, 1.41)]
        )


def test_default_detector_requires_eleven_ticks_to_flag():
    assert Detector().min_ticks_to_flag == 11


@pytest.mark.parametrize(
    "setting", [{"horizon": timedelta(0)}, {"min_std": -1}, {"threshold": -1}]
)
def test_detector_rejects_invalid_settings(setting):
    with pytest.raises(ValueError):
        Detector(**setting)


def test_rolling_scores_use_one_shuffle_and_no_python_udfs(spark, recorded_dir, capsys):
    scoring.score_rolling(spark, recorded_dir).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1
    assert "Arrow" not in plan and "Python" not in plan
    assert "received_at" not in plan
