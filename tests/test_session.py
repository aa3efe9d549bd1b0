"""Tests for temporary config overrides and concurrent actions on a shared SparkSession."""

import pytest

from tickscope.session import run_concurrently, session_settings


def test_settings_are_restored_after_exception(spark):
    overrides = {"spark.sql.shuffle.partitions": "1", "spark.tickscope.example": "on"}
    with pytest.raises(KeyError), session_settings(spark, overrides):
        assert {name: spark.conf.get(name) for name in overrides} == overrides
        raise KeyError
    assert [spark.conf.get(name, None) for name in overrides] == ["8", None]


def test_run_concurrently_raises_after_other_actions_finish(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: counts.append(spark.range(3).count())]
        )
    assert counts == [3]
