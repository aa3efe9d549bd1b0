"""End-to-end tests that run the CLI commands in the order an operator would."""

from datetime import timedelta

import pytest

from tests.compare import assert_same_rows
from tickscope.cli import build_parser, main


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands "@name" to a path under `tmp_path`."""
    (tmp_path / "prices.csv").write_text("symbol,price\n" + "K,60\nEA,120\n" * 460)
    return lambda command: main(
        [arg.replace("@", f"{tmp_path}/") for arg in command.split()]
    )


def test_pipeline_from_price_csv_to_reports_and_archive(spark, run, tmp_path):
    run("publish @prices.csv @topic")
    run("score @topic @scored @scoring --once --anomaly-folder @flagged")
    run("dashboard @scored @reports")
    headline_df = spark.read.parquet(f"{tmp_path}/reports/headline")
    assert_same_rows(headline_df.drop("avg_price"), [(920, 2, 1)])

    run("compact @flagged @compacted")
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/compacted").select("price"), [(300.0,)]
    )

    run("archive @topic @archive @archiving --once")
    run("backfill @archive @scores @rejects")
    rescored_df = spark.read.parquet(f"{tmp_path}/scores")
    assert_same_rows(
        rescored_df.groupBy("is_anomaly").count(), [(True, 1), (False, 919)]
    )

    run("end-of-day @archive @history --output @days")
    assert spark.read.parquet(f"{tmp_path}/days").count() == 2


def test_score_writes_flat_directory_and_ledger(spark, run, tmp_path):
    run("publish @prices.csv @topic --no-spikes")
    run("score @topic @scored @scoring --once --ledger @ledger")
    scored_df = spark.read.csv(f"{tmp_path}/scored/*.csv", header=True)
    assert_same_rows(scored_df.groupBy("is_anomaly").count(), [("false", 920)])
    ledger_df = spark.read.parquet(f"{tmp_path}/ledger")
    assert_same_rows(ledger_df.groupBy().sum("committed_count"), [(920,)])


def test_chain_alerts_on_injected_spike_and_rejects_reused_work_dir(
    spark, run, tmp_path
):
    run("chain @prices.csv @work --output @alerts")
    alerts_df = spark.read.parquet(f"{tmp_path}/alerts")
    assert_same_rows(alerts_df.select("symbol", "price"), [("K", 300.0)])
    with pytest.raises(FileExistsError):
        run("chain @prices.csv @work")


def test_query_prints_preview(spark, recorded_dir, capsys):
    main(["query", "headline_kpis", recorded_dir])
    assert "active_stocks" in capsys.readouterr().out


def test_score_default_trigger_and_horizon():
    args = build_parser().parse_args(["score", "topic", "folder", "checkpoint"])
    assert (args.trigger, args.horizon) == (timedelta(seconds=2), timedelta(minutes=5))
