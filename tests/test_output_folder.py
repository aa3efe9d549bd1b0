"""Tests for loading, compacting and reporting on a CSV output folder. Corrupt files are synthetic."""

import os

import pytest

from tests.builders import (
    CSV_HEADER,
    TICKS_SCHEMA,
    timestamp_at,
    iso_timestamp_at,
    table,
    parse_tick_rows,
)
from tests.compare import assert_same_rows
from tickscope.detector import SCORED_COLUMNS
from tickscope.jobs.compaction import compact_output
from tickscope.jobs.dashboard import refresh_dashboard
from tickscope.operators.scoring import score_rolling
from tickscope.sources.manifest import Manifest
from tickscope.sources.output_folder import (
    append_scored,
    load_recent_output,
    read_scored,
)
from tickscope.streaming.run import Run


@pytest.fixture
def folder(tmp_path):
    path = tmp_path / "raw ticks"
    path.mkdir()
    return path


def write_file(folder, name, content, age_seconds=0):
    path = folder / name
    path.write_bytes(content if isinstance(content, bytes) else content.encode())
    os.utime(path, (timestamp_at(-age_seconds).timestamp(),) * 2)


def make_csv_text(*symbols, flag="false"):
    return "\n".join(
        [
            CSV_HEADER,
            *(f"{symbol},1,{iso_timestamp_at(-5)},1,0,0,{flag}" for symbol in symbols),
        ]
    )


def collect_symbols(df):
    return sorted(row.symbol for row in df.select("symbol").collect())


def test_skips_stale_unrecognized_and_malformed_files(spark, folder):
    write_file(folder, "plain.csv", make_csv_text("A"), 1799)
    write_file(folder, "old.csv", make_csv_text("OLD"), 1800)
    write_file(
        folder,
        "other.csv",
        f"timestamp,symbol,price\r\n{iso_timestamp_at(55)}, B,NaN\r\nnever,C,1\r\n",
    )
    write_file(folder, "wide.csv", make_csv_text("WIDE", "WIDER,"))
    write_file(folder, "upper.CSV", make_csv_text("UPPER"))
    write_file(folder, "empty.csv", "")
    write_file(folder, "binary.csv", b"\xff\xfe")
    assert_same_rows(
        load_recent_output(spark, str(folder), timestamp_at(0)),
        [
            ("A", 1, timestamp_at(-5), 1, 0, 0, False, 0),
            (" B", None, timestamp_at(55), None, None, None, False, 1),
        ],
    )


def test_max_files_selects_latest_files_including_empty_ones(spark, folder):
    write_file(folder, "z.csv", "", 1)
    for name, age in [("y", 2), ("b", 3), ("a", 3), ("c", 9)]:
        write_file(folder, f"{name}.csv", make_csv_text(name), age)
    assert collect_symbols(
        load_recent_output(spark, str(folder), timestamp_at(0), max_files=3)
    ) == ["a", "y"]


@pytest.mark.parametrize("name", ["", "missing"])
def test_empty_or_missing_folder_returns_empty_dataframe(spark, folder, name):
    recent = load_recent_output(spark, str(folder / name))
    assert (recent.columns, recent.count()) == ([*SCORED_COLUMNS, "minutes_elapsed"], 0)
    all_scored = read_scored(spark, str(folder / name))
    assert (all_scored.columns, all_scored.count()) == ([*SCORED_COLUMNS], 0)


def test_only_dashboard_reads_uncommitted_files(spark, folder, tmp_path):
    scored = score_rolling(table(spark, TICKS_SCHEMA, parse_tick_rows("A", "1@0")))
    scored.write.parquet(f"{tmp_path}/input")
    stream = spark.readStream.schema(scored.schema).parquet(f"{tmp_path}/input")
    csv_stream = stream.select(*SCORED_COLUMNS).toDF(*CSV_HEADER.split(","))
    options = {"path": str(folder), "header": "true"}
    Run(f"{tmp_path}/checkpoint", None).write(
        csv_stream, "csv", options
    ).awaitTermination()
    (folder / "left-over.csv").write_text(make_csv_text("B"))

    assert collect_symbols(load_recent_output(spark, str(folder))) == ["A", "B"]
    assert collect_symbols(read_scored(spark, str(folder))) == ["A"]
    assert collect_symbols(compact_output(spark, str(folder), f"{tmp_path}/table")) == [
        "A"
    ]


def test_repeated_compaction_does_not_duplicate_or_drop_rows(spark, folder, tmp_path):
    write_file(folder, "a.csv", make_csv_text("A", "A"))
    write_file(folder, "b.csv", make_csv_text("B"))
    compact_output(spark, str(folder), f"{tmp_path}/table")

    second_folder = tmp_path / "later"
    second_folder.mkdir()
    write_file(second_folder, "b.csv", make_csv_text("B"))
    write_file(second_folder, "c.csv", make_csv_text("C"))
    assert collect_symbols(
        compact_output(spark, str(second_folder), f"{tmp_path}/table")
    ) == ["A", "A", "B", "C"]
    assert len(list(tmp_path.glob("table/date=2025-03-03/hour=23/*.parquet"))) == 1


def test_refresh_overwrites_all_reports(spark, folder, tmp_path):
    def refresh():
        return refresh_dashboard(
            spark, str(folder), f"{tmp_path}/reports", as_of=timestamp_at(0)
        )

    assert_same_rows(refresh(), [(0, 0, 0.0, 0)])
    write_file(folder, "a.csv", make_csv_text("K", "K", "L", flag="true"))
    assert_same_rows(refresh(), [(3, 2, 1.0, 2)])
    expected = {
        "alert": ["K"],
        "watchlist_changes": ["K"],
        "price_trends": ["K", "K"],
        "top_symbols": ["K", "L"],
        "anomaly_feed": ["K", "L"],
    }
    for name, expected_symbols in expected.items():
        assert (
            collect_symbols(spark.read.parquet(f"{tmp_path}/reports/{name}"))
            == expected_symbols
        )


def test_reads_hidden_files_and_reordered_headers(spark, folder, tmp_path):
    write_file(folder, "_b.csv", make_csv_text("B"))
    write_file(
        folder, ".c%41.csv", f"timestamp,price,symbol\n{iso_timestamp_at(0)},1,C"
    )
    assert collect_symbols(read_scored(spark, str(folder))) == ["B", "C"]
    assert collect_symbols(load_recent_output(spark, str(folder), timestamp_at(0))) == [
        "B",
        "C",
    ]
    assert collect_symbols(compact_output(spark, str(folder), f"{tmp_path}/table")) == [
        "B",
        "C",
    ]


def test_compaction_is_incremental_and_commits_are_immutable(spark, folder, tmp_path):
    def commit_and_compact(symbol, position):
        scored = score_rolling(
            table(spark, TICKS_SCHEMA, parse_tick_rows(symbol, "1@0"))
        )
        append_scored(scored, str(folder), position)
        return collect_symbols(compact_output(spark, str(folder), f"{tmp_path}/table"))

    assert commit_and_compact("A", 0) == commit_and_compact("AGAIN", 0) == ["A"]
    next(folder.glob("*.csv")).write_text(make_csv_text("CHANGED"))
    assert commit_and_compact("B", 2) == ["A", "B"]
    with pytest.raises(FileExistsError):
        commit_and_compact("FOREIGN", 0)


def test_refresh_reads_only_recent_manifest_records(spark, folder):
    manifest = Manifest.of(spark, str(folder))
    for index in range(37):
        epoch_micros = int(timestamp_at(600 * (index - 36)).timestamp()) * 10**6
        entry = {
            "file_name": f"{index}.csv",
            "modified_at": epoch_micros,
            "is_committed": True,
        }
        manifest.write_file(entry["file_name"], make_csv_text(f"S{index}").encode())
        manifest.write_record(index, index, epoch_micros, [entry])
        assert manifest.record_count() == index + 1
    for old_record in sorted(folder.glob("_commits/*.json"))[:18]:
        old_record.write_text("unreadable")
    assert collect_symbols(load_recent_output(spark, str(folder), timestamp_at(0))) == [
        "S34",
        "S35",
        "S36",
    ]
