"""Query plan tests for parsing the scorer's CSV output."""

from tests.builders import FILES_SCHEMA, timestamp_at, iso_timestamp_at, table
from tests.compare import assert_same_rows
from tickscope.operators.output_files import CSV_HEADER, parse_output_files


def test_header_lookup_runs_once_per_column(spark, tmp_path, capsys):
    csv_text = f'timestamp,price,symbol\n{iso_timestamp_at(0)},1.5,"A,B"\n{iso_timestamp_at(1)},1d\n'
    table(
        spark, FILES_SCHEMA, [("a.csv", timestamp_at(0), True, csv_text)]
    ).write.parquet(f"{tmp_path}/files")
    parsed = parse_output_files(spark.read.parquet(f"{tmp_path}/files"))
    parsed.explain()
    assert capsys.readouterr().out.count("array_position") == len(CSV_HEADER)
    assert_same_rows(
        parsed.select("symbol", "price", "event_time", "std_dev"),
        [("A,B", 1.5, timestamp_at(0), None), (None, None, timestamp_at(1), None)],
    )
