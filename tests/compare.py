"""Helpers for order-insensitive table comparison with floating-point tolerance."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a DuckDB query with each Parquet table in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        for file in Path(data_dir).glob("*.parquet"):
            connection.sql(f"CREATE VIEW {file.stem} AS FROM '{file}'")
        result = connection.sql(statement).to_arrow_table()
    utc_type = pa.timestamp("us", "UTC")
    fields = (
        f.with_type(utc_type) if pa.types.is_timestamp(f.type) else f
        for f in result.schema
    )
    return result.cast(pa.schema(fields))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | list
) -> None:
    """Assert that column names and rows match. `expected` may also be a list of tuples."""
    actual = _to_arrow(actual)
    if isinstance(expected, list):
        rows = [dict(zip(actual.column_names, row, strict=True)) for row in expected]
        expected = pa.Table.from_pylist(rows, actual.schema)
    expected = _to_arrow(expected)
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows

    actual, expected = _sort_table(actual), _sort_table(expected.cast(actual.schema))
    for name in actual.column_names:
        mismatch_indices = np.flatnonzero(~_values_match(actual[name], expected[name]))
        assert len(mismatch_indices) == 0, (
            f"{name} differs in {len(mismatch_indices)} rows, such as\n"
            f"{actual.take(mismatch_indices[:2]).to_pylist()} instead of\n"
            f"{expected.take(mismatch_indices[:2]).to_pylist()}"
        )


def _to_arrow(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return table.cast(pa.schema(field.with_nullable(True) for field in table.schema))


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort by non-float columns first so that floating-point error does not reorder rows."""
    sort_columns = sorted(
        table.column_names, key=lambda name: pa.types.is_floating(table[name].type)
    )
    return table.sort_by([(name, "ascending") for name in sort_columns])


def _values_match(actual: pa.ChunkedArray, expected: pa.ChunkedArray) -> np.ndarray:
    nulls_match = np.asarray(actual.is_null()) == np.asarray(expected.is_null())
    if pa.types.is_floating(actual.type):
        return nulls_match & np.isclose(
            actual, expected, rtol=1e-9, atol=1e-8, equal_nan=True
        )
    return nulls_match & np.asarray(
        pc.equal(actual, expected).fill_null(True), dtype=bool
    )
