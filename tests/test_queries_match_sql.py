"""Check that every catalog query with reference SQL matches the DuckDB result."""

import pytest

from tests.compare import assert_same_rows, run_sql
from tickscope.plans import streams
from tickscope.plans.catalog import all_queries
from tickscope.session import session_settings
from tickscope.streaming.replay import MIN_INCREMENTS_SETTING

QUERIES = {name: query for name, query in all_queries().items() if query.sql}
STREAMING_QUERY_NAMES = [name for name in QUERIES if hasattr(streams, name)]
BATCH_QUERY_NAMES = [name for name in QUERIES if name not in STREAMING_QUERY_NAMES]


def assert_query_matches_sql(spark, data_dir, name):
    query = QUERIES[name]
    assert_same_rows(query.run(spark, data_dir), run_sql(data_dir, query.sql))


@pytest.mark.parametrize("name", BATCH_QUERY_NAMES)
def test_batch_query_on_recorded_data(spark, recorded_dir, name):
    assert_query_matches_sql(spark, recorded_dir, name)


@pytest.mark.parametrize("name", BATCH_QUERY_NAMES)
def test_batch_query_on_edge_cases_with_large_groups_split(
    spark, awkward_dir, tiny_tasks, name
):
    assert_query_matches_sql(spark, awkward_dir, name)


@pytest.mark.parametrize("name", STREAMING_QUERY_NAMES)
def test_streaming_query_on_edge_cases_across_restarts(spark, awkward_dir, name):
    with session_settings(spark, {MIN_INCREMENTS_SETTING: "3"}):
        assert_query_matches_sql(spark, awkward_dir, name)


@pytest.mark.parametrize("name", QUERIES)
def test_reference_sql_returns_rows_on_edge_cases(awkward_dir, name):
    assert run_sql(awkward_dir, QUERIES[name].sql).num_rows > 0
