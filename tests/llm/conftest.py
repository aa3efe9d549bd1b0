"""Small corpus fixtures for the text operator tests."""

from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame

from tests.llm.texts import EDGE_CASE_ROWS, make_documents_df
from tickscope.llm.bundles import FAN_OUT_SETTING
from tickscope.plans.inputs import load_table
from tickscope.session import session_settings


@pytest.fixture(params=["usual sizes", "tiny blocks and shards"])
def any_size(request, spark, monkeypatch) -> Iterator[None]:
    """Run a test with default sizes, then with tiny ones that force the large-corpus plans."""
    if request.param == "usual sizes":
        yield
        return
    for module in ("word_table", "repeats", "lm_scoring"):
        monkeypatch.setattr(f"tickscope.llm.{module}._BLOCK_BYTES", 30_000)
        monkeypatch.setattr(f"tickscope.llm.{module}._BYTES_PER_SHARD", 45_000)
    with session_settings(spark, {FAN_OUT_SETTING: "3"}):
        yield


@pytest.fixture(scope="session")
def odd_docs(spark) -> DataFrame:
    """Return `EDGE_CASE_ROWS` with extra columns that collide with operators' internal columns."""
    return make_documents_df(spark, EDGE_CASE_ROWS, clashing=True)


@pytest.fixture(scope="session")
def no_docs(spark) -> DataFrame:
    return make_documents_df(spark, [])


@pytest.fixture(scope="session")
def recorded_docs(spark, larger_dir) -> DataFrame:
    return load_table(spark, larger_dir, "documents")
