"""Check that intermediate data uses the shared checkpoint directory and runs delete only their own."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from tickscope.sources.scratch import (
    MAX_LOOKUP_ROWS,
    lookup_table,
    materialize,
    scratch_scope,
    checkpoint_root,
)


def make_session_without_shared_folder(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf={}, sparkContext=context)


def get_input_paths(df):
    return [Path(uri.removeprefix("file:")).resolve() for uri in df.inputFiles()]


def test_cluster_requires_shared_checkpoint_dir():
    assert checkpoint_root(make_session_without_shared_folder("local[2]")).startswith(
        "file:"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(make_session_without_shared_folder("yarn"))


def test_scratch_scope_deletes_only_its_own_tables(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_path = get_input_paths(materialize(spark.range(3)))[0]
        assert scoped_path.exists()
        assert scoped_path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert not scoped_path.exists()
    assert unscoped_df.count() == 3


@pytest.mark.parametrize("extra_rows", [0, 1])
def test_lookup_table_is_materialized_above_broadcast_limit(spark, extra_rows):
    lookup = lookup_table(spark.range(MAX_LOOKUP_ROWS + extra_rows))
    assert lookup.count() == MAX_LOOKUP_ROWS + extra_rows
    assert bool(get_input_paths(lookup)) == bool(extra_rows)
