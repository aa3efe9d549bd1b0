"""Registry of predefined queries, keyed by name."""

import inspect
from collections.abc import Callable
from dataclasses import dataclass
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from tickscope.plans import (
    evaluation,
    feed,
    history,
    learning,
    market,
    output_files,
    reports,
    scoring,
    streams,
    watchlists,
)

_MODULES = (
    scoring,
    evaluation,
    streams,
    reports,
    watchlists,
    output_files,
    feed,
    history,
    market,
    learning,
)


@dataclass(frozen=True)
class Query:
    """A query function and its equivalent DuckDB reference SQL, if any."""

    run: Callable[[SparkSession, str], DataFrame]
    sql: str | None


def all_queries() -> dict[str, Query]:
    """Return all queries in this package, keyed by name."""
    return {
        name: query
        for module in _MODULES
        for name, query in discover_queries(module).items()
    }


def discover_queries(module: ModuleType) -> dict[str, Query]:
    """Collect a module's public functions, each paired with its `<NAME>_SQL` constant, if any."""
    return {
        name: Query(function, getattr(module, f"{name.upper()}_SQL", None))
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
