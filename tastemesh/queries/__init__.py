"""Predefined queries over a directory of the rating site's Parquet tables.

Every query is a function of ``(spark, data_dir)`` that returns a DataFrame. Where the result can be
expressed in plain SQL, the query has a matching ``*_SQL`` constant in DuckDB's dialect. This is an
unoptimized reference implementation that the tests compare the query against.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    "statistics",
    "profiles",
    "exports",
    "live",
    "graph",
)


def get_module_queries(module: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in a module, keyed by name."""
    return {
        name: value
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Query]:
    """Return the queries from all topic modules, keyed by name."""
    return {
        name: query
        for topic in TOPICS
        for name, query in get_module_queries(
            import_module(f".{topic}", __name__)
        ).items()
    }


def get_sql_definition(query: Query) -> str | None:
    """Return a query's reference SQL, or ``None`` if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
