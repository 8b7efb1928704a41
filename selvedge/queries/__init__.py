"""Predefined jobs and reports. Each takes a SparkSession and a directory of input tables, and returns a DataFrame.

Queries that write tables use a temporary lakehouse and return the data read back from it. Where a result can be
expressed in SQL, a ``<NAME>_SQL`` constant next to the function holds the DuckDB equivalent, and the tests compare
the two. Run timestamp and run id columns are omitted from the SQL.
"""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_TOPICS = "layers silver trends social supply requests specialists approvals chat search models advice".split()


def get_query_catalogue() -> dict[str, Query]:
    """Return all queries, keyed by name."""
    return discover_queries(
        *(importlib.import_module(f"{__name__}.{topic}") for topic in _TOPICS)
    )


def discover_queries(*modules: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in ``modules``, keyed by name."""
    return {
        name: value
        for module in modules
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and not name.startswith("_")
    }
