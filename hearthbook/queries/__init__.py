"""Predefined queries. Each takes a SparkSession and the source table directory, and returns a DataFrame.

Queries run the jobs and operators with the dates in `settings`. Job output goes to a temporary warehouse, so a query
never modifies its sources. Each module has a companion `<module>_sql` with equivalent DuckDB SQL for the tests.
"""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

QUERY_MODULES = (
    "collection",
    "budget",
    "merchants",
    "datasets",
    "predictions",
    "evaluation",
    "profiling",
    "models",
    "streams",
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    modules = [
        import_module(f"{__name__}.{module_name}") for module_name in QUERY_MODULES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
