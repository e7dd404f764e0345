"""Look up the built-in queries and their SQL definitions by name."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

TOPICS = (
    "readings",
    "drop_files",
    "enrichment",
    "preparation",
    "quality",
    "training",
    "forecasting",
    "store",
    "accuracy",
    "drift",
    "lifecycle",
    "streams",
)

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    modules = (import_module(f"{__package__}.{topic}") for topic in TOPICS)
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def sql_definition(query: Query) -> str | None:
    """Return the query's DuckDB SQL equivalent, or None if SQL cannot express it (e.g. model fitting)."""
    return getattr(
        import_module(f"{query.__module__}_sql"), query.__name__.upper(), None
    )
