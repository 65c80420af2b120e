"""Named queries: each takes a SparkSession and a data directory, runs a job end to end and returns its result.

Queries write their tables and files to a new location in the shared scratch directory. Each module has a companion
``_sql`` module with reference implementations in DuckDB SQL, and the tests compare the two.
"""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

AREAS = (
    "text",
    "vocabularies",
    "indexes",
    "matches",
    "daily",
    "archives",
    "streams",
    "models",
)


def get_named_queries(
    *areas: str,
) -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the query functions in ``areas``, keyed by name. Defaults to all areas."""
    modules = [importlib.import_module(f"{__name__}.{area}") for area in areas or AREAS]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
