"""Predefined queries. Each takes a SparkSession and a data directory, and returns a DataFrame.

Queries that wrap a job write its output to a new scratch directory, so the data directory is
never modified. To persist a job's output, call the job in `plyworks.plans` instead.

Each `*_SQL` constant is an independent DuckDB reference implementation of the adjacent query,
which the tests compare against. These statements favour obvious correctness over scalability.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def catalog() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Discover all queries in this package and return them by name."""
    queries = {}
    for module_info in pkgutil.iter_modules(__path__):
        module = importlib.import_module(f"{__name__}.{module_info.name}")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            parameters = list(inspect.signature(function).parameters)
            if parameters == ["spark", "data_dir"] and not name.startswith("_"):
                queries[name] = function
    return queries
