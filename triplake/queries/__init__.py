"""Predefined queries that run each job against a directory of input tables.

Each query is a function that takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write data create their
own scratch lake in the shared work directory. Where a result can be expressed in SQL, a ``*_SQL`` constant next to the
query provides a DuckDB reference implementation that the tests compare against.
"""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all queries by name: the public functions defined in this package's modules, excluding ``common``."""
    module_names = (
        module_info.name
        for module_info in pkgutil.iter_modules(__path__)
        if module_info.name != "common"
    )
    return {
        name: function
        for module in (import_module(f"{__name__}.{name}") for name in module_names)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
