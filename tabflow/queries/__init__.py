"""Predefined jobs for the rental tables.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that persist output
write to a new folder under the session's checkpoint directory. The ``*_sql`` modules
contain equivalent DuckDB queries, which the tests use as reference implementations.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module
from pkgutil import iter_modules

from pyspark.sql import DataFrame, SparkSession


def all_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all jobs by name: public functions outside ``rentals`` that take ``(spark, data_dir)``."""
    module_names = [
        module.name for module in iter_modules(__path__) if module.name != "rentals"
    ]
    modules = [
        import_module(f"{__name__}.{name}")
        for name in module_names
        if not name.endswith("_sql")
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }
