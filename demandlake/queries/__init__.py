"""Predefined queries with default settings. Each takes ``(spark, data_dir)`` and returns a DataFrame.

The companion ``*_sql`` modules hold the equivalent DuckDB SQL, used as a reference in the tests.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def catalog() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of all query modules, keyed by name."""
    module_names = [
        module.name
        for module in pkgutil.iter_modules(__path__)
        if not module.name.endswith("_sql")
    ]
    modules = [importlib.import_module(f"{__name__}.{name}") for name in module_names]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
