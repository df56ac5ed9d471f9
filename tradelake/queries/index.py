"""Query discovery for the command-line interface."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from tradelake import queries


def queries_by_name() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Collect this package's public functions that return a DataFrame, keyed by name."""
    modules = [
        import_module(f"{queries.__name__}.{info.name}")
        for info in pkgutil.iter_modules(queries.__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and function.__annotations__.get("return") is DataFrame
    }
