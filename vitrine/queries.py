"""Registry of named queries. Each takes a Spark session and a folder of source tables."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

PACKAGES = (
    "ingest",
    "quality",
    "models",
    "plans",
    "dimensional",
    "incremental",
    "analytics",
    "matching",
    "streaming",
    "ml",
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in each package's `queries` module, keyed by name."""
    modules = (
        importlib.import_module(f"vitrine.{package}.queries") for package in PACKAGES
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
