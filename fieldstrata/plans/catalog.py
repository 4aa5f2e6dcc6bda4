"""Discover the built-in queries by name for the CLI."""

import inspect
from collections.abc import Callable
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return the public functions of every ``queries`` module, keyed by name."""
    subpackages = sorted(
        path.parent.name for path in Path(__file__).parent.glob("*/queries.py")
    )
    return {
        name: function
        for module in (
            import_module(f"{__package__}.{subpackage}.queries")
            for subpackage in subpackages
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
