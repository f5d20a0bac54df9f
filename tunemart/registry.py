"""Registry of the built-in queries from all packages, keyed by name."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "sources",
    "plans",
    "quality",
    "catalog",
    "analytics",
    "streaming",
    "learning",
)


def all_queries() -> dict[str, Query]:
    """Return the public functions of every package's ``queries`` module. Each takes a session and a data directory."""
    modules = (import_module(f"tunemart.{package}.queries") for package in PACKAGES)
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
