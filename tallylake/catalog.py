"""Registry of named queries, collected from the public functions of each package's ``queries`` module."""

from collections.abc import Callable
from importlib import import_module
from inspect import isfunction

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "plans",
    "profiling",
    "quality",
    "dashboards",
    "accounts",
    "fraud",
    "models",
    "streaming",
)


def all_queries() -> dict[str, Query]:
    modules = [import_module(f"tallylake.{package}.queries") for package in PACKAGES]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
