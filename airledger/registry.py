"""Query registry used by the CLI to look up queries by name."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

_PACKAGES = (
    "plans",
    "sources",
    "sinks",
    "views",
    "quality",
    "reports",
    "streaming",
    "models",
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in each package's ``queries`` module, keyed by name."""
    return {
        name: member
        for module in (
            import_module(f"airledger.{package}.queries") for package in _PACKAGES
        )
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
