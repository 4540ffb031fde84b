"""Registry of built-in queries, used by the CLI to look them up by name."""

import inspect
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

QUERY_PACKAGES = (
    "plans",
    "jobs",
    "serving",
    "quality",
    "identity",
    "incremental",
    "analytics",
    "streaming",
    "models",
)

Query = Callable[..., DataFrame]


def discover_queries(module: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in a ``queries`` module, keyed by name."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def all_queries() -> dict[str, Query]:
    """Return all queries by name. Each takes a session and a data directory; some take options."""
    modules = (
        import_module(f"commerce_lake.{package}.queries") for package in QUERY_PACKAGES
    )
    return {
        name: query
        for module in modules
        for name, query in discover_queries(module).items()
    }
