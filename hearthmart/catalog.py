"""Registry of named queries: every public function in a package's `queries` module.

Each query takes a SparkSession and a data directory (see `sources.tables`) and returns a DataFrame.
"""

import inspect
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

_PACKAGES = (
    "sources",
    "marts",
    "plans",
    "quality",
    "history",
    "streaming",
    "analytics",
    "learning",
)


def collect_queries(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all queries in the library, keyed by name."""
    return collect_queries(
        *(import_module(f"hearthmart.{package}.queries") for package in _PACKAGES)
    )
