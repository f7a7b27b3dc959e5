"""Registry of the built-in queries that the CLI looks up by name."""

import importlib
import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = ("plans", "audits", "analytics", "models", "tracing")


def get_public_functions(module: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in a module, in definition order."""
    return {
        name: value
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and name[0] != "_"
    }


def discover_queries() -> dict[str, Query]:
    """Return every query that requires only a session and a data directory."""
    modules = [
        importlib.import_module(f"holdlake.{package}.queries") for package in _PACKAGES
    ]
    return {
        name: query
        for module in modules
        for name, query in get_public_functions(module).items()
    }


def option_name(parameter: str) -> str:
    """Return the CLI option name for a query parameter."""
    return "--" + parameter.replace("_", "-")


def describe_queries() -> str:
    """Return one line per built-in query with its description and CLI options."""
    lines = []
    for name, query in discover_queries().items():
        _, _, *parameters = inspect.signature(query).parameters
        lines.append(
            " ".join([f"{name:29}", query.__doc__, *map(option_name, parameters)])
        )
    return "\n".join(lines)
