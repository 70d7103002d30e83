"""Registry of built-in queries: functions that take a SparkSession and an input directory."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    "ingest.queries",
    "ingest.inspection",
    "medallion.queries",
    "maintenance.queries",
    "quality.queries",
    "market.queries",
    "models.queries",
    "streaming.queries",
    "plans.queries",
    "sources.queries",
    "operators.queries",
    "functions.queries",
)


def discover_queries() -> dict[str, Query]:
    """Return all queries defined in ``QUERY_MODULES``, keyed by function name."""
    return {
        name: function
        for module in (import_module(f"quotemill.{name}") for name in QUERY_MODULES)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and _is_query(function)
    }


def _is_query(function: Callable) -> bool:
    signature = inspect.signature(function)
    required_params = [
        name
        for name, parameter in signature.parameters.items()
        if parameter.default is parameter.empty
    ]
    is_public = not function.__name__.startswith("_")
    return (
        is_public
        and required_params == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )
