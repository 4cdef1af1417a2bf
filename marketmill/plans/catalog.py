"""Registry of predefined queries by name, used by the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from marketmill.plans import customers, forecasts, publishing, reviews, sales, staging

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in (staging, sales, reviews, customers, forecasts, publishing)
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and inspect.getmodule(query) is module
    and name[0] != "_"
}


def describe_queries() -> str:
    """Format each query's name and docstring as help text."""
    return "\n".join(f"{name}\n    {query.__doc__}" for name, query in QUERIES.items())
