"""Registry for looking up queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reelkin.plans import (
    audience,
    learned,
    matrices,
    movies,
    quality,
    recommendations,
    similarity,
    streams,
    training,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    training,
    matrices,
    similarity,
    recommendations,
    movies,
    quality,
    audience,
    learned,
    streams,
)


def all_queries() -> dict[str, Query]:
    """Return all queries keyed by name, in definition order."""
    return {
        name: query
        for module in _QUERY_MODULES
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and inspect.getmodule(query) is module
        and name[0] != "_"
    }


def get_query_sql(query: Query) -> str | None:
    """Return the equivalent DuckDB SQL for a query, or ``None`` if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
