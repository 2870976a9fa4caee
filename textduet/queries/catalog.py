"""Discovery of the named queries and their reference SQL."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from textduet.queries import (
    evaluation,
    exports,
    features,
    ingestion,
    preparation,
    similarity,
    streams,
    terms,
    training,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    ingestion,
    preparation,
    similarity,
    terms,
    features,
    training,
    evaluation,
    exports,
    streams,
)


def get_queries() -> dict[str, Query]:
    """Return all query functions, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_query_sql(query: Query) -> str | None:
    """Return a query's DuckDB reference SQL, or None if it has no exact SQL equivalent."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
