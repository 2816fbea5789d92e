"""Look up predefined queries and their reference SQL by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from repotally.plans import (
    changes,
    estimates,
    ingestion,
    loading,
    monitoring,
    publishing,
    quality,
    rankings,
    records,
    reporting,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    publishing,
    records,
    ingestion,
    loading,
    reporting,
    quality,
    changes,
    rankings,
    monitoring,
    estimates,
)


def get_all_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_query_summary(query: Query) -> str:
    """Return the first line of the query's docstring."""
    return inspect.getdoc(query).partition("\n")[0]


def get_reference_sql(query: Query) -> str | None:
    """Return the DuckDB reference SQL for ``query``, or None if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
