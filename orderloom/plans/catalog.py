"""Discover the named queries and their reference SQL."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from orderloom.plans import (
    analytics,
    dimensions,
    estimates,
    loading,
    maintenance,
    quality,
    reports,
    steps,
    streams,
    text_files,
    versions,
)

Query = Callable[[SparkSession, str], DataFrame]

MODULES = (
    loading,
    text_files,
    quality,
    reports,
    analytics,
    maintenance,
    versions,
    dimensions,
    streams,
    estimates,
    steps,
)


def get_all_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_reference_sql(query: Query) -> str | None:
    """Return a query's reference SQL, or None if its result is non-deterministic."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
