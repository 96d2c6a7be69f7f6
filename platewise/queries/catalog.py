"""Registry of the built-in queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from platewise.queries import (
    changes,
    checks,
    collection,
    dashboard,
    learning,
    loading,
    reviews,
    scorecards,
    streams,
    venues,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    collection,
    loading,
    scorecards,
    checks,
    dashboard,
    reviews,
    changes,
    venues,
    streams,
    learning,
)


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
