"""Registry for looking up queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reviewtide.queries import (
    collection,
    estimates,
    issues,
    keywords,
    labels,
    reports,
    store,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

MODULES = (collection, store, labels, keywords, reports, issues, estimates, streams)


def all_queries() -> dict[str, Query]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: function
        for module in MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
