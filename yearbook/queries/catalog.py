"""Look up queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from yearbook.queries import (
    estimates,
    history,
    ingest,
    jobs,
    layers,
    quality,
    reports,
    steps,
    streams,
    warehouse,
)

_MODULES = (
    estimates,
    history,
    ingest,
    jobs,
    layers,
    quality,
    reports,
    steps,
    streams,
    warehouse,
)


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
