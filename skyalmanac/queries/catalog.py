"""Registry of the predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from skyalmanac.queries import (
    climate,
    deliveries,
    flights,
    frost,
    numbers,
    stations,
    texts,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public functions defined in the query modules, keyed by function name."""
    return {
        name: query
        for module in (climate, deliveries, flights, frost, numbers, stations, texts)
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
