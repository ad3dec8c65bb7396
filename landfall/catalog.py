"""Registry of named queries that run on a snapshot of the raw sources."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from landfall.functions import queries as functions
from landfall.jobs import queries as jobs
from landfall.models import queries as models
from landfall.operators import queries as operators
from landfall.quality import queries as quality
from landfall.reports import queries as reports
from landfall.sources import queries as sources

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries(*modules: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


QUERIES = discover_queries(
    reports, quality, jobs, models, sources, operators, functions
)
