"""Entry points that run each job on a captured dataset: ``query(spark, data_dir) -> DataFrame``.

See :mod:`postloom.sources.dataset` for the tables. Queries that write data use scratch space and
return what they read back, so the dataset is never modified.
"""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

AREAS = (
    "ingest",
    "text",
    "indexes",
    "jobs",
    "streams",
    "search",
    "reports",
    "learning",
)


def all_queries() -> dict[str, Query]:
    """Return the public functions of all query modules, keyed by name."""
    modules = [importlib.import_module(f"{__name__}.{area}") for area in AREAS]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
