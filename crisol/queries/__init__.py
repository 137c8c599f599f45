"""Job entry points. Each takes a Spark session and ``sf_dir``, the input table directory.

Input tables are read-only. Jobs that write output use a new directory under
``spark.checkpoint.dir``. Companion ``_sql`` modules define equivalent DuckDB queries, which the
tests use as a reference.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession


def get_jobs_by_name() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Discover all jobs in this package by their ``(spark, sf_dir)`` signature."""
    modules = (
        import_module(f"{__name__}.{info.name}")
        for info in pkgutil.iter_modules(__path__)
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters) == ["spark", "sf_dir"]
    }
