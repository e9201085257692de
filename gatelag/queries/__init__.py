"""Predefined queries. Each takes a session and a directory of tables, and returns a DataFrame.

Tables are stored in the directory as `<name>.parquet`. Queries that write output use a new
directory under `spark.checkpoint.dir`; use the jobs in `gatelag.plans` to choose the output paths.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return all queries by name: the public functions defined in this package's subpackages."""
    packages = [
        f"{__name__}.{info.name}"
        for info in pkgutil.iter_modules(__path__)
        if info.ispkg
    ]
    return {
        name: function
        for package in packages
        for name, function in vars(importlib.import_module(package)).items()
        if inspect.isfunction(function)
        and function.__module__ == package
        and name[0] != "_"
    }
