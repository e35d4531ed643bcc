"""Named queries: functions of `(spark, tables)` that return a DataFrame, where `tables` is the input table directory.

Queries are grouped by subject, each group in a `queries` module next to the SQL that defines its expected results.
Queries whose jobs write output do so under `spark.checkpoint.dir`, then read it back and return it.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in each subpackage's `queries` module, keyed by name."""
    subpackages = (
        module_info.name
        for module_info in pkgutil.iter_modules(__path__)
        if module_info.ispkg
    )
    modules = (
        import_module(f"{__name__}.{subpackage}.queries") for subpackage in subpackages
    )
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
