"""Predefined queries that run the library's jobs and reports over a directory of input tables.

Every public function in the subpackages takes `(spark, data_dir)` and returns a DataFrame. `data_dir` contains the
tables defined in `moodmarket.sources.inputs`. Jobs that write tables use a new warehouse in the shared scratch space.

Where a result can be expressed in SQL, a `.sql` file next to the query provides an independent DuckDB implementation,
and the tests compare the two results.
"""

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return all query functions, keyed by name."""
    packages = [
        importlib.import_module(f"{__name__}.{name}") for name in _package_names()
    ]
    return {
        name: function
        for package in packages
        for name, function in vars(package).items()
        if inspect.isfunction(function)
        and function.__module__ == package.__name__
        and not name.startswith("_")
    }


def equivalent_sql(name: str) -> str | None:
    """Return a query's SQL, or None if it has none. Each `{{query_name}}` placeholder is expanded into a subquery."""
    files = [
        resources.files(__name__) / package / f"{name}.sql"
        for package in _package_names()
    ]
    sql = next(
        (file.read_text(encoding="utf-8") for file in files if file.is_file()), None
    )
    return sql and re.sub(
        r"\{\{(\w+)}}", lambda match: "(" + equivalent_sql(match[1]) + ")", sql
    )


def _package_names() -> list[str]:
    return [module.name for module in pkgutil.iter_modules(__path__) if module.ispkg]
