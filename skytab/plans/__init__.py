"""Predefined queries over a data directory, with one package per topic.

Each query takes `(spark, data_dir)` and returns a DataFrame. Queries that also write results put
them in a new directory under `spark.checkpoint.dir`; use `skytab.jobs` to set the output path.
Queries that can be expressed in plain SQL have a DuckDB reference implementation in `<query>.sql`
in the same package, and the tests check their results against it.
"""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from contextlib import AbstractContextManager
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

from skytab.runtime import scratch_path
from skytab.sources.results import Run, publish

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return the queries from all subpackages, keyed by name."""
    modules = (
        import_module(f"{__name__}.{module_info.name}")
        for module_info in pkgutil.iter_modules(__path__)
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def sql_of(query: Query) -> str | None:
    """Return the query's reference SQL, or None if it has none."""
    sql_file = resources.files(query.__module__) / f"{query.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None


def create_scratch_run(
    spark: SparkSession, purpose: str
) -> AbstractContextManager[Run]:
    return publish(spark, scratch_path(spark, purpose))
