"""Discovery of the named queries in ``riskloom.plans`` and their reference SQL."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from riskloom import plans

Query = Callable[..., DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public ``(spark, data_dir)`` functions defined in the plan modules, by name."""
    queries = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        for name, function in vars(importlib.import_module(module_info.name)).items():
            is_local = (
                inspect.isfunction(function) and function.__module__ == module_info.name
            )
            if (
                is_local
                and not name.startswith("_")
                and accepts_parameter(function, "data_dir")
            ):
                queries[name] = function
    return queries


def accepts_parameter(query: Query, parameter: str) -> bool:
    return parameter in inspect.signature(query).parameters


def get_reference_sql(query: Query) -> str | None:
    """Return the query's DuckDB reference SQL, or None if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
