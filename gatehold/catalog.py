"""Flight query registry: the public functions of the ``queries`` modules in ``plans`` and ``streaming``."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gatehold import plans, streaming

Query = Callable[[SparkSession, str], DataFrame]


def get_named_queries() -> dict[str, Query]:
    """Return all query functions keyed by name. Each takes a SparkSession and a data directory."""
    module_names = (
        m.name
        for p in (plans, streaming)
        for m in pkgutil.walk_packages(p.__path__, f"{p.__name__}.")
    )
    return {
        name: query_fn
        for module in map(
            importlib.import_module,
            (name for name in module_names if name.endswith(".queries")),
        )
        for name, query_fn in inspect.getmembers(module, inspect.isfunction)
        if query_fn.__module__ == module.__name__ and not name.startswith("_")
    }
