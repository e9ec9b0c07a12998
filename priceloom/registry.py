"""Registry of the queries that run on a data folder, keyed by name."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from priceloom import plans, streaming

Query = Callable[[SparkSession, str], DataFrame]


def get_all_queries() -> dict[str, Query]:
    """Discover the public functions of every ``queries`` module in ``plans`` and ``streaming``."""
    return {
        name: function
        for package in (plans, streaming)
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}.")
        if module.name.endswith(".queries")
        for name, function in vars(import_module(module.name)).items()
        if inspect.isfunction(function)
        and function.__module__ == module.name
        and name[0] != "_"
    }
