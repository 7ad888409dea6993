"""Discovery of the library's entry points by naming and signature conventions."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable, Iterator
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import models, plans, streaming
from tallyhouse.streaming.job import Job


def discover_streaming_jobs() -> dict[str, Callable[..., Job]]:
    """Return all ``start_NAME`` functions, keyed by ``NAME``."""
    return {
        function.__name__.removeprefix("start_"): function
        for function in _iter_public_functions()
        if function.__name__.startswith("start_")
    }


def discover_batch_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all functions that build a DataFrame from ``(spark, data_dir)``, keyed by name."""
    return {
        function.__name__: function
        for function in _iter_public_functions()
        if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }


def _iter_public_functions() -> Iterator[Callable]:
    for package in (streaming, plans, models):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                import_module(module.name), inspect.isfunction
            ):
                if function.__module__ == module.name and not name.startswith("_"):
                    yield function
