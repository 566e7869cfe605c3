"""The catalogue of jobs: every public ``fn(spark, data_dir)`` of the job modules."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from jobsight.jobs import cleaning, dashboard, employers, normalization, quality, salary, streams, updates

MODULES = (cleaning, dashboard, employers, normalization, quality, salary, streams, updates)


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Job name -> function, for the functions defined in the job modules."""
    out = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                out[name] = fn
    return out
