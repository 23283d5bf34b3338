"""Registry of built-in jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from windvane.plans import (
    audits,
    drills,
    estimates,
    feeds,
    loads,
    metrics,
    quality,
    series,
    spatial,
    streams,
)

Job = Callable[[SparkSession, str], DataFrame]

_JOB_MODULES = (
    metrics,
    feeds,
    loads,
    drills,
    streams,
    audits,
    quality,
    series,
    spatial,
    estimates,
)

JOBS: dict[str, Job] = {
    name: function
    for module in _JOB_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and name[0] != "_"
}
