"""Registry of the named queries available from the command line."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reeltally.queries import (
    benchmarks,
    catalogue,
    estimates,
    exports,
    load_tests,
    quality,
    reports,
    streams,
    text,
)

_MODULES = (
    exports,
    quality,
    catalogue,
    reports,
    estimates,
    benchmarks,
    load_tests,
    text,
    streams,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function) and inspect.getmodule(function) is module
}
