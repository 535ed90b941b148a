"""Registry of queries by name, used by the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelflife.queries import (
    estimates,
    history,
    landing,
    marts,
    quality,
    reports,
    serving,
    staging,
    streams,
)

_MODULES = (
    landing,
    staging,
    history,
    marts,
    serving,
    quality,
    reports,
    streams,
    estimates,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
