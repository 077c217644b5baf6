"""Registry of the named queries that run against a dataset directory."""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

AREAS = (
    "operators",
    "streaming",
    "maintenance",
    "quality",
    "analytics",
    "mining",
    "sketches",
    "models",
)


def get_area_queries(area: str) -> dict[str, Query]:
    """Return the public functions defined in an area's `queries` module, keyed by name."""
    module = importlib.import_module(f"dwelltrace.{area}.queries")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Query]:
    """Return the queries from all areas, keyed by name."""
    return {
        name: query for area in AREAS for name, query in get_area_queries(area).items()
    }
