"""Registry of all named queries, used by the CLI and tests."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gigledger.queries import (
    artists,
    cleaning,
    files,
    listings,
    mending,
    models,
    pages,
    programme,
    quality,
    repair,
    venues,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    pages,
    files,
    cleaning,
    quality,
    mending,
    repair,
    listings,
    programme,
    venues,
    artists,
    models,
)

QUERIES: dict[str, Query] = {
    name: member
    for module in QUERY_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
