"""Column expression helpers shared by several operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return F.transform(F.array(value), func)[0]


def hash_to_unit_interval(hash_col: Column) -> Column:
    """Map a 64-bit hash to the open interval (0, 1), preserving order."""
    return (F.shiftright(hash_col, 12) + 2**51 + 0.5) / 2.0**52
