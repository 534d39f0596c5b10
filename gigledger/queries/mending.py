"""Queries for repairing recoverable raw values that cleaning discards, and measuring the impact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gigledger.operators import mending
from gigledger.sources.tables import read_table


def listing_mends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the repair log for malformed raw dates, coordinates, capacities and prices.

    Covers day-first dates, ``24:00``, overnight events with a same-day end date, decimal commas,
    swapped coordinates, numbers embedded in text, and alternative price formats.
    """
    return mending.build_repair_log(
        read_table(spark, data_dir, "raw_listings", spread=True)
    )


def mending_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows failing each quality rule with and without repairs before cleaning.

    Failure counts can also increase: an unparseable value skips validation, but may turn out to
    be out of range once repaired.
    """
    return mending.mending_impact(
        read_table(spark, data_dir, "raw_listings", spread=True)
    )
