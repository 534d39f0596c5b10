"""Merge updates from recrawled listings into stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gigledger.operators import listings
from gigledger.sources.keyed_table import KeyedTable
from gigledger.sources.tables import read_input, overwrite_table, quarantine_rows


def open_listing_table(spark: SparkSession, table_path: str) -> KeyedTable:
    """Open the table holding the latest version of each listing, including tombstones."""
    return KeyedTable(
        spark, table_path, listings.LISTING_KEY, listings.VERSION_COLUMNS, "listing_id"
    )


def load_listings(
    spark: SparkSession, raw_path: str, table_path: str, aside_path: str
) -> None:
    """Upsert raw listings into the listing table and quarantine rows without a listing ID."""
    raw = read_input(spark, raw_path, "raw_listings")
    quarantine_rows(raw.filter("listing_id IS NULL"), aside_path)
    versions = listings.listings_to_versions(raw.filter("listing_id IS NOT NULL"))
    _upsert_versions(open_listing_table(spark, table_path), versions)


def merge_updates(spark: SparkSession, updates_path: str, table_path: str) -> DataFrame:
    """Merge updates into the listing table and return the current listings.

    Only changed rows are written, and they are committed atomically. Updates are idempotent and
    may be applied in any order and with any batching.
    """
    table = open_listing_table(spark, table_path)
    _upsert_versions(
        table,
        listings.updates_to_versions(
            read_input(spark, updates_path, "listing_updates")
        ),
    )
    return listings.get_current_listings(table.read())


def write_history(
    spark: SparkSession, updates_path: str, history_path: str
) -> DataFrame:
    """Write every version of each listing with its validity period (SCD Type 2)."""
    updates = read_input(spark, updates_path, "listing_updates")
    return overwrite_table(listings.listing_history(updates), history_path)


def _upsert_versions(table: KeyedTable, versions: DataFrame) -> None:
    changes = listings.find_superseding_versions(table.matching(versions), versions)
    table.upsert(changes, table.next_number())
