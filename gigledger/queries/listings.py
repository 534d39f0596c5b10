"""Batch and streaming queries on listing updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gigledger.operators import listings as visits
from gigledger.plans import revisits
from gigledger.sources.scratch import create_scratch_folder
from gigledger.sources.tables import read_table, table_path
from gigledger.streaming import listings, monitoring

RAW, UPDATES = "raw_listings", "listing_updates"


def listing_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all updates into the base listings and return the current listings.

    The most recently scraped version supplies all fields, including nulls, and a listing is deleted
    if its latest version is a removal. Rows without a listing ID are quarantined.
    """
    scratch_dir = create_scratch_folder(spark)
    listings_path = f"{scratch_dir}/listings"
    revisits.load_listings(
        spark, table_path(data_dir, RAW), listings_path, f"{scratch_dir}/without_id"
    )
    return revisits.merge_updates(spark, table_path(data_dir, UPDATES), listings_path)


def listing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each listing, with a validity interval per version.

    This supports point-in-time lookups. ``valid_to`` is the timestamp of the next change or
    removal, or null for the current version.
    """
    return revisits.write_history(
        spark, table_path(data_dir, UPDATES), create_scratch_folder(spark)
    )


def lineup_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the artists added to or dropped from each listing between scrapes.

    Line-ups are split on whole-word separators, and changes in order or case are ignored. A
    listing's first line-up produces no rows.
    """
    return visits.lineup_changes(read_table(spark, data_dir, UPDATES))


def sellout_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how far in advance events sell out, per edition.

    Lead time is measured from the first scrape showing a listing as sold out and not cancelled, so
    it may be understated. ``sold_out_ahead`` counts sell-outs observed before the start date.
    """
    return visits.sellout_lead_times(read_table(spark, data_dir, UPDATES))


def stream_clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the clean table from the deduplicated update stream.

    Removals are skipped. Venue names are looked up by address in the raw listings; an update with
    an unmatched address keeps its own venue name.
    """
    updates_path = table_path(data_dir, UPDATES)
    raw_path = table_path(data_dir, RAW)
    return listings.clean_arrivals(
        spark, updates_path, raw_path, create_scratch_folder(spark)
    )


def stream_latest_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's latest state after processing the update stream.

    Updates are ordered by scrape time, not arrival time. Removed listings are soft-deleted: they
    stay in the table with ``removed`` set.
    """
    return listings.track_latest(
        spark, table_path(data_dir, UPDATES), create_scratch_folder(spark)
    )


def stream_venue_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the venue dimension after processing the raw listings stream.

    The result matches ``venue_canonical`` however rows are split across files and micro-batches.
    """
    return listings.track_venues(
        spark, table_path(data_dir, RAW), create_scratch_folder(spark)
    )


def stream_state_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return status transitions (on sale, sold out, cancelled) after all corrections.

    The initial status is on sale, and cancelled takes precedence over sold out. A late-arriving
    update may retract a previously emitted transition.
    """
    return listings.track_status(
        spark, table_path(data_dir, UPDATES), create_scratch_folder(spark)
    )


def stream_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily scraper metrics and alerts after processing the update stream.

    Each message is counted once, by scrape date, and is late if delayed by over an hour. A day
    raises an alert if name, start date, address or price completeness is too low.
    """
    return monitoring.track_days(
        spark, table_path(data_dir, UPDATES), create_scratch_folder(spark)
    )


def stream_link_fetch_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-join streamed agenda links to fetches within one hour and return the final result.

    Unmatched links are kept with nulls, which exposes crawler lag. Each link matches the earliest
    usable fetch, and one fetch may match several links.
    """
    agendas_path = table_path(data_dir, "agenda_pages")
    pages_path = table_path(data_dir, "event_pages")
    return monitoring.track_links(
        spark, agendas_path, pages_path, create_scratch_folder(spark)
    )
