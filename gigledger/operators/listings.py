"""Listing versioning: version history, current state and status changes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gigledger.functions.schedule import parse_date
from gigledger.functions.tags import strict_lineup_list
from gigledger.functions.values import sale_status
from gigledger.operators.distributions import histogram, compute_medians
from gigledger.operators.joins import join_dimension, materialize_for_size_stats
from gigledger.operators.ordered import (
    SPAN,
    with_balanced_spans,
    with_previous_value,
    with_running_totals,
)
from gigledger.schemas import CLEAN_COLUMNS, RAW_COLUMNS, RAW_FIELDS, Columns
from gigledger.sources.scratch import materialize

LISTING_KEY = ["listing_id"]
VISIT_ORDER = ["scraped_at", "update_id"]

# Removals are kept as tombstones so that a stale update cannot restore a deleted listing.
VERSION_COLUMNS: Columns = {
    "listing_id": "bigint",
    "scraped_at": "timestamp_ntz",
    "is_update": "boolean",
    "version_id": "bigint",
    "removed": "boolean",
    "file_year": "int",
    **RAW_COLUMNS,
}
VERSION_PRECEDENCE = ("scraped_at", "is_update", "version_id")

# Listings with more versions than this are pre-aggregated before repartitioning to avoid skew.
HOT_LISTING_THRESHOLD = 1000


def listings_to_versions(listings: DataFrame) -> DataFrame:
    """Convert raw listings to the ``VERSION_COLUMNS`` schema."""
    return listings.withColumns(
        {
            "is_update": F.lit(False),
            "version_id": F.col("row_id"),
            "removed": F.lit(False),
        }
    ).selectExpr(*VERSION_COLUMNS)


def updates_to_versions(updates: DataFrame) -> DataFrame:
    """Convert listing updates to the ``VERSION_COLUMNS`` schema."""
    return updates.withColumns(
        {"is_update": F.lit(True), "version_id": F.col("update_id")}
    ).selectExpr(*VERSION_COLUMNS)


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each listing. Ties prefer updates, then the higher id."""
    latest = F.max_by(F.struct("*"), F.struct(*VERSION_PRECEDENCE))
    return versions.groupBy(*LISTING_KEY).agg(latest.alias("winner")).select("winner.*")


def get_range_partitioned_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest versions, range-partitioned by listing id.

    Partitioning and deduplication share a single shuffle of the rows.
    """
    counts = versions.groupBy(*LISTING_KEY).count()
    hot_keys = materialize(
        counts.filter(F.col("count") > HOT_LISTING_THRESHOLD).select(*LISTING_KEY)
    )
    if not hot_keys.isEmpty():
        regular_versions, hot_versions = (
            join_dimension(
                versions, hot_keys, LISTING_KEY, how, spread_by=["version_id"]
            )
            for how in ("left_anti", "left_semi")
        )
        versions = regular_versions.unionByName(get_latest_versions(hot_versions))
    return get_latest_versions(versions.repartitionByRange(*LISTING_KEY))


def find_superseding_versions(
    stored: DataFrame, incoming: DataFrame, keep_old: Sequence[str] = ()
) -> DataFrame:
    """Return each listing's latest incoming version if it is new or supersedes the stored one.

    The ``keep_old`` columns of the superseded version are included as ``old_<name>``.
    """
    old_columns = [F.col(name).alias(f"old_{name}") for name in keep_old]
    existing = stored.select(
        *LISTING_KEY, F.struct(*VERSION_PRECEDENCE).alias("to_beat"), *old_columns
    )
    return (
        get_latest_versions(incoming)
        .join(existing, LISTING_KEY, "left")
        .filter(
            F.isnull("to_beat") | (F.struct(*VERSION_PRECEDENCE) > F.col("to_beat"))
        )
        .drop("to_beat")
    )


def get_current_listings(latest_versions: DataFrame) -> DataFrame:
    """Return the listings that have not been removed, with the ``origin`` of their content."""
    origin = "IF(is_update, 'update', 'base') AS origin"
    active = latest_versions.filter("NOT removed")
    return active.selectExpr(
        *LISTING_KEY, origin, "file_year", "scraped_at", *RAW_FIELDS
    )


def diff_clean_tables(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two clean table snapshots, returning each listing's ``change`` and last known values."""
    old, new = (
        table.select(*LISTING_KEY, F.struct(*CLEAN_COLUMNS).alias(name))
        for table, name in ((before, "old"), (after, "new"))
    )
    old_without_venue, new_without_venue = (
        F.col(name).dropFields("venue_name") for name in ("old", "new")
    )
    change = (
        F.when(F.isnull("old"), "inserted")
        .when(F.isnull("new"), "deleted")
        .when(F.col("old") == F.col("new"), "unchanged")
        .when(old_without_venue == new_without_venue, "renamed")
        .otherwise("updated")
    )
    latest_values = F.inline(F.array(F.coalesce("new", "old")))
    return old.join(new, LISTING_KEY, "full").select(
        *LISTING_KEY, change.alias("change"), latest_values
    )


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return each listing's latest update and first scrape time, for batch or streaming input."""
    latest = F.max(F.struct(*VISIT_ORDER, "removed", *RAW_FIELDS))
    return (
        updates.groupBy(*LISTING_KEY)
        .agg(latest.alias("latest"), F.min("scraped_at").alias("first_scraped_at"))
        .select(*LISTING_KEY, "first_scraped_at", "latest.*")
    )


def listing_history(updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with the validity period of every listing version.

    Consecutive scrapes with identical content form one version. A removal closes a version
    without opening a new one.
    """
    scrapes = updates.select(
        *LISTING_KEY, *VISIT_ORDER, "removed", *RAW_FIELDS
    ).distinct()
    scrapes = scrapes.select(
        *LISTING_KEY, *VISIT_ORDER, F.struct("removed", *RAW_FIELDS).alias("seen")
    )
    with_spans = with_balanced_spans(scrapes, LISTING_KEY, VISIT_ORDER)
    flagged = with_previous_value(
        with_spans, LISTING_KEY, VISIT_ORDER, "seen", "before"
    ).selectExpr(
        *with_spans.columns,
        "int(seen IS DISTINCT FROM before AND NOT seen.removed) AS opens",
        "(seen != before AND NOT before.removed) IS TRUE AS closes",
    )
    numbered = with_running_totals(
        flagged, LISTING_KEY, VISIT_ORDER, {"opened": "opens"}
    )
    # A scrape counts towards the version it observed and may also close the previous version.
    version_events = numbered.selectExpr(
        *LISTING_KEY,
        "stack(2, NOT seen.removed, opened, scraped_at, NULL, seen,"
        " closes, opened - opens, NULL, scraped_at, NULL)"
        " AS (applies, version_no, seen_at, ended_at, seen)",
    )
    return (
        version_events.filter("applies")
        .groupBy(*LISTING_KEY, F.col("version_no").cast("int").alias("version_no"))
        .agg(
            F.min("seen_at").alias("valid_from"),
            F.max("ended_at").alias("valid_to"),
            F.count("seen_at").alias("sightings"),
            F.any_value("seen", True).alias("seen"),
        )
        .select("*", "seen.*")
        .drop("seen", "removed")
    )


def with_previous_status(scrapes: DataFrame) -> DataFrame:
    """Add the previous scrape's ``new_status`` as ``old_status``, defaulting to ``on_sale``."""
    with_spans = with_balanced_spans(scrapes, LISTING_KEY, VISIT_ORDER)
    with_old_status = with_previous_value(
        with_spans, LISTING_KEY, VISIT_ORDER, "new_status", "old_status"
    )
    return with_old_status.fillna("on_sale", ["old_status"]).drop(SPAN)


def lineup_changes(updates: DataFrame) -> DataFrame:
    """Return the artists ``added`` or ``dropped`` since a listing's previous scrape with a lineup.

    Removals and scrapes without a lineup are skipped, as missing data is not a cancellation.
    """
    lineup_updates = updates.filter("NOT removed AND lineup IS NOT NULL")
    scrapes = lineup_updates.select(*LISTING_KEY, *VISIT_ORDER, "lineup").distinct()
    with_spans = with_balanced_spans(scrapes, LISTING_KEY, VISIT_ORDER)
    return (
        with_previous_value(with_spans, LISTING_KEY, VISIT_ORDER, "lineup", "before")
        .filter("lineup != before")
        .withColumns({name: strict_lineup_list(name) for name in ("lineup", "before")})
        .selectExpr(
            "*",
            "stack(2, 'added', array_except(lineup, before),"
            " 'dropped', array_except(before, lineup)) AS (change, artists)",
        )
        .selectExpr(
            "update_id",
            *LISTING_KEY,
            "scraped_at",
            "explode(artists) AS artist",
            "change",
        )
    )


def sellout_lead_times(updates: DataFrame) -> DataFrame:
    """Summarize, per edition, the days from a listing's first sold-out scrape to its start date."""
    first_sellout = F.min(
        F.struct(*VISIT_ORDER, parse_date("start_date").alias("start_date"))
    )
    sellouts = (
        updates.filter(~F.col("removed") & (sale_status("state") == "sold_out"))
        .groupBy(*LISTING_KEY)
        .agg(first_sellout.alias("first"))
        .filter("first.start_date IS NOT NULL")
        .selectExpr(
            "year(first.start_date) AS edition",
            "datediff(first.start_date, date(first.scraped_at)) AS lead_days",
        )
    )
    counts = materialize_for_size_stats(histogram(sellouts, ["edition"], "lead_days"))
    totals = counts.groupBy("edition").agg(
        F.expr("sum(copies) AS sold_out"),
        F.expr("sum(IF(value > 0, copies, 0)) AS sold_out_ahead"),
        F.expr("max(value) AS longest_lead_days"),
    )
    medians = compute_medians(counts, ["edition"]).selectExpr(
        "edition", "median AS median_lead_days"
    )
    return totals.join(medians, "edition")
