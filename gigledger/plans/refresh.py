"""Incrementally refresh the clean table as listings are added, updated, moved or deleted.

A separate state directory holds the latest version of each listing and a journal. Each batch is
fully computed and staged there before the table is modified, so an interrupted batch can always
be completed.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gigledger.functions.text import tidy_place
from gigledger.operators import listings
from gigledger.operators.cleaning import (
    clean_listings,
    parse_listing_fields,
    build_venue_dimension,
    with_venue_names,
)
from gigledger.operators.joins import fits_broadcast, join_dimension
from gigledger.operators.listings import LISTING_KEY, VERSION_COLUMNS
from gigledger.plans.revisits import open_listing_table
from gigledger.schemas import CLEAN_COLUMNS
from gigledger.settings import DEFAULT_NAMING, NamingConfig
from gigledger.sources import files
from gigledger.sources.keyed_table import KeyedTable
from gigledger.sources.scratch import materialize, scratch_scope
from gigledger.sources.tables import (
    get_edition_path,
    create_empty_df,
    read_input,
    read_parquet,
    overwrite_event_table,
    overwrite_table,
    quarantine_rows,
    write_partitioned,
)

TABLE_COLUMNS = {"listing_id": "bigint", **CLEAN_COLUMNS}
ROW_KEY = ["edition", *LISTING_KEY]
ROW_VENUE_COLUMNS = [*ROW_KEY, "address", "venue_name"]


def start_clean_table(
    spark: SparkSession,
    raw_path: str,
    table_path: str,
    state_path: str,
    naming: NamingConfig = DEFAULT_NAMING,
) -> DataFrame:
    """Initialize the clean table from each raw listing's latest version, if not already done.

    Rows without a listing ID are quarantined under ``state_path``.
    """
    versions = open_listing_table(spark, f"{state_path}/listings")
    if not versions.next_number():
        raw = read_input(spark, raw_path, "raw_listings")
        quarantine_rows(raw.filter("listing_id IS NULL"), f"{state_path}/without_id")
        files.mark(spark, f"{state_path}/journal/0/_BEGUN")
        with scratch_scope():
            initial_versions = listings.listings_to_versions(
                raw.filter("listing_id IS NOT NULL")
            )
            versions.upsert(
                listings.get_range_partitioned_latest_versions(initial_versions),
                0,
                in_ranges=True,
            )
    if _is_initial_load_incomplete(spark, state_path):
        with scratch_scope():
            overwrite_event_table(
                clean_listings(versions.read(), naming, keep=LISTING_KEY), table_path
            )
        files.mark(spark, f"{state_path}/journal/0/_APPLIED")
    return read_parquet(spark, table_path, TABLE_COLUMNS)


def refresh_clean_table(
    spark: SparkSession,
    updates_path: str,
    table_path: str,
    state_path: str,
    naming: NamingConfig = DEFAULT_NAMING,
) -> DataFrame:
    """Apply a batch of updates to an initialized table, rewriting only the changed editions.

    Venue names are derived from current listings only, so moving or deleting a listing can change
    the venue name of others at its address. Updates are idempotent and may be applied in any order
    and with any batching.
    """
    versions = open_listing_table(spark, f"{state_path}/listings")
    if not versions.next_number() or _is_initial_load_incomplete(spark, state_path):
        raise ValueError(f"No table has been started with its state at {state_path}.")
    for recovery_batch_id in (versions.next_number() - 1, versions.next_number()):
        _commit_staged_batch(versions, table_path, state_path, recovery_batch_id)

    batch_id = versions.next_number()
    incoming = listings.updates_to_versions(
        read_input(spark, updates_path, "listing_updates")
    )
    with scratch_scope():
        superseding = listings.find_superseding_versions(
            versions.matching(incoming), incoming, ["address"]
        )
        changes = overwrite_table(superseding, f"{state_path}/staged/versions")
        table = read_parquet(spark, table_path, TABLE_COLUMNS)
        editions, events = _compute_changed_editions(table, versions, changes, naming)
        write_partitioned(
            events, f"{state_path}/staged/events", ["edition"], keep_others=False
        )
    files.write_text(spark, f"{state_path}/staged/editions.json", json.dumps(editions))
    files.mark(spark, f"{state_path}/journal/{batch_id}/_STAGED")
    _commit_staged_batch(versions, table_path, state_path, batch_id)
    return read_parquet(spark, table_path, TABLE_COLUMNS)


def _is_initial_load_incomplete(spark: SparkSession, state_path: str) -> bool:
    """Return whether the initial load has started but not finished writing the table."""
    entry_path = f"{state_path}/journal/0"
    return files.exists(spark, f"{entry_path}/_BEGUN") and not files.exists(
        spark, f"{entry_path}/_APPLIED"
    )


def _compute_changed_editions(
    table: DataFrame, versions: KeyedTable, changes: DataFrame, naming: NamingConfig
) -> tuple[list[int | None], DataFrame]:
    """Return the editions modified by ``changes`` and all of their rows after the update.

    Edits to existing rows are computed from ``ROW_VENUE_COLUMNS`` to avoid shuffling full rows.
    """
    unchanged = versions.read().join(changes, LISTING_KEY, "left_anti")
    current = unchanged.unionByName(changes.drop("old_address")).filter("NOT removed")
    venues = materialize(build_venue_dimension(current, naming, keep_null=True))
    affected_venues = materialize(
        _count_changes_by_address(changes).join(
            venues.drop("listings"), "address", "left"
        )
    )

    parsed = parse_listing_fields(changes.filter("NOT removed"), naming)
    inserts = materialize(
        with_venue_names(parsed, affected_venues, LISTING_KEY).select(*TABLE_COLUMNS)
    )
    stale_rows = materialize(_find_stale_rows(table, changes, affected_venues, venues))
    edit_expr = "struct(leaves, IF(leaves, NULL, new_name) AS venue_name) AS edit"
    edits = materialize(stale_rows.selectExpr(*ROW_KEY, edit_expr))

    editions, to_recheck = _compare_editions(
        inserts.select(*ROW_VENUE_COLUMNS), stale_rows.select(*ROW_VENUE_COLUMNS)
    )
    # Compare full rows only for editions whose key and venue columns are unchanged.
    if to_recheck:
        replaced_rows = table.filter(_is_in_editions(to_recheck)).join(
            changes, LISTING_KEY, "left_semi"
        )
        editions += _compare_editions(
            inserts.filter(_is_in_editions(to_recheck)), replaced_rows
        )[0]
    return editions, _apply_edits(
        *(df.filter(_is_in_editions(editions)) for df in (table, edits, inserts))
    )


def _count_changes_by_address(changes: DataFrame) -> DataFrame:
    """Count the ``listings`` added to or removed from each normalized ``address``, including null."""
    raw_addresses = changes.selectExpr(
        "explode(array(old_address, address)) AS address"
    )
    counts = (
        raw_addresses.groupBy("address")
        .count()
        .withColumn("address", tidy_place("address"))
    )
    return counts.groupBy("address").agg(F.sum("count").alias("listings"))


def _find_stale_rows(
    table: DataFrame, changes: DataFrame, affected_venues: DataFrame, venues: DataFrame
) -> DataFrame:
    """Find the existing rows to delete or rename in a single pass.

    Returns their ``ROW_VENUE_COLUMNS``, the delete flag ``leaves`` and the venue's ``new_name``.
    """
    row_venues = table.select(*ROW_VENUE_COLUMNS).join(
        changes.selectExpr(*LISTING_KEY, "true AS leaves"), LISTING_KEY, "left"
    )
    new_names = affected_venues.selectExpr(
        "address", "venue_name AS new_name", "true AS is_affected"
    )
    # Each existing row keeps its address or is in the batch, so these counts identify skewed keys.
    counts = (
        venues.unionByName(affected_venues)
        .groupBy("address")
        .agg(F.sum("listings").alias("rows"))
    )
    return (
        join_dimension(
            row_venues, new_names, ["address"], spread_by=LISTING_KEY, counts=counts
        )
        .filter("leaves OR (is_affected AND NOT new_name <=> venue_name)")
        .selectExpr(*ROW_VENUE_COLUMNS, "leaves IS TRUE AS leaves", "new_name")
    )


def _compare_editions(
    new_rows: DataFrame, old_rows: DataFrame
) -> tuple[list[int | None], list[int | None]]:
    """Return the editions whose rows differ between the two inputs, and those whose rows match."""
    signed_rows = new_rows.withColumn("side", F.lit(1)).unionByName(
        old_rows.withColumn("side", F.lit(-1))
    )
    editions = (
        signed_rows.groupBy(*new_rows.columns)
        .agg(F.expr("sum(side) != 0 AS differs"))
        .groupBy("edition")
        .agg(F.bool_or("differs"))
        .collect()
    )
    return (
        [edition for edition, differs in editions if differs],
        [edition for edition, differs in editions if not differs],
    )


def _apply_edits(
    existing: DataFrame, edits: DataFrame, inserts: DataFrame
) -> DataFrame:
    """Apply ``edits`` to the existing rows and append ``inserts``, clustered by edition.

    A small set of edits is broadcast to avoid shuffling the existing rows. Otherwise, rows and
    edits are co-located in a single shuffle.
    """

    def apply_edit_column(df: DataFrame) -> DataFrame:
        venue_name = F.expr("IF(edit IS NULL, venue_name, edit.venue_name)")
        return (
            df.filter("edit.leaves IS NOT TRUE")
            .withColumn("venue_name", venue_name)
            .select(*TABLE_COLUMNS)
        )

    if fits_broadcast(edits):
        retained_rows = apply_edit_column(
            existing.join(F.broadcast(edits.drop("edition")), LISTING_KEY, "left")
        )
        return retained_rows.union(inserts.hint("rebalance", "edition"))
    row_edit_expr = (
        "IF(is_stored, max(edit) OVER (PARTITION BY edition, listing_id), NULL)"
    )
    return apply_edit_column(
        existing.withColumn("is_stored", F.lit(True))
        .union(inserts.withColumn("is_stored", F.lit(False)))
        .unionByName(edits, allowMissingColumns=True)
        .repartitionByRange(*ROW_KEY)
        .withColumn("edit", F.expr(row_edit_expr))
        .filter("is_stored IS NOT NULL")
    )


def _commit_staged_batch(
    versions: KeyedTable, table_path: str, state_path: str, batch_id: int
) -> None:
    """Commit a pending staged batch to the clean and version tables. Every step is idempotent."""
    spark = versions.spark
    entry_path = f"{state_path}/journal/{batch_id}"
    if not files.exists(spark, f"{entry_path}/_STAGED") or files.exists(
        spark, f"{entry_path}/_APPLIED"
    ):
        return
    staging_path = f"{state_path}/staged"
    events = read_parquet(spark, f"{staging_path}/events", TABLE_COLUMNS)
    write_partitioned(events, table_path, ["edition"], keep_others=True)
    for edition in json.loads(files.read_text(spark, f"{staging_path}/editions.json")):
        if not files.exists(spark, get_edition_path(f"{staging_path}/events", edition)):
            empty_df = create_empty_df(spark, TABLE_COLUMNS).drop("edition")
            overwrite_table(empty_df, get_edition_path(table_path, edition))
    versions.upsert(
        read_parquet(spark, f"{staging_path}/versions", VERSION_COLUMNS), batch_id
    )
    files.mark(spark, f"{entry_path}/_APPLIED")


def _is_in_editions(editions: list[int | None]) -> Column:
    is_listed = F.col("edition").isin(
        [edition for edition in editions if edition is not None]
    )
    return is_listed | F.isnull("edition") if None in editions else is_listed
