"""Streaming jobs that maintain the listing and venue tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gigledger.functions.values import sale_status
from gigledger.operators.cleaning import parse_listing_fields, build_venue_dimension
from gigledger.operators.joins import join_dimension
from gigledger.operators.listings import (
    LISTING_KEY,
    get_latest_updates,
    with_previous_status,
)
from gigledger.schemas import CLEAN_COLUMNS, RAW_COLUMNS, RAW_FIELDS
from gigledger.settings import DEFAULT_NAMING, NamingConfig
from gigledger.sources.keyed_table import KeyedTable
from gigledger.sources.scratch import materialize
from gigledger.sources.tables import read_input
from gigledger.streaming.running import (
    DEFAULT_TRIGGER,
    TriggerConfig,
    read_input_stream,
    run_micro_batches,
    deduplicate_updates,
)

CLEAN_UPDATE_COLUMNS = {"update_id": "bigint", "listing_id": "bigint", **CLEAN_COLUMNS}
LATEST_COLUMNS = {
    "listing_id": "bigint",
    "update_id": "bigint",
    "scraped_at": "timestamp_ntz",
    "first_scraped_at": "timestamp_ntz",
    "removed": "boolean",
    **RAW_COLUMNS,
}
VENUE_COLUMNS = {"address": "string", "venue_name": "string", "listings": "bigint"}
STATUS_COLUMNS = {
    "update_id": "bigint",
    "listing_id": "bigint",
    "scraped_at": "timestamp_ntz",
    "old_status": "string",
    "new_status": "string",
}


def get_clean_updates_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table that ``clean_arrivals`` appends to."""
    options = {"order": "update_id", "partition_by": ["edition"], "append_only": True}
    return KeyedTable(spark, path, ["update_id"], CLEAN_UPDATE_COLUMNS, **options)


def clean_arrivals(
    spark: SparkSession,
    updates_path: str,
    raw_path: str,
    table_path: str,
    naming: NamingConfig = DEFAULT_NAMING,
    pace: TriggerConfig = DEFAULT_TRIGGER,
) -> DataFrame:
    """Deduplicate and clean listing updates, then append them to a table partitioned by edition.

    Addresses found in the historical data get their canonical venue name; others keep their own.
    """
    history_df = read_input(spark, raw_path, "raw_listings", spread=True)
    venues_df = materialize(build_venue_dimension(history_df, naming))
    table = get_clean_updates_table(spark, table_path)
    venue_name = F.expr(
        "IF(listings IS NULL AND address IS NOT NULL, location, venue_name)"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = parse_listing_fields(deduplicate_updates(batch_df, table), naming)
        events_df = join_dimension(
            parsed_df, venues_df, ["address"], spread_by=["update_id"], costly=True
        )
        table.upsert(events_df.withColumn("venue_name", venue_name), batch_id)

    stream_df = read_input_stream(spark, updates_path, "listing_updates", pace)
    active_df = stream_df.filter("NOT removed").selectExpr(
        "update_id", "listing_id", *RAW_FIELDS
    )
    run_micro_batches(active_df, process_batch, table_path, pace)
    return table.read()


def track_latest(
    spark: SparkSession,
    updates_path: str,
    table_path: str,
    pace: TriggerConfig = DEFAULT_TRIGGER,
) -> DataFrame:
    """Maintain a table of each listing's latest update, even if updates arrive out of order."""
    table = KeyedTable(
        spark, table_path, LISTING_KEY, LATEST_COLUMNS, order="listing_id"
    )
    stream_df = read_input_stream(spark, updates_path, "listing_updates", pace)
    run_micro_batches(get_latest_updates(stream_df), table.upsert, table_path, pace)
    return table.read()


def track_venues(
    spark: SparkSession,
    raw_path: str,
    table_path: str,
    naming: NamingConfig = DEFAULT_NAMING,
    pace: TriggerConfig = DEFAULT_TRIGGER,
) -> DataFrame:
    """Incrementally update the venue dimension from new raw files, without rereading old ones."""
    table = KeyedTable(spark, table_path, ["address"], VENUE_COLUMNS)
    stream_df = read_input_stream(spark, raw_path, "raw_listings", pace)
    run_micro_batches(
        build_venue_dimension(stream_df, naming), table.upsert, table_path, pace
    )
    return table.read()


def track_status(
    spark: SparkSession,
    updates_path: str,
    table_path: str,
    pace: TriggerConfig = DEFAULT_TRIGGER,
) -> DataFrame:
    """Maintain a table of status changes, such as selling out, corrected for late-arriving updates.

    A late update can alter whether a subsequent one counts as a change. The table therefore stores
    every update with its old and new status, and the changes are the rows where these differ.
    Each batch reads only the files containing its listings and upserts only the changed rows.
    """
    table = KeyedTable(
        spark, table_path, ["update_id"], STATUS_COLUMNS, order="listing_id"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        history_df = (
            table.matching(batch_df)
            .unionByName(batch_df, allowMissingColumns=True)
            .groupBy(*batch_df.columns)
            .agg(F.max("old_status").alias("stored_status"))
        )
        changed_df = with_previous_status(history_df).filter(
            "old_status IS DISTINCT FROM stored_status"
        )
        table.upsert(changed_df, batch_id)

    stream_df = read_input_stream(spark, updates_path, "listing_updates", pace).filter(
        "NOT removed"
    )
    statuses_df = stream_df.select(
        "update_id",
        "listing_id",
        "scraped_at",
        sale_status("state").alias("new_status"),
    )
    run_micro_batches(statuses_df, process_batch, table_path, pace)
    return table.read().filter("old_status != new_status")
