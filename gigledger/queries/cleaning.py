"""Queries for cleaning raw listings: the full job, individual steps and load strategies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gigledger.functions import tags, text
from gigledger.operators import cleaning, timetables
from gigledger.operators.listings import diff_clean_tables
from gigledger.plans import backfill, refresh, transformation
from gigledger.settings import DEFAULT_NAMING, NamingConfig
from gigledger.sources.scratch import materialize, create_scratch_folder
from gigledger.sources.tables import (
    read_event_table,
    read_table,
    overwrite_event_table,
    table_path,
)


def _read_listings(
    spark: SparkSession, data_dir: str, *, spread: bool = False
) -> DataFrame:
    return read_table(spark, data_dir, "raw_listings", spread=spread)


def clean_listings(
    spark: SparkSession, data_dir: str, naming: NamingConfig = DEFAULT_NAMING
) -> DataFrame:
    """Clean raw listings into 18 typed columns, write them by edition and read them back.

    Only non-event listings are dropped. Duplicates and implausible values are kept for the
    quality rules to report, and all rows with the same address get the same venue name.
    """
    output_path = create_scratch_folder(spark)
    transformation.clean_table(
        spark, table_path(data_dir, "raw_listings"), output_path, naming
    )
    return read_event_table(spark, output_path, row_id="bigint")


def name_clean(
    spark: SparkSession, data_dir: str, naming: NamingConfig = DEFAULT_NAMING
) -> DataFrame:
    """Return the normalized name of each event listing.

    Strips the series tag, any ``@ venue`` suffix and surrounding punctuation, since these vary
    between titles of the same event. A title with nothing else becomes an empty string.
    """
    events_df = cleaning.filter_event_listings(_read_listings(spark, data_dir), naming)
    return events_df.select(
        "row_id", text.event_name("name", naming).alias("event_name")
    )


def schedule_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each listing's dates and times, and derive its wall-clock duration and edition.

    Dates and times are parsed independently, so ``T--:--`` makes only the time null. The duration
    requires all four values and may be negative.
    """
    return cleaning.with_schedule(_read_listings(spark, data_dir)).select(
        "row_id",
        "start_date",
        "start_time",
        "end_date",
        "end_time",
        "event_duration_min",
        "edition",
    )


def price_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each listing's presale and door price.

    Free entrance maps to 0, and a single amount is used for both prices. Amounts of 100 or more
    overflow the decimal column and become null.
    """
    prices_df = cleaning.with_prices(_read_listings(spark, data_dir))
    return prices_df.select("row_id", "price_presale", "price_door")


def numbers_and_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each listing's coordinates and capacity, and derive its sold-out and cancelled flags.

    Malformed numbers, such as those with a decimal comma, become null. Range checks are left to
    the quality rules. The flags depend only on ``state`` and are never null.
    """
    return cleaning.with_numbers_and_flags(_read_listings(spark, data_dir)).select(
        "row_id", "latitude", "longitude", "capacity", "is_sold_out", "is_cancelled"
    )


def genre_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each listing's genres into an array of normalized uppercase tags.

    Order and duplicates are preserved. Null stays null, and text without tags gives an empty array.
    """
    return _read_listings(spark, data_dir).select(
        "row_id", tags.genre_list("genre").alias("genre")
    )


def lineup_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each listing's line-up into an array of uppercase artist names.

    Parenthesized text and apostrophes are removed, and joint billings are split. Order and
    duplicates are preserved; null stays null.
    """
    return _read_listings(spark, data_dir).select(
        "row_id", tags.lineup_list("lineup").alias("lineup")
    )


def lineup_split_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split line-ups on whole-word separators and flag differences from the standard split.

    ``differs`` marks the rows that would change if historical data were reprocessed this way.
    """
    comparison_df = _read_listings(spark, data_dir, spread=True).withColumns(
        {
            "lineup": tags.strict_lineup_list("lineup"),
            "standard": tags.lineup_list("lineup"),
        }
    )
    return comparison_df.selectExpr(
        "row_id", "lineup", "lineup IS DISTINCT FROM standard AS differs"
    )


def lineup_timetable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse set times from line-ups formatted as timetables.

    Sets are numbered in source order and may run past midnight. Line-up entries that don't
    start with a time range are ignored.
    """
    return timetables.parse_timetable_slots(_read_listings(spark, data_dir))


def venue_canonical(
    spark: SparkSession, data_dir: str, naming: NamingConfig = DEFAULT_NAMING
) -> DataFrame:
    """Return the canonical (shortest) venue name and listing count per normalized address.

    Longer names tend to include a room or a sponsor. Ties are broken by name. Nulls sort first,
    so a single null name makes the canonical name null for that address.
    """
    return cleaning.build_venue_dimension(_read_listings(spark, data_dir), naming)


def venue_aliases(
    spark: SparkSession, data_dir: str, naming: NamingConfig = DEFAULT_NAMING
) -> DataFrame:
    """Find the venue names that cleaning overwrites, flagging those that may be another venue.

    Several venues can share an address, and the shortest-name rule merges them. An alias is
    ``related`` if it contains the canonical name; otherwise it should be reviewed manually.
    """
    return cleaning.find_venue_aliases(
        _read_listings(spark, data_dir, spread=True), naming
    )


def edition_reload(
    spark: SparkSession, data_dir: str, year: int | None = None
) -> DataFrame:
    """Reload one year in a copy of the published table and return metrics per edition.

    ``year`` defaults to the latest. Only that year's scrape is cleaned, and only rows starting in
    that year overwrite existing data. ``reloaded`` marks the edition if there were any such rows.
    """
    scratch_dir = create_scratch_folder(spark)
    raw_path = table_path(data_dir, "raw_listings")
    events_path = f"{scratch_dir}/events"
    overwrite_event_table(
        read_event_table(spark, table_path(data_dir, "published_events")), events_path
    )
    if year is None:
        year = (
            read_table(spark, data_dir, "raw_listings")
            .agg(F.max("file_year"))
            .first()[0]
        )
    was_reloaded = transformation.reload_edition(
        spark, raw_path, events_path, f"{scratch_dir}/aside", year
    )
    return (
        read_event_table(spark, events_path)
        .groupBy("edition")
        .agg(
            (F.col("edition").eqNullSafe(year) & F.lit(was_reloaded)).alias("reloaded"),
            F.count("*").alias("event_count"),
            F.count_distinct("address").alias("addresses"),
            F.count_distinct("venue_name").alias("venue_names"),
            F.sum(F.col("price_door").cast("decimal(8,2)")).alias("door_total"),
        )
    )


def yearly_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the clean table one scrape year at a time and return metrics per load.

    ``rows_renamed`` counts the existing rows whose venue name the load changed, and ``table_rows``
    is the total row count after the load.
    """
    scratch_dir = create_scratch_folder(spark)
    raw_path = table_path(data_dir, "raw_listings")
    return backfill.backfill(
        spark, raw_path, f"{scratch_dir}/events", f"{scratch_dir}/ledger"
    )


def clean_table_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all listing updates to the clean table and return the diff per listing.

    A listing is ``renamed`` if only its venue name differs, e.g. when the listing that supplied the
    address's shortest name moved or was removed. Deleted listings show their pre-refresh values.
    """
    scratch_dir = create_scratch_folder(spark)
    output_paths = f"{scratch_dir}/events", f"{scratch_dir}/state"
    raw_path, updates_path = (
        table_path(data_dir, name) for name in ("raw_listings", "listing_updates")
    )
    before_df = materialize(refresh.start_clean_table(spark, raw_path, *output_paths))
    return diff_clean_tables(
        before_df, refresh.refresh_clean_table(spark, updates_path, *output_paths)
    )
