"""Transform raw listings into the clean table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gigledger.operators.cleaning import clean_listings
from gigledger.operators.csv_files import parse_lines, take_in
from gigledger.operators.mending import repair_listings, build_repair_log
from gigledger.settings import DEFAULT_NAMING, NamingConfig
from gigledger.sources import files
from gigledger.sources.raw_csv import (
    CSV_GLOB,
    read_delivered_lines,
    read_yearly_csv,
    skipped_files,
)
from gigledger.sources.scratch import materialize
from gigledger.sources.tables import (
    get_edition_path,
    read_input,
    overwrite_event_table,
    overwrite_table,
    quarantine_rows,
    repartition_small_input,
    get_table_columns,
    write_partitioned,
)


def clean_table(
    spark: SparkSession,
    raw_path: str,
    table_path: str,
    naming: NamingConfig = DEFAULT_NAMING,
) -> None:
    """Clean a table of raw listings and overwrite the clean table, partitioned by edition."""
    listings = repartition_small_input(spark.read.parquet(raw_path), raw_path)
    overwrite_event_table(clean_listings(listings, naming, keep=["row_id"]), table_path)


def clean_scraped(
    spark: SparkSession,
    csv_path: str,
    table_path: str,
    naming: NamingConfig = DEFAULT_NAMING,
) -> None:
    """Clean the CSV output of ``scrape`` and overwrite the clean table, partitioned by edition.

    Unlike externally delivered files, these are known to be well formed and may contain multiline
    fields.
    """
    listings = read_yearly_csv(spark, csv_path, "agenda_year", with_file_name=True)
    events = clean_listings(listings, naming, keep=["file_name"])
    overwrite_event_table(events.drop("file_name"), table_path)


def clean_folder(
    spark: SparkSession,
    raw_folder: str,
    table_path: str,
    aside_path: str,
    naming: NamingConfig = DEFAULT_NAMING,
    pattern: str = CSV_GLOB,
) -> None:
    """Clean a folder of raw CSV files and overwrite the clean table, partitioned by edition.

    Files with an unexpected header and lines with malformed quoting are recorded under
    ``aside_path``, as are files skipped for being empty, hidden or not matching ``pattern``.
    """
    parsed = materialize(parse_lines(read_delivered_lines(spark, raw_folder, pattern)))
    quarantine_rows(
        skipped_files(parsed, raw_folder, pattern), f"{aside_path}/skipped_files"
    )
    events = clean_listings(
        _quarantine_malformed_input(parsed, aside_path), naming, keep=["position"]
    )
    overwrite_event_table(events.drop("position"), table_path)


def ingest_lines(spark: SparkSession, lines_path: str, aside_path: str) -> DataFrame:
    """Parse listings from raw CSV files stored as a table of numbered lines.

    Files with an unexpected header and lines with malformed quoting are recorded under
    ``aside_path``.
    """
    lines = (
        read_input(spark, lines_path, "csv_lines")
        .filter("line_no >= 1")
        .selectExpr(
            "file_name", "line_no AS position", "line_no = 1 AS may_be_first", "line"
        )
    )
    return _quarantine_malformed_input(
        materialize(parse_lines(lines)), aside_path
    ).drop("position")


def mend_table(
    spark: SparkSession, raw_path: str, mended_path: str, log_path: str
) -> DataFrame:
    """Write a copy of the raw listings with unparseable values repaired, and log each change.

    The copy has the same columns as the original, so any job that reads raw listings can use it.
    """
    listings = read_input(spark, raw_path, "raw_listings", spread=True)
    overwrite_table(repair_listings(listings), mended_path)
    return overwrite_table(build_repair_log(listings), log_path)


def reload_edition(
    spark: SparkSession,
    raw_path: str,
    table_path: str,
    aside_path: str,
    year: int,
    naming: NamingConfig = DEFAULT_NAMING,
) -> bool:
    """Overwrite one edition partition with that year's scrape, leaving the others untouched.

    Rows with a different or missing start year are quarantined at ``aside_path``. Returns whether
    the partition was overwritten: if no scraped rows start in ``year``, the table is unchanged.
    The new rows include ``row_id`` and ``file_year`` if the table has those columns.
    """
    listings = read_input(spark, raw_path, "raw_listings").filter(
        F.col("file_year") == year
    )
    events = materialize(clean_listings(listings, naming, keep=["row_id", "file_year"]))
    is_target_edition = F.col("edition").eqNullSafe(year)
    quarantine_rows(events.filter(~is_target_edition), aside_path)
    existing_columns = (
        get_table_columns(spark, table_path)
        if files.exists(spark, table_path)
        else None
    )
    columns_to_drop = {"row_id", "file_year"} - set(existing_columns or ["row_id"])
    edition_events = events.filter(is_target_edition).drop("edition", *columns_to_drop)
    if edition_events.isEmpty():
        return False
    partition_columns = [] if "file_year" in columns_to_drop else ["file_year"]
    edition_path = get_edition_path(table_path, year)
    write_partitioned(
        edition_events.hint("rebalance"),
        edition_path,
        partition_columns,
        keep_others=False,
    )
    return True


def _quarantine_malformed_input(parsed: DataFrame, aside_path: str) -> DataFrame:
    ingest_result = take_in(parsed)
    quarantine_rows(ingest_result.rejected_files, f"{aside_path}/rejected_files")
    quarantine_rows(ingest_result.broken_lines, f"{aside_path}/broken_lines")
    return ingest_result.listings
