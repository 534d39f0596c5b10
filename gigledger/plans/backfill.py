"""Backfill the clean table one scraped year at a time.

The table is partitioned by edition and scraped year, so each load writes only its own partitions
and a rerun overwrites them. A run first merges the venue names across all years and writes every
row with its final name. A year is therefore only rewritten if it has late-arriving rows, or if a
later run finds a shorter name for one of its addresses.
"""

from __future__ import annotations

import json
from collections import defaultdict
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gigledger.operators import loads
from gigledger.operators.cleaning import parse_listing_fields, with_venue_names
from gigledger.schemas import CLEAN_COLUMNS, to_ddl
from gigledger.settings import DEFAULT_NAMING, NamingConfig
from gigledger.sources import files
from gigledger.sources.scratch import create_scratch_folder, scratch_scope
from gigledger.sources.tables import (
    create_empty_df,
    read_input,
    read_parquet,
    overwrite_partitions,
    repartition_small_input,
    write_partitioned,
)

EVENT_COLUMNS = {"row_id": "bigint", **CLEAN_COLUMNS, "file_year": "int"}
NAME_COLUMNS = {
    "file_year": "int",
    "address": "string",
    "venue_name": "string",
    "listings": "bigint",
}
LOAD_COLUMNS = {
    "file_year": "int",
    "rows_read": "bigint",
    "rows_loaded": "bigint",
    "new_addresses": "bigint",
    "rows_renamed": "bigint",
    "table_rows": "bigint",
}
STARTED, FINISHED = "_STARTED", "_FINISHED"


class LoadEffect(NamedTuple):
    """One year's metrics from ``loads.compute_load_effects``, which omits years without events."""

    rows_loaded: int = 0
    new_addresses: int = 0
    rows_renamed: int = 0
    names_digest: int = 0


class YearVersion(NamedTuple):
    """Fingerprint of the inputs that a year's rows were built from."""

    rows_read: int
    names_digest: int


@dataclass(frozen=True)
class LoadLedger:
    """State directory that tracks the loads of each run and the venue names of each year."""

    spark: SparkSession
    path: str

    def attempts(self) -> list[tuple[int, int]]:
        """Return the sorted ``(run, year)`` pairs of all started loads."""
        markers = files.matching(self.spark, f"{self.path}/loads/*/*/{STARTED}")
        return sorted(tuple(map(int, marker.split("/")[-3:-1])) for marker in markers)

    def finished(self) -> dict[int, YearVersion]:
        """Return the version of each year whose latest load completed."""
        latest_folders = {
            year: f"{self.path}/loads/{run_id}/{year}"
            for run_id, year in self.attempts()
        }
        return {
            year: YearVersion(
                **json.loads(files.read_text(self.spark, f"{folder}/version.json"))
            )
            for year, folder in latest_folders.items()
            if files.exists(self.spark, f"{folder}/{FINISHED}")
        }

    def start(self, run_id: int, year: int) -> None:
        files.mark(self.spark, f"{self.path}/loads/{run_id}/{year}/{STARTED}")

    def finish(self, run_id: int, year: int, version: YearVersion) -> None:
        folder = f"{self.path}/loads/{run_id}/{year}"
        files.write_text(
            self.spark, f"{folder}/version.json", json.dumps(version._asdict())
        )
        files.mark(self.spark, f"{folder}/{FINISHED}")

    def add_names(self, venue_names: DataFrame) -> None:
        overwrite_partitions(venue_names, f"{self.path}/venues", "file_year")

    def names(self, years: list[int]) -> DataFrame:
        if not years:
            return create_empty_df(self.spark, NAME_COLUMNS)
        venue_names = read_parquet(self.spark, f"{self.path}/venues", NAME_COLUMNS)
        return venue_names.filter(F.col("file_year").isin(years))

    def record(
        self, rows_read: dict[int, int], effects: dict[int, LoadEffect]
    ) -> DataFrame:
        """Write and return one row of load metrics per year."""
        lines, table_rows = [], 0
        for year, n_read in sorted(rows_read.items()):
            table_rows += effects[year].rows_loaded
            metrics = {"file_year": year, "rows_read": n_read, "table_rows": table_rows}
            lines.append(json.dumps(metrics | effects[year]._asdict()))
        files.write_text(self.spark, f"{self.path}/figures.json", "\n".join(lines))
        return self.spark.read.schema(to_ddl(LOAD_COLUMNS)).json(
            f"{self.path}/figures.json"
        )


def backfill(
    spark: SparkSession,
    raw_path: str,
    table_path: str,
    ledger_path: str,
    naming: NamingConfig = DEFAULT_NAMING,
) -> DataFrame:
    """Load years that are new, have new rows or were interrupted, and return metrics for all years.

    Raw listings are append-only: rows may be added to a year at any time, but not updated or
    deleted. A completed year may be archived in full. After an interruption, only the load that
    was in progress is rerun.
    """
    ledger = LoadLedger(spark, ledger_path)
    attempts = ledger.attempts()
    finished = ledger.finished()
    listings = read_input(spark, raw_path, "raw_listings")
    previous_counts = {year: version.rows_read for year, version in finished.items()}
    rows_read = previous_counts | dict(listings.groupBy("file_year").count().collect())
    if years_missing_rows := {
        year
        for _, year in attempts
        if rows_read.get(year, 0) < previous_counts.get(year, 1)
    }:
        raise ValueError(
            f"The raw listings lack rows that were loaded for {sorted(years_missing_rows)}."
        )

    years_with_new_rows = [
        year for year in rows_read if rows_read[year] != previous_counts.get(year)
    ]
    incoming_listings = listings.filter(F.col("file_year").isin(years_with_new_rows))
    events = parse_listing_fields(
        repartition_small_input(incoming_listings, raw_path), naming
    )
    if years_with_new_rows:
        ledger.add_names(loads.aggregate_venue_names_by_year(events))
    venue_names = ledger.names(list(rows_read))
    effects = defaultdict(LoadEffect)
    effects.update(
        (year, LoadEffect(*effect))
        for year, *effect in loads.compute_load_effects(venue_names).collect()
    )
    versions = {
        year: YearVersion(n, effects[year].names_digest)
        for year, n in rows_read.items()
    }
    pending_years = sorted(
        year for year in versions if versions[year] != finished.get(year)
    )

    if rename_only_years := sorted(set(pending_years) - set(years_with_new_rows)):
        table = read_parquet(spark, table_path, EVENT_COLUMNS)
        existing_events = table.filter(F.col("file_year").isin(rename_only_years))
        events = events.unionByName(existing_events, allowMissingColumns=True)
    run_id = max((run_id for run_id, _ in attempts), default=0) + 1
    with scratch_scope():
        staged = (
            _stage_by_year(_with_venue_names(events, venue_names))
            if pending_years
            else None
        )
        for year in pending_years:
            ledger.start(run_id, year)
            year_events = staged.filter(F.col("file_year") == year)
            write_partitioned(
                year_events, table_path, ["edition", "file_year"], keep_others=True
            )
            ledger.finish(run_id, year, versions[year])
    return ledger.record(rows_read, effects)


def read_completed_years(
    spark: SparkSession, table_path: str, ledger_path: str
) -> DataFrame:
    """Read the completed years, with venue names resolved as if they had been cleaned together.

    Use this while a run is in progress or interrupted. After a completed run it equals the table.
    """
    ledger = LoadLedger(spark, ledger_path)
    years = list(ledger.finished())
    if not years:
        return create_empty_df(spark, EVENT_COLUMNS)
    table = read_parquet(spark, table_path, EVENT_COLUMNS)
    return _with_venue_names(
        table.filter(F.col("file_year").isin(years)), ledger.names(years)
    )


def _with_venue_names(events: DataFrame, venue_names: DataFrame) -> DataFrame:
    enriched = with_venue_names(
        events.drop("venue_name"),
        loads.merge_yearly_venue_names(venue_names),
        ["row_id"],
    )
    return enriched.selectExpr(*EVENT_COLUMNS)


def _stage_by_year(events: DataFrame) -> DataFrame:
    """Stage the events partitioned by year, so the input is scanned once across all loads."""
    folder = create_scratch_folder(events.sparkSession)
    overwrite_partitions(events, folder, "file_year")
    return read_parquet(events.sparkSession, folder, EVENT_COLUMNS)
