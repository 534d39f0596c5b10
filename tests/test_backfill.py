"""Tests for the yearly backfill of the clean events table."""

from __future__ import annotations

import pytest

from gigledger.plans.backfill import backfill, read_completed_years
from gigledger.queries.cleaning_sql import CLEAN_LISTINGS, YEARLY_BACKFILL
from gigledger.sources.tables import read_event_table
from tests.support import (
    Stopped,
    assert_matches_sql,
    assert_same_rows,
    get_file_mtimes,
    append_rows,
)

# Listings as (edition, address, venue) tuples, keyed by scraped year.
LISTINGS_BY_YEAR = {
    2016: [(2016, "Quiet Lane 2", "Cellar")],
    2017: [
        (2017, "Lane 1", "The Old Hall"),
        (None, "Lane 1", "Old Hall"),
        (2017, None, "Tent"),
    ],
    2018: [(2018, "LANE 1", "Hall"), (2017, "Row 3", "Loft"), (2018, None, "A")],
    2019: [(2019, "Row 3", None), (2019, "Lane 1", "Long Hall")],
}


@pytest.fixture
def load(spark, tmp_path):
    """Return a helper that appends raw years, runs the backfill and checks its table and ledger."""

    def run_job(*years: int) -> None:
        listings = [
            {
                "file_year": year,
                "name": "Fog",
                "start_date": edition and f"{edition}-10-18",
                "address": address,
                "location": venue,
            }
            for year in years
            for edition, address, venue in LISTINGS_BY_YEAR[year]
        ]
        raw_path = append_rows(tmp_path, "raw_listings", listings)
        ledger = backfill(spark, raw_path, f"{tmp_path}/events", f"{tmp_path}/ledger")
        assert_matches_sql(ledger, YEARLY_BACKFILL, tmp_path)
        events = read_event_table(spark, f"{tmp_path}/events", row_id="bigint")
        assert_matches_sql(events, CLEAN_LISTINGS, tmp_path)

    return run_job


def test_later_years_update_venue_names_without_rewriting_unaffected_partitions(
    load, tmp_path
):
    load(2016, 2017)
    unaffected_mtimes = get_file_mtimes(tmp_path / "events/edition=2016")
    load(2018)
    load(2019)
    assert get_file_mtimes(tmp_path / "events/edition=2016") == unaffected_mtimes

    all_mtimes = get_file_mtimes(tmp_path / "events")
    load()
    assert get_file_mtimes(tmp_path / "events") == all_mtimes


def test_partially_loaded_year_is_reloaded_without_duplicates(
    spark, load, tmp_path, stop_at
):
    stop_at("2018/_FINISHED")
    with pytest.raises(Stopped):
        load(*LISTINGS_BY_YEAR)
    all_mtimes = get_file_mtimes(tmp_path / "events")
    completed_mtimes = {
        path: mtime
        for path, mtime in all_mtimes.items()
        if "file_year=2018" not in path
    }
    [part_file] = (tmp_path / "events/edition=2017/file_year=2018").glob("part-*")
    part_file.write_bytes(b"PAR1")

    loaded_events = read_completed_years(
        spark, f"{tmp_path}/events", f"{tmp_path}/ledger"
    )
    assert_same_rows(
        loaded_events.select("venue_name"),
        zip(["Cellar", "Old Hall", "Old Hall", None]),
    )
    load()
    assert (
        len(completed_mtimes) == 3
        and completed_mtimes.items() <= get_file_mtimes(tmp_path / "events").items()
    )


@pytest.mark.parametrize("is_stopped", [False, True])
def test_loads_late_arriving_rows_for_completed_year(
    load, tmp_path, stop_at, is_stopped
):
    load(2016)
    late_row = {
        "file_year": 2016,
        "name": "Late",
        "address": "New Way 4",
        "location": "Loft",
    }
    append_rows(tmp_path, "raw_listings", [late_row])
    if is_stopped:
        stop_at("2017/_STARTED", after=True)
        with pytest.raises(Stopped):
            load(2017)
        load()
    else:
        load(2017)


def test_year_without_events_is_recorded_and_adds_no_rows(load, tmp_path):
    append_rows(
        tmp_path, "raw_listings", [{"file_year": 2015, "name": "Placeholder night"}]
    )
    load()
    load(2016)
