"""Tests for the jobs that turn stored pages into raw files and a report, using synthetic pages."""

from __future__ import annotations

import csv
import datetime as dt
import random
from pathlib import Path

import pytest

from gigledger.plans.acquisition import export_raw, plan_crawl, scrape
from gigledger.plans.end_to_end import pages_to_report
from gigledger.schemas import RAW_FIELDS
from gigledger.sources.raw_csv import read_yearly_csv
from tests.support import (
    NOON,
    Stopped,
    assert_same_rows,
    get_file_mtimes,
    collect_records,
    append_rows,
    read_output,
)

EVENT_URL_PREFIX = "https://guide.example/party.p?id="


def make_agenda_page(year: int, *event_ids: int) -> dict:
    links = [
        f'<a class="list-group-item agendaitem" href="/party.p?id={n}"></a>'
        for n in event_ids
    ]
    return {"agenda_year": year, "html": "".join(links)}


def page(event_id: int, name: str | None, days_later: int = 0) -> dict:
    html = name and f'<div id="eventinfo"><div class="titlewithnav">{name}</div></div>'
    return {
        "url": f"{EVENT_URL_PREFIX}{event_id}",
        "html": html,
        "fetched_at": NOON + dt.timedelta(days_later),
    }


def read_event_names(folder: Path) -> list[str]:
    """Read the sorted event names from a year's CSV files with a parser independent of Spark."""
    names = []
    for path in folder.glob("*.csv"):
        with path.open(encoding="utf-8", newline="") as csv_file:
            header, *rows = csv.reader(csv_file, strict=True)
        assert tuple(header) == RAW_FIELDS
        assert all(row[1:] == [""] * 13 for row in rows)
        names += [row[0] for row in rows]
    return sorted(names)


@pytest.fixture
def crawl(tmp_path) -> tuple[str, str]:
    fetches = [
        page(1, "Old title"),
        page(1, ' Café "Vo", \\ ', days_later=1),
        page(1, None, days_later=2),
        page(2, None),
        page(4, "Next year"),
        page(5, "Unlinked"),
    ]
    agendas = [make_agenda_page(2019, 1, 1, 2, 3), make_agenda_page(2020, 4)]
    return append_rows(tmp_path, "agenda_pages", agendas), append_rows(
        tmp_path, "event_pages", fetches
    )


def test_scrape_is_idempotent_and_writes_one_row_per_link(spark, tmp_path, crawl):
    for _ in range(2):
        scrape(spark, *crawl, f"{tmp_path}/raw", f"{tmp_path}/missing")
    assert (
        read_event_names(tmp_path / "raw/agenda_year=2019") == [' Café "Vo", \\ '] * 2
    )
    assert read_event_names(tmp_path / "raw/agenda_year=2020") == ["Next year"]
    assert sorted(read_output(tmp_path / "missing", "url")) == [
        (f"{EVENT_URL_PREFIX}2",),
        (f"{EVENT_URL_PREFIX}3",),
    ]


def test_scraping_one_year_preserves_other_partitions(spark, tmp_path, crawl):
    scrape(spark, *crawl, f"{tmp_path}/raw", f"{tmp_path}/missing")
    mtimes_before = get_file_mtimes(tmp_path / "raw/agenda_year=2019")
    new_agenda_path = append_rows(
        tmp_path / "newer", "agenda_pages", [make_agenda_page(2020, 5)]
    )
    scrape(spark, new_agenda_path, crawl[1], f"{tmp_path}/raw", f"{tmp_path}/missing")
    assert get_file_mtimes(tmp_path / "raw/agenda_year=2019") == mtimes_before
    assert read_event_names(tmp_path / "raw/agenda_year=2020") == ["Unlinked"]


def test_scrape_clears_partition_when_all_its_pages_are_missing(spark, tmp_path, crawl):
    scrape(spark, *crawl, f"{tmp_path}/raw", f"{tmp_path}/missing")
    mtimes_before = get_file_mtimes(tmp_path / "raw/agenda_year=2019")
    new_agenda_path = append_rows(
        tmp_path / "newer", "agenda_pages", [make_agenda_page(2020, 3)]
    )
    assert scrape(
        spark, new_agenda_path, crawl[1], f"{tmp_path}/raw", f"{tmp_path}/missing"
    ) == [2020]
    assert get_file_mtimes(tmp_path / "raw/agenda_year=2019") == mtimes_before
    years = read_yearly_csv(spark, f"{tmp_path}/raw", "agenda_year").select(
        "agenda_year"
    )
    assert_same_rows(years, [(2019,)] * 2)


def test_scrape_processes_only_requested_years_with_an_agenda(
    spark, tmp_path, crawl, caplog
):
    output_paths = f"{tmp_path}/raw", f"{tmp_path}/missing"
    assert scrape(spark, *crawl, *output_paths, years=[1999, 2020]) == [2020]
    assert [folder.name for folder in (tmp_path / "raw").glob("*=*")] == [
        "agenda_year=2020"
    ]
    assert "[1999] have no agenda" in caplog.text


def test_crawl_plan_lists_failed_and_unfetched_urls(spark, tmp_path, crawl):
    plan_crawl(spark, *crawl, f"{tmp_path}/next")
    expected = [
        (f"{EVENT_URL_PREFIX}2", "failed"),
        (f"{EVENT_URL_PREFIX}3", "unfetched"),
    ]
    assert sorted(read_output(tmp_path / "next", "url", "reason")) == expected


def test_export_round_trips_and_overwrites_previous_output(spark, tmp_path):
    rng = random.Random(8)
    fragments = [*' \t,"\\\n\r#é🎧\0\ufeff\uffff', "\r\n", '""', "null"]
    rows = [
        ["".join(rng.choices(fragments, k=rng.randrange(4))) for _ in RAW_FIELDS]
        for _ in range(500)
    ]
    rows += [[None] * 14, list(RAW_FIELDS), ["x" * 100_000] * 14]
    listings = [dict(zip(RAW_FIELDS, row, strict=True)) for row in rows]

    export_path = f"{tmp_path}/csv"
    export_raw(
        spark,
        append_rows(tmp_path / "old", "raw_listings", [{"file_year": 2005}]),
        export_path,
    )
    export_raw(spark, append_rows(tmp_path, "raw_listings", listings), export_path)
    expected = [(2019, *[value or None for value in row]) for row in rows]
    assert_same_rows(read_yearly_csv(spark, export_path, "file_year"), expected)


def test_interrupted_run_resumes_at_first_incomplete_stage(
    spark, tmp_path, crawl, stop_at
):
    def run_with_failure_at(stage: str) -> None:
        stop_at(f"_finished/{stage}")
        with pytest.raises(Stopped):
            pages_to_report(spark, *crawl, f"{tmp_path}/run")

    run_with_failure_at("acquire")
    run_with_failure_at("clean")
    raw_mtimes = get_file_mtimes(tmp_path / "run/raw")
    for part_file in (tmp_path / "run/events").rglob("part-*"):
        part_file.write_bytes(b"PAR1")
    run_with_failure_at("check")
    event_mtimes = get_file_mtimes(tmp_path / "run/events")

    report = collect_records(
        pages_to_report(spark, *crawl, f"{tmp_path}/run").orderBy("rule_no")
    )
    assert [row["checked_rows"] for row in report[9:]] == [3] * 12
    assert [row["rule_no"] for row in report if row["passed"]] == [10]
    assert get_file_mtimes(tmp_path / "run/raw") == raw_mtimes
    assert get_file_mtimes(tmp_path / "run/events") == event_mtimes
