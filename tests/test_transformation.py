"""Tests for the jobs that build the clean table from raw listings. Malformed files and values are synthetic."""

from __future__ import annotations

from pathlib import Path

import pytest

from gigledger.functions.csv_line import HEADER
from gigledger.plans import transformation
from gigledger.plans.backfill import backfill
from gigledger.schemas import CLEAN_COLUMNS, TABLES
from gigledger.settings import NamingConfig
from gigledger.sources.tables import read_event_table
from tests.support import (
    assert_same_rows,
    get_file_mtimes,
    make_df,
    append_rows,
    read_output,
)


def listing(name: str, year: int | None, **fields: object) -> dict:
    return {"name": name, "start_date": year and f"{year}-10-18T23:00", **fields}


def read_names_by_edition(spark, events_path: str):
    return read_event_table(spark, events_path).select("edition", "event_name")


def test_clean_table_overwrites_output_and_keeps_null_editions(spark, tmp_path):
    events_path = f"{tmp_path}/events"
    old_raw_path = append_rows(
        tmp_path / "earlier", "raw_listings", [listing("Gone", 2005)]
    )
    transformation.clean_table(spark, old_raw_path, events_path)
    raw_path = append_rows(
        tmp_path, "raw_listings", [listing("Fog", 2019), listing("Undated", None)]
    )
    transformation.clean_table(spark, raw_path, events_path)
    assert_same_rows(
        read_names_by_edition(spark, events_path), [(2019, "FOG"), (None, "UNDATED")]
    )
    assert dict(spark.read.parquet(events_path).dtypes) == {
        "row_id": "bigint",
        **CLEAN_COLUMNS,
    }
    assert (tmp_path / "events/edition=2019").is_dir()


def test_series_tag_and_excluded_names_are_configurable(spark, tmp_path):
    titles = ["Nox: Fog", "FEST Dub", "nox week", "Placeholder night"]
    raw_path = append_rows(
        tmp_path, "raw_listings", [listing(title, 2019) for title in titles]
    )
    transformation.clean_table(
        spark, raw_path, f"{tmp_path}/events", NamingConfig("Nox", ("NOX Week",))
    )
    names = sorted(read_output(tmp_path / "events", "event_name"))
    assert names == [("FEST DUB",), ("FOG",), ("PLACEHOLDER NIGHT",)]


def test_rejects_input_with_missing_or_non_string_columns(spark, tmp_path):
    raw_path = f"{tmp_path}/raw"
    events_path = f"{tmp_path}/events"
    listings_df = make_df(spark, "raw_listings", [listing("Fog", 2019)])
    listings_df.selectExpr("* EXCEPT (price, capacity)", "1 AS capacity").write.parquet(
        raw_path
    )
    with pytest.raises(
        ValueError, match=r"capacity \(expected string, found int\), price"
    ):
        transformation.clean_table(spark, raw_path, events_path)
    with pytest.raises(ValueError, match="lacks price"):
        transformation.reload_edition(
            spark, raw_path, events_path, f"{tmp_path}/aside", 2019
        )
    assert not Path(events_path).exists()


def test_clean_folder_excludes_invalid_files_and_malformed_lines(spark, tmp_path):
    contents = {
        "a.csv": f'\ufeff{HEADER.upper()}\r\n"Fog, ""live""!",2019-10-18,,Vo Hall,lane 1\r\n\r\n',
        "b 2.csv": f'{HEADER}\nDub,2020-10-18,,Vo,LANE 1{"," * 20}\n"cut off\n{HEADER}',
        "header_only.csv": HEADER,
        "a.csv.bak": f"{HEADER}\nLost\n",
        "_hidden.csv": f"{HEADER}\nLost\n",
        "empty.csv": "",
        "late_header.csv": f"\n{HEADER}\nLost\n",
        "swapped.csv": HEADER.replace("genre,lineup", "lineup,genre") + "\nLost\n",
    }
    (tmp_path / "raw").mkdir()
    for name, text in contents.items():
        (tmp_path / "raw" / name).write_bytes(text.encode())

    transformation.clean_folder(
        spark, *(f"{tmp_path}/{name}" for name in ("raw", "out", "aside"))
    )
    assert_same_rows(
        read_output(tmp_path / "out", "event_name", "venue_name"),
        [('FOG, "LIVE', "Vo"), ("DUB", "Vo"), ("NAME", "Location")],
    )
    rejected = read_output(tmp_path / "aside/rejected_files", "file_name")
    assert sorted(Path(name).name for (name,) in rejected) == [
        "late_header.csv",
        "swapped.csv",
    ]
    assert read_output(tmp_path / "aside/broken_lines", "broken_line") == [
        ('"cut off',)
    ]
    skipped = read_output(tmp_path / "aside/skipped_files", "file_name")
    assert {Path(name).name for (name,) in skipped} == {
        "a.csv.bak",
        "_hidden.csv",
        "empty.csv",
    }


def test_multi_split_read_drops_only_first_header_line(spark, tmp_path):
    (tmp_path / "raw").mkdir()
    lines = [HEADER if number % 2 == 0 else f"Night {number}" for number in range(2000)]
    (tmp_path / "raw/large.csv").write_text("\n".join(lines))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    transformation.clean_folder(
        session, f"{tmp_path}/raw", f"{tmp_path}/out", f"{tmp_path}/aside"
    )
    expected = [(line.split(",")[0].upper(),) for line in lines[1:]]
    assert_same_rows(read_output(tmp_path / "out", "event_name"), expected)


def test_quarantined_lines_keep_source_file_name(spark, tmp_path):
    lines = [
        ("a", 1, HEADER),
        ("a", 2, 'x"y'),
        ("a", 3, "Fog"),
        ("b", 2, HEADER),
        ("b", 3, "Dub"),
    ]
    rows = [
        dict(zip(("file_name", "line_no", "line"), line, strict=True)) for line in lines
    ]
    listings_df = transformation.ingest_lines(
        spark, append_rows(tmp_path, "csv_lines", rows), str(tmp_path)
    )
    assert_same_rows(
        listings_df.select("file_name", "name", "state"), [("a", "Fog", None)]
    )
    assert read_output(tmp_path / "broken_lines", "file_name", "broken_line") == [
        ("a", 'x"y')
    ]
    assert read_output(tmp_path / "rejected_files", "file_name", "lines") == [("b", 2)]


def test_reload_overwrites_only_target_edition_partition(spark, tmp_path):
    events_path = f"{tmp_path}/events"
    quarantine_path = f"{tmp_path}/aside"
    existing_rows = [
        listing("Kept", 2018),
        listing("Stale", 2019),
        listing("Undated", None),
    ]
    transformation.clean_table(
        spark, append_rows(tmp_path / "old", "raw_listings", existing_rows), events_path
    )
    mtimes_before = get_file_mtimes(f"{events_path}/edition=2018")
    new_rows = [
        listing("Fresh", 2019),
        listing("Stray", 2018),
        listing("Off", 2017, file_year=2018),
    ]
    raw_path = append_rows(tmp_path, "raw_listings", new_rows)

    assert not transformation.reload_edition(
        spark, raw_path, events_path, quarantine_path, 2018
    )
    for _ in range(2):
        assert transformation.reload_edition(
            spark, raw_path, events_path, quarantine_path, 2019
        )
    expected = [(2018, "KEPT"), (2019, "FRESH"), (None, "UNDATED")]
    assert_same_rows(read_names_by_edition(spark, events_path), expected)
    assert get_file_mtimes(f"{events_path}/edition=2018") == mtimes_before
    assert read_output(quarantine_path, "event_name") == [("STRAY",)]
    assert read_output(f"{events_path}/edition=2019", "row_id", "event_name") == [
        (1, "FRESH")
    ]


def test_reload_preserves_partition_layout_of_backfilled_table(spark, tmp_path):
    events_path = f"{tmp_path}/events"
    existing_rows = [
        listing("Kept", 2018, file_year=2018),
        listing("Stale", 2019, file_year=2018),
    ]
    backfill(
        spark,
        append_rows(tmp_path / "old", "raw_listings", existing_rows),
        events_path,
        f"{tmp_path}/ledger",
    )
    raw_path = append_rows(tmp_path, "raw_listings", [listing("Fresh", 2019)])
    transformation.reload_edition(
        spark, raw_path, events_path, f"{tmp_path}/aside", 2019
    )
    events_df = spark.read.parquet(events_path).select(
        "edition", "file_year", "row_id", "event_name"
    )
    assert_same_rows(events_df, [(2018, 2018, 1, "KEPT"), (2019, 2019, 1, "FRESH")])


def test_repair_does_not_guess_ambiguous_values(spark, tmp_path):
    def make_time_range(start: str, end: str) -> dict:
        return {"start_date": f"2019-10-18T{start}", "end_date": f"2019-10-18T{end}"}

    rows = [
        make_time_range("24:00", "05:00"),
        {"capacity": "Max. 250 people", "price": "Door: 12.50."},
        make_time_range("23:00", "22:00"),
        make_time_range("14:00", "11:00"),
        {"price": "Door: 1.250,00"},
        *({"capacity": text} for text in ("2k", "5 thousand", "Room 2")),
    ]
    raw_path = append_rows(tmp_path, "raw_listings", rows)
    repair_log_df = transformation.mend_table(
        spark, raw_path, f"{tmp_path}/mended", f"{tmp_path}/log"
    )
    expected = [
        (1, "start_date", "2019-10-19T00:00"),
        (1, "end_date", "2019-10-19T05:00"),
        (2, "capacity", "250"),
        (2, "price", "Door: 12,50."),
    ]
    assert_same_rows(repair_log_df.drop("old_value"), expected)


def test_repair_fixes_only_unambiguous_values_and_is_idempotent(spark, tmp_path):
    changes = {
        "start_date": ("18-10-2019T23:00", "2019-10-18T23:00"),
        "end_date": ("2019-10-18T05:00", "2019-10-19T05:00"),
        "latitude": ("-4,91", "52.37"),
        "longitude": ("5237", "4.91"),
        "capacity": ("about 130", "130"),
        "price": ("door: € 12,-", "Door: 12,00"),
    }
    repairable_row = {field: old for field, (old, _) in changes.items()}
    valid_row = {
        "latitude": " 52.37",
        "longitude": "4.91",
        "capacity": " 130",
        "price": "Door:  9,00",
    }
    ambiguous_row = {
        "start_date": "31-02-2019",
        "latitude": "48,85",
        "longitude": "2.35",
        "capacity": "100 to 200",
        "price": "presale: 135,00 Door: 12,00",
    }
    raw_path = append_rows(
        tmp_path, "raw_listings", [repairable_row, valid_row, ambiguous_row, {}]
    )
    repair_log_df = transformation.mend_table(
        spark, raw_path, f"{tmp_path}/once", f"{tmp_path}/log"
    )
    assert_same_rows(
        repair_log_df, [(1, field, *change) for field, change in changes.items()]
    )
    assert dict(spark.read.parquet(f"{tmp_path}/once").dtypes) == TABLES["raw_listings"]
    assert (1, "130") in read_output(tmp_path / "once", "row_id", "capacity")

    output_paths = f"{tmp_path}/twice", f"{tmp_path}/second_log"
    assert transformation.mend_table(spark, f"{tmp_path}/once", *output_paths).isEmpty()
