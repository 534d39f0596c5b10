"""Query tests on small inputs with hand-computed results, covering ties, nulls and boundary values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from gigledger.queries.catalog import QUERIES
from tests.support import NOON, assert_same_rows, append_rows


def october_date(day: int) -> dt.date:
    return dt.date(2019, 10, day)


def scrape_time(days: int) -> dt.datetime:
    return NOON + dt.timedelta(days)


@pytest.fixture
def answer(spark, tmp_path):
    """Run a query on rows given as tuples of the named columns. Generated IDs start at 1."""

    def run_query(
        name: str, columns: str, rows: list[tuple], table: str = "published_events"
    ):
        append_rows(
            tmp_path,
            table,
            [dict(zip(columns.split(), row, strict=True)) for row in rows],
        )
        return QUERIES[name](spark, str(tmp_path))

    return run_query


def test_price_index(answer):
    prices = [
        *[
            (2004, "A", 1),
            (2005, "A", 5),
            (2005, "A", 15),
            (2005, "B", 2),
            (2005, "", 9),
        ],
        # Prices rise 2x at A and 8x at B, after a year with no valid prices.
        *[
            (2006, "A", 0),
            (2007, "A", 20),
            (2007, "B", 16),
            (2007, "C", 99),
            (2007, "", 1),
        ],
        *[(2008, "D", 10), (2009, "D", 5), (2009, "A", 80), (None, "D", 7)],
    ]
    rows = [(edition, address, Decimal(price)) for edition, address, price in prices]
    assert_same_rows(
        answer("price_index", "edition address price_door", rows),
        [(2005, 0, None, 100.0), (2007, 2, 4.0, 400.0)]
        + [(2008, 0, None, 400.0), (2009, 1, 0.5, 200.0)],
    )


def test_edition_drift(answer):
    capacities = {
        2005: [1, 2, 3, 4],
        2006: [None],
        2007: [3, 3, 9, 9],
        2008: [9, 3],
        None: [1],
    }
    rows = [
        (edition, capacity, float("nan"))
        for edition, values in capacities.items()
        for capacity in values
    ]
    assert_same_rows(
        answer("edition_drift", "edition capacity event_duration_min", rows),
        [("capacity", 2007, 2005, 4, 4, 0.5), ("capacity", 2008, 2007, 2, 4, 0.0)],
    )


def test_genre_trends(answer):
    rows = [
        *[
            (2005, ["A", "A", "B"]),
            (2005, ["A", "B", "C", None]),
            (2005, []),
            (2005, None),
        ],
        *[(2006, ["C", "D"]), (2007, [None]), (2008, ["A"]), (None, ["A"])],
    ]
    assert_same_rows(
        answer("genre_trends", "edition genre", rows),
        [
            (2005, "A", 2, 1.0, 1, None),
            (2005, "B", 2, 1.0, 1, None),
            (2005, "C", 1, 0.5, 3, None),
        ]
        + [
            (2006, "C", 1, 1.0, 1, 0.5),
            (2006, "D", 1, 1.0, 1, 0.0),
            (2008, "A", 1, 1.0, 1, None),
        ],
    )


def test_genre_bundles(answer):
    # Of 800 events with a genre, four just meet the minimum support and three do not.
    genres = (
        [["C", "A", "B", "A"]] * 4
        + [["D", "E"]] * 3
        + [["A"]] * 793
        + [[], None, [None]]
    )
    assert_same_rows(
        answer("genre_bundles", "genre", list(zip(genres))),
        [(["A", "B"], 4, 0.005, 800 / 797), (["A", "C"], 4, 0.005, 800 / 797)]
        + [(["B", "C"], 4, 0.005, 200.0), (["A", "B", "C"], 4, 0.005, 200 * 800 / 797)],
    )


def test_artist_careers(answer):
    rows = [
        *[(2005, "b", ["VO", "VO"]), (2006, "Z", ["VO"]), (2006, "", ["VO", "ZAR"])],
        *[(2010, "", ["VO", None]), (2012, None, ["VO"]), (None, "b", ["VO", "KAY"])],
    ]
    assert_same_rows(
        answer("artist_careers", "edition address lineup", rows),
        [("VO", 5, 4, 2005, 2012, 2, 3, "Z"), ("ZAR", 1, 1, 2006, 2006, 1, 0, None)],
    )


def test_artist_retention(answer):
    rows = [
        (2004, ["VO"]),
        (2005, ["VO", "ZAR"]),
        (2005, ["VO"]),
        (2007, ["VO", "KAY", None]),
    ]
    assert_same_rows(
        answer("artist_retention", "edition lineup", [*rows, (None, ["ZAR"])]),
        [(2005, 0, 2, 2, 1.0), (2005, 2, 1, 2, 0.5), (2007, 0, 1, 1, 1.0)],
    )


def test_capacity_fill(answer):
    rows = [
        *[
            ("A", october_date(2), None),
            ("A", october_date(2), 300),
            ("A", october_date(2), 200),
        ],
        *[("A", october_date(1), 0), ("A", october_date(9), -5), ("A", None, None)],
        *[("", october_date(1), 70), ("", october_date(2), None), (None, None, 80)],
    ]
    assert_same_rows(
        answer("capacity_fill", "address start_date capacity", rows),
        [(1, 200, 3, 0), (2, 300, 2, 0), (3, 200, 3, 0), (5, 200, 3, 7), (7, 70, 7, 0)]
        + [(9, 80, 9, 0), *((event_id, None, None, None) for event_id in (4, 6, 8))],
    )


def test_duplicate_merge(answer):
    rows = [
        ("A", october_date(1), None, ["ZAR", None], False),
        ("A", october_date(1), 0, ["VO", "ZAR"], True),
        ("A", october_date(1), 500, None, False),
        *[("", october_date(1), 1, None, False)] * 2,
        *[("A", None, 2, [], False)] * 2,
    ]
    merged_df = answer(
        "duplicate_merge", "address start_date capacity lineup is_sold_out", rows
    )
    assert_same_rows(
        merged_df.select("event_id", "copies", "capacity", "lineup", "is_sold_out"),
        [(1, 3, 0, ["VO", "ZAR"], True), (4, 1, 1, [], False), (5, 1, 1, [], False)]
        + [(6, 1, 2, [], False), (7, 1, 2, [], False)],
    )


def test_venue_profile(answer):
    rows = [
        ("A", "Old", october_date(5), 2019, 100, ["VO"], ["D", "C", "C"], True),
        (
            "A",
            "New",
            october_date(5),
            2018,
            301,
            ["VO", "ZAR", None],
            ["D", "B"],
            False,
        ),
        ("A", None, october_date(9), None, 0, None, ["a"], False),
        ("A", "Undated", None, 2020, None, [], None, False),
        ("B", *[None] * 6, False),
        ("", "Nowhere", *[None] * 5, False),
    ]
    columns = "address venue_name start_date edition capacity lineup genre is_sold_out"
    assert_same_rows(
        answer("venue_profile", columns, rows),
        [("A", "New", 4, 2018, 2020, 200.5, 0.25, 2, ["D", "B", "C"])]
        + [("B", None, 1, None, None, None, 0.0, 0, [])],
    )


def test_listing_history(answer):
    updates = [
        (6, 9, "Fog"),
        (1, 0, "Fog"),
        (2, 1, "Fog"),
        (2, 1, "Fog"),
        (3, 4, "Dub"),
        (4, 4, None),
    ]
    rows = [
        (update_id, 7, scrape_time(days), name, name is None)
        for update_id, days, name in updates
    ]
    columns = "update_id listing_id scraped_at name removed"
    history_df = answer("listing_history", columns, rows, "listing_updates")
    assert_same_rows(
        history_df.select("version_no", "valid_from", "valid_to", "sightings", "name"),
        [
            (1, scrape_time(0), scrape_time(4), 2, "Fog"),
            (2, scrape_time(4), scrape_time(4), 1, "Dub"),
        ]
        + [(3, scrape_time(9), None, 1, "Fog")],
    )


def test_lineup_changes(answer):
    updates = [(3, "Kay b2b Vo"), (0, "Vo, Zar"), (1, "ZAR, vo"), (2, None), (3, "Kay")]
    rows = [
        *((7, scrape_time(days), lineup) for days, lineup in updates),
        (8, scrape_time(1), "Solo"),
    ]
    changes_df = answer(
        "lineup_changes", "listing_id scraped_at lineup", rows, "listing_updates"
    )
    assert_same_rows(
        changes_df.select("update_id", "artist", "change"),
        [(1, "KAY", "added"), (1, "ZAR", "dropped"), (5, "VO", "dropped")],
    )


def test_sellout_lead_times(answer):
    rows = [
        *[
            (1, scrape_time(5), "2019-10-11", "SOLD OUT"),
            (1, scrape_time(1), "2019-10-11", "sold out"),
        ],
        *[
            (2, scrape_time(0), "2019-10-11", None),
            (2, scrape_time(10), "2019-10-11T23:00", "SOLD OUT"),
        ],
        *[
            (3, scrape_time(0), "2019-10-11", "SOLD OUT CANCELLED"),
            (4, scrape_time(0), "soon", "SOLD OUT"),
        ],
    ]
    columns = "listing_id scraped_at start_date state"
    lead_times_df = answer("sellout_lead_times", columns, rows, "listing_updates")
    assert_same_rows(lead_times_df, [(2019, 2, 1, 9, 4.5)])


def test_festival_week_audit(answer):
    # Windows starting on the 10th and 14th tie with two events each; 2018 dates can't start the week.
    dates = [
        "2019-10-10",
        "2019-10-14",
        "2019-10-15T23:00",
        "2019-10-05",
        *["2018-10-10"] * 3,
    ]
    rows = [
        *((2019, "Fog", date) for date in dates),
        (2020, "Fog", dates[0]),
        (2019, None, dates[2]),
    ]
    audit_df = answer(
        "festival_week_audit", "file_year name start_date", rows, "raw_listings"
    )
    assert_same_rows(
        audit_df.select("row_id", "week_start", "days_off", "reason"),
        [(3, october_date(10), 1, "off_week"), (4, october_date(10), -5, "off_week")]
        + [(row_id, october_date(10), -365, "other_year") for row_id in (5, 6, 7)]
        + [(8, None, None, "other_year")],
    )


def test_event_series(answer):
    # The titles and their misspellings are synthetic.
    series = {
        "FOGHORN": [
            "FOGHORN #2",
            "FOGHORN PRESENTS: VO",
            "FOGHORN X DUB CELLAR",
            "FOGHORM",
        ],
        "DUB CELLAR": [
            "DUB CELLAR, 5 YEARS",
            "DUB CELLAR 12",
            "DUB CELLAR INVITEZ KAY",
        ],
        "DUB TOWER": ["DUB TOWER (LATE SHOW"],
        "X RAY": ["X RAY AFTERHOURS"],
        None: [""],
    }
    for name in ("FOGHORN", "DUB CELLAR", "DUB TOWER"):
        series[name].append(f"{name} AFTERHOURS")
    events = list(
        enumerate(((name, title) for name in series for title in series[name]), 1)
    )
    rows = [(title, october_date(day)) for day, (_, title) in events]
    assert_same_rows(
        answer("event_series", "event_name start_date", rows).drop(
            "editions", "addresses"
        ),
        [
            (event_id, name, name and len(series[name]))
            for event_id, (name, _) in events
        ],
    )
