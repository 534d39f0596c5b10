"""Inject nulls, duplicates, edge-case values and key skew into the smallest sample tables."""

from __future__ import annotations

import datetime as dt
import math
import random
from decimal import Decimal

from tests.support import COLUMN_DEFAULTS, NOON, data_dir, load

# All values are synthetic, and many are deliberately malformed.
EDGE_CASE_TIMESTAMPS = [
    "",
    "2019-02-30T10:00",
    "2019-10-18",
    "18-10-2019",
    "2019-10-18T24:00",
    "2019-10-18T03:00",
    " 2019-10-18T23:00:59 ",
    "1970-01-01T00:00",
    "T10:00",
]
EDGE_CASE_RAW_VALUES = {
    "name": [
        "",
        "  ",
        "FEST",
        "fest: Éé @ Hall FEST",
        " Placeholder NIGHTS ",
        '"Q", \\ 🎧',
        "***",
    ],
    "start_date": EDGE_CASE_TIMESTAMPS,
    "end_date": EDGE_CASE_TIMESTAMPS,
    "location": ["", " (closed) ", "éCLAIR (a) bar (b)", "Zz", "Aa"],
    "address": ["", "  ", "(none)", "ÉLAN  lane 1 (rear)", "élan  Lane 1"],
    "latitude": ["", "52,37", "5237", "4.9", " +52.37 ", "5.237e1", "91", "0"],
    "longitude": ["", "4,9", "-4.9", "52.37", ".5", "181"],
    "capacity": ["", " 007 ", "-5", "1.0", "about 90", "2147483647", "2147483648"],
    "price": [
        "",
        " Free entrance ",
        "FREE ENTRANCE",
        "Presale: 100,00Door: 9,50",
        "door: € 7,-",
    ],
    "genre": ["", ",.", "fog step !, \u00a0Dub.dub", "é, \t"],
    "lineup": [
        "",
        " , ",
        "Vo Enzar vs. O'Kay (live) b2b (x",
        "22:00-24.00 Vo|-|0:00 - 1:30 Zar",
    ],
    "state": ["", "sold out", "Sold out, then cancelled", "postponed"],
}
EDGE_CASE_TIMES = ["", "24:00", "7:00", "02:30", "00:00", "23:59"]
EDGE_CASE_DATES = [
    dt.date(1970, 1, 1),
    dt.date(2019, 3, 31),
    dt.date(2019, 10, 27),
    dt.date(2036, 1, 1),
]
EDGE_CASE_EVENT_VALUES = {
    "edition": [1, 1970, 2004, 2036],
    "event_name": ["", "LATE SHOW", "LATE SHOWS", "LÄTE SHOW 🎧", "LATE  SHOW"],
    "start_date": EDGE_CASE_DATES,
    "start_time": EDGE_CASE_TIMES,
    "end_date": EDGE_CASE_DATES,
    "end_time": EDGE_CASE_TIMES,
    "event_duration_min": [math.nan, math.inf, -math.inf, 0.0, -60.0, 0.25],
    "venue_name": ["", "Annex"],
    "address": ["", " ", "Busy Lane 11", "busy lane 1", "Busy Lanes 1", "Büsy Lane 1"],
    "latitude": [math.nan, math.inf, 0.0, 52.28, 52.5, -90.0],
    "longitude": [math.nan, -math.inf, 0.0, 4.63, 5.08, 180.0],
    "price_presale": [Decimal("-1.00"), Decimal("0.00"), Decimal("99.99")],
    "price_door": [
        Decimal("-1.00"),
        Decimal("0.00"),
        Decimal("0.01"),
        Decimal("99.99"),
    ],
    "capacity": [0, -1, 2**31 - 1, -(2**31)],
    "genre": [
        [],
        [None],
        ["", "DUB", None, "DUB", "dub "],
        ["DUB", "FOG", "D U B", "!", "STEP"],
    ],
    "lineup": [
        [],
        [None],
        [None, "", "TBA", "VO", "VO"],
        ["VO", "ZAR", "\uff21", "🎧"],
        ["ZAR", "VO", "🎧", "\uff21", "KAY"],
    ],
}
EDGE_CASE_VALUES = {
    "raw_listings": EDGE_CASE_RAW_VALUES,
    "listing_updates": {
        **EDGE_CASE_RAW_VALUES,
        "scraped_at": [NOON],
        "removed": [True, False],
    },
    "published_events": EDGE_CASE_EVENT_VALUES,
    "csv_lines": {
        "line": ["", "  \r", 'a,"b', 'a"b,c', '"a""b",\\,""', "," * 20, "x\r\r"]
    },
    "agenda_pages": {"html": ["", "<p>Please agree to cookies"], "fetched_at": [NOON]},
    "event_pages": {"html": ["", '<div id="eventinfo"></div>'], "fetched_at": [NOON]},
    "quality_rules": {"kind": ["VALUES"], "column_name": ["Edition", "a`b", "lineup"]},
}
SKEWED_KEYS = {
    "raw_listings": {"address": "Busy Lane 1", "listing_id": 7},
    "listing_updates": {"listing_id": 7},
    "published_events": {
        "address": "Busy Lane 1",
        "start_date": dt.date(2019, 10, 18),
        "start_time": "23:00",
    },
}
NON_NULLABLE_COLUMNS = {*COLUMN_DEFAULTS, "file_name", "line_no", "kind", "column_name"}


def generate_edge_case_rows(table: str) -> list[dict]:
    """Generate deterministic rows with unique IDs, except for duplicate ``listing_updates`` rows."""
    rng = random.Random(table)
    base_rows = load(data_dir("sf0.001"), table)
    id_column, *columns = base_rows[0]
    non_nullable = NON_NULLABLE_COLUMNS | (
        {"listing_id"} if table == "listing_updates" else set()
    )
    rows = []
    for row_id, base_row in enumerate(
        base_rows + rng.choices(base_rows, k=len(base_rows) // 2 + 10), 1
    ):
        row = {**base_row, id_column: row_id}
        if row_id % 3 == 0:
            row.update(SKEWED_KEYS.get(table, {}))
        for column in columns if row.get("line_no") != 1 else ():
            if column in EDGE_CASE_VALUES[table] and rng.random() < 0.15:
                row[column] = rng.choice(EDGE_CASE_VALUES[table][column])
            elif column not in non_nullable and rng.random() < 0.05:
                row[column] = None
        rows.append(row)
    if table == "listing_updates":
        rows += rng.choices(rows, k=40) + [rows[2]] * 40
    rng.shuffle(rows)
    return rows
