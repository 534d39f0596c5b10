"""Parsing of timetable-style lineups, like ``22:30-23:30 An Act|-|23.30 - 1.00 Another``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gigledger.functions.schedule import MINUTES_PER_DAY
from gigledger.functions.tags import TIMETABLE_SEPARATOR

TIME_PATTERN = r"(2[0-4]|[01]?\d)[.:]([0-5]\d)"
SLOT_PATTERN = rf"(?s)\A *+{TIME_PATTERN} *+- *+{TIME_PATTERN} ++(.+)"


def parse_timetable_slots(listings: DataFrame) -> DataFrame:
    """Parse each lineup into one row per slot, with its act, start and end times, and duration."""

    def extract_group(group: int) -> Column:
        return F.regexp_extract("slot", SLOT_PATTERN, group)

    def parse_minute_of_day(hour_group: int) -> Column:
        return extract_group(hour_group).cast("int") % 24 * 60 + extract_group(
            hour_group + 1
        ).cast("int")

    entries = F.split("lineup", rf"\Q{TIMETABLE_SEPARATOR}\E")
    slots = F.filter(entries, lambda entry: entry.rlike(SLOT_PATTERN))
    return (
        listings.filter(F.col("lineup").contains("-"))
        .select("row_id", F.posexplode(slots).alias("position", "slot"))
        .withColumns(
            {
                "act": F.trim(extract_group(5)),
                "begins": parse_minute_of_day(1),
                "ends": parse_minute_of_day(3),
            }
        )
        .selectExpr(
            "row_id",
            "position + 1 AS slot_no",
            "act",
            "format_string('%02d:%02d', begins DIV 60, begins % 60) AS from_time",
            "format_string('%02d:%02d', ends DIV 60, ends % 60) AS to_time",
            f"pmod(ends - begins, {MINUTES_PER_DAY}) AS set_minutes",
        )
    )
