"""Normalize dates, numbers and prices to the site's standard format, which cleaning expects."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gigledger.functions.schedule import parse_date
from gigledger.functions.text import extract_first_group
from gigledger.functions.values import DOOR_LABEL, FREE, PRESALE_LABEL

# The optional currency and whole euros after a price label, and the two possible cents suffixes.
EUROS_PATTERN = r"[\s\xa0]*+(?:€|EUR)?[\s\xa0]*+(\d{1,3})"
CENTS_PATTERN = r"[.,](\d\d)(?![.,]?\d)"
NO_CENTS_PATTERN = r"[.,]-"

# Qualifiers and units that can be ignored when parsing a capacity.
QUALIFIER_PATTERN = "about|approx|approximately|around|ca|circa|max|maximum|up to"
CAPACITY_UNIT_PATTERN = "guests|people|persons|visitors"


def usual_moment(text: Column | str) -> Column:
    """Normalize a datetime string to year-first order, with ``24:00`` as ``00:00`` the next day."""
    text = F.regexp_replace(text, r"^ *+(\d\d)-(\d\d)-(\d{4})", "$3-$2-$1")
    next_midnight = format_next_day_time(parse_date(text), F.lit("00:00"))
    return F.coalesce(F.when(F.trim(text).endswith("T24:00"), next_midnight), text)


def format_next_day_time(date: Column, time: Column) -> Column:
    """Format a datetime string for ``time`` on the day after ``date``."""
    return F.concat(F.date_add(date, 1).cast("string"), F.lit("T"), time)


def usual_price(text: Column | str) -> Column:
    """Normalize prices like ``door: € 12.50`` or ``Door: 12,-`` to the standard format."""
    for label in (PRESALE_LABEL, DOOR_LABEL):
        text = F.regexp_replace(
            text, f"(?i){label}{EUROS_PATTERN}{CENTS_PATTERN}", f"{label} $1,$2"
        )
        text = F.regexp_replace(
            text, f"(?i){label}{EUROS_PATTERN}{NO_CENTS_PATTERN}", f"{label} $1,00"
        )
    return F.regexp_replace(text, rf"(?i)^ *+{FREE} *+\z", FREE)


def usual_count(text: Column | str) -> Column:
    """The number in a text like ``about 130 people``; null for ``2k`` or ``Room 2``."""
    count_pattern = rf"(?i)^ *+(?:(?:{QUALIFIER_PATTERN})\.? *+)?(\d{{1,9}}) *+(?:{CAPACITY_UNIT_PATTERN})? *+\z"
    return extract_first_group(text, count_pattern)


def usual_degrees(text: Column | str, like: float) -> Column:
    """Normalize a coordinate's sign and decimal point position to match the reference ``like``."""
    digits = F.translate(
        extract_first_group(text, r"^ *+[+-]?(\d++[.,]?\d*+) *+\z"), ".,", ""
    )
    sign = "-" if like < 0 else ""
    num_integer_digits = len(str(int(abs(like))))
    return F.regexp_replace(digits, rf"^(\d{{{num_integer_digits}}})", f"{sign}$1.")
