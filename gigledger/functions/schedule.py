"""Date, time and duration expressions, all independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gigledger.functions.text import extract_first_group

MINUTES_PER_DAY = 1440
TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"


def parse_date(text: Column | str) -> Column:
    """The date of a text like ``2019-10-18T23:00``; null unless it is a real day."""
    return extract_first_group(
        F.trim(text), r"^((?!0000)\d{4}-\d\d-\d\d)(?:T|\z)"
    ).try_cast("date")


def parse_time(text: Column | str) -> Column:
    """Extract the time after the first ``T`` as ``HH:mm``, returning null if invalid."""
    return extract_first_group(
        F.trim(text), rf"^[^T]*+T({TIME_PATTERN})(?::[0-5]\d)?\z"
    )


def minute_of_day(time: Column | str) -> Column:
    """Convert an ``HH:mm`` string to minutes since midnight, returning null if invalid."""
    hours = F.substring(time, 1, 2).cast("int")
    minutes = F.substring(time, 4, 2).cast("int")
    return F.when(F.rlike(time, F.lit(rf"^{TIME_PATTERN}\z")), hours * 60 + minutes)


def to_local_epoch_minutes(date: Column | str, time: Column | str) -> Column:
    """Convert a local date and time to minutes since 1970-01-01, ignoring daylight saving time."""
    return F.unix_date(date).cast("bigint") * MINUTES_PER_DAY + minute_of_day(time)


def to_local_timestamp(epoch_minutes: Column) -> Column:
    """Convert a ``to_local_epoch_minutes`` value to a timestamp without time zone."""
    return (
        F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
        + F.expr("INTERVAL 1 MINUTE") * epoch_minutes
    )


def elapsed_minutes(start: Column, end: Column, timezone: str) -> Column:
    """Compute the elapsed minutes between two ``to_local_epoch_minutes`` values in ``timezone``.

    At DST transitions, an ambiguous time resolves to its first occurrence, and a nonexistent
    time shifts forward by the length of the gap.
    """
    utc_start, utc_end = (
        F.convert_timezone(
            F.lit(timezone), F.lit("UTC"), to_local_timestamp(epoch_minutes)
        )
        for epoch_minutes in (start, end)
    )
    return (utc_end - utc_start).cast("bigint") / 60
