"""Strict RFC 4180 parsing of a single CSV line.

Spark's CSV reader is lenient about malformed quoting. Loaders need to detect malformed lines,
so the grammar is defined explicitly here.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gigledger.schemas import RAW_FIELDS

HEADER = ",".join(RAW_FIELDS)
BYTE_ORDER_MARK = "\ufeff"
FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'


def strip_carriage_return(line: Column) -> Column:
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def is_header(line: Column) -> Column:
    """Check whether the line matches the raw header, ignoring case and a byte-order mark."""
    return F.coalesce(line.rlike(rf"(?i)^{BYTE_ORDER_MARK}?{HEADER}\z"), F.lit(False))


def is_well_quoted(line: Column) -> Column:
    return line.rlike(rf"^{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+\z")


def split_raw_fields(line: Column) -> Column:
    """Split a correctly quoted line into raw fields, preserving the quotes."""
    return F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f",({FIELD_PATTERN})"), 1
    )


def field_value(written: Column) -> Column:
    """Unquote and unescape a raw field, returning null if it is empty."""
    unquoted = F.substring(written, 2, F.length(written) - 2)
    return (
        F.when(written.isin("", '""'), None)
        .when(written.startswith('"'), F.replace(unquoted, F.lit('""'), F.lit('"')))
        .otherwise(written)
    )
