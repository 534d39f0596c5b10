"""Parse genres and line-ups into arrays. Regexes run once on the full string, before splitting."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Standard line-up parsing: patterns to remove, and the separators between artists.
APOSTROPHE_PATTERN = "[\u2019\ufffd']"
PARENTHETICAL_PATTERN = r"\(.*?\)"
ARTIST_SEPARATOR_PATTERN = r"(?i)\s(?:vs|en|b2b)\s*"

# Strict parsing handles more variants of both and matches separators only as whole words.
STRICT_WHITESPACE_PATTERN = "[\u00a0\t\r\n]"
STRICT_APOSTROPHE_PATTERN = "['\u0092\u2019\ufffd]"
STRICT_PARENTHETICAL_PATTERN = r"\([^)]*+\)"
STRICT_ARTIST_SEPARATOR_PATTERN = r"(?i)(?<= )(?:vs\.|vs|en|b2b)(?=[ ,]|\z)"
TIMETABLE_SEPARATOR = "|-|"


def genre_list(text: Column | str) -> Column:
    """Split on commas and dots into uppercase tags of ASCII letters, digits and whitespace.

    Tags are trimmed before other characters are removed, so ``fog step !`` keeps a trailing space.
    """
    tags = F.regexp_replace(F.upper(F.trim(text)), " *+[,.] *+", ",")
    return F.array_remove(F.split(_remove_patterns(tags, r"[^A-Z0-9\s,]+"), ","), "")


def lineup_list(text: Column | str) -> Column:
    """Split a line-up into uppercase artist names, removing parentheticals such as ``(live)``.

    Separators also match word prefixes, so ``Vo Enzar`` is incorrectly split in two. The
    published historical data was parsed this way; ``strict_lineup_list`` avoids the problem.
    """
    cleaned = _remove_patterns(F.trim(text), APOSTROPHE_PATTERN, PARENTHETICAL_PATTERN)
    return _split_artists(F.regexp_replace(cleaned, ARTIST_SEPARATOR_PATTERN, ","))


def strict_lineup_list(text: Column | str) -> Column:
    """Split like ``lineup_list``, but match only whole-word separators and also split timetables."""
    normalized = F.trim(F.regexp_replace(text, STRICT_WHITESPACE_PATTERN, " "))
    cleaned = _remove_patterns(
        normalized, STRICT_APOSTROPHE_PATTERN, STRICT_PARENTHETICAL_PATTERN
    )
    comma_separated = F.replace(cleaned, F.lit(TIMETABLE_SEPARATOR), F.lit(","))
    return _split_artists(
        F.regexp_replace(comma_separated, STRICT_ARTIST_SEPARATOR_PATTERN, ",")
    )


def distinct_non_null(array_col: Column | str) -> Column:
    """Remove duplicates and nulls from an array."""
    return F.array_except(array_col, F.array(F.lit(None).cast("string")))


def _remove_patterns(text: Column, *patterns: str) -> Column:
    return reduce(
        lambda acc, pattern: F.regexp_replace(acc, pattern, ""), patterns, text
    )


def _split_artists(text: Column) -> Column:
    artists = F.split(F.upper(text), ",")
    return F.array_remove(F.transform(artists, lambda artist: F.trim(artist)), "")
