"""String cleaning for event titles, venue names and addresses."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from gigledger.settings import NamingConfig

# Matches from the first opening to the last closing parenthesis in a place name.
PARENTHETICAL_PATTERN = r"\(.*\)"
# Matches from the first to the last ASCII letter, digit or underscore.
WORD_SPAN_PATTERN = r"(?s)\w(?:.*\w)?"


def is_not_blank(text: Column | str) -> Column:
    """Return true unless the text is null, empty or only spaces."""
    return F.coalesce(F.trim(text) != "", F.lit(False))


def extract_first_group(text: Column | str, pattern: str) -> Column:
    """Extract the first capture group of the first match, returning null if missing or empty."""
    return F.nullif(F.regexp_extract(text, pattern, 1), F.lit(""))


def extract_digits(text: Column | str) -> Column:
    """Remove all characters except ASCII digits."""
    return F.regexp_replace(text, r"\D+", "")


def is_event(name: Column | str, naming: NamingConfig) -> Column:
    """Return false for null titles and excluded titles (generic festival announcements)."""
    excluded = [title.lower() for title in naming.excluded_names]
    return F.isnotnull(name) & ~F.lower(F.trim(name)).isin(excluded)


def event_name(name: Column | str, naming: NamingConfig) -> Column:
    """Uppercase the title and strip the series tag, ``@ venue`` and surrounding punctuation."""
    tag = re.escape(naming.series_tag.upper())
    title = F.upper(F.trim(name))
    for prefix in (f"{tag} ", f"{tag}: "):
        title = F.trim(F.regexp_replace(title, rf"^{prefix}| {tag}\z", ""))
    return F.regexp_extract(F.substring_index(title, "@", 1), WORD_SPAN_PATTERN, 0)


def tidy_place(text: Column | str) -> Column:
    """Remove the parenthetical from a venue name or address and convert to title case."""
    return F.initcap(F.trim(F.regexp_replace(text, PARENTHETICAL_PATTERN, "")))
