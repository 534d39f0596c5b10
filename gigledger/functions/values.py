"""Parse numbers, prices and flags from free text. Invalid input yields null instead of raising."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gigledger.functions.text import extract_first_group

# Labels and formats the site uses for prices and listing status.
FREE = "Free entrance"
PRESALE_LABEL = "Presale:"
DOOR_LABEL = "Door:"
AMOUNT_PATTERN = r"\s*(\d{1,3},\d{2})"
SOLD_OUT = "SOLD OUT"
CANCELLED = "CANCELLED"

INTEGER_PATTERN = r"^\s*+[+-]?\d++\s*+\z"
FLOAT_PATTERN = r"^\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"


def whole_number(text: Column) -> Column:
    """Parse a 32-bit integer from ASCII digits with an optional sign."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))


def real_number(text: Column) -> Column:
    """Parse a double with an optional sign, decimal point and exponent."""
    return F.when(text.rlike(FLOAT_PATTERN), text.try_cast("double"))


def extract_amount(text: Column | str, label: str) -> Column:
    """The first amount that follows the label in a price text, as written; 0 for free entrance."""
    return F.when(F.trim(text) == FREE, "0").otherwise(
        extract_first_group(text, label + AMOUNT_PATTERN)
    )


def coalesce_price(*amounts: Column | str) -> Column:
    """Cast the first non-null amount to decimal. 100 or more overflows to null, with no fallback."""
    return F.replace(F.coalesce(*amounts), F.lit(","), F.lit(".")).try_cast(
        "decimal(4,2)"
    )


def contains_phrase(state: Column | str, phrase: str) -> Column:
    """Check case-insensitively for ``phrase``, which must be uppercase. Return false for null."""
    return F.coalesce(F.upper(state).contains(phrase), F.lit(False))


def sale_status(state: Column | str) -> Column:
    """Return ``cancelled``, ``sold_out`` or ``on_sale``, in that order of precedence."""
    return (
        F.when(contains_phrase(state, CANCELLED), "cancelled")
        .when(contains_phrase(state, SOLD_OUT), "sold_out")
        .otherwise("on_sale")
    )


def shape(text: Column | str) -> Column:
    """Build a format mask, replacing each run of digits with ``9`` and of letters with ``a``."""
    digits_masked = F.regexp_replace(F.trim(text), "[0-9]+", "9")
    return F.regexp_replace(
        F.regexp_replace(digits_masked, "[A-Za-z]+", "a"), " {2,}", " "
    )
