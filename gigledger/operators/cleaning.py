"""Clean the 14 raw text fields of a listing into 18 typed columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gigledger.functions import schedule, tags, text, values
from gigledger.operators.joins import join_dimension, materialize_for_size_stats
from gigledger.schemas import CLEAN_COLUMNS, RAW_COLUMNS, require_columns
from gigledger.settings import DEFAULT_NAMING, NamingConfig


def filter_event_listings(
    listings: DataFrame, naming: NamingConfig = DEFAULT_NAMING
) -> DataFrame:
    """Drop listings that have no title or only announce the festival."""
    return listings.filter(text.is_event("name", naming))


def with_schedule(listings: DataFrame) -> DataFrame:
    """Parse the start and end strings into dates and times, and add duration and edition."""
    parsed = listings.withColumns(
        {
            "start_time": schedule.parse_time("start_date"),
            "start_date": schedule.parse_date("start_date"),
            "end_time": schedule.parse_time("end_date"),
            "end_date": schedule.parse_date("end_date"),
        }
    )
    start = schedule.to_local_epoch_minutes("start_date", "start_time")
    end = schedule.to_local_epoch_minutes("end_date", "end_time")
    return parsed.withColumns(
        {
            "event_duration_min": (end - start).cast("double"),
            "edition": F.year("start_date"),
        }
    )


def with_prices(listings: DataFrame, source: str = "price") -> DataFrame:
    """Extract presale and door prices from ``source``. A missing price falls back to the other."""
    amounts = listings.withColumns(
        {
            "price_presale": values.extract_amount(source, values.PRESALE_LABEL),
            "price_door": values.extract_amount(source, values.DOOR_LABEL),
        }
    )
    return amounts.withColumns(
        {
            "price_presale": values.coalesce_price("price_presale", "price_door"),
            "price_door": values.coalesce_price("price_door", "price_presale"),
        }
    )


def with_numbers_and_flags(listings: DataFrame) -> DataFrame:
    """Parse coordinates and capacity as numbers, and add the sold-out and cancelled flags."""
    return listings.withColumns(
        {
            "latitude": values.real_number(F.col("latitude")),
            "longitude": values.real_number(F.col("longitude")),
            "capacity": values.whole_number(F.col("capacity")),
            "is_sold_out": values.contains_phrase("state", values.SOLD_OUT),
            "is_cancelled": values.contains_phrase("state", values.CANCELLED),
        }
    )


def with_tidy_places(listings: DataFrame) -> DataFrame:
    """Normalize ``location`` and ``address``."""
    return listings.withColumns(
        {name: text.tidy_place(name) for name in ("location", "address")}
    )


def parse_listing_fields(
    listings: DataFrame, naming: NamingConfig = DEFAULT_NAMING
) -> DataFrame:
    """Apply all row-level cleaning, producing every clean column except ``venue_name``.

    The normalized ``location`` and any columns other than the raw fields are preserved.
    """
    require_columns(listings, RAW_COLUMNS)
    split_lineup = (
        tags.strict_lineup_list if naming.strict_lineups else tags.lineup_list
    )
    return (
        filter_event_listings(listings, naming)
        .transform(with_schedule)
        .transform(with_prices)
        .transform(with_numbers_and_flags)
        .transform(with_tidy_places)
        .withColumns(
            {
                "event_name": text.event_name("name", naming),
                "genre": tags.genre_list("genre"),
                "lineup": split_lineup("lineup"),
            }
        )
    )


def name_sort_key(column: str) -> Column:
    """Build a key that sorts venue names by length, then by ``text``, with nulls first."""
    return F.struct(F.length(column).alias("size"), F.col(column).alias("text"))


def shortest_name(column: str) -> Column:
    """Return an aggregate expression for the name that sorts first by ``name_sort_key``."""
    return F.min(name_sort_key(column)).text


def build_venue_dimension(
    listings: DataFrame,
    naming: NamingConfig = DEFAULT_NAMING,
    *,
    keep_null: bool = False,
) -> DataFrame:
    """Return one ``venue_name`` and the ``listings`` count per normalized address.

    Accepts batch or streaming input. With ``keep_null``, an extra row counts the listings with a
    null address.
    """
    events = filter_event_listings(listings, naming)
    return _venues(events if keep_null else events.filter("address IS NOT NULL"))


def with_venue_names(
    df: DataFrame, venues: DataFrame, spread_by: Sequence[str]
) -> DataFrame:
    """Add ``venue_name`` by joining the venue dimension on address.

    Hot keys are detected from the dimension's ``listings`` counts, so ``df`` is scanned only once.
    A dimension row with a null address never matches, but supplies the null-key count.
    """
    venues = materialize_for_size_stats(venues)
    names, counts = (
        venues.select("address", name) for name in ("venue_name", "listings")
    )
    return join_dimension(df, names, ["address"], spread_by=spread_by, counts=counts)


def _venues(events: DataFrame) -> DataFrame:
    # Raw spellings repeat heavily, so pre-aggregate before normalizing. Streaming queries skip this
    # because they allow only one aggregation.
    if events.isStreaming:
        spelling_counts = events.withColumn("count", F.lit(1))
    else:
        spelling_counts = events.groupBy("address", "location").count()
    return (
        with_tidy_places(spelling_counts)
        .groupBy("address")
        .agg(
            shortest_name("location").alias("venue_name"),
            F.sum("count").alias("listings"),
        )
    )


def clean_listings(
    listings: DataFrame, naming: NamingConfig = DEFAULT_NAMING, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the ``keep`` columns and the 18 clean columns, with one venue name per address.

    ``keep`` should identify rows, because it is also used to salt skewed addresses in the join.
    """
    parsed = parse_listing_fields(listings, naming)
    spread_by = keep or ["event_name", "start_date", "lineup"]
    enriched = with_venue_names(
        parsed, _venues(filter_event_listings(listings, naming)), spread_by
    )
    return enriched.select(*keep, *CLEAN_COLUMNS)


def find_venue_aliases(
    listings: DataFrame, naming: NamingConfig = DEFAULT_NAMING
) -> DataFrame:
    """Return the venue names that the shortest-name rule overwrites.

    An alias that doesn't contain the canonical name isn't ``related`` and may be another venue.
    """
    aliases = materialize_for_size_stats(
        filter_event_listings(listings, naming)
        .filter("address IS NOT NULL")
        .transform(with_tidy_places)
        .groupBy("address", F.col("location").alias("alias_name"))
        .agg(
            F.count("*").alias("listings"),
            F.min("file_year").alias("first_year"),
            F.max("file_year").alias("last_year"),
        )
    )
    canonical_names = aliases.groupBy("address").agg(
        shortest_name("alias_name").alias("venue_name")
    )
    return (
        join_dimension(aliases, canonical_names, ["address"], spread_by=["alias_name"])
        .filter("alias_name IS NOT NULL AND alias_name IS DISTINCT FROM venue_name")
        .selectExpr(
            "address",
            "alias_name",
            "venue_name",
            "listings",
            "first_year",
            "last_year",
            "(venue_name != '' AND contains(lower(alias_name), lower(venue_name))) IS TRUE"
            " AS related",
        )
    )
