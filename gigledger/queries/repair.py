"""Outlier detection, imputation and deduplication for published events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gigledger.functions.geo import inside
from gigledger.operators import distributions, duplicates, repair
from gigledger.settings import CITY_BOUNDS, BoundingBox
from gigledger.sources.tables import read_table

EVENTS = "published_events"


def geo_box_filter(
    spark: SparkSession, data_dir: str, box: BoundingBox = CITY_BOUNDS
) -> DataFrame:
    """Return the events inside a bounding box, which defaults to the city bounds.

    Bounds are inclusive. Missing and swapped coordinates are treated as outside.
    """
    in_bounds_df = read_table(spark, data_dir, EVENTS).filter(inside(box))
    return in_bounds_df.select(
        "event_id", "edition", "event_name", "address", "latitude", "longitude"
    )


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find door prices below a third of, or above three times, their edition's median.

    Fixed thresholds can't track twenty years of price changes. Free and unpriced events are
    excluded. The lower median is used, so it is always an observed price.
    """
    return distributions.find_price_outliers(read_table(spark, data_dir, EVENTS))


def coordinate_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events located more than 250 metres from their address's reference point.

    Incorrect coordinates inside the city pass every quality rule. The reference point is the
    address's most frequent valid coordinate pair.
    """
    return repair.find_coordinate_outliers(read_table(spark, data_dir, EVENTS))


def coordinate_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing and out-of-bounds coordinates from the event's address.

    The fill value is the address's most frequent point within the city. ``origin`` is ``own``,
    ``address``, or ``none`` if there is no such point.
    """
    return repair.fill_coordinates(read_table(spark, data_dir, EVENTS))


def capacity_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill missing capacities from the last known value at the same address.

    Venues get rebuilt, so only events on or before the same day are used, latest first.
    ``donor_id`` identifies the source event and ``age_days`` gives the age of its value.
    """
    return repair.fill_capacities(read_table(spark, data_dir, EVENTS))


def duplicate_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge duplicate listings into one record per event.

    The deduplication key is name, start date and address. Scalars take the earliest non-null
    value, arrays are unioned, and flags are combined with OR.
    """
    return duplicates.merge_duplicates(read_table(spark, data_dir, EVENTS, spread=True))


def near_duplicate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate events by fuzzy matching on name.

    A match is an earlier record with the same address and start, and a name at edit distance 1
    or 2. Names under eight characters are ignored because they often match by chance.
    """
    return duplicates.find_near_duplicate_events(read_table(spark, data_dir, EVENTS))


def address_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest corrections for misspelt addresses.

    A typo makes one venue appear as two. The suggestion is the closest address within a
    case-insensitive edit distance of 2 that has the same digits and more events.
    """
    return duplicates.find_address_variants(read_table(spark, data_dir, EVENTS))
