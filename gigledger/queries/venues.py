"""Venue queries: profiles, entity resolution, and temporal and spatial analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gigledger.operators import intervals, spatial, venues
from gigledger.settings import TIME_ZONE
from gigledger.sources.tables import read_table

EVENTS = "published_events"


def venue_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each address: latest name, active years, capacity, sell-out rate and top genres.

    Capacity is the exact median of the positive values, and the top genres are the three with
    the most events.
    """
    return venues.build_venue_profiles(read_table(spark, data_dir, EVENTS))


def venue_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group addresses into venues by shared names or coordinates.

    Venues move and addresses get misspelt. Each group is a connected component of matching
    addresses, identified by the address with the most events.
    """
    return venues.resolve_venue_identities(read_table(spark, data_dir, EVENTS))


def venue_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each event, count the other events that overlap it in time at the same address.

    Overlaps indicate multi-room venues, and identical intervals indicate duplicates. Cancelled
    events and those without a valid interval are excluded; adjacent intervals don't overlap.
    """
    return intervals.count_venue_overlaps(read_table(spark, data_dir, EVENTS))


def elapsed_duration(
    spark: SparkSession, data_dir: str, zone: str = TIME_ZONE
) -> DataFrame:
    """Compute each event's elapsed duration, accounting for daylight saving time (DST).

    The festival falls in the week when DST ends, so some events last an hour longer than their
    wall-clock times suggest. ``clock_shift_min`` is that difference.
    """
    return intervals.compute_elapsed_durations(
        read_table(spark, data_dir, EVENTS), zone
    )


def city_load_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a timeline of concurrent event counts and total capacity.

    There is one row per distinct start or end timestamp, valid until the next. Cancelled events
    are excluded, and an unknown capacity counts as 0.
    """
    return intervals.build_load_timeline(read_table(spark, data_dir, EVENTS))


def nearest_venues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each address's three nearest neighbours within 500 metres.

    An address is located at its most frequent point within the city. Distances are rounded to
    whole metres, and ties are broken by address.
    """
    return spatial.find_nearest_venues(read_table(spark, data_dir, EVENTS))


def map_grid_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per grid cell and edition, with a total for each cell's 3x3 neighbourhood.

    A cell is about 275 metres wide. ``is_peak`` is true if none of its eight neighbours has more
    events in that edition.
    """
    return spatial.compute_grid_density(read_table(spark, data_dir, EVENTS))
