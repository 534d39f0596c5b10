"""Queries on artist bookings, careers and the co-billing graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gigledger.operators import artists, identity, intervals, lineups, network, scenes
from gigledger.sources.tables import read_table


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "published_events", spread=True)


def top_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most-booked artists per edition.

    Cancelled events and the ``TBA`` placeholder are excluded, and ties are broken by artist name.
    ``first_billed`` counts the line-ups that list the artist first.
    """
    return artists.top_artists(_read_events(spark, data_dir))


def artist_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's debut, last appearance, longest streak and home venue.

    Streaks and gaps are measured in consecutive years. The home venue is the artist's most
    frequent address.
    """
    return artists.artist_careers(_read_events(spark, data_dir))


def artist_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly artist retention for each debut cohort.

    Artists may skip years and return, so retention does not always decrease monotonically.
    Editions before the festival's first year are typos and do not count as debuts.
    """
    return artists.artist_retention(_read_events(spark, data_dir))


def artist_clashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find artists booked at different addresses at overlapping times.

    A clash can indicate an incorrect time, two acts sharing a name, or several sets in one night.
    Returns one row per artist and event, with the number of conflicting events.
    """
    return intervals.find_artist_clashes(_read_events(spark, data_dir))


def artist_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve line-up entries to canonical artists, handling titles, typos and joint billings.

    Without entity resolution, reports count ``DJ VO``, ``VO LIVE`` and ``VO`` as three artists.
    ``matched_by`` records the match method so that low-confidence matches can be filtered out.
    """
    return identity.resolve_artist_identities(_read_events(spark, data_dir))


def artist_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of artists who appear together in multiple line-ups.

    These are the edges of the co-billing graph. ``affinity`` is the Jaccard similarity of the
    two artists' event sets.
    """
    return network.find_repeated_pairs(_read_events(spark, data_dir))


def artist_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the co-billing graph.

    Small components are groups isolated from the main network. Each component is labelled with
    its first artist, and an artist who always plays alone forms a singleton component.
    """
    return network.find_artist_components(_read_events(spark, data_dir))


def artist_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each artist's PageRank in the co-billing graph.

    Edges are weighted by shared event count, and the scores sum to 1 after 20 iterations. Artists
    who never share a line-up are omitted.
    """
    return network.compute_artist_rank(_read_events(spark, data_dir))


def artist_scenes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect scenes: communities of artists who play together much more than with others.

    Scenes classify artists without relying on genre tags, which many events lack. Each artist
    belongs to exactly one scene, labelled with its most active member.
    """
    return scenes.artist_scenes(_read_events(spark, data_dir))


def similar_lineups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of events with near-duplicate line-ups.

    This identifies recurring shows under new names. Both line-ups must have at least four artists
    and a Jaccard similarity of at least 0.8. The search is exact, with no false negatives.
    """
    return lineups.find_similar_lineups(_read_events(spark, data_dir))
