"""Exact similarity join on event lineups, using prefix filtering.

Each lineup is sorted by ascending artist frequency. Two lineups that meet the similarity
threshold must share an artist in their prefixes (Bayardo, Ma and Srikant, "Scaling up all pairs
similarity search", WWW 2007). Only rare artists generate candidate pairs; the most frequent
artists sort last and fall outside the prefixes.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gigledger.functions.tags import distinct_non_null
from gigledger.operators.joins import join_dimension, join_many_to_many
from gigledger.sources.scratch import materialize


def find_similar_lineups(
    events: DataFrame, threshold: Fraction = Fraction("0.8"), min_artists: int = 4
) -> DataFrame:
    """Return all event pairs whose artist sets have a Jaccard similarity of at least ``threshold``.

    The search runs on distinct lineups and events are joined back at the end, so a recurring
    lineup costs only the extra pairs it adds to the result.
    """
    event_lineups = materialize(
        events.filter(F.size("lineup") >= min_artists)
        .select("event_id", F.sort_array(distinct_non_null("lineup")).alias("artists"))
        .filter(F.size("artists") >= min_artists)
        .withColumn("bill", F.unhex(F.sha2(F.to_json("artists"), 256)))
    )
    exact_matches = (
        event_lineups.groupBy("bill", F.size("artists").alias("size"))
        .count()
        .filter("count > 1")
        .selectExpr(
            "bill", "bill AS other", "size AS shared_artists", "1D AS similarity"
        )
    )
    matches = materialize(
        _find_similar_lineup_pairs(event_lineups, threshold).unionByName(exact_matches)
    )

    left_events = event_lineups.selectExpr("bill", "event_id AS one")
    right_events = event_lineups.selectExpr("bill AS other", "event_id AS another")
    left_matches = materialize(join_many_to_many(left_events, matches, ["bill"]))
    return (
        join_many_to_many(right_events, left_matches, ["other"])
        .filter("bill != other OR one < another")
        .selectExpr(
            "least(one, another) AS event_a",
            "greatest(one, another) AS event_b",
            "shared_artists",
            "similarity",
        )
    )


def _find_similar_lineup_pairs(
    event_lineups: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the pairs of distinct lineups (``bill``, ``other``) that meet the threshold."""
    sorted_lineups = materialize(_sort_artists_by_frequency(event_lineups))
    candidates = materialize(_generate_candidate_pairs(sorted_lineups, threshold))
    other_lineups = sorted_lineups.selectExpr(
        "bill AS other", "artists AS other_artists"
    )
    with_artists = join_dimension(
        candidates, sorted_lineups, ["bill"], "inner", spread_by=["other"]
    )
    return (
        join_dimension(
            with_artists, other_lineups, ["other"], "inner", spread_by=["bill"]
        )
        .selectExpr(
            "*", "size(array_intersect(artists, other_artists)) AS shared_artists"
        )
        .selectExpr("*", "size + size(other_artists) - shared_artists AS either")
        .filter(f"shared_artists >= {_ceil_fraction_sql(threshold, 'either')}")
        .selectExpr(
            "bill", "other", "shared_artists", "shared_artists / either AS similarity"
        )
    )


def _sort_artists_by_frequency(event_lineups: DataFrame) -> DataFrame:
    """Deduplicate lineups and sort their artists by the number of lineups they appear in."""
    lineups = event_lineups.select("bill", "artists").distinct()
    lineup_artists = lineups.selectExpr("bill", "explode(artists) AS artist")
    frequencies = materialize(
        lineup_artists.groupBy("artist").agg(F.count("*").alias("fame"))
    )
    return (
        join_dimension(
            lineup_artists, frequencies, ["artist"], "inner", spread_by=["bill"]
        )
        .groupBy("bill")
        .agg(F.expr("sort_array(collect_list(struct(fame, artist))).artist AS artists"))
        .withColumn("size", F.size("artists"))
    )


def _generate_candidate_pairs(
    sorted_lineups: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the lineup pairs that pass the prefix and positional filters for the threshold."""

    def explode_prefix(min_overlap: Fraction) -> DataFrame:
        prefix_sql = (
            f"slice(artists, 1, size - {_ceil_fraction_sql(min_overlap, 'size')} + 1)"
        )
        return sorted_lineups.selectExpr(
            "bill", "size", f"posexplode({prefix_sql}) AS (position, artist)"
        )

    # The smaller lineup of a pair must share a larger fraction of its artists, so its prefix is shorter.
    overlap_ratio = threshold / (1 + threshold)
    short_prefixes = explode_prefix(2 * overlap_ratio).toDF(
        "other", "other_size", "other_position", "artist"
    )
    return (
        join_many_to_many(explode_prefix(threshold), short_prefixes, ["artist"])
        .filter("other_size < size OR (other_size = size AND other < bill)")
        .filter(
            "least(size - position, other_size - other_position)"
            f" >= {_ceil_fraction_sql(overlap_ratio, 'size + other_size')}"
        )
        .select("bill", "other")
        .distinct()
    )


def _ceil_fraction_sql(fraction: Fraction, count_sql: str) -> str:
    """Build SQL for ``ceil(fraction * count_sql)`` using exact integer arithmetic."""
    numerator, denominator = fraction.as_integer_ratio()
    return f"int((({count_sql}) * {numerator}L + {denominator - 1}) DIV {denominator})"
