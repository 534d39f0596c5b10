"""The co-occurrence graph of artists who share lineups.

A lineup of ``k`` artists implies ``k * (k - 1) / 2`` edges. Connected components and PageRank are
computed directly on the bookings, without generating those edges. Where edges are the output,
identical lineups are first deduplicated into one ``bill``, and each artist's largest lineup is
excluded from pair expansion.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gigledger.functions.tags import distinct_non_null
from gigledger.operators.artists import explode_bookings
from gigledger.operators.blocks import Block, build_lineup_blocks
from gigledger.operators.components import find_token_components
from gigledger.operators.joins import (
    join_dimension,
    join_many_to_many,
    get_shuffle_partitions,
    compute_salt_count,
)
from gigledger.sources.scratch import materialize

# Lineups up to this size are attached to each of their artists as an array. Larger ones are self-joined.
LARGE_LINEUP_THRESHOLD = 256

PAIRS_PER_TASK = 1_000_000


def get_distinct_lineups(events: DataFrame) -> DataFrame:
    """Return distinct lineups as sorted ``artists``, keyed by their lowest event id as ``bill``."""
    return events.groupBy(
        F.sort_array(distinct_non_null("lineup")).alias("artists")
    ).agg(
        F.expr("min(event_id) AS bill"),
        F.expr("count(*) AS events"),
        F.expr("min(edition) AS first_edition"),
        F.expr("max(edition) AS last_edition"),
    )


def seats(lineups: DataFrame) -> DataFrame:
    """Explode ``get_distinct_lineups`` to one row per lineup and ``artist``, with the lineup ``size``."""
    with_size = lineups.selectExpr("*", "size(artists) AS size")
    return with_size.selectExpr("*", "explode(artists) AS artist").drop("artists")


def find_artist_components(events: DataFrame) -> DataFrame:
    """Return each artist's connected component (``circle``) in the graph of shared events."""
    bookings = explode_bookings(events, "event_id AS row_id").withColumnRenamed(
        "artist", "token"
    )
    artists = materialize(
        find_token_components(bookings).withColumnRenamed("token", "artist")
    )
    components = artists.groupBy("component").agg(
        F.min("artist").alias("circle"), F.count("*").alias("circle_size")
    )
    return join_dimension(
        artists, components, ["component"], "inner", spread_by=["artist"]
    ).drop("component")


def find_repeated_pairs(events: DataFrame) -> DataFrame:
    """Return the artist pairs that share at least two events, with their Jaccard ``affinity``.

    Each artist's largest single-event lineup (``spared``) is excluded from the self-join. A pair
    loses at most one shared event this way, the smaller of its two excluded lineups, so every
    qualifying pair is still generated and the missing event is looked up afterwards. As a
    result, a very large one-off lineup generates no pairs at all.
    """
    lineup_artists = materialize(seats(get_distinct_lineups(events)))
    artist_stats = materialize(
        lineup_artists.groupBy("artist").agg(
            F.expr("sum(events) AS played"),
            F.expr("max(struct(size, bill)) FILTER (WHERE events = 1) AS spared"),
        )
    )
    pair_inputs = materialize(
        join_dimension(
            lineup_artists.filter("size > 1"),
            artist_stats,
            ["artist"],
            "inner",
            spread_by=["bill"],
        )
        .filter("bill IS DISTINCT FROM spared.bill")
        .selectExpr(
            "bill",
            "events",
            "first_edition",
            "last_edition",
            "struct(artist, played, spared) AS a",
        )
    )
    candidates = materialize(
        join_many_to_many(
            pair_inputs, pair_inputs.selectExpr("bill", "a AS b"), ["bill"]
        )
        .filter("a.artist < b.artist")
        .groupBy(
            F.expr("a.artist AS artist_a"),
            F.expr("b.artist AS artist_b"),
            F.expr("a.played + b.played AS played"),
            F.expr("IF(a.spared <= b.spared, a.spared, b.spared).bill AS hidden_bill"),
            F.expr("IF(a.spared <= b.spared, b.artist, a.artist) AS hidden_artist"),
        )
        .agg(
            F.expr("sum(events) AS events"),
            F.expr("min(first_edition) AS earliest"),
            F.expr("max(last_edition) AS latest"),
        )
    )
    one_off_lookup = lineup_artists.filter("events = 1").selectExpr(
        "bill AS hidden_bill",
        "artist AS hidden_artist",
        "first_edition AS edition",
        "1 AS found",
    )
    return (
        join_dimension(
            candidates,
            one_off_lookup,
            ["hidden_bill", "hidden_artist"],
            spread_by=["artist_a", "artist_b"],
        )
        .withColumn("shared_events", F.expr("events + coalesce(found, 0)"))
        .filter("shared_events >= 2")
        .selectExpr(
            "artist_a",
            "artist_b",
            "shared_events",
            "shared_events / (played - shared_events) AS affinity",
            "least(earliest, edition) AS first_edition",
            "greatest(latest, edition) AS last_edition",
        )
    )


def compute_artist_rank(
    events: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the weighted PageRank and partner count of each artist who shares an event.

    An artist contributes the same amount per event to every partner in a lineup. The rank an
    artist receives from a lineup is therefore its total contributions minus their own, which
    needs one row per booking instead of one per pair.
    """
    lineup_artists = materialize(
        seats(get_distinct_lineups(events).select("artists", "bill", "events")).filter(
            "size > 1"
        )
    )
    artists = materialize(
        lineup_artists.groupBy("artist")
        .agg(
            F.expr("sum(events * (size - 1)) AS strength"),
            F.expr(
                f"max(struct(size, bill)) FILTER (WHERE size > {LARGE_LINEUP_THRESHOLD}) AS home"
            ),
            F.expr(
                "array(bit_xor(xxhash64(bill)), bit_xor(xxhash64(1, bill))) AS troupe"
            ),
            compute_salt_count(
                F.count("*") / lineup_artists.count(), events.sparkSession
            ).alias("slices"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    # Group artists with identical sets of lineups by a 128-bit digest of the set (``troupe``). One
    # member represents each group, so large, nearly identical lineups generate only a few pairs.
    artist_groups = materialize(
        artists.groupBy("troupe").agg(
            F.min("node").alias("node"), F.count("*").alias("members")
        )
    )
    nodes = artists.selectExpr("artist", "node", "home.bill AS home", "slices")
    nodes = nodes.join(artist_groups.drop("troupe"), "node", "left")
    lineup_artists = materialize(
        join_dimension(
            lineup_artists, nodes, ["artist"], "inner", spread_by=["bill"]
        ).drop("artist")
    )
    partner_counts = _count_partners_outside_largest_lineup(
        lineup_artists.filter("members IS NOT NULL")
    )
    partner_counts = materialize(
        partner_counts.join(artist_groups, "node").select("troupe", "others")
    )
    return (
        join_dimension(artists, partner_counts, ["troupe"], spread_by=["node"])
        .join(_compute_page_rank(lineup_artists, artists, iterations, damping), "node")
        .withColumn(
            "partners", F.expr("coalesce(home.size - 1, 0) + coalesce(others, 0)")
        )
        .select("artist", "partners", "score")
    )


def _compute_page_rank(
    lineup_artists: DataFrame, artists: DataFrame, iterations: int, damping: float
) -> DataFrame:
    initial_rank = 1 / max(artists.count(), 1)
    base_rank = (1 - damping) * initial_rank

    def propagate_rank(block: Block) -> pa.Table:
        contributions = (
            base_rank + damping * block.by_seat("received")
        ) / block.by_seat("strength")
        partner_contributions = (
            np.bincount(block.bill, contributions)[block.bill] - contributions
        )
        return pa.table(
            {
                "node": block.artists["node"],
                "received": np.bincount(
                    block.artist, block.events * partner_contributions
                ),
                "strength": np.bincount(block.artist, block.events * (block.size - 1)),
            }
        )

    initial_state = artists.select(
        "node", F.lit(initial_rank).alias("received"), F.col("strength").cast("double")
    )
    final_state = build_lineup_blocks(lineup_artists).iterate(
        initial_state, propagate_rank, iterations
    )
    return final_state.select(
        "node", (base_rank + damping * F.col("received")).alias("score")
    )


def _count_partners_outside_largest_lineup(lineup_artists: DataFrame) -> DataFrame:
    """Count the partners of each group's representative ``node`` outside its ``home`` lineup.

    ``home`` is the node's largest lineup above ``LARGE_LINEUP_THRESHOLD``, if it has one, and is
    never expanded into pairs for that node.
    """
    is_not_home = "bill IS DISTINCT FROM home"
    num_pairs = lineup_artists.filter(is_not_home).agg(F.sum("size")).first()[0] or 0
    num_partitions = max(
        get_shuffle_partitions(lineup_artists.sparkSession), num_pairs // PAIRS_PER_TASK
    )

    # For hot artists, emit one row per partner so that the rows can be spread across salt buckets.
    small_lineup_partners = (
        lineup_artists.filter(f"size <= {LARGE_LINEUP_THRESHOLD}")
        .groupBy("bill")
        .agg(F.expr("collect_list(struct(node, home, slices, members)) AS seats"))
        .selectExpr("seats.node AS fellows", "seats.members AS counts", "seats")
        .selectExpr("fellows", "counts", "inline(seats)")
        .withColumn("step", F.expr("IF(slices > 1, 1, size(fellows))"))
        .withColumn("at", F.expr("explode(sequence(1, size(fellows), step))"))
        .selectExpr(
            "node",
            "home",
            "slices",
            "slice(fellows, at, step)",
            "slice(counts, at, step)",
        )
    )
    large_lineups = materialize(
        lineup_artists.filter(f"size > {LARGE_LINEUP_THRESHOLD}")
    )
    large_lineup_partners = large_lineups.selectExpr(
        "bill", "node AS fellow", "members"
    )
    partners = materialize(
        join_many_to_many(
            large_lineups.filter(is_not_home).select("bill", "node", "home", "slices"),
            large_lineup_partners,
            ["bill"],
        )
        .selectExpr("node", "home", "slices", "array(fellow)", "array(members)")
        .union(small_lineup_partners)
        .toDF("node", "home", "slices", "fellows", "counts")
        .withColumn("slice", F.expr("pmod(xxhash64(fellows[0]), slices)"))
        .repartition(num_partitions, "node", "slice")
        .selectExpr("*", "inline(arrays_zip(fellows, counts)) AS (fellow, members)")
        .select("node", "slice", "home", "fellow", "members")
        .distinct()
        .withColumn("fellow", F.expr("IF(home IS NULL, NULL, fellow)"))
        .groupBy("node", F.expr("home AS bill"), "fellow")
        .agg(F.sum("members").alias("members"))
    )
    # Without a ``home`` lineup, the anti join leaves artists in their own count, so subtract one.
    return (
        join_dimension(
            partners,
            large_lineup_partners.drop("members"),
            ["bill", "fellow"],
            "left_anti",
            spread_by=["node"],
        )
        .groupBy("node")
        .agg(F.expr("sum(members) - count_if(bill IS NULL) AS others"))
    )
