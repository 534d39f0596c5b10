"""Detection of scenes: communities of artists who share lineups far more often than by chance.

The algorithm optimizes modularity in the style of the Louvain method (Blondel et al., 2008).
Artists are first assigned to small communities. It then alternates between merging communities, on
a graph that is coarsened at every step, and reassigning artists, until no merge improves
modularity. Reassignment never creates a community, which guarantees termination.

Each booking has a total edge weight of one, split among the other artists in the lineup. To avoid
generating all artist pairs, each lineup is represented by its *dominant* community, the one with
the most artists in it, so no step handles more than a row or two per booking. Bookings stay in
their blocks; only community labels and aggregated edge weights are shuffled.
"""

from __future__ import annotations

import sys
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gigledger.operators.blocks import (
    LineupBlocks,
    Block,
    build_lineup_blocks,
    sum_by_keys,
)
from gigledger.operators.joins import join_dimension, materialize_for_size_stats
from gigledger.operators.network import get_distinct_lineups, seats
from gigledger.settings import PLACEHOLDER_ARTIST
from gigledger.sources.scratch import materialize, materialize_result

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def artist_scenes(events: DataFrame) -> DataFrame:
    """Return each artist's ``scene``, named after the member with the most events.

    An artist who never shares a lineup forms a singleton scene.
    """
    members = detect_artist_communities(events)
    scenes = materialize_for_size_stats(
        members.groupBy("scene_id").agg(
            F.expr("min(struct(-event_count, artist)).artist AS scene"),
            F.expr("count(*) AS scene_size"),
        )
    )
    joined = join_dimension(
        members, scenes, ["scene_id"], "inner", spread_by=["artist"]
    )
    return joined.select("artist", "scene", "scene_size", "event_count")


def detect_artist_communities(events: DataFrame) -> DataFrame:
    """Return ``event_count`` and ``scene_id`` per ``artist``, excluding placeholder artists."""
    spark = events.sparkSession
    lineups = events.withColumn("lineup", F.array_remove("lineup", PLACEHOLDER_ARTIST))
    bookings = materialize(
        seats(get_distinct_lineups(lineups).select("artists", "bill", "events"))
    )
    artists = materialize(
        bookings.groupBy("artist")
        .agg(
            F.expr("sum(events) AS event_count"),
            F.expr("sum(events) FILTER (WHERE size > 1) AS degree"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    nodes = artists.select("artist", "node")
    bookings = join_dimension(
        bookings.filter("size > 1"), nodes, ["artist"], "inner", spread_by=["bill"]
    )
    blocks = build_lineup_blocks(materialize(bookings.select("bill", "events", "node")))
    total = artists.agg(F.sum("degree")).first()[0] or 1

    # Community IDs break ties, so unlike node IDs they are derived from artist names alone.
    labels = artists.filter("degree > 0").selectExpr(
        "node", "degree", "xxhash64(artist) AS scene"
    )
    merged = materialize(_reassign_artists(blocks, labels, total))
    while not merged.isEmpty():
        labels = materialize_result(
            spark, partial(_reassign_artists, blocks, merged, total)
        )
        merged = materialize_result(
            spark, partial(_merge_communities, blocks, labels, total)
        )
    return artists.join(labels.select("node", "scene"), "node", "left").selectExpr(
        "artist", "event_count", "coalesce(scene, xxhash64(artist)) AS scene_id"
    )


def _reassign_artists(blocks: LineupBlocks, labels: DataFrame, total: int) -> DataFrame:
    """Assign each artist to the community with the highest modularity gain."""
    edges = blocks.sums(
        join_dimension(
            labels,
            _compute_community_volumes(labels),
            ["scene"],
            "inner",
            spread_by=["node"],
        ),
        _compute_artist_edge_weights,
        "node bigint, degree bigint, scene bigint, volume double, is_own boolean, tie double",
        by=["degree", "scene", "volume", "is_own"],
    )
    gain = f"round(tie - degree * (volume - IF(is_own, degree, 0)) / {total}, 9)"
    return edges.groupBy("node").agg(
        F.max("degree").alias("degree"),
        F.expr(f"max(struct({gain}, scene)).scene AS scene"),
    )


def _merge_communities(
    blocks: LineupBlocks, labels: DataFrame, total: int
) -> DataFrame:
    """Merge communities while modularity improves; return no rows if nothing was merged.

    The bookings are only read in the first iteration.
    """
    edges = blocks.rows(
        labels.select("node", "scene"),
        _compute_community_edge_weights,
        "scene bigint, target bigint, tie double",
    ).selectExpr("stack(2, scene, target, target, scene) AS (scene, target)", "tie")
    # In the coarsened graph, each community of artists is a node.
    merged = unmerged = _compute_community_volumes(labels).selectExpr(
        "scene AS node", "volume AS degree", "scene"
    )
    while True:
        grouped_edges = edges.filter("scene != target").groupBy("scene", "target")
        edges = materialize(grouped_edges.agg(F.sum("tie").alias("tie")))
        merges = materialize(
            _find_best_merges(edges, _compute_community_volumes(merged), total)
        )
        if merges.isEmpty():
            break
        # If a merge target is itself being merged, redirect to that community's target.
        merges = materialize_for_size_stats(
            _remap_communities(merges, "target", merges)
        )
        merged = materialize(_remap_communities(merged, "scene", merges))
        edges = _remap_communities(
            _remap_communities(edges, "scene", merges), "target", merges
        )
    if merged is unmerged:
        return labels.limit(0)
    return _remap_communities(labels, "scene", merged.select("node", "scene"))


def _find_best_merges(edges: DataFrame, volumes: DataFrame, total: int) -> DataFrame:
    """Return each community's best merge ``target``, if it is larger and modularity improves."""
    target_volumes = volumes.toDF("target", "its_volume")
    edges = join_dimension(edges, volumes, ["scene"], "inner", spread_by=["target"])
    return (
        join_dimension(edges, target_volumes, ["target"], "inner", spread_by=["scene"])
        .withColumn("gain", F.expr(f"round(tie - volume * its_volume / {total}, 9)"))
        .filter("gain > 0")
        .groupBy("scene", "volume")
        .agg(F.expr("max(struct(gain, its_volume, target)) AS best"))
        .filter(
            "volume < best.its_volume OR (volume = best.its_volume AND scene < best.target)"
        )
        .select("scene", "best.target")
    )


def _compute_artist_edge_weights(block: Block) -> pa.Table:
    """Sum each artist's edge weights to their own community and their lineups' dominant ones."""
    member_counts, dominant_idx, is_non_dominant = _find_dominant_communities(block)
    weight = block.events / (block.size - 1)
    dominant_edges = {
        "artist": block.artist,
        "scene": block.by_seat("scene")[dominant_idx],
        "volume": block.by_seat("volume")[dominant_idx],
        "tie": weight * member_counts[dominant_idx],
    }
    external = sum_by_keys(
        pa.table(dominant_edges).filter(is_non_dominant), ["artist", "scene", "volume"]
    )
    sources = block.artists.take(external["artist"])
    internal_weights = np.bincount(block.artist, weight * (member_counts - 1))

    def build_edges(
        artists: pa.Table, communities: pa.Table, is_own: bool, weights: np.ndarray
    ) -> pa.Table:
        return pa.table(
            {
                **{name: artists[name] for name in ("node", "degree")},
                **{name: communities[name] for name in ("scene", "volume")},
                "is_own": np.full(len(weights), is_own),
                "tie": weights,
            }
        )

    internal = build_edges(block.artists, block.artists, True, internal_weights)
    return pa.concat_tables(
        [internal, build_edges(sources, external, False, external["tie"].to_numpy())]
    )


def _compute_community_edge_weights(block: Block) -> pa.Table:
    """Sum edge weights from each community to the others that dominate its artists' lineups."""
    member_counts, dominant_idx, is_non_dominant = _find_dominant_communities(block)
    community = block.by_seat("scene")
    weight = block.events / (block.size - 1)
    edges = {
        "scene": community,
        "target": community[dominant_idx],
        "tie": weight * (block.size - member_counts) / 2,
    }
    return sum_by_keys(pa.table(edges).filter(is_non_dominant), ["scene", "target"])


def _find_dominant_communities(
    block: Block,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the dominant community of each lineup.

    Return three arrays with one entry per booking: the number of artists from its community in the
    lineup, the index of a booking from the dominant community, and whether the communities differ.
    """
    communities, ranks = np.unique(
        block.artists["scene"].to_numpy(), return_inverse=True
    )
    keys = np.int64(block.bill) * len(communities) + ranks[block.artist]
    _, first_idx, group_idx, member_counts = np.unique(
        keys, return_index=True, return_inverse=True, return_counts=True
    )
    # The sort is stable, so ties on member count within a lineup go to the highest community ID.
    order = np.lexsort((member_counts, block.bill[first_idx]))
    dominant_group = order[np.cumsum(np.bincount(block.bill[first_idx])) - 1][
        block.bill
    ]
    return (
        member_counts[group_idx],
        first_idx[dominant_group],
        group_idx != dominant_group,
    )


def _compute_community_volumes(labels: DataFrame) -> DataFrame:
    """Compute each community's ``volume``: the sum of its artists' degrees (shared events)."""
    return materialize_for_size_stats(
        labels.groupBy("scene").agg(F.sum("degree").cast("double").alias("volume"))
    )


def _remap_communities(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace the community IDs in ``column`` using a ``mapping`` of (old, new) pairs."""
    joined = join_dimension(
        df, mapping.toDF(column, "_new"), [column], spread_by=df.columns
    )
    return joined.withColumn(column, F.coalesce("_new", column)).select(*df.columns)
