"""Artist recommendations for each venue.

The model assumes that a venue picks a scene (an artist community) according to its preferences,
then an artist within that scene by popularity. Its preferences are its booking history, smoothed
with a citywide prior.

A *chart* ranks artists by how many venues book them. There is one per scene and one citywide.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gigledger.operators.identity import (
    resolve_artist_identities,
    with_resolved_lineups,
)
from gigledger.operators.joins import (
    join_dimension,
    join_many_to_many,
    materialize_for_size_stats,
)
from gigledger.operators.ordered import with_balanced_spans, with_running_totals
from gigledger.operators.scenes import detect_artist_communities
from gigledger.sources.scratch import materialize

# Weight of the citywide prior, as a pseudo-count of booked artists. Lower values reduce recall on
# held-out bookings; higher values just recommend the same popular artists to every venue.
CITY_WEIGHT = 100

# Charts are joined in pages of this many ranks, so deep lookups are distributed across tasks.
RANKS_PER_PAGE = 32

EXPLODE_CHARTS_EXPR = "explode(array(string(scene_id), 'city')) AS chart"


def recommend_artists(
    events: DataFrame,
    top_n: int = 10,
    *,
    city_weight: float = CITY_WEIGHT,
    identities: DataFrame | None = None,
    scenes: DataFrame | None = None,
) -> DataFrame:
    """Return the top artists each address hasn't booked, with the probability as ``score``.

    The result is exact even though only a few candidates are scored. All venues rank the artists
    of a scene in the same order, so its chart is scanned only far enough to skip already booked
    artists. The citywide chart covers the scenes that a venue has never booked from.

    An artist counts as booked under any spelling. Pass precomputed results of
    ``resolve_artist_identities`` and ``artist_scenes`` to avoid recomputing them.
    """
    identities = resolve_artist_identities(events) if identities is None else identities
    event_lineups = events.select("event_id", "edition", "address", "lineup")
    events = materialize(with_resolved_lineups(event_lineups, identities))
    if scenes is None:
        scene_members = detect_artist_communities(events).select("artist", "scene_id")
    else:
        scene_members = scenes.selectExpr("artist", "xxhash64(scene) AS scene_id")
    # Cold start: a venue with no lineups is kept with a null artist and uses the citywide prior.
    bookings = events.filter("address != ''").selectExpr(
        "address", "explode_outer(lineup) AS artist"
    )
    venue_artists = materialize(bookings.distinct())
    artists = materialize(
        venue_artists.filter("artist IS NOT NULL")
        .groupBy("artist")
        .agg(F.count("*").alias("venues"))
        .join(scene_members, "artist", "left")
        .withColumn("scene_id", F.expr("coalesce(scene_id, xxhash64(artist))"))
    )
    city_total = artists.agg(F.sum("venues")).first()[0] or 1
    scene_share_expr = "IF(chart = 'city', 0, known / chart_size)"
    affinity = F.expr(f"{scene_share_expr} + {city_weight}D / {city_total}")
    profiles = materialize(_build_venue_profiles(venue_artists, artists)).withColumn(
        "liking", affinity
    )

    # The citywide chart underestimates artists from scenes the venue has booked, but any of them
    # who can reach the top N is also a candidate from that scene's chart.
    rank_window = Window.partitionBy("address").orderBy(F.desc("appeal"), "artist")
    recommendations = (
        _generate_candidates(profiles, artists, top_n)
        .groupBy("address", "artist")
        .agg(F.max("appeal").alias("appeal"))
        .join(venue_artists, ["address", "artist"], "left_anti")
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
    )
    return recommendations.join(
        profiles.filter("chart = 'city'"), "address"
    ).selectExpr(
        "address", "place", "artist", f"appeal / (known + {city_weight}D) AS score"
    )


def _build_venue_profiles(venue_artists: DataFrame, artists: DataFrame) -> DataFrame:
    """Count booked artists (``known``) per address and chart, and add the chart's booking total."""
    chart_entries = artists.selectExpr("venues", EXPLODE_CHARTS_EXPR)
    chart_sizes = materialize_for_size_stats(
        chart_entries.groupBy("chart").agg(F.sum("venues").alias("chart_size"))
    )
    null_artist_counts = (
        venue_artists.filter("artist IS NULL").groupBy("artist").count()
    )
    counts = artists.select("artist", "venues").union(null_artist_counts)
    booked_counts = (
        join_dimension(
            venue_artists, artists, ["artist"], spread_by=["address"], counts=counts
        )
        .selectExpr("*", EXPLODE_CHARTS_EXPR)
        .groupBy("address", "chart")
        .agg(F.count("scene_id").alias("known"))
    )
    return join_dimension(
        booked_counts, chart_sizes, ["chart"], "inner", spread_by=["address"]
    )


def _generate_candidates(
    profiles: DataFrame, artists: DataFrame, top_n: int
) -> DataFrame:
    """Return the artists who could rank in each address's ``top_n``, scored by ``appeal``.

    The first ``depth`` ranks of a chart contain at least ``top_n`` artists new to the venue. The
    score at that rank is therefore a lower bound for candidates from all of the venue's charts.
    """
    order_by = ["obscurity", "artist"]
    chart_entries = artists.selectExpr("*", EXPLODE_CHARTS_EXPR, "-venues AS obscurity")
    bucketed = with_balanced_spans(chart_entries, ["chart"], order_by)
    ranked = materialize_for_size_stats(
        with_running_totals(bucketed, ["chart"], order_by, {"rank": F.lit(1)})
    )
    search_depths = profiles.selectExpr(
        "address", "chart", "liking", f"known + {top_n} AS depth"
    )
    popularity_at_depth = ranked.selectExpr("chart", "rank AS depth", "venues")
    thresholds = materialize_for_size_stats(
        join_dimension(
            search_depths,
            popularity_at_depth,
            ["chart", "depth"],
            "inner",
            spread_by=["address"],
        )
        .groupBy("address")
        .agg(F.expr("max(venues * liking) AS bar"))
    )
    page_requests = (
        join_dimension(search_depths, thresholds, ["address"], spread_by=["chart"])
        .selectExpr(
            "*", f"explode(sequence(0, (depth - 1) DIV {RANKS_PER_PAGE})) AS page"
        )
        .transform(materialize)
    )
    pages = materialize(
        ranked.groupBy("chart", F.expr(f"(rank - 1) DIV {RANKS_PER_PAGE} AS page")).agg(
            F.expr("collect_list(struct(rank, artist, venues)) AS entries")
        )
    )
    return (
        join_many_to_many(page_requests, pages, ["chart", "page"])
        .selectExpr("address", "liking", "depth", "bar", "inline(entries)")
        .withColumn("appeal", F.expr("venues * liking"))
        .filter("rank <= depth AND (bar IS NULL OR appeal >= bar)")
        .select("address", "artist", "appeal")
    )
