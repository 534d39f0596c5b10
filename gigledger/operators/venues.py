"""Venue profiles and entity resolution, keyed by address."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gigledger.functions.geo import inside
from gigledger.functions.tags import distinct_non_null
from gigledger.operators.components import find_token_components
from gigledger.operators.distributions import histogram, compute_medians
from gigledger.operators.joins import join_dimension
from gigledger.settings import CITY_BOUNDS, BoundingBox
from gigledger.sources.scratch import materialize


def build_venue_profiles(events: DataFrame, max_genres: int = 3) -> DataFrame:
    """Profile each address: latest name, active years, median capacity, sell-out rate, genres."""
    events = events.filter("address != ''")
    totals = events.groupBy("address").agg(
        F.expr(
            "max_by(venue_name, struct(start_date, event_id))"
            " FILTER (WHERE venue_name IS NOT NULL) AS latest_name"
        ),
        F.expr("count(*) AS event_count"),
        F.expr("min(edition) AS first_edition"),
        F.expr("max(edition) AS last_edition"),
        F.expr("count_if(is_sold_out) / count(*) AS sold_out_share"),
    )
    median_capacities = compute_medians(
        histogram(events.filter("capacity > 0"), ["address"], "capacity"), ["address"]
    )
    artist_counts = (
        events.selectExpr("address", "explode(lineup) AS artist")
        .groupBy("address")
        .agg(F.count_distinct("artist").alias("artists"))
    )
    rank_window = Window.partitionBy("address").orderBy(F.desc("count"), "genre")
    top_genres = (
        events.select("address", F.explode(distinct_non_null("genre")).alias("genre"))
        .groupBy("address", "genre")
        .count()
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= max_genres)
        .groupBy("address")
        .agg(
            F.expr("sort_array(collect_list(struct(place, genre))).genre AS top_genres")
        )
    )
    return (
        totals.join(median_capacities, "address", "left")
        .join(artist_counts, "address", "left")
        .join(top_genres, "address", "left")
        .selectExpr(
            "address",
            "latest_name",
            "event_count",
            "first_edition",
            "last_edition",
            "median AS median_capacity",
            "sold_out_share",
            "coalesce(artists, 0) AS artists",
            "coalesce(top_genres, array()) AS top_genres",
        )
    )


def resolve_venue_identities(
    events: DataFrame, bbox: BoundingBox = CITY_BOUNDS
) -> DataFrame:
    """Group addresses into connected components linked by shared venue names or coordinates."""
    point = F.when(inside(bbox), F.struct("latitude", "longitude"))
    venue_records = materialize(
        events.filter("address != ''")
        .groupBy(
            "address", F.expr("nullif(venue_name, '') AS name"), point.alias("point")
        )
        .agg(F.min("event_id").alias("row_id"), F.count("*").alias("events"))
    )
    tokens_sql = (
        "array('address ' || address, 'name ' || name, 'point ' || string(point))"
    )
    record_tokens = venue_records.selectExpr(
        "row_id", f"explode({tokens_sql}) AS token"
    ).dropna()
    addresses = materialize(
        venue_records.groupBy("address")
        .agg(F.sum("events").alias("events"))
        .selectExpr("*", "'address ' || address AS token")
        .join(find_token_components(record_tokens), "token")
        .drop("token")
    )
    components = addresses.groupBy("component").agg(
        F.expr("min(struct(-events, address)).address AS group_address"),
        F.expr("count(*) AS group_size"),
        F.expr("sum(events) AS group_events"),
    )
    resolved = join_dimension(
        addresses, components, ["component"], "inner", spread_by=["address"]
    )
    return resolved.drop("component", "events")
