"""Exact and fuzzy duplicate detection for events and addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gigledger.functions.text import extract_digits
from gigledger.operators.edit_distance import nearest_by_distance
from gigledger.operators.joins import join_dimension, materialize_for_size_stats

FIRST_NON_NULL_COLUMNS = ("start_time", "capacity", "price_presale", "price_door")


def merge_duplicates(events: DataFrame) -> DataFrame:
    """Deduplicate events by name, start date and address, merging the duplicates' attributes.

    Rows missing any of the three keys are not merged. Arrays are exploded before aggregation, so
    each group buffers only its distinct elements rather than all of its rows.
    """
    has_complete_key = "event_name != '' AND address != '' AND start_date IS NOT NULL"
    array_columns = {name: F.coalesce(name, F.array()) for name in ("lineup", "genre")}
    exploded = events.withColumns(array_columns).selectExpr(
        "*",
        f"IF({has_complete_key}, NULL, event_id) AS alone",
        "posexplode_outer(arrays_zip(lineup, genre)) AS (position, entry)",
    )
    merged = exploded.groupBy("event_name", "start_date", "address", "alone").agg(
        F.expr("min(event_id) AS first_id"),
        F.expr("count_if(coalesce(position, 0) = 0) AS copies"),
        *[
            F.expr(
                f"min_by({name}, event_id) FILTER (WHERE {name} IS NOT NULL) AS {name}"
            )
            for name in FIRST_NON_NULL_COLUMNS
        ],
        F.expr("sort_array(collect_set(entry.lineup)) AS lineup"),
        F.expr("sort_array(collect_set(entry.genre)) AS genre"),
        F.expr("bool_or(is_sold_out) AS is_sold_out"),
        F.expr("bool_or(is_cancelled) AS is_cancelled"),
    )
    return merged.selectExpr(
        "first_id AS event_id",
        "copies",
        "event_name",
        "start_date",
        "address",
        *FIRST_NON_NULL_COLUMNS,
        "lineup",
        "genre",
        "is_sold_out",
        "is_cancelled",
    )


def find_near_duplicate_events(
    events: DataFrame, max_distance: int = 2, min_length: int = 8
) -> DataFrame:
    """Find events whose name nearly matches an earlier record with the same address and start."""
    block_keys = ["address", "start_date", "start_time"]
    eligible_events = (
        events.filter(
            "address != '' AND start_date IS NOT NULL AND start_time IS NOT NULL"
        )
        .filter(F.length("event_name") >= min_length)
        .selectExpr("event_id", *block_keys, "event_name AS text")
    )
    ranked_names = (
        eligible_events.groupBy(*block_keys, "text")
        .agg(F.min("event_id").alias("event_id"))
        .selectExpr(*block_keys, "text", "struct(event_id, text) AS rank")
    )
    matches = materialize_for_size_stats(
        nearest_by_distance(ranked_names, block_keys, max_distance)
    )
    return (
        join_dimension(
            eligible_events,
            matches,
            [*block_keys, "text"],
            "inner",
            spread_by=["event_id"],
        )
        .selectExpr(
            "*", "inline(slice(filter(near, n -> n.rank.event_id < event_id), 1, 1))"
        )
        .selectExpr(
            "event_id",
            "rank.event_id AS match_id",
            "text AS event_name",
            "rank.text AS match_name",
            "distance",
        )
    )


def find_address_variants(events: DataFrame, max_distance: int = 2) -> DataFrame:
    """Match likely misspellings to the nearest more frequent address with the same house number."""
    spelling_keys = ["digits", "text"]
    addresses = (
        events.groupBy("address")
        .agg(F.count("*").alias("event_count"))
        .withColumn("text", F.lower("address"))
        .withColumn("digits", extract_digits("address"))
        .filter("digits != ''")
    )
    spellings = addresses.groupBy(*spelling_keys).agg(
        F.expr("min(struct(-event_count AS rarity, address)) AS rank")
    )
    # Addresses that differ only in case share a spelling, and are at distance 0.
    candidates = spellings.join(
        nearest_by_distance(spellings, ["digits"], max_distance), spelling_keys, "left"
    ).selectExpr(
        *spelling_keys,
        "array(struct(0 AS distance, rank)) || coalesce(near, array()) AS near",
    )
    return (
        join_dimension(
            addresses,
            materialize_for_size_stats(candidates),
            spelling_keys,
            "inner",
            spread_by=["address"],
        )
        .selectExpr(
            "*", "inline(slice(filter(near, n -> -n.rank.rarity > event_count), 1, 1))"
        )
        .selectExpr(
            "address",
            "event_count",
            "rank.address AS suggestion",
            "-rank.rarity AS suggestion_count",
            "distance",
        )
    )
