"""Genre tag normalization, year-over-year trends and frequent itemset mining."""

from __future__ import annotations

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gigledger.functions.tags import distinct_non_null
from gigledger.operators.joins import join_dimension, materialize_for_size_stats
from gigledger.sources.scratch import materialize


def build_canonical_tag_map(events: DataFrame) -> DataFrame:
    """Map each tag to the most frequent tag with the same letters and digits."""
    tags = materialize_for_size_stats(
        events.select(F.explode(distinct_non_null("genre")).alias("genre_tag"))
        .groupBy("genre_tag")
        .agg(F.count("*").alias("event_count"))
        .withColumn(
            "skeleton", F.regexp_replace(F.upper("genre_tag"), "[^A-Z0-9]+", "")
        )
    )
    canonical = (
        tags.groupBy("skeleton")
        .agg(
            F.expr("min(struct(-event_count, genre_tag)).genre_tag AS canonical_tag"),
            F.count("*").alias("spellings"),
        )
        .filter("skeleton != ''")
    )
    return join_dimension(
        tags, canonical, ["skeleton"], "inner", spread_by=["genre_tag"]
    ).drop("skeleton")


def genre_trends(events: DataFrame) -> DataFrame:
    """Compute each genre's share of tagged events, rank and prior-year share per edition."""
    genre_entries = events.filter("edition IS NOT NULL").select(
        "edition", F.posexplode(distinct_non_null("genre")).alias("position", "genre")
    )
    # Each tagged event has exactly one first genre, so ``listed_first`` sums to the edition's
    # tagged event count.
    genre_counts = materialize(
        genre_entries.groupBy("edition", "genre").agg(
            F.count("*").alias("event_count"),
            F.expr("count_if(position = 0) AS listed_first"),
        )
    )
    # Derive ranks from a histogram of the counts, which has at most sqrt(2n) rows for n entries.
    edition_window = Window.partitionBy("edition")
    higher_ranked_count = F.sum("genres").over(
        edition_window.orderBy(F.desc("event_count"))
    ) - F.col("genres")
    ranks = (
        genre_counts.groupBy("edition", "event_count")
        .agg(F.count("*").alias("genres"), F.sum("listed_first").alias("events"))
        .select(
            "edition",
            "event_count",
            (F.col("event_count") / F.sum("events").over(edition_window)).alias(
                "share"
            ),
            (higher_ranked_count + 1).cast("int").alias("place"),
        )
    )
    previous_share_defaults = genre_counts.selectExpr(
        "try_add(edition, 1) AS edition", "0D AS if_absent"
    ).distinct()
    rank_lookup = materialize_for_size_stats(
        ranks.join(previous_share_defaults, "edition", "left")
    )
    genre_window = Window.partitionBy("genre").orderBy(F.col("edition").cast("bigint"))
    previous_share = F.max("share").over(genre_window.rangeBetween(-1, -1))
    return join_dimension(
        genre_counts, rank_lookup, ["edition", "event_count"], spread_by=["genre"]
    ).select(
        "edition",
        "genre",
        "event_count",
        "share",
        "place",
        F.coalesce(previous_share, "if_absent").alias("previous_share"),
    )


def genre_bundles(
    events: DataFrame,
    min_support: Fraction = Fraction("0.005"),
    min_events: int = 3,
    max_size: int = 4,
) -> DataFrame:
    """Find frequent itemsets of two or more genres, with their support and lift.

    As in Apriori, itemsets grow one genre at a time and only frequent ones are extended. Identical
    genre lists are pre-aggregated, and infrequent genres are pruned before generating candidates.
    """
    genre_lists = materialize(
        events.groupBy(F.sort_array(distinct_non_null("genre")).alias("tags"))
        .agg(F.count("*").alias("copies"), F.min("event_id").alias("list_id"))
        .filter("size(tags) > 0")
    )
    tagged_event_count = genre_lists.agg(F.sum("copies")).first()[0] or 1
    is_frequent = F.col("event_count") >= max(
        min_events, math.ceil(min_support * tagged_event_count)
    )
    event_count = F.sum("copies").alias("event_count")
    support = (F.col("event_count") / tagged_event_count).alias("support")

    genre_entries = genre_lists.selectExpr(
        "list_id", "copies", "explode(tags) AS genre"
    )
    frequent_genres = (
        genre_entries.groupBy("genre")
        .agg(event_count)
        .filter(is_frequent)
        .select("genre", support)
    )
    baskets = materialize(
        join_dimension(
            genre_entries,
            materialize_for_size_stats(frequent_genres),
            ["genre"],
            "inner",
            spread_by=["list_id"],
        )
        .groupBy("list_id", "copies")
        .agg(F.expr("sort_array(collect_list(struct(genre, support))) AS later"))
        .groupBy("later")
        .agg(F.sum("copies").alias("copies"), F.min("list_id").alias("list_id"))
    )

    candidates = _extend_itemsets(
        baskets.selectExpr("*", "array() AS genres", "1D AS by_chance")
    )
    itemset_dfs = []
    for size in range(2, max_size + 1):
        candidates = _extend_itemsets(candidates)
        frequent_itemsets = (
            candidates.groupBy("genres", "by_chance")
            .agg(event_count)
            .filter(is_frequent)
        )
        if size < max_size:
            frequent_itemsets = materialize(frequent_itemsets)
            candidates = join_dimension(
                candidates,
                frequent_itemsets,
                ["genres"],
                "left_semi",
                spread_by=["list_id"],
            )
        itemset_dfs.append(frequent_itemsets)
    return (
        reduce(DataFrame.union, itemset_dfs)
        .select("*", support)
        .selectExpr("genres", "event_count", "support", "support / by_chance AS lift")
    )


def _extend_itemsets(itemsets: DataFrame) -> DataFrame:
    """Extend each itemset by one genre, producing a row per remaining genre in ``later``.

    ``by_chance`` is the itemset's expected support if its genres were independent.
    """
    return itemsets.selectExpr(
        "*", "posexplode(later) AS (position, added)"
    ).selectExpr(
        "list_id",
        "copies",
        "genres || array(added.genre) AS genres",
        "by_chance * added.support AS by_chance",
        "slice(later, position + 2, size(later)) AS later",
    )
