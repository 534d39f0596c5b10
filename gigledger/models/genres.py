"""Predict genres from line-ups: each artist votes for the genres of their training events.

The model is a table with one profile per artist. It grows with the data, so it is joined rather
than broadcast. Popular artists have both many events and many genres, so to limit join fan-out
each event is joined to only the top-k votes per artist. These identify the candidate genres, and
the remaining votes are looked up only for those. The result is the same as counting every vote.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gigledger.functions.tags import distinct_non_null
from gigledger.models.features import is_held_out
from gigledger.operators.joins import join_dimension, get_shuffle_partitions
from gigledger.sources.scratch import materialize

# Smoothing pseudo-count added to each artist's event count, to down-weight rare artists.
PRIOR_EVENTS = 2

# Initial number of votes joined per artist, and its growth factor for unresolved events.
TOP_K_VOTES = 8


def predict_genres(events: DataFrame) -> DataFrame:
    """Return ``subset``, ``predicted_genre`` and ``confidence`` for each event with artists.

    Confidence is the weighted share of the known artists' events that had the genre. Line-ups
    with no known artist fall back to the most frequent genre and its overall share.
    """
    examples = materialize(_build_examples(events))
    fallback_genre, fallback_share = _get_most_frequent_genre(examples)
    profiles = materialize(_build_artist_profiles(examples.filter("subset = 'train'")))
    return examples.join(
        _select_top_genres(examples, profiles), "event_id", "left"
    ).select(
        "event_id",
        "subset",
        F.coalesce("best.genre", F.lit(fallback_genre)).alias("predicted_genre"),
        F.coalesce(F.expr("best.weight / total"), F.lit(fallback_share)).alias(
            "confidence"
        ),
    )


def genre_report(events: DataFrame, predictions: DataFrame) -> DataFrame:
    """Report holdout accuracy for the model and a most-frequent-genre baseline."""
    examples = _build_examples(events)
    baseline_genre, _ = _get_most_frequent_genre(examples)
    return (
        examples.join(predictions.filter("subset = 'held_out'"), "event_id")
        .withColumn("baseline", F.lit(baseline_genre).cast("string"))
        .selectExpr(
            "count(*) AS held_out_events",
            "avg(int(array_contains(genres, predicted_genre))) AS model_share_right",
            "avg(int(array_contains(genres, baseline))) AS baseline_share_right",
        )
    )


def _build_examples(events: DataFrame) -> DataFrame:
    is_labelled = F.size("genres") > 0
    subset = F.when(is_labelled & is_held_out(), "held_out").when(is_labelled, "train")
    return (
        events.select(
            "event_id",
            F.sort_array(distinct_non_null("lineup")).alias("artists"),
            distinct_non_null("genre").alias("genres"),
        )
        .filter("size(artists) > 0")
        .withColumn("subset", subset.otherwise("unlabelled"))
    )


def _build_artist_profiles(train_df: DataFrame) -> DataFrame:
    """Return each artist's event count (``played``) and descending genre counts (``votes``)."""
    return (
        train_df.selectExpr("genres", "explode(artists) AS artist")
        .selectExpr("artist", "posexplode(genres) AS (position, genre)")
        .groupBy("artist", "genre")
        .agg(
            F.expr("count(*) AS count"),
            F.expr("count_if(position = 0) AS listed_first"),
        )
        .groupBy("artist")
        .agg(
            F.expr("sum(listed_first) AS played"),
            F.expr(
                "sort_array(collect_list(struct(-count AS rank, genre, count))) AS votes"
            ),
        )
    )


def _select_top_genres(examples: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return the ``best`` genre, its weight and the ``total`` for events with a known artist."""
    vote_dfs = []
    pending = examples
    top_k = TOP_K_VOTES
    while True:
        candidates = materialize(_find_candidate_genres(pending, profiles, top_k))
        vote_dfs.append(
            _add_remaining_votes(candidates.filter("NOT in_doubt"), profiles, top_k)
        )
        unresolved_ids = candidates.filter("in_doubt").select("event_id")
        if unresolved_ids.isEmpty():
            break
        pending = materialize(
            pending.join(materialize(unresolved_ids), "event_id", "left_semi")
        )
        top_k *= TOP_K_VOTES
    return (
        reduce(DataFrame.union, vote_dfs)
        .repartition("event_id")
        .groupBy("event_id", "genre")
        .agg(F.expr("sum(weight) AS weight"), F.expr("max(total) AS total"))
        .groupBy("event_id")
        .agg(
            F.expr("min(struct(-weight, genre, weight)) AS best"),
            F.expr("max(total) AS total"),
        )
    )


def _find_candidate_genres(
    examples: DataFrame, profiles: DataFrame, top_k: int
) -> DataFrame:
    """Return each event's candidate genres, with their ``weight`` from the ``top_k`` votes.

    ``unfinished`` lists artists whose votes were truncated. Each one's next vote is an upper bound
    on what they can add to any genre. An event is ``in_doubt`` if an unseen genre could still win.
    Equal votes are sorted by genre name, matching the tie-break, so a long run of ties doesn't
    leave an event unresolved.
    """
    top_votes = profiles.selectExpr(
        "artist",
        "played",
        f"slice(votes.genre, 1, {top_k}) AS genres",
        f"slice(votes.count, 1, {top_k}) AS counts",
        f"coalesce(get(votes.count, {top_k}), 0) AS next",
        f"get(votes.genre, {top_k}) AS next_genre",
    )
    bookings = examples.selectExpr("event_id", "explode(artists) AS artist")
    # A sentinel vote with a null genre carries the artist's total weight for the denominator.
    votes_expr = (
        "inline(arrays_zip(genres, array_append(counts, played))) AS (genre, count)"
    )
    sentinel_cols = [
        F.when(F.isnull("genre"), F.col(c)).alias(c) for c in ("artist", "next_genre")
    ]
    event_window = "OVER (PARTITION BY event_id)"
    unseen_can_win = "to_come > lead.weight OR (to_come = lead.weight AND first_to_come < lead.genre)"
    return (
        join_dimension(bookings, top_votes, ["artist"], "inner", spread_by=["event_id"])
        .withColumn("artist", F.expr("IF(next > 0, artist, NULL)"))
        .repartition(get_shuffle_partitions(examples.sparkSession), "event_id")
        .selectExpr("event_id", "artist", "played", "next", "next_genre", votes_expr)
        .groupBy("event_id", "genre", *sentinel_cols)
        .agg(
            F.sum(_vote_weight("count")).alias("weight"),
            F.sum(_vote_weight("next")).alias("next"),
        )
        .selectExpr(
            "*",
            f"min(IF(genre IS NULL, NULL, struct(-weight, genre, weight))) {event_window} AS lead",
            f"sum(IF(genre IS NULL, weight, 0)) {event_window} AS total",
            f"sum(IF(genre IS NULL, next, 0)) {event_window} AS to_come",
            f"max(next_genre) {event_window} AS first_to_come",
            f"collect_list(artist) {event_window} AS unfinished",
        )
        .withColumn("in_doubt", F.expr(f"({unseen_can_win}) IS TRUE"))
        .filter(
            "genre IS NOT NULL AND weight + IF(in_doubt, 0, to_come - next) >= lead.weight"
        )
        .withColumn(
            "unfinished", F.expr("IF(in_doubt OR to_come = next, NULL, unfinished)")
        )
        .select("event_id", "genre", "weight", "total", "in_doubt", "unfinished")
    )


def _add_remaining_votes(
    candidates: DataFrame, profiles: DataFrame, top_k: int
) -> DataFrame:
    """Append a row for each vote a candidate genre receives beyond an artist's ``top_k``."""
    remaining_votes = profiles.selectExpr(
        "artist", "played", f"inline(slice(votes, {top_k + 1}, size(votes)))"
    )
    lookup_keys = candidates.selectExpr(
        "event_id", "genre", "explode(unfinished) AS artist"
    )
    matched_votes = join_dimension(
        lookup_keys,
        remaining_votes,
        ["artist", "genre"],
        "inner",
        spread_by=["event_id"],
    )
    return candidates.select("event_id", "genre", "weight", "total").union(
        matched_votes.select("event_id", "genre", _vote_weight("count"), F.lit(None))
    )


def _vote_weight(count_col: str) -> Column:
    """Return the vote weight as a fixed-point integer, so sums are order-independent."""
    return F.expr(f"bigint(1e9 * {count_col} / (played + {PRIOR_EVENTS}))")


def _get_most_frequent_genre(examples: DataFrame) -> tuple[str | None, float | None]:
    """Return the most frequent genre in the training set and its share of training events."""
    return tuple(
        examples.filter("subset = 'train'")
        .selectExpr("posexplode(genres) AS (position, genre)")
        .groupBy("genre")
        .agg(
            F.expr("count(*) AS events"),
            F.expr("count_if(position = 0) AS listed_first"),
        )
        .selectExpr(
            "min(struct(-events, genre)).genre", "max(events) / sum(listed_first)"
        )
        .first()
    )
