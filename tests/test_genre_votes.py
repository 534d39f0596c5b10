"""Tests that genre voting matches a brute-force count without shuffling every vote to every event."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from collections.abc import Iterator

from gigledger.models.genres import PRIOR_EVENTS, predict_genres
from tests.support import assert_same_rows, make_df
from tests.traffic import measured


def brute_force_genre_votes(events: list[dict]) -> Iterator[tuple]:
    event_counts = Counter()
    votes = defaultdict(Counter)
    for event_id, event in enumerate(events, 1):
        for artist in event["lineup"] if event_id % 5 else ():
            event_counts[artist] += 1
            votes[artist].update(event["genre"])
    for event_id, event in enumerate(events, 1):
        weights = Counter()
        for artist in event["lineup"]:
            for genre, count in [*votes[artist].items(), (None, event_counts[artist])]:
                weights[genre] += int(
                    1e9 * count / (event_counts[artist] + PRIOR_EVENTS)
                )
        total = weights.pop(None)
        top_genre = max(sorted(weights), key=weights.get)
        yield event_id, "train" if event_id % 5 else "held_out", top_genre, weights[
            top_genre
        ] / total


def test_hot_artist_genres_are_not_shuffled_per_event(spark, tmp_path):
    events = [
        {"lineup": ["STAR", "NOVA", f"ACT {n}"], "genre": [f"STYLE {n}"]}
        for n in range(1500)
    ]
    events_df = make_df(spark, "published_events", events)
    rows, shuffle_mb = measured(spark, tmp_path, lambda: predict_genres(events_df))
    assert_same_rows(rows, brute_force_genre_votes(events))
    assert shuffle_mb < 3


def test_low_ranked_genre_votes_resolve_ties_and_near_ties(shuffling_spark):
    rng = random.Random(4)
    artists = [f"ACT {n}" for n in range(25)]
    genres = [f"STYLE {n}" for n in range(90)]
    events = [
        {
            "lineup": rng.sample(artists, rng.randint(1, 4)),
            "genre": rng.sample(genres[: rng.choice([9, 12, 90])], 2),
        }
        for _ in range(500)
    ]
    events.append({"lineup": ["ALLROUNDER"], "genre": genres})
    predictions = predict_genres(make_df(shuffling_spark, "published_events", events))
    assert_same_rows(predictions, brute_force_genre_votes(events))
