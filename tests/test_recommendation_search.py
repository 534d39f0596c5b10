"""Tests that recommendations match exhaustive artist-venue scoring while shuffling few candidates."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa

from gigledger.models.recommendations import CITY_WEIGHT, recommend_artists
from tests.support import assert_same_rows, make_df
from tests.traffic import measured


def brute_force_recommendations(
    artists_by_venue: dict[str, set[str]], scene_by_artist: dict[str, str]
) -> Iterator[tuple]:
    venue_counts = Counter(
        artist for artists in artists_by_venue.values() for artist in artists
    )
    scene_totals = Counter(
        scene_by_artist[artist] for artist in venue_counts.elements()
    )
    city_prior = CITY_WEIGHT / venue_counts.total()
    for address, artists in artists_by_venue.items():
        scene_counts = Counter(scene_by_artist[artist] for artist in artists)
        ranking = sorted(
            (
                -venue_counts[artist]
                * (
                    scene_counts[scene_by_artist[artist]]
                    / scene_totals[scene_by_artist[artist]]
                    + city_prior
                ),
                artist,
            )
            for artist in venue_counts.keys() - artists
        )
        for rank, (negated_score, artist) in enumerate(ranking[:10], 1):
            yield address, rank, artist, -negated_score / (len(artists) + CITY_WEIGHT)


def test_candidates_that_cannot_reach_top_k_are_not_shuffled(shuffling_spark, tmp_path):
    spark, rng = shuffling_spark, random.Random(9)
    scene_by_artist = {f"ACT {n}": f"SCENE {n % 80}" for n in range(1600)}
    artists = list(scene_by_artist)
    popularity = [1 / (n + 20) for n in range(1600)]
    artists_by_venue = {
        f"Lane {n}": set(rng.choices(artists, popularity, k=n % 70)) for n in range(500)
    }
    event_rows = [
        {"address": address, "lineup": sorted(lineup)}
        for address, lineup in artists_by_venue.items()
    ]
    events = make_df(spark, "published_events", event_rows)
    lookup_dfs = {
        "identities": spark.createDataFrame(
            pa.table({"entry": artists, "artist": artists})
        ),
        "scenes": spark.createDataFrame(
            pa.table({"artist": artists, "scene": [*scene_by_artist.values()]})
        ),
    }
    rows, shuffle_mb = measured(
        spark, tmp_path, lambda: recommend_artists(events, **lookup_dfs)
    )
    assert_same_rows(
        rows, brute_force_recommendations(artists_by_venue, scene_by_artist)
    )
    assert shuffle_mb < 7
