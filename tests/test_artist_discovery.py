"""Tests for identity resolution, scenes and recommendations on synthetic and held-out bookings."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import islice

import pytest
from pyspark.sql import DataFrame

from gigledger.models.recommendations import recommend_artists
from gigledger.operators.identity import resolve_artist_identities
from gigledger.operators.scenes import artist_scenes
from gigledger.sources.scratch import materialize
from gigledger.sources.tables import read_table
from tests.brute_force import distinct_non_null, load_lineups
from tests.support import (
    assert_same_rows,
    make_df,
    load,
    collect_records,
    parametrize_runs,
)

SCENES = "ABCDEF"


def artists_by_address(events: list[dict]) -> dict[str, set[str]]:
    booked = defaultdict(set)
    for event in events:
        if event["address"]:
            booked[event["address"]] |= distinct_non_null(event["lineup"])
    return booked


def resolve_lineups(events: list[dict], identities: DataFrame) -> list[dict]:
    artists_by_entry = defaultdict(list)
    for row in collect_records(identities):
        artists_by_entry[row["entry"]].append(row["artist"])
    return [
        {
            **event,
            "lineup": [
                name
                for entry in distinct_non_null(event["lineup"])
                for name in artists_by_entry[entry]
            ],
        }
        for event in events
    ]


def count_hits(
    recommendations: DataFrame, train_rows: list[dict], test_rows: list[dict]
) -> tuple[int, int]:
    """Count held-out bookings predicted by the model and by a top-10 popularity baseline."""
    train_bookings = artists_by_address(train_rows)
    test_bookings = artists_by_address(test_rows)
    popularity = Counter(
        artist for booked in train_bookings.values() for artist in sorted(booked)
    ).most_common()
    baseline_hits = sum(
        artist in test_bookings[address]
        for address, booked in train_bookings.items()
        for artist in islice(
            (artist for artist, _ in popularity if artist not in booked), 10
        )
    )
    return (
        sum(
            row["artist"] in test_bookings[row["address"]]
            for row in collect_records(recommendations)
        ),
        baseline_hits,
    )


@pytest.fixture(scope="module")
def planted() -> list[dict]:
    """Generate events for six scenes of 60 artists and ten venues each; about 20% add a guest."""
    rng, events = random.Random(10), []
    for _ in range(900):
        scene = rng.choice(SCENES)
        lineup = [f"{scene}{artist_id}" for artist_id in rng.sample(range(60), 4)]
        if rng.random() < 0.2:
            lineup.append(f"{rng.choice(SCENES)}{rng.randrange(60)}")
        events.append(
            {"address": f"{scene} Lane {rng.randrange(10)}", "lineup": lineup}
        )
    return events


def test_entries_resolve_to_canonical_artists(spark):
    # The names and their misspellings are synthetic.
    expected = [
        ("KAY FLORNUM", "KAY FLORNUM", "exact"),
        ("DJ KAY FLORNUM", "KAY FLORNUM", "variant"),
        (". KAY-FLORNUM (UK", "KAY FLORNUM", "variant"),
        ("22:00-23:00 KAY FLORNUM LIVE", "KAY FLORNUM", "variant"),
        ("KAY FLORNUN", "KAY FLORNUM", "typo"),
        ("VO ENZAR", "VO ENZAR", "exact"),
        ("KAY FLORNUM & VO ENZAR", "KAY FLORNUM", "joint"),
        ("KAY FLORNUM & VO ENZAR", "VO ENZAR", "joint"),
        ("SALT & DUST", "SALT & DUST", "exact"),
        ("UNIT 100", "UNIT 100", "exact"),
        ("UNIT 101", "UNIT 101", "exact"),
        ("TBA", None, "placeholder"),
    ]
    lineups = [[entry] for entry, _, _ in expected] + [["VO", "ZAR"]]
    lineups += [["KAY FLORNUM", "VO ENZAR", "UNIT 100"]] * 5
    expected += [("VO", "VO ENZAR", "fragment"), ("ZAR", "VO ENZAR", "fragment")]
    events = make_df(
        spark, "published_events", [{"lineup": lineup} for lineup in lineups]
    )
    assert_same_rows(resolve_artist_identities(events).drop("event_count"), expected)


@parametrize_runs("artist_identity", "sample", "odd")
def test_identity_resolution_covers_every_entry(run):
    event_counts = Counter(
        entry for lineup in load_lineups(run.folder) for entry in lineup
    )
    rows = collect_records(run.result)
    assert {row["entry"]: row["event_count"] for row in rows} == event_counts
    match_counts = Counter(row["entry"] for row in rows if row["matched_by"] != "joint")
    assert set(match_counts.values()) == {1}
    artists = {row["artist"] for row in rows}
    assert all(row["matched_by"] == "exact" for row in rows if row["entry"] in artists)


@pytest.mark.parametrize("unrelated_events", [1, 100_000])
def test_recovers_planted_scenes(spark, planted, unrelated_events):
    scene_rows = [
        event for event in planted if len(event["lineup"]) == 4 or unrelated_events == 1
    ]
    unrelated_rows = [
        {"lineup": ["SOLO", "TBA"]},
        *[{"lineup": ["YIN", "ZEN"]}] * unrelated_events,
    ]
    events = make_df(spark, "published_events", [*scene_rows, *unrelated_rows])
    scenes = defaultdict(set)
    for row in collect_records(artist_scenes(events)):
        scenes[row["scene"]].add(row["artist"])
    assert scenes.pop("SOLO") == {"SOLO"} and scenes.pop("YIN") == {"YIN", "ZEN"}
    assert sorted(name[0] for name in scenes) == list(SCENES)
    num_misassigned = sum(
        artist[0] != name[0] for name, members in scenes.items() for artist in members
    )
    assert num_misassigned <= 3


@parametrize_runs("artist_scenes", "sample", "odd")
def test_scenes_have_high_modularity(run):
    scene_by_artist = {
        row["artist"]: row["scene"] for row in collect_records(run.result)
    }
    lineups = [lineup - {"TBA"} for lineup in load_lineups(run.folder)]
    assert (
        set(scene_by_artist) == set().union(*lineups)
        and len(scene_by_artist) == run.result.num_rows
    )

    intra_scene_weight, volumes = 0.0, Counter()
    for lineup in (lineup for lineup in lineups if len(lineup) > 1):
        scene_counts = Counter(scene_by_artist[artist] for artist in lineup)
        intra_scene_weight += sum(n * (n - 1) for n in scene_counts.values()) / (
            len(lineup) - 1
        )
        volumes += scene_counts
    expected_fraction = sum(
        (volume / volumes.total()) ** 2 for volume in volumes.values()
    )
    assert intra_scene_weight / volumes.total() - expected_fraction > 0.3


@parametrize_runs("artist_recommend", "sample", "odd")
def test_recommends_top_ten_unbooked_canonical_artists_per_venue(spark, run):
    identities = resolve_artist_identities(
        read_table(spark, run.folder, "published_events")
    )
    booked = artists_by_address(
        resolve_lineups(load(run.folder, "published_events"), identities)
    )
    all_artists = set().union(*booked.values())
    recommendations = defaultdict(list)
    for row in collect_records(run.result.sort_by("place")):
        recommendations[row["address"]].append(row)
    assert set(recommendations) == {
        address for address, artists in booked.items() if artists != all_artists
    }

    for address, rows in recommendations.items():
        unbooked = all_artists - booked[address]
        scores = [row["score"] for row in rows]
        assert [row["place"] for row in rows] == list(
            range(1, min(10, len(unbooked)) + 1)
        )
        assert len({row["artist"] for row in rows} & unbooked) == len(rows)
        assert scores == sorted(scores, reverse=True)


def test_recommendations_beat_popularity_baseline_on_planted_scenes(spark, planted):
    events = make_df(spark, "published_events", planted[:600])
    recommendations = recommend_artists(
        events, scenes=materialize(artist_scenes(events))
    )
    model_hits, baseline_hits = count_hits(
        recommendations, planted[:600], planted[600:]
    )
    assert model_hits > 3 * baseline_hits


def test_recommendations_beat_popularity_baseline_on_sample_tables(spark, folders):
    events = read_table(spark, folders["large"], "published_events")
    identities = materialize(resolve_artist_identities(events))
    recommendations = recommend_artists(
        events.filter("event_id % 5 > 0"), identities=identities
    )
    rows = resolve_lineups(load(folders["large"], "published_events"), identities)
    train_rows = [row for row in rows if row["event_id"] % 5]
    model_hits, baseline_hits = count_hits(
        recommendations, train_rows, [row for row in rows if not row["event_id"] % 5]
    )
    assert model_hits > 1.1 * baseline_hits
