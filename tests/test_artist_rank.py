"""Check artist PageRank and partner counts against a dense reference, and bound shuffle size."""

from __future__ import annotations

import random

import numpy as np

from gigledger.operators.network import LARGE_LINEUP_THRESHOLD, compute_artist_rank
from tests.support import assert_same_rows, make_df
from tests.traffic import measured


def make_events(lineups: list[list[int]]) -> list[dict]:
    return [{"lineup": [f"ACT {n}" for n in lineup]} for lineup in lineups]


def brute_force_artist_rank(lineups: list[list[int]], iterations: int) -> list[tuple]:
    num_artists = max(map(max, lineups)) + 1
    adjacency = np.zeros((num_artists, num_artists))
    for lineup in lineups:
        adjacency[np.ix_(lineup, lineup)] += 1
    np.fill_diagonal(adjacency, 0)
    scores = np.full(num_artists, 1 / num_artists)
    for _ in range(iterations):
        scores = 0.15 / num_artists + 0.85 * adjacency @ (
            scores / adjacency.sum(axis=1)
        )
    return [
        (f"ACT {n}", int(np.count_nonzero(adjacency[n])), float(scores[n]))
        for n in range(num_artists)
    ]


def test_bookings_are_not_shuffled_in_every_iteration(shuffling_spark, tmp_path):
    rng = random.Random(6)
    lineups = [rng.sample(range(400), 5) for _ in range(10_000)]
    events = make_df(shuffling_spark, "published_events", make_events(lineups))
    rows, shuffle_mb = measured(
        shuffling_spark, tmp_path, lambda: compute_artist_rank(events)
    )
    assert_same_rows(rows, brute_force_artist_rank(lineups, 20))
    assert shuffle_mb < 10


def test_partners_are_deduplicated_across_large_and_small_lineups(shuffling_spark):
    rng = random.Random(7)
    artist_ids = range(3 * LARGE_LINEUP_THRESHOLD)
    lineups = [
        rng.sample(artist_ids, LARGE_LINEUP_THRESHOLD + extra)
        for extra in (0, 1, 1, 40)
    ]
    lineups += [[0, n] for n in artist_ids[1:]] + [
        rng.sample(artist_ids, 3) for _ in range(200)
    ] * 2
    events = make_df(shuffling_spark, "published_events", make_events(lineups))
    assert_same_rows(
        compute_artist_rank(events, iterations=2), brute_force_artist_rank(lineups, 2)
    )
