"""Tests that artist scene detection avoids repeatedly shuffling the bookings."""

from __future__ import annotations

import random

from gigledger.operators.scenes import artist_scenes
from tests.support import make_df
from tests.traffic import measured


def test_bookings_are_not_shuffled_on_every_iteration(shuffling_spark, tmp_path):
    rng = random.Random(8)
    scenes = [[f"{letter} {n}" for n in range(40)] for letter in "ABCDE"]
    events = [{"lineup": rng.sample(scene, 8)} for scene in scenes for _ in range(2000)]
    events_df = make_df(shuffling_spark, "published_events", events)
    rows, shuffle_mb = measured(
        shuffling_spark, tmp_path, lambda: artist_scenes(events_df)
    )
    actual = {artist: (scene[0], size) for artist, scene, size, _ in rows}
    assert actual == {artist: (artist[0], 40) for scene in scenes for artist in scene}
    assert shuffle_mb < 3.7
