"""Tests for searches that avoid all-pairs joins, checked against brute-force SQL on dense inputs."""

from __future__ import annotations

import datetime as dt
import random

from gigledger.operators.components import connected_components
from gigledger.operators.duplicates import find_near_duplicate_events
from gigledger.operators.network import compute_artist_rank, find_repeated_pairs
from gigledger.queries import (
    artists,
    artists_sql,
    repair,
    repair_sql,
    venues,
    venues_sql,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_df,
    append_rows,
    collect_tuples,
)

DAY = dt.date(2019, 10, 18)


def check(spark, data_dir, events: list[dict], query, sql: str) -> None:
    append_rows(data_dir, "published_events", events)
    result = query(spark, str(data_dir)).toArrow()
    assert_matches_sql(result, sql, data_dir)
    assert result.num_rows > 100


def test_near_duplicates_among_names_with_common_prefix(spark, tmp_path):
    rng = random.Random(3)

    def generate_name() -> str:
        letters = list("LABEL NIGHT " + "".join(rng.choices("ABCÉ", k=6)))
        for _ in range(rng.randrange(3)):
            pos = rng.randrange(len(letters))
            letters[pos : pos + rng.randrange(2)] = rng.choices(
                "AB ", k=rng.randrange(2)
            )
        return "".join(letters)

    slot = {"address": "Busy Lane 1", "start_date": DAY, "start_time": "23:00"}
    events = [{**slot, "event_name": generate_name()} for _ in range(700)]
    check(
        spark,
        tmp_path,
        events,
        repair.near_duplicate_events,
        repair_sql.NEAR_DUPLICATE_EVENTS,
    )


def test_near_duplicates_among_numbered_names(spark, tmp_path):
    slot = {"address": "Busy Lane 1", "start_date": DAY, "start_time": "23:00"}
    numbers = random.Random(11).sample(range(3000), 600)
    events = [
        {**slot, "event_name": f"LABEL NIGHT {number} IN TOWN"} for number in numbers
    ]
    check(
        spark,
        tmp_path,
        events,
        repair.near_duplicate_events,
        repair_sql.NEAR_DUPLICATE_EVENTS,
    )


def test_variants_of_very_short_addresses(spark, tmp_path):
    rng = random.Random(4)
    streets = ["".join(rng.choices("abcdeAB", k=rng.randrange(5))) for _ in range(1500)]
    events = [{"address": street + "1"} for street in streets]
    check(spark, tmp_path, events, repair.address_variants, repair_sql.ADDRESS_VARIANTS)


def test_nearest_venues_in_dense_and_sparse_areas(spark, tmp_path):
    rng = random.Random(5)
    events = [
        {
            "address": f"Lane {number}",
            "latitude": round(rng.gauss(52.37, stddev), 6),
            "longitude": round(rng.gauss(4.9, stddev), 6),
        }
        for number, stddev in enumerate([0, 1e-5, 1e-4, 1e-3, 1e-2, 5e-2] * 150)
    ]
    check(spark, tmp_path, events, venues.nearest_venues, venues_sql.NEAREST_VENUES)


def test_nearest_venues_clustered_within_a_few_metres(spark, tmp_path):
    rng = random.Random(12)
    events = [
        {
            "address": f"Lane {number}",
            "latitude": rng.gauss(52.37, stddev),
            "longitude": rng.gauss(4.9, stddev),
        }
        for number, stddev in enumerate([3e-6, 1e-5] * 600)
    ]
    check(spark, tmp_path, events, venues.nearest_venues, venues_sql.NEAREST_VENUES)


def test_similar_lineups_from_small_artist_pool(spark, tmp_path):
    rng = random.Random(6)
    artist_names = [f"ACT {number}" for number in range(13)]
    events = [
        {"lineup": rng.sample(artist_names, rng.randrange(3, 13))} for _ in range(400)
    ]
    check(spark, tmp_path, events, artists.similar_lineups, artists_sql.SIMILAR_LINEUPS)


def test_artist_clashes_with_adjacent_nested_and_multi_day_intervals(spark, tmp_path):
    rng = random.Random(7)
    events = [
        {
            "address": rng.choice("AAB"),
            "lineup": rng.sample(["VO", "ZAR", "KAY"], 2),
            "start_date": DAY + dt.timedelta(rng.randrange(4)),
            "end_date": DAY + dt.timedelta(rng.randrange(4)),
            "start_time": rng.choice(["00:00", "23:59"]),
            "end_time": rng.choice(["00:00", "23:59"]),
        }
        for _ in range(300)
    ]
    check(spark, tmp_path, events, artists.artist_clashes, artists_sql.ARTIST_CLASHES)


def test_large_lineup_is_not_exploded_into_pairs(spark):
    artist_names = [f"ACT {number}" for number in range(50_000)]
    events_df = make_df(
        spark,
        "published_events",
        [{"lineup": artist_names}, {"lineup": artist_names[:2]}],
    )
    assert collect_tuples(find_repeated_pairs(events_df)) == [
        ("ACT 0", "ACT 1", 2, 1.0, None, None)
    ]
    totals_df = compute_artist_rank(events_df, iterations=2).selectExpr(
        "min(partners)", "sum(score)"
    )
    assert_same_rows(totals_df, [(len(artist_names) - 1, 1.0)])


def test_nearly_identical_large_lineups_are_not_exploded_into_pairs(spark):
    artist_names = [f"ACT {number}" for number in range(50_001)]
    events_df = make_df(
        spark,
        "published_events",
        [{"lineup": artist_names[1:]}, {"lineup": artist_names[:-1]}],
    )
    partner_counts_df = (
        compute_artist_rank(events_df, iterations=1).groupBy("partners").count()
    )
    assert_same_rows(partner_counts_df, [(49_999, 2), (50_000, 49_999)])


def test_near_duplicates_match_lowest_event_id_at_scale(spark):
    slot = {"address": "Busy Lane 1", "start_date": DAY, "start_time": "23:00"}
    rows = [
        {**slot, "event_id": n, "event_name": f"LABEL NIGHT {n:05d}"}
        for n in range(20_000)
    ]
    matches_df = find_near_duplicate_events(make_df(spark, "published_events", rows))
    # The smallest number at edit distance 1 replaces the first nonzero digit with zero.
    expected = [(n, int("0" + str(n)[1:]), 1) for n in range(1, 20_000)]
    assert_same_rows(matches_df.select("event_id", "match_id", "distance"), expected)


def test_each_long_chain_forms_one_connected_component(spark):
    edges_df = (
        spark.range(3000)
        .filter("id % 1000 != 999")
        .selectExpr("id AS a", "id + 1 AS b")
    )
    components_df = connected_components(edges_df).selectExpr(
        "node DIV 1000 AS chain", "component"
    )
    sizes = collect_tuples(components_df.groupBy("chain", "component").count())
    assert sorted((chain, size) for chain, _, size in sizes) == [
        (0, 1000),
        (1, 1000),
        (2, 1000),
    ]
    assert {component for _, component, _ in sizes} == {0, 1000, 2000}
