"""Tests for interval overlap counts: correctness for hot and regular keys, and shuffle volume."""

from __future__ import annotations

import datetime as dt
import random

from gigledger.operators import intervals
from gigledger.operators.joins import split_hot_keys
from gigledger.queries.artists_sql import ARTIST_CLASHES
from gigledger.queries.venues_sql import VENUE_OVERLAPS
from gigledger.sources.tables import read_table
from tests.support import (
    NOON,
    assert_matches_sql,
    assert_same_rows,
    make_df,
    append_rows,
    collect_tuples,
)
from tests.traffic import collect_task_metrics


def make_event(
    offset_hours: int,
    duration_hours: int,
    address: str | None,
    lineup: list | None,
    **fields,
) -> dict:
    start, end = (
        NOON + dt.timedelta(hours=hour)
        for hour in (offset_hours, offset_hours + duration_hours)
    )
    return {
        "start_date": start.date(),
        "start_time": f"{start:%H:%M}",
        "end_date": end.date(),
        "end_time": f"{end:%H:%M}",
        "address": address,
        "lineup": lineup,
        **fields,
    }


def test_overlaps_match_pairwise_sql_for_hot_and_regular_keys(
    shuffling_spark, tmp_path
):
    rng = random.Random(3)
    events = [
        make_event(
            rng.randrange(60),
            rng.choice([-1, 0, 1, 1, 2, 2, 3, 9, 30]) if n % 100 else 9000,
            f"Lane {rng.randrange(150) if n % 3 else 0}",
            [f"ACT {rng.randrange(200)}", "STAR" if n % 2 else None],
        )
        for n in range(1200)
    ]
    hot_period_events = [make_event(5, 2, "Lane 1", ["STAR"])] * (
        intervals.HOT_PERIOD_THRESHOLD + 1
    )
    append_rows(
        tmp_path, "published_events", [*events, *events[::7], *hot_period_events]
    )
    events_df = read_table(shuffling_spark, str(tmp_path), "published_events")
    assert_matches_sql(
        intervals.find_artist_clashes(events_df), ARTIST_CLASHES, tmp_path
    )
    assert_matches_sql(
        intervals.count_venue_overlaps(events_df), VENUE_OVERLAPS, tmp_path
    )


def test_clashes_count_duplicates_separately_and_skip_incomplete_rows(shuffling_spark):
    duplicate = make_event(0, 2, "Lane 1", ["VO", "VO", None], event_id=1)
    events = [
        duplicate,
        duplicate,
        make_event(1, 2, "Row 3", ["VO"], event_id=None),
        make_event(3, 1, "Lane 1", ["VO"]),
        *(make_event(0, 9, address, ["VO"]) for address in (None, "")),
        *(make_event(0, 9, "Quay 5", lineup) for lineup in (None, [], [None])),
        make_event(0, 9, "Quay 5", ["VO"], end_time=None),
        make_event(0, 9, "Quay 5", ["VO"], is_cancelled=None),
        make_event(0, 9, "Quay 5", [f"ACT {n}" for n in range(300)]),
    ]
    clashes = intervals.find_artist_clashes(
        make_df(shuffling_spark, "published_events", events)
    )
    assert_same_rows(clashes, [*[("VO", 1, "Lane 1", 1)] * 2, ("VO", None, "Row 3", 2)])


def test_non_overlapping_bookings_are_shuffled_only_twice(shuffling_spark, tmp_path):
    non_overlapping = [
        make_event(n, 20, "Lane 1", [f"ACT {n % 100}"]) for n in range(5000)
    ]
    events = make_df(
        shuffling_spark,
        "published_events",
        [*non_overlapping, make_event(1, 1, "Row 3", ["ACT 0"])],
    )
    rows, tasks = collect_task_metrics(
        shuffling_spark, tmp_path, lambda: intervals.find_artist_clashes(events)
    )
    assert sorted(rows) == [("ACT 0", 1, "Lane 1", 1), ("ACT 0", 5001, "Row 3", 1)]
    shuffle_records = sum(
        task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks
    )
    assert shuffle_records < 2.5 * len(non_overlapping)


def test_split_hot_keys_keeps_rows_of_each_key_together(shuffling_spark):
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN 1 + id % 50 END AS key"
    regular_df, hot_df = split_hot_keys(
        shuffling_spark.range(3000).selectExpr(key_expr), ["key"]
    )
    assert_same_rows(hot_df.groupBy("key").count(), [(0, 1000), (None, 1000)])
    assert len(collect_tuples(regular_df)) == 1000
