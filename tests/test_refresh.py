"""Tests for clean table initialization and refresh: shuffle volume, partition rewrites and recovery."""

from __future__ import annotations

import random

import pytest

from gigledger.operators.listings import HOT_LISTING_THRESHOLD
from gigledger.plans import refresh
from gigledger.queries.cleaning import clean_table_refresh
from gigledger.queries.cleaning_sql import CLEAN_TABLE_REFRESH
from tests.support import (
    Stopped,
    assert_matches_sql,
    get_file_mtimes,
    append_rows,
    collect_tuples,
    read_output,
)
from tests.traffic import measured, collect_task_metrics


def listing(number: int, year: int = 2019, **fields: str) -> dict:
    venue = {"address": f"Lane {number % 50}", "location": "Old Hall"}
    return {
        "listing_id": number,
        "name": "Fog",
        "start_date": f"{year}-10-18",
        **venue,
        **fields,
    }


def test_refresh_limits_shuffles_of_full_rows(shuffling_spark, tmp_path):
    # Use random letters for the lineups (1 MB in total) so compression can't hide the shuffle size.
    rng = random.Random(10)
    lineups = [
        "".join(rng.choices("ACDFGHIJKLMOPQRTUWXYZ", k=1000)) for _ in range(1000)
    ]
    raw_rows = [
        listing(n, 2016 + n % 3, lineup=lineup) for n, lineup in enumerate(lineups)
    ]
    updates = [
        {"listing_id": 1, "removed": True},
        listing(2),
        listing(1000, location="Hall"),
    ]
    append_rows(tmp_path, "raw_listings", raw_rows)
    append_rows(tmp_path, "listing_updates", updates)
    rows, shuffle_mb = measured(
        shuffling_spark,
        tmp_path,
        lambda: clean_table_refresh(shuffling_spark, str(tmp_path)),
    )
    expected_changes = {n: "unchanged" if n % 50 else "renamed" for n in range(1000)}
    expected_changes |= {1: "deleted", 2: "updated", 1000: "inserted"}
    assert sorted(row[:2] for row in rows) == sorted(expected_changes.items())
    assert shuffle_mb < 14


def test_refresh_scans_listings_at_most_three_times(shuffling_spark, tmp_path):
    raw_path = append_rows(
        tmp_path, "raw_listings", [listing(n, 2018 if n else 2019) for n in range(5000)]
    )
    output_paths = f"{tmp_path}/events", f"{tmp_path}/state"
    refresh.start_clean_table(shuffling_spark, raw_path, *output_paths)

    batch_path = append_rows(
        tmp_path, "listing_updates", [listing(n) for n in range(5000, 5050)]
    )
    _, tasks = collect_task_metrics(
        shuffling_spark,
        tmp_path,
        lambda: refresh.refresh_clean_table(
            shuffling_spark, batch_path, *output_paths
        ).limit(0),
    )
    assert len(read_output(tmp_path / "events/edition=2019", "listing_id")) == 51
    assert sum(task["Input Metrics"]["Records Read"] for task in tasks) < 4 * 5000


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_incremental_refresh_matches_full_rebuild_on_edge_cases(
    spark, tmp_path, threshold
):
    spark = spark.newSession()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    raw_rows = [
        *(listing(n) for n in (1, 2, 3, 4, 4, 5)),
        listing(51, location=None),
        listing(52, location="Hall", address="lane 2 (back door)", start_date=None),
        listing(53, location="Hall"),
        listing(6, address=None),
        listing(7, address=None),
        listing(8, address=""),
        listing(5, listing_id=None, location="Hut"),
    ]
    first_batch = [
        listing(51, location=None, removed=True),
        listing(52, location="Hall", address=None),
        listing(53, location="Hall", name=None),
        listing(6, location="Bar", address=""),
    ]
    second_batch = [
        listing(101),
        listing(103),
        listing(54, location=None),
        listing(6, address="Lane 5"),
    ]
    updates = [
        {**update, "update_id": n}
        for n, update in enumerate([*first_batch, *second_batch])
    ]
    raw_path = append_rows(tmp_path, "raw_listings", raw_rows)
    append_rows(tmp_path, "listing_updates", updates * 2)
    changes = clean_table_refresh(spark, str(tmp_path))
    assert_matches_sql(changes, CLEAN_TABLE_REFRESH, tmp_path)

    output_paths = f"{tmp_path}/events", f"{tmp_path}/state"
    refresh.start_clean_table(spark, raw_path, *output_paths)
    for name, batch in (("first", updates[: len(first_batch)]), ("all", updates)):
        batch_path = append_rows(tmp_path / name, "listing_updates", batch)
        table = refresh.refresh_clean_table(spark, batch_path, *output_paths)
    expected = changes.filter("change != 'deleted'").drop("change")
    assert sorted(collect_tuples(table)) == sorted(collect_tuples(expected))


def test_attribute_update_rewrites_only_affected_partition(spark, tmp_path):
    hot_listing_versions = [
        listing(2, 2018, capacity=str(n)) for n in range(HOT_LISTING_THRESHOLD + 1)
    ]
    raw_path = append_rows(
        tmp_path, "raw_listings", [listing(1, capacity="50"), *hot_listing_versions]
    )
    output_paths = f"{tmp_path}/events", f"{tmp_path}/state"
    refresh.start_clean_table(spark, raw_path, *output_paths)
    mtimes_before = get_file_mtimes(tmp_path / "events/edition=2018")

    batch_path = append_rows(
        tmp_path,
        "listing_updates",
        [listing(1, capacity="60"), hot_listing_versions[-1]],
    )
    table = refresh.refresh_clean_table(spark, batch_path, *output_paths)
    assert sorted(collect_tuples(table.select("listing_id", "capacity"))) == [
        (1, 60),
        (2, HOT_LISTING_THRESHOLD),
    ]
    assert get_file_mtimes(tmp_path / "events/edition=2018") == mtimes_before


@pytest.mark.parametrize("marker", ["_BEGUN", "_COMMITTED"])
def test_interrupted_initialization_rejects_updates_until_rerun(
    spark, tmp_path, stop_at, marker
):
    raw_path = append_rows(tmp_path, "raw_listings", [listing(1), listing(2)])
    output_paths = f"{tmp_path}/events", f"{tmp_path}/state"
    stop_at(marker, after=True)
    with pytest.raises(Stopped):
        refresh.start_clean_table(spark, raw_path, *output_paths)
    with pytest.raises(ValueError, match="No table has been started"):
        refresh.refresh_clean_table(
            spark, append_rows(tmp_path, "listing_updates", []), *output_paths
        )
    table = refresh.start_clean_table(spark, raw_path, *output_paths)
    assert sorted(collect_tuples(table.select("listing_id"))) == [(1,), (2,)]
