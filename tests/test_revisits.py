"""Tests for upserting listing updates into the stored listings table."""

from __future__ import annotations

import pytest

from gigledger.plans import refresh, revisits
from gigledger.queries.listings_sql import LISTING_UPSERT
from gigledger.sources.tables import table_path
from tests.support import (
    Stopped,
    assert_matches_sql,
    get_file_mtimes,
    load,
    append_rows,
    collect_tuples,
    read_output,
)


def test_merge_is_idempotent_and_independent_of_batch_order(spark, tmp_path, folders):
    target_path = f"{tmp_path}/listings"
    raw_path = table_path(folders["odd"], "raw_listings")
    updates = load(folders["odd"], "listing_updates")
    batch_paths = [
        append_rows(tmp_path / str(n), "listing_updates", updates[n::3])
        for n in range(3)
    ]

    revisits.merge_updates(spark, batch_paths[2], target_path)
    revisits.load_listings(spark, raw_path, target_path, f"{tmp_path}/aside")
    for batch_path in batch_paths:
        merged_df = revisits.merge_updates(spark, batch_path, target_path)
    assert_matches_sql(merged_df, LISTING_UPSERT, folders["odd"])

    null_id_rows = [
        row for row in read_output(raw_path, "row_id", "listing_id") if row[1] is None
    ]
    assert sorted(read_output(tmp_path / "aside", "row_id", "listing_id")) == sorted(
        null_id_rows
    )


def test_interrupted_merge_leaves_previous_version_readable(spark, tmp_path, stop_at):
    target_path = f"{tmp_path}/listings"
    raw_path = append_rows(
        tmp_path, "raw_listings", [{"listing_id": 1, "name": "Before"}]
    )
    updates_path = append_rows(
        tmp_path, "listing_updates", [{"listing_id": 1, "name": "After"}]
    )
    revisits.load_listings(spark, raw_path, target_path, f"{tmp_path}/aside")

    stop_at("_COMMITTED")
    with pytest.raises(Stopped):
        revisits.merge_updates(spark, updates_path, target_path)
    assert collect_tuples(
        revisits.open_listing_table(spark, target_path).read().select("name")
    ) == [("Before",)]
    assert collect_tuples(
        revisits.merge_updates(spark, updates_path, target_path).select("name")
    ) == [("After",)]


@pytest.mark.parametrize("marker", ["_STAGED", "1-changes/_COMMITTED"])
def test_interrupted_refresh_recovers_without_rewriting_other_editions(
    spark, tmp_path, stop_at, marker
):
    def make_listing(listing_id: int, year: int, address: str, venue: str) -> dict:
        venue_fields = {"address": address, "location": venue}
        return {
            "listing_id": listing_id,
            "name": "Fog",
            "start_date": f"{year}-10-18",
            **venue_fields,
        }

    unchanged = make_listing(3, 2016, "Row 3", "Loft")
    raw_rows = [
        make_listing(1, 2018, "Lane 1", "Old Hall"),
        make_listing(2, 2019, "Lane 1", "Hall"),
        unchanged,
    ]
    updates = [
        {"listing_id": 2, "removed": True},
        unchanged,
        make_listing(4, 2020, "Row 3", "The Loft"),
    ]
    output_paths = f"{tmp_path}/events", f"{tmp_path}/state"
    refresh.start_clean_table(
        spark, append_rows(tmp_path, "raw_listings", raw_rows), *output_paths
    )
    mtimes_before = get_file_mtimes(tmp_path / "events/edition=2016")

    batch_path = append_rows(tmp_path, "listing_updates", updates)
    stop_at(marker)
    with pytest.raises(Stopped):
        refresh.refresh_clean_table(spark, batch_path, *output_paths)
    refreshed_df = refresh.refresh_clean_table(spark, batch_path, *output_paths).select(
        "listing_id", "venue_name"
    )
    assert sorted(collect_tuples(refreshed_df)) == [
        (1, "Old Hall"),
        (3, "Loft"),
        (4, "Loft"),
    ]
    assert get_file_mtimes(tmp_path / "events/edition=2016") == mtimes_before
