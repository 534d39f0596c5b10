"""Tests for the dashboard's star schema and approximate aggregates."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from gigledger.operators.editions import QUANTILE_MEASURES, QUANTILES
from gigledger.plans import reporting
from tests.brute_force import distinct_non_null
from tests.support import (
    assert_same_rows,
    load,
    collect_records,
    parametrize_runs,
    append_rows,
    collect_tuples,
)


@parametrize_runs("dashboard_model_export", "sample", "odd")
def test_star_schema_joins_back_to_the_events(run):
    expected = [
        (event["event_id"], kind, label, labels.index(label) + 1, event["edition"])
        for event in load(run.folder, "published_events")
        for kind, labels in [
            ("venue", [event["address"]]),
            ("artist", event["lineup"]),
            ("genre", event["genre"]),
        ]
        for label in distinct_non_null(labels)
    ]
    assert_same_rows(collect_tuples(run.result.drop_columns("member_key")), expected)

    members = set(collect_tuples(run.result.select(["kind", "label", "member_key"])))
    assert len({(kind, label) for kind, label, _ in members}) == len(members)
    assert len({(kind, key) for kind, _, key in members if key is not None}) == len(
        members
    )


def test_export_keeps_events_without_dimensions_and_detects_duplicate_keys(
    spark, tmp_path
):
    model_path = f"{tmp_path}/model"
    events_path = append_rows(
        tmp_path, "published_events", [{"edition": 2019, "lineup": ["VO"]}, {}]
    )
    reporting.export_star_schema(spark, events_path, model_path)
    fact_df = spark.read.parquet(f"{model_path}/events")
    assert fact_df.count() == 2
    assert not any(data_type.startswith("array") for _, data_type in fact_df.dtypes)

    spark.read.parquet(f"{model_path}/artists").write.mode("append").parquet(
        f"{model_path}/artists"
    )
    with pytest.raises(RuntimeError, match="exactly once"):
        reporting.check_referential_integrity(spark, model_path)


@parametrize_runs("approx_distinct_counts", "large", "odd")
def test_distinct_counts_are_within_five_percent(run):
    events_by_edition = defaultdict(list)
    for event in load(run.folder, "published_events"):
        events_by_edition[event["edition"]].append(event)
    rows = collect_records(run.result.sort_by("edition"))
    assert [row["edition"] for row in rows] == sorted(set(events_by_edition) - {None})

    cumulative_values = {"artists": set(), "addresses": set()}
    for row in rows:
        events = events_by_edition[row["edition"]]
        assert row["event_count"] == len(events)
        distinct_values = {
            "artists": {
                artist
                for event in events
                for artist in distinct_non_null(event["lineup"])
            },
            "addresses": distinct_non_null([event["address"] for event in events]),
        }
        for kind, values in distinct_values.items():
            cumulative_values[kind] |= values
            assert row[kind] == pytest.approx(len(values), rel=0.05, abs=2)
            assert row[f"{kind}_to_date"] == pytest.approx(
                len(cumulative_values[kind]), rel=0.05, abs=2
            )


def test_new_edition_incrementally_updates_stored_sketches(spark, tmp_path):
    for edition, lineup in [(2018, ["VO", ""]), (2019, ["VO", "ZAR"])]:
        rows = [{"edition": edition, "lineup": lineup}]
        events_path = append_rows(tmp_path / str(edition), "published_events", rows)
        counts = reporting.update_sketches(spark, events_path, f"{tmp_path}/sketches")
    assert_same_rows(counts, [(2018, 1, 2, 0, 2, 0), (2019, 1, 2, 0, 3, 0)])


@parametrize_runs("approx_quantiles", "large", "odd")
def test_quantiles_are_observed_values_within_rank_tolerance(run):
    groups = defaultdict(list)
    for event in load(run.folder, "published_events"):
        for measure in QUANTILE_MEASURES:
            if event[measure] is not None and not math.isnan(event[measure]):
                groups[event["edition"], measure].append(float(event[measure]))
    assert run.result.num_rows == len(groups)

    for row in collect_records(run.result):
        values = sorted(groups[row["edition"], row["measure"]])
        assert row["value_count"] == len(values)
        tolerance = 0.005 * len(values) + 1
        for name, quantile in QUANTILES.items():
            min_rank = bisect_left(values, row[name]) + 1
            max_rank = bisect_right(values, row[name])
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance <= quantile * len(values) <= max_rank + tolerance
            )
