"""Tests for data quality rule boundary cases and the jobs that write validation results."""

from __future__ import annotations

import math
import random

import pytest

from gigledger.operators import quality
from gigledger.operators.rule_tables import evaluate_rule_table
from gigledger.operators.rules import VALUES, Rule
from gigledger.plans import validation
from tests.support import (
    assert_same_rows,
    get_file_mtimes,
    make_df,
    append_rows,
    collect_tuples,
    read_output,
)


def test_pass_rate_must_be_strictly_above_threshold(spark):
    rows = [{"venue_name": "Vo" if n < 95 else None, "address": ""} for n in range(100)]
    results_df = quality.evaluate_rules(
        make_df(spark, "published_events", rows)
    ).filter("rule_no IN (13, 14)")
    assert_same_rows(
        results_df.select("pass_share", "passed"), [(0.95, False), (1.0, True)]
    )


def test_boundary_values_pass_while_nan_and_null_edition_fail(spark):
    common_fields = {"lineup": ["VO"], "genre": [None]}
    rows = [
        {
            **common_fields,
            "edition": 2005,
            "latitude": 52.28,
            "longitude": 5.08,
            "capacity": 1,
        },
        {
            **common_fields,
            "edition": 2005,
            "latitude": math.nan,
            "event_duration_min": math.nan,
        },
        {"capacity": 0, "lineup": []},
    ]
    flagged_df = quality.flag_rows(make_df(spark, "published_events", rows))
    assert_same_rows(
        flagged_df.select("event_id", "failed_rules", "passed"),
        [(1, [], True), (2, [1, 6, 8], False), (3, [5, 7, 20, 21], False)],
    )


def test_code_defined_rule_raises_on_schema_mismatch(spark):
    with pytest.raises(ValueError, match=r"1 \(address\)"):
        quality.evaluate_rules(
            make_df(spark, "published_events", []), [Rule(1, "own", VALUES, "address")]
        )


def test_check_table_rejects_input_missing_required_columns(spark, tmp_path):
    with pytest.raises(ValueError, match="lacks edition, event_name"):
        validation.check_table(
            spark, append_rows(tmp_path, "event_pages", [{}]), f"{tmp_path}/results"
        )


def test_user_rules_are_safe_from_sql_injection(spark, tmp_path):
    spark.range(4).selectExpr("id AS `a``b.c`").write.parquet(f"{tmp_path}/table")
    rules = [
        {"rule_id": 2**40, "kind": "values", "column_name": "a`b.c", "max_value": 2.0},
        {
            "kind": "values",
            "column_name": "a`b.c",
            "max_value": math.inf,
            "ruleset": "it's",
        },
        {"kind": "length", "column_name": "a`b.c"},
        {"kind": "completeness", "column_name": "1) OR raise_error('made up'"},
    ]
    paths = (
        f"{tmp_path}/table",
        append_rows(tmp_path, "quality_rules", rules),
        f"{tmp_path}/results",
    )
    validation.check_user_rules(spark, *paths)
    assert_same_rows(
        read_output(tmp_path / "results", "rule_id", "outcome", "failed_rows"),
        [
            (2**40, "failed", 1),
            (2, "passed", 0),
            (3, "invalid", None),
            (4, "invalid", None),
        ],
    )


def test_evaluates_every_rule_in_large_rule_table(spark):
    rng = random.Random(2)
    values = [None, math.nan, math.inf, -0.0, *map(float, range(50))]
    events_df = make_df(
        spark, "published_events", [{"latitude": value} for value in values]
    )
    bounds = [*values[:4] * 100, -math.inf, *(n / 32 for n in range(-32, 1700))]
    rules, expected = [], []
    for rule_id in range(1, 6001):
        low, high = rng.choices(bounds, k=2)
        inclusive, skip_nulls = rng.choices([True, False], k=2)
        options = {
            "bounds_included": inclusive,
            "skip_nulls": skip_nulls,
            "kind": VALUES,
        }
        rules.append(
            {"column_name": "latitude", "min_value": low, "max_value": high, **options}
        )
        num_passed = sum(
            (low is None or low < value or (inclusive and low == value))
            and (high is None or value < high or (inclusive and value == high))
            for value in values[2:]
        )
        expected.append(
            (rule_id, len(values) - skip_nulls, len(values) - skip_nulls - num_passed)
        )
    rules_df = make_df(spark, "quality_rules", rules)
    results_df = evaluate_rule_table(events_df, rules_df, rules_per_scan=4000)
    assert_same_rows(
        results_df.select("rule_id", "checked_rows", "failed_rows"), expected
    )


def test_scorecard_overwrites_only_matching_run_label(spark, tmp_path):
    history_path = f"{tmp_path}/history"
    invalid_path = append_rows(
        tmp_path / "poor", "published_events", [{"edition": 1970}]
    )
    valid_path = append_rows(tmp_path / "good", "published_events", [{"edition": 2019}])
    validation.record_scorecard(spark, invalid_path, history_path, "1")
    first_run_mtimes = get_file_mtimes(f"{history_path}/rule_results/run_label=1")
    validation.record_scorecard(spark, invalid_path, history_path, "01")
    scorecard_df = validation.record_scorecard(spark, valid_path, history_path, "01")

    pass_counts = dict(collect_tuples(scorecard_df.select("ruleset", "rules_passed")))
    assert pass_counts == {"accuracy": 1, "completeness": 2, "all": 3}
    assert len(read_output(f"{history_path}/rule_results", "rule_no")) == 2 * 21
    assert len(read_output(f"{history_path}/scorecard", "score")) == 2 * 3
    assert (
        get_file_mtimes(f"{history_path}/rule_results/run_label=1") == first_run_mtimes
    )


def test_publishes_valid_rows_and_quarantines_invalid_rows(spark, tmp_path):
    output_paths = f"{tmp_path}/events", f"{tmp_path}/quarantine"
    existing_rows = [
        {"name": "Old", "start_date": "2006-10-18"},
        {"name": "Old and undated"},
    ]
    validation.publish_valid(
        spark,
        append_rows(tmp_path / "old", "raw_listings", existing_rows),
        *output_paths,
    )

    common_fields = {"start_date": "2019-10-18", "address": "Lane 1"}
    listings = [
        {**common_fields, "name": "Fog", "location": "Vo Hall"},
        {
            **common_fields,
            "name": "Dub",
            "location": "Vo",
            "capacity": " 0",
            "latitude": "91",
        },
        {**common_fields, "name": None},
    ]
    results_df = validation.publish_valid(
        spark, append_rows(tmp_path, "raw_listings", listings), *output_paths
    )
    expected = [
        (1, "published", []),
        (2, "quarantined", [1, 5, 8]),
        (3, "excluded", []),
    ]
    assert_same_rows(results_df, expected)
    assert read_output(output_paths[0], "event_name", "venue_name") == [("FOG", "Vo")]
    assert read_output(output_paths[1], "name", "capacity", "failed_rules") == [
        ("Dub", " 0", [1, 5, 8])
    ]


def test_publish_and_scorecard_accept_custom_rule_table(spark, tmp_path):
    rules = [
        {"kind": VALUES, "column_name": name, "max_value": 99.0}
        for name in ("capacity", "x")
    ]
    rule_kwargs = {"rules_path": append_rows(tmp_path, "quality_rules", rules)}
    raw_path = append_rows(
        tmp_path,
        "raw_listings",
        [{"name": "Fog", "capacity": n} for n in ("99", "100")],
    )
    results_df = validation.publish_valid(
        spark, raw_path, f"{tmp_path}/out", f"{tmp_path}/held", **rule_kwargs
    )
    assert_same_rows(results_df, [(1, "published", []), (2, "quarantined", [1])])
    scorecard_df = validation.record_scorecard(
        spark, f"{tmp_path}/out", f"{tmp_path}/history", "1", **rule_kwargs
    )
    assert_same_rows(
        scorecard_df.select("ruleset", "rules", "score"),
        [("own", 1, 1.0), ("all", 1, 1.0)],
    )


def test_release_overwrites_tables_and_keeps_results_of_other_run_labels(
    spark, tmp_path
):
    rules_path = append_rows(
        tmp_path, "quality_rules", [{"kind": VALUES, "column_name": "capacity"}]
    )
    paths = (
        append_rows(tmp_path, "raw_listings", [{"name": "Fog"}]),
        rules_path,
        f"{tmp_path}/out",
    )
    scorecard_df = validation.release(spark, *paths, "strict", ["own"]).drop("ruleset")
    expected_scores = (0, 1, 0, 0.0, [1])
    assert_same_rows(
        scorecard_df,
        [("cleaned", 1, 1, *expected_scores), ("published", 0, 0, *expected_scores)],
    )
    assert read_output(tmp_path / "out/quarantine", "name", "failed_rules") == [
        ("Fog", [1])
    ]

    validation.release(spark, *paths, "lenient")
    assert read_output(tmp_path / "out/events", "event_name") == [("FOG",)]
    assert read_output(tmp_path / "out/quarantine", "name") == []
    assert len(read_output(tmp_path / "out/scorecard", "score")) == 4
