"""Tests comparing each query that has an exact result with its SQL or brute-force reference.

Broadcast joins are disabled for the edge-case ("odd") dataset to cover the large-input code paths.
"""

from __future__ import annotations

import importlib
import pkgutil

import gigledger.queries
from gigledger.queries.catalog import QUERIES
from gigledger.queries.cleaning_sql import CLEANED_SUBQUERY
from gigledger.queries.quality_sql import outcomes
from gigledger.schemas import RAW_FIELDS
from tests import brute_force
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_records,
    parametrize_runs,
    append_rows,
    collect_tuples,
)

SQL_BY_QUERY = {
    name: getattr(module, name.upper())
    for module_info in pkgutil.iter_modules(
        gigledger.queries.__path__, "gigledger.queries."
    )
    if module_info.name.endswith("_sql")
    for module in [importlib.import_module(module_info.name)]
    for name in QUERIES
    if hasattr(module, name.upper())
}
BRUTE_FORCE_QUERIES = [name for name in QUERIES if hasattr(brute_force, name)]

# Rule reports and grand totals return rows even when the input is empty.
EMPTY_INPUT_ROW_COUNTS = {
    "quality_accuracy": 9,
    "quality_completeness": 12,
    "quality_scorecard": 3,
    "pages_to_quality_report": 21,
    "mending_impact": 21,
    "edition_summary": 1,
}


@parametrize_runs(SQL_BY_QUERY, "sample", "odd")
def test_result_matches_reference_sql(run):
    assert_matches_sql(run.result, SQL_BY_QUERY[run.name], run.folder)
    assert run.result.num_rows


@parametrize_runs(BRUTE_FORCE_QUERIES, "sample", "odd")
def test_result_matches_brute_force(run):
    assert_same_rows(
        collect_tuples(run.result), getattr(brute_force, run.name)(run.folder)
    )
    assert run.result.num_rows


@parametrize_runs("pages_to_quality_report", "sample", "odd")
def test_page_quality_report_matches_sql_on_scraped_listings(run, tmp_path):
    scraped = [fields for _, *fields in brute_force.scrape_to_csv(run.folder)]
    append_rows(
        tmp_path,
        "raw_listings",
        [dict(zip(RAW_FIELDS, row, strict=True)) for row in scraped],
    )
    ruleset = "IF(rule_no <= 9, 'accuracy', 'completeness') AS ruleset"
    assert_matches_sql(
        run.result,
        f"SELECT {ruleset}, * FROM {outcomes(events=CLEANED_SUBQUERY)}",
        tmp_path,
    )


@parametrize_runs(QUERIES, "empty")
def test_queries_handle_empty_input(run):
    assert run.result.num_rows == EMPTY_INPUT_ROW_COUNTS.get(run.name, 0)


@parametrize_runs(
    ["quality_accuracy", "quality_completeness", "pages_to_quality_report"], "empty"
)
def test_no_rule_passes_on_empty_input(run):
    rule_results = {
        (row["pass_share"], row["passed"]) for row in collect_records(run.result)
    }
    assert rule_results == {(None, False)}
