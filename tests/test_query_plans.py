"""Tests for physical plan properties that determine performance at scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame

from gigledger.operators.cleaning import clean_listings
from gigledger.operators.pages import (
    build_crawl_frontier,
    extract_event_links,
    compute_selector_health,
)
from gigledger.operators.quality import evaluate_rules
from gigledger.queries.catalog import QUERIES
from gigledger.sources.tables import read_table
from tests.support import data_dir

NARROW_QUERY_COLUMNS = {
    "name_clean": {"row_id", "name"},
    "schedule_parse": {"row_id", "start_date", "end_date"},
    "price_extract": {"row_id", "price"},
    "numbers_and_flags": {"row_id", "latitude", "longitude", "capacity", "state"},
    "genre_split": {"row_id", "genre"},
    "lineup_split": {"row_id", "lineup"},
    "lineup_timetable": {"row_id", "lineup"},
    "elapsed_duration": {
        "event_id",
        "start_date",
        "start_time",
        "end_date",
        "end_time",
    },
}


def explain_plan(df: DataFrame, mode: str = "formatted") -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), mode
    )


def get_plan_operators(df: DataFrame) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", explain_plan(df), re.MULTILINE)


@pytest.mark.parametrize("name", NARROW_QUERY_COLUMNS)
def test_narrow_queries_prune_columns_and_do_not_shuffle(spark, name):
    result = QUERIES[name](spark, data_dir("sf0.1"))
    assert set(get_plan_operators(result)) <= {
        "Scan",
        "ColumnarToRow",
        "Filter",
        "Project",
        "Generate",
    }
    [schema] = re.findall(r"ReadSchema: struct<(.*)>", explain_plan(result))
    assert set(re.findall(r"(\w+):", schema)) == NARROW_QUERY_COLUMNS[name]


def test_bounding_box_filter_is_pushed_down(spark):
    plan = explain_plan(QUERIES["geo_box_filter"](spark, data_dir("sf0.1")))
    assert "GreaterThanOrEqual(latitude,52.28)" in plan
    assert "LessThanOrEqual(longitude,5.08)" in plan


def test_all_rules_share_one_scan_and_one_aggregation(spark):
    operators = get_plan_operators(
        evaluate_rules(read_table(spark, data_dir("sf0.1"), "published_events"))
    )
    assert (operators.count("Scan"), operators.count("Exchange")) == (1, 1)


def test_venue_names_are_broadcast_only_below_threshold(spark, shuffling_spark):
    broadcast_df, shuffled_df = (
        clean_listings(
            read_table(session, data_dir("sf0.001"), "raw_listings"), keep=["row_id"]
        )
        for session in (spark, shuffling_spark)
    )
    assert "SortMergeJoin" not in get_plan_operators(
        broadcast_df
    ) and "Python" not in explain_plan(broadcast_df)
    assert re.search(
        r"SortMergeJoin\nLeft keys \[2\]: \[address#\d+, _slice",
        explain_plan(shuffled_df),
    )


def test_hot_address_detection_adds_no_extra_scan(shuffling_spark):
    scan_count = shuffling_spark.sparkContext.accumulator(0)

    def count_scan(batches):
        scan_count.add(1)
        return batches

    listings = read_table(shuffling_spark, data_dir("sf0.001"), "raw_listings")
    clean_listings(
        listings.mapInArrow(count_scan, listings.schema), keep=["row_id"]
    ).toArrow()
    assert scan_count.value == 2


def test_crawl_frontier_skips_field_extraction(spark):
    links = extract_event_links(read_table(spark, data_dir("sf0.001"), "agenda_pages"))
    fetches = read_table(spark, data_dir("sf0.001"), "event_pages")
    plan = explain_plan(build_crawl_frontier(links, fetches), "extended")
    assert "has_info" in plan and "lineup" not in plan


def test_cleaning_codegen_stays_below_jit_method_size_limit(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    events = clean_listings(read_table(session, data_dir("sf0.001"), "raw_listings"))
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", explain_plan(events, "codegen")
    )
    assert max(map(int, method_sizes)) < 8000


def test_pages_are_parsed_once_before_any_shuffle(spark):
    operators = get_plan_operators(
        compute_selector_health(read_table(spark, data_dir("sf0.001"), "event_pages"))
    )
    assert operators.count("ArrowEvalPython") == 1
    assert operators.index("ArrowEvalPython") < operators.index("Exchange")


@pytest.mark.parametrize(
    "name", ["top_artists", "quality_worst_addresses", "venue_profile"]
)
def test_rankings_apply_window_group_limit_before_shuffle(spark, name):
    plan = explain_plan(QUERIES[name](spark, data_dir("sf0.001")))
    assert re.search(r"row_number\(\), \d+, Partial", plan)
