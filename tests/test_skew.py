"""Tests that skew-handling operators match their plain equivalents and spread hot keys across tasks."""

from __future__ import annotations

import random
import statistics
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gigledger.operators.distributions import histogram, compute_medians
from gigledger.operators.joins import join_dimension, join_many_to_many
from gigledger.operators.ordered import (
    SPAN,
    with_balanced_spans,
    with_previous_value,
    with_running_totals,
)
from tests.support import assert_same_rows, collect_tuples

NUM_ROWS = 3000


@pytest.fixture
def facts(shuffling_spark) -> DataFrame:
    """Return a skewed fact table where a third of the rows have key 0 and a third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 100 END AS key"
    return shuffling_spark.range(NUM_ROWS).selectExpr(
        "id", key_expr, "IF(id % 900 < 9, id, NULL) AS value"
    )


def get_max_task_share(df: DataFrame) -> float:
    partition_sizes = Counter(collect_tuples(df.select(F.spark_partition_id())))
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_dimension_join_matches_plain_join(facts, how):
    dimension_df = facts.sparkSession.range(80).selectExpr(
        "nullif(id % 60, 5) AS key", "id AS label"
    )
    joined_df = join_dimension(facts, dimension_df, ["key"], how, spread_by=["id"])
    assert_same_rows(joined_df, collect_tuples(facts.join(dimension_df, "key", how)))


@pytest.mark.parametrize("hot", ["key = 0", "key IS NULL"])
def test_dimension_join_spreads_hot_key_across_partitions(facts, hot):
    dimension_df = facts.sparkSession.range(100).selectExpr("id AS key", "id AS label")
    assert (
        get_max_task_share(
            join_dimension(facts.filter(hot), dimension_df, ["key"], spread_by=["id"])
        )
        < 0.5
    )


def test_dimension_join_rejects_full_join_and_mismatched_key_types(facts):
    with pytest.raises(ValueError, match="can't be salted"):
        join_dimension(facts, facts, ["key"], "full", spread_by=["id"])
    with pytest.raises(ValueError, match="same types"):
        join_dimension(
            facts, facts.selectExpr("int(key) AS key"), ["key"], spread_by=["id"]
        )


def test_many_to_many_join_matches_plain_join_and_splits_larger_side(shuffling_spark):
    large_df = shuffling_spark.range(10_000).selectExpr(
        "id", "IF(id < 10, id, 0) AS key"
    )
    small_df = shuffling_spark.range(6).selectExpr("id AS other", "id % 3 AS key")
    for left_df, right_df in [(large_df, small_df), (small_df, large_df)]:
        joined_df = join_many_to_many(left_df, right_df, ["key"])
        assert_same_rows(joined_df, collect_tuples(left_df.join(right_df, "key")))
        assert get_max_task_share(joined_df) < 0.5


def test_balanced_spans_match_plain_window_functions(facts):
    df = facts.fillna(0, "key")
    spans_df = with_balanced_spans(df, ["key"], ["id"])
    assert spans_df.filter("key = 0").select(SPAN).distinct().count() >= 3

    result_df = with_previous_value(spans_df, ["key"], ["id"], "value", "previous")
    result_df = with_running_totals(
        result_df, ["key"], ["id"], {"total": F.col("id") % 5 - 2}
    )
    window = Window.partitionBy("key").orderBy("id")
    expected_df = df.select(
        "id",
        F.last("value", True).over(window.rowsBetween(Window.unboundedPreceding, -1)),
        F.sum(F.col("id") % 5 - 2).over(window),
    )
    assert_same_rows(
        result_df.select("id", "previous", "total"), collect_tuples(expected_df)
    )


def test_medians_are_exact(shuffling_spark):
    rng = random.Random(2)
    groups = {
        size: [round(rng.gauss(0, 1) * 10 ** rng.randrange(4), 0) for _ in range(size)]
        for size in (*range(1, 30), 1000, 1001)
    }
    rows = [{"key": key, "x": x} for key, values in groups.items() for x in values]
    histogram_df = histogram(
        shuffling_spark.createDataFrame(pa.Table.from_pylist(rows)), ["key"], "x"
    )
    expected = [
        (k, statistics.median_low(xs), statistics.median(xs))
        for k, xs in groups.items()
    ]
    assert_same_rows(compute_medians(histogram_df, ["key"]), expected)
