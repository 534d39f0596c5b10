"""Tests for source mixing and the splitting tree that assigns blocks to shards."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from gigledger.llm import queries
from gigledger.llm.mixing import cycled_weights, fixed_weights, plan_mix
from gigledger.llm.splitting_tree import (
    sample_hypergeometric,
    sample_multivariate_hypergeometric,
    split_quotas,
)
from tests.llm.brute_force import encode_utf8
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    get_executed_plan,
    generate_text,
    sample,
    table,
)
from tests.support import data_dir


def compute_expected_targets(sizes: Counter) -> dict:
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}
    targets = {}
    while True:
        words_per_weight = (sizes.total() - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source in weights
            if words_per_weight * weights[source] > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: words_per_weight * weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]


def assert_meets_targets(report: list, rows: list[tuple]) -> None:
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(encode_utf8(text).split())
    expected = Counter(
        (doc_id, len(encode_utf8(text).split()), sizes[doc_source])
        for doc_id, text, doc_source in rows
    )
    assert Counter(row[:3] for row in report) == expected
    for source, target in compute_expected_targets(sizes).items():
        source_rows = [row for row in report if row.source == source]
        assert [row.target for row in source_rows] == pytest.approx(
            [target] * len(source_rows)
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        epochs = {row.taken / row.size for row in source_rows if row.size} or {0}
        assert epochs <= {0, 1, 2, 3} and max(epochs) - min(epochs) <= 1


def test_mix_meets_targets_and_is_deterministic_on_edge_cases(spark, shuffling_spark):
    rows = [
        *((i, generate_text(i, 20 + i % 30), "hot") for i in range(300)),
        *(
            (i, generate_text(i, 25), ["", "Z", "é", None, "😀", "￿"][i % 6])
            for i in range(300, 420)
        ),
        *((i, text, "a") for i, text in enumerate(EDGE_CASE_TEXTS, 500)),
        *[
            (600, None, "blank"),
            (601, generate_text(0, 30_000), "long"),
            (None, "no id", "hot"),
        ],
        *[(602, "said twice", "hot")] * 2,
    ]
    mix = plan_mix(
        table(spark, rows), cycled_weights([5, 2, 1]), block_words=64, shards=5
    )
    report = mix.report().collect()
    assert_meets_targets(report, rows)

    mixed, sampled_words = mix.documents(), Counter()
    for row in (documents := mixed.collect()):
        sampled_words[row.doc_id] += len(encode_utf8(row.text).split())
    assert sampled_words == sum(
        (Counter({row.doc_id: row.taken}) for row in report), Counter()
    )
    assert mixed.columns == table(spark, []).columns
    assert "Python" not in get_executed_plan(
        mixed
    ) and "Arrow" not in get_executed_plan(mixed)

    docs = table(shuffling_spark, rows[::-1])
    rerun = plan_mix(docs, cycled_weights([5, 2, 1]), block_words=64, shards=5)
    assert rerun.documents().collect() == documents


def test_excludes_unweighted_sources_and_caps_targets_at_max_epochs(spark):
    docs = table(spark, [(1, "a b", "x"), (2, "a b c", None), (3, "a b c d", "y")])
    mix = plan_mix(
        docs, fixed_weights({"x": 9, None: 1}), budget=10, max_epochs=2, shards=1
    )
    allocations = {
        row.doc_id: (row.target, row.taken) for row in mix.report().collect()
    }
    assert allocations == {1: (4, 4), 2: (6, 6), 3: (0, 0)}


def test_query_meets_targets(spark):
    rows = [(doc["doc_id"], doc["text"], doc["source"]) for doc in sample()]
    assert_meets_targets(queries.source_mix(spark, data_dir("sf0.01")).collect(), rows)


def test_split_quotas_assigns_each_block_once_and_balances_shards(spark):
    quotas = [5000, 0, 3, 1700]
    quotas_df = spark.createDataFrame(enumerate(quotas), "source_no int, quota bigint")
    blocks_by_source = defaultdict(list)
    shard_sizes = Counter()
    for shard, source, start, count in split_quotas(quotas_df, 67, seed=1).collect():
        blocks_by_source[source] += range(start, start + count)
        shard_sizes[shard] += count
    assert [sorted(blocks_by_source[source]) for source in range(4)] == [
        list(range(n)) for n in quotas
    ]
    assert sorted(shard_sizes) == list(range(67)) and set(shard_sizes.values()) == {
        100,
        101,
    }


def test_samples_follow_multivariate_hypergeometric_distribution(spark):
    counts, trials = (4, 2, 3), 20_000
    sample_col = sample_multivariate_hypergeometric(
        F.expr("array(4L, 2L, 3L)"), F.lit(4), F.col("id")
    )
    for outcome, observed in spark.range(trials).groupBy(sample_col).count().collect():
        expected = trials * math.prod(map(math.comb, counts, outcome)) / math.comb(9, 4)
        assert sum(outcome) == 4 and abs(observed - expected) < 4 * math.sqrt(expected)


def test_large_samples_have_expected_mean_and_stddev(spark):
    sample_col = sample_hypergeometric(
        *map(F.expr, ("30000L", "70000L", "50000L", "id"))
    ).alias("n")
    mean, stddev = (
        spark.range(400).select(sample_col).agg(F.avg("n"), F.stddev("n")).first()
    )
    assert mean == pytest.approx(15_000, abs=15) and stddev == pytest.approx(
        72.5, rel=0.15
    )
