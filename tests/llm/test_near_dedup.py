"""Tests for near-duplicate detection and removal."""

from __future__ import annotations

import pytest

from gigledger.llm import queries
from gigledger.llm.chosen_path import plan_forest
from gigledger.llm.near_dedup import (
    _tile_oversized_nodes,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    assert_rows_equal,
    replace_random_words,
    generate_text,
    sample_texts,
    table,
)
from tests.support import data_dir


def test_clusters_chains_and_edge_cases_match_brute_force(shuffling_spark):
    source_words = generate_text(1, 400).split()
    long_text = generate_text(2, 60_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS * 2, 500),
        # A dense cluster with outliers near the similarity threshold, and one mostly below it.
        *(
            (i, replace_random_words(generate_text(3, 100), i, 1 if i < 90 else 5))
            for i in range(100)
        ),
        *(
            (i, replace_random_words(generate_text(4, 100), i, 3))
            for i in range(100, 150)
        ),
        *((240 - i, " ".join(source_words[8 * i : 8 * i + 100])) for i in range(20)),
        # A Jaccard similarity of 4/5 just meets the threshold; 3/4 does not.
        *[
            (300, "a b c d e"),
            (301, "A B\nc d e f"),
            (302, "p q r s"),
            (303, "p q r s t"),
        ],
        *[
            (304, "É x"),
            (305, "é x"),
            (306, long_text),
            (307, replace_random_words(long_text, 0, 900)),
        ],
        *[(300, "a b c d e"), (None, "a b c d e"), (301, "u v w"), (308, "u v w")],
    ]
    result = find_near_duplicates(
        table(shuffling_spark, rows), shingle_words=2, leaf_size=16
    )
    assert_rows_equal(result, brute_force.near_copies(rows, 2))


def test_meets_target_recall_at_similarity_threshold(spark):
    texts = [[f"{pair}-{position}" for position in range(54)] for pair in range(600)]
    rows = list(enumerate(" ".join(words[:n]) for words in texts for n in (54, 44)))
    n_duplicates = (
        find_near_duplicates(table(spark, rows), recall=0.95).filter("NOT kept").count()
    )
    assert n_duplicates >= 0.95 * len(texts)


def test_drop_duplicates_keeps_one_row_per_cluster_with_all_columns(spark):
    text = generate_text(5, 200)
    retained = [
        (1, text),
        (3, None),
        (4, ""),
        (None, text),
        (5, "Few words"),
        (7, "few"),
    ]
    rows = [
        *retained,
        *[(1, text)] * 30_000,
        (2, replace_random_words(text, 0, 2)),
        (6, "few WORDS"),
    ]
    assert_rows_equal(
        drop_near_duplicates(table(spark, rows)),
        [(*row, None, *CONFLICTING_COLUMNS) for row in retained],
    )


def test_tiles_are_bounded_and_cover_cross_cluster_pairs_once_across_trees(spark):
    columns = [
        "id DIV 5000 AS node",
        "id % 5000 AS doc_id",
        "least(id % 5000, 3L) AS label",
    ]
    oversized_nodes = spark.range(10 * 5000).selectExpr(*columns)
    tiles = (
        _tile_oversized_nodes(oversized_nodes, 100)
        .groupBy("node")
        .agg({"doc_id": "collect_list"})
        .collect()
    )
    members = [set(ids) for _, ids in tiles]
    assert max(map(len, members)) < 150 and sum(map(len, members)) < 5200
    assert (
        all(ids >= {0, 1, 2} for ids in members) and len(set().union(*members)) == 5000
    )


def test_tree_count_grows_with_corpus_size_and_recall():
    small, large = (plan_forest(n, 0.8, 0.99, 256) for n in (10**4, 10**10))
    assert small.depth < large.depth
    assert small.trees < large.trees < plan_forest(10**10, 0.8, 0.9999, 256).trees
    with pytest.raises(ValueError):
        plan_forest(10, 0.8, 1.0, 256)


def test_query_matches_brute_force(spark):
    expected = brute_force.near_copies(sample_texts(), 2)
    assert_rows_equal(queries.near_copies(spark, data_dir("sf0.01")), expected)
