"""Tests for exact deduplication."""

from __future__ import annotations

from gigledger.llm import queries, queries_sql
from gigledger.llm.exact_dedup import (
    _with_digests,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    assert_rows_equal,
    assert_query_matches_sql,
    generate_text,
    table,
)

LONG_TEXT = generate_text(1, 200_000)
ROWS = [
    *[(1, "same"), (7, "same"), (None, "same"), (2, "Same"), (3, "same ")],
    *[(4, None), (5, ""), (8, "twice"), (8, "twice"), (8, "other"), (None, "alone")],
    *[(10, LONG_TEXT + "a"), (11, LONG_TEXT + "b"), (12, LONG_TEXT + "a")],
]


def test_keeps_one_row_per_distinct_text(shuffling_spark):
    expected = [
        *[
            (1, 7, 3, False),
            (7, 7, 3, True),
            (None, 7, 3, False),
            (2, 2, 1, True),
            (3, 3, 1, True),
        ],
        *[
            (4, 5, 2, False),
            (5, 5, 2, True),
            (8, 8, 2, True),
            (8, 8, 2, False),
            (8, 8, 1, True),
        ],
        *[
            (None, None, 1, True),
            (10, 12, 2, False),
            (11, 11, 1, True),
            (12, 12, 2, True),
        ],
    ]
    assert_rows_equal(find_exact_duplicates(table(shuffling_spark, ROWS)), expected)


def test_drop_duplicates_preserves_all_columns(spark):
    retained = [ROWS[index] for index in (1, 3, 4, 6, 7, 9, 10, 12, 13)]
    assert_rows_equal(
        drop_exact_duplicates(table(spark, ROWS)),
        [(*row, None, *CONFLICTING_COLUMNS) for row in retained],
    )


def test_hashes_full_text_only_when_length_and_prefix_match(spark):
    docs = table(spark, [(1, "abcd"), (2, "abce"), (3, "xbcd"), (4, "abcde")])
    hashed = _with_digests(docs, prefix_bytes=2).filter("digest IS NOT NULL")
    assert_rows_equal(hashed.select("doc_id"), [(1,), (2,)])


def test_query_matches_reference_sql(spark):
    assert_query_matches_sql(spark, queries.exact_copies, queries_sql.EXACT_DEDUP_SQL)
