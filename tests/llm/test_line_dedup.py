"""Tests for line-level deduplication across documents."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from gigledger.llm import queries, queries_sql
from gigledger.llm.line_dedup import _hash_lines, apply_bitmaps, build_keep_bitmaps
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_rows_equal,
    assert_query_matches_sql,
    generate_text,
    table,
)

FOOTER = "Subscribe to our newsletter for more like this"


def test_edge_cases_match_brute_force_when_keys_span_batches(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    rows = [
        *enumerate(EDGE_CASE_TEXTS, 100),
        *(
            (i, f"{generate_text(i, 12)}\n\t{FOOTER.upper()} \r\n\n{FOOTER}")
            for i in range(-3, 30)
        ),
        # Boundary cases: at and just below min_chars, then just below min_documents.
        *(
            (i, "é" * 40 + "\n" + "é" * 39 + "\n" + "É" * 40 * (i == 40))
            for i in range(40, 45)
        ),
        *((i, "x" * 50) for i in (50, 51, 52, 53, 53, None)),
        *[(7, FOOTER), (None, FOOTER)],
        *[(31, f"{FOOTER}\nown\n" * 5000), (32, f"{FOOTER}\n{FOOTER}")],
    ]
    docs = table(session, rows)
    assert_rows_equal(
        apply_bitmaps(docs, build_keep_bitmaps(docs)), brute_force.repeated_lines(rows)
    )


def test_bitmaps_omit_unchanged_documents_and_blocks(spark):
    docs = table(spark, [(1, "\n" * 130 + "shared"), (2, "shared"), (3, "own")])
    bitmaps = build_keep_bitmaps(docs, min_chars=3, min_documents=2)
    assert_rows_equal(bitmaps.select("doc_id", "keep"), [(1, [(2, ~0b100)])])


def test_limits_sort_input_per_batch_for_hot_keys():
    batch = pa.record_batch(
        {"doc_id": range(1000), "variant": [0] * 1000, "text": [FOOTER.encode()] * 1000}
    )
    [(*_, top_k_mask)] = _hash_lines(40, 5, [batch])
    assert np.flatnonzero(top_k_mask).tolist() == [995, 996, 997, 998, 999]


def test_query_matches_reference_sql(spark):
    assert_query_matches_sql(spark, queries.repeated_lines, queries_sql.LINE_DEDUP_SQL)
