"""Tests for word-level and byte-level substring deduplication."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gigledger.llm import queries, substring_dedup, suffix_dedup
from gigledger.llm.substring_dedup import SuffixAutomaton, remove_repeated_passages
from gigledger.llm.suffix_dedup import HashedText, remove_repeated_bytes, sort_suffixes
from tests.llm import brute_force
from tests.llm.brute_force import ngrams, sha256
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_rows_equal,
    generate_text,
    sample_texts,
    table,
)
from tests.support import data_dir

HYPOTHESIS_SETTINGS = settings(deadline=None, database=None, derandomize=True)


def make_overlapping_texts() -> list[tuple]:
    """Build documents from overlapping slices of one source text, plus edge-case rows."""
    rng = random.Random(0)
    source_words = generate_text(0, 300, vocabulary=40).split()
    rows = list(enumerate(EDGE_CASE_TEXTS, 100))
    for doc_id in range(-5, 55):
        starts = [rng.randrange(280) for _ in range(3)]
        passages = [
            " ".join(source_words[start : start + rng.randrange(1, 40)])
            for start in starts
        ]
        rows.append((doc_id, f" {generate_text(doc_id, 5, 9)}é\n".join(passages)))
    long_text = generate_text(99, 70_000)
    return [
        *rows,
        rows[20],
        (None, rows[21][1]),
        (70, "la " * 500),
        (71, long_text),
        (72, "x " + long_text),
    ]


@pytest.mark.parametrize("sizes", [{}, {"broadcast_bytes": 0, "pack_bytes": 600}])
def test_word_dedup_matches_brute_force_with_and_without_broadcast(
    shuffling_spark, sizes
):
    rows = make_overlapping_texts()[:-1] if sizes else make_overlapping_texts()
    result = remove_repeated_passages(
        table(shuffling_spark, rows), min_words=6, **sizes
    )
    normalized_text = F.trim(F.regexp_replace("text", r"\s+", " ")).cast("binary")
    assert_rows_equal(
        result.withColumn("text", normalized_text),
        brute_force.repeats(rows, 6, words=True),
    )


@pytest.mark.parametrize("sizes", [{}, {"pack_bytes": 600}])
def test_byte_dedup_matches_brute_force_across_pack_sizes(shuffling_spark, sizes):
    rows = make_overlapping_texts()[:-2] if sizes else make_overlapping_texts()
    result = remove_repeated_bytes(table(shuffling_spark, rows), min_bytes=30, **sizes)
    assert_rows_equal(result, brute_force.repeats(rows, 30, words=False))


def test_word_dedup_preserves_whitespace_and_intra_document_repeats(spark):
    rows = [
        (1, "a b c  a b c"),
        (1, "x a b c"),
        (2, "Title\n\na  b\tc end\n"),
        (3, "a b C"),
    ]
    expected = [*rows[:2], (2, "Title\n\nend\n"), rows[3]]
    result = remove_repeated_passages(table(spark, rows), min_words=3)
    assert_rows_equal(result.select("doc_id", "text"), expected)


def test_word_query_matches_brute_force(spark):
    expected = [
        (doc_id, size, size - len(retained.split()), sha256(retained))
        for doc_id, size, _, retained in brute_force.repeats(
            sample_texts(), 50, words=True
        )
    ]
    assert_rows_equal(queries.repeated_passages(spark, data_dir("sf0.01")), expected)


def test_byte_query_matches_brute_force(spark):
    expected = [
        (doc_id, size, size - len(retained), len(spans), sha256(retained))
        for doc_id, size, spans, retained in brute_force.repeats(
            sample_texts(), 100, words=False
        )
    ]
    assert_rows_equal(queries.repeated_bytes(spark, data_dir("sf0.01")), expected)


@HYPOTHESIS_SETTINGS
@given(st.lists(st.text("abc", max_size=20), max_size=3), st.text("abc", max_size=30))
def test_matching_statistics(passages, text):
    automaton = SuffixAutomaton()
    for passage in passages:
        automaton.add(passage)
    assert automaton.matching_statistics(text) == [
        max(n for n in range(end + 1) if text[end - n : end] in " ".join(passages))
        for end in range(1, len(text) + 1)
    ]


def test_automaton_reset_at_max_states_preserves_matches(monkeypatch):
    texts = [generate_text(seed, 60, vocabulary=4).encode() for seed in range(8)]
    batch = pa.record_batch(
        {"owner": [0] * 8, "slice": [0] * 8, "doc_id": range(8), "text": texts}
    )
    expected = substring_dedup._match_packs(4, batch)
    monkeypatch.setattr(substring_dedup, "MAX_STATES", 20)
    assert expected.any() and (substring_dedup._match_packs(4, batch) == expected).all()


def find_repeat_offsets(text: bytes, depth: int) -> list[int]:
    starts = np.arange(len(text) - depth + 1)
    suffixes, ties = sort_suffixes(
        np.frombuffer(text, np.uint8), starts, 0 * starts, depth
    )
    return sorted(suffixes[ties])


@HYPOTHESIS_SETTINGS
@given(st.lists(st.sampled_from(b"\x00a\xff"), min_size=8, max_size=200).map(bytes))
def test_merge_sort_returns_stable_suffix_order(text):
    substrings = ngrams(text, 8)
    starts = np.arange(len(substrings))
    hashed = HashedText(np.frombuffer(text, np.uint8), 8, suffix_dedup._base(0))
    suffixes = suffix_dedup._merge_sort(hashed, starts.copy(), starts == 0)
    assert suffixes.tolist() == sorted(starts, key=substrings.__getitem__)
    assert find_repeat_offsets(text, 4) == [
        i for i, s in enumerate(ngrams(text, 4)) if text.find(s) < i
    ]


def test_retries_sort_on_hash_collision(monkeypatch):
    text = generate_text(3, 400, vocabulary=3).encode()
    attempts = []
    original_base = suffix_dedup._base

    def force_collision_once(attempt: int) -> int:
        attempts.append(attempt)
        return original_base(attempt) if attempt else 1

    monkeypatch.setattr(suffix_dedup, "_base", force_collision_once)
    expected = [
        start
        for start, substring in enumerate(ngrams(text, 16))
        if text.find(substring) < start
    ]
    assert find_repeat_offsets(text, 16) == expected
    assert attempts == [0, 1]
