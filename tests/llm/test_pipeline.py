"""Integration tests for the corpus pipeline and empty-input tests for all queries."""

from __future__ import annotations

from pathlib import Path

import pytest

import corpus_pipeline
from gigledger.llm import queries
from gigledger.llm.corpus import DOCUMENT_SCHEMA, LABEL_SCHEMA
from gigledger.llm.runs import COMPLETION_MARKER, run_stages
from gigledger.sources.scratch import materialize
from gigledger.sources.tables import create_empty_df
from tests.llm import brute_force
from tests.llm.brute_force import sha256, encode_utf8
from tests.llm.corpora import EDGE_CASE_TEXTS, assert_rows_equal, sample, table
from tests.support import data_dir

QUERIES = [
    queries.quality_grades,
    queries.near_copies,
    queries.source_mix,
    queries.repeated_passages,
    queries.repeated_bytes,
    queries.token_round_trip,
    queries.repeated_lines,
    queries.exact_copies,
    queries.quality_checks,
    queries.license_notices,
    corpus_pipeline.run,
]


@pytest.fixture(scope="module")
def empty_folder(spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("empty")
    for name, schema in {"documents": DOCUMENT_SCHEMA, "labels": LABEL_SCHEMA}.items():
        create_empty_df(spark, schema).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_empty_input_returns_no_rows(spark, empty_folder, query):
    assert query(spark, empty_folder).collect() == []


def test_resume_reruns_only_incomplete_stage(spark, tmp_path):
    rows = [(1, "a b"), (2, "a b"), (3, None)]
    table(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    args = spark, corpus_pipeline.STAGES[1::3], str(tmp_path), str(tmp_path / "run")
    deduped, tokenized = run_stages(*args)
    assert (deduped[:2], tokenized[:2]) == (("exact_dedup", 2), ("byte_bpe", 2))

    # Remove the completion marker to simulate a failure while writing the last stage.
    Path(tokenized.folder, COMPLETION_MARKER).unlink()
    resumed = run_stages(*args)
    assert resumed[0] == deduped and resumed[1].folder != tokenized.folder
    expected = list(map(tuple, spark.read.parquet(tokenized.folder).collect()))
    assert_rows_equal(spark.read.parquet(resumed[1].folder), expected)
    assert run_stages(*args) == resumed


def test_each_stage_processes_previous_stage_output(spark):
    rows = [(doc["doc_id"], doc["text"], doc["source"]) for doc in sample()]
    good_ids = {
        row["doc_id"] for row in sample("labels") if row["quality"] and not row["toxic"]
    }
    poor_ids = {row["doc_id"] for row in sample("labels") if not row["quality"]}
    long_text = " ".join(text for doc_id, text, _ in rows if doc_id in good_ids)
    edge_case_rows = [(-1 - i, text, None) for i, text in enumerate(EDGE_CASE_TEXTS)]
    docs = table(spark, [*rows, *rows[:20], *edge_case_rows, (None, long_text, None)])

    results = []
    for _, stage in corpus_pipeline.STAGES:
        results.append(
            materialize(stage(spark, [docs, *results][-1], data_dir("sf0.01")))
        )
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    filtered, deduped, near_deduped, mixed = (
        list(map(tuple, result.select("doc_id", "text").collect()))
        for result in results[:-1]
    )

    kept_ids = {doc_id for doc_id, _ in filtered}
    assert len(kept_ids & good_ids) > 0.98 * len(good_ids) and len(
        kept_ids & poor_ids
    ) < 0.02 * len(poor_ids)
    last_by_text = {
        encode_utf8(text): (doc_id, text)
        for doc_id, text in sorted(filtered, key=lambda row: row[0] or 0)
    }
    assert_rows_equal(results[1], list(last_by_text.values()))
    clusters = brute_force.near_copies(deduped, 5)
    assert_rows_equal(
        results[2], [row for row, (*_, is_kept) in zip(deduped, clusters) if is_kept]
    )
    assert len(filtered) > len(deduped) > len(near_deduped)
    assert set(mixed) < set(near_deduped) and len(mixed) > len(set(mixed))
    digests = [(doc_id, sha256(encode_utf8(text))) for doc_id, text in mixed]
    assert_rows_equal(results[4].select("doc_id", "decoded_sha256"), digests)
