"""Queries that run each operator on a directory's full ``documents`` table, one row per document.

Texts and token ids are reported as SHA-256 digests, so that two runs are cheap to compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gigledger.llm.byte_bpe import Vocabulary, encode
from gigledger.llm.corpus import read_documents, read_labels, text_or_empty
from gigledger.llm.exact_dedup import find_exact_duplicates
from gigledger.llm.license_rules import NAMED, RULES, LicenseRule
from gigledger.llm.license_scan import scan_licenses
from gigledger.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from gigledger.llm.mixing import cycled_weights, plan_mix
from gigledger.llm.near_dedup import find_near_duplicates
from gigledger.llm.quality_classifier import (
    GOOD,
    fit_classifier,
    grades_from_labels,
    score_quality,
)
from gigledger.llm.quality_rules import apply_rules, fit_rules
from gigledger.llm.substring_dedup import remove_repeated_passages
from gigledger.llm.suffix_dedup import remove_repeated_bytes

SOURCE_WEIGHTS = (5, 2, 1)

# License names that are reported at every occurrence, even within a more specific notice.
BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade, probability of being ``GOOD``, and ``kept`` flag."""
    docs = read_documents(spark, data_dir)
    model = fit_classifier(docs, grades_from_labels(read_labels(spark, data_dir)))
    return score_quality(docs, model, min_grade=GOOD)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates: connected components at 80% Jaccard similarity of word bigrams."""
    return find_near_duplicates(read_documents(spark, data_dir), shingle_words=2)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled from each document for a mix the same size as the corpus."""
    return plan_mix(
        read_documents(spark, data_dir), cycled_weights(SOURCE_WEIGHTS)
    ).report()


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 50-word passages found in an earlier document."""
    normalized_text = F.trim(
        F.regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return remove_repeated_passages(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        _n_removed(),
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 100-byte substrings with an earlier occurrence."""
    return remove_repeated_bytes(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        _n_removed(),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document with the multilingual vocabulary, and hash both results."""
    docs = read_documents(spark, data_dir)
    return encode(docs, Vocabulary.load(), offsets=False, decoded=True).selectExpr(
        "doc_id",
        "CAST(size(ids) AS bigint) AS n_tokens",
        "sha2(concat_ws(',', CAST(ids AS array<string>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after line deduplication.

    A long line that occurs in five or more documents is kept only in the last of them.
    """
    docs = read_documents(spark, data_dir)
    return apply_bitmaps(docs, build_keep_bitmaps(docs)).selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(text, 256) AS kept_sha256"
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of each document's exact-duplicate group and which member is kept."""
    digest = F.sha2(text_or_empty(), 256).alias("text_sha256")
    return find_exact_duplicates(read_documents(spark, data_dir), keep=[digest])


def quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the fixed rules and boosted trees."""
    docs = read_documents(spark, data_dir)
    return apply_rules(docs, fit_rules(docs, read_labels(spark, data_dir)))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where ``BASE_PHRASES`` match in each document, and all licenses detected in it."""
    base_rules = [
        LicenseRule(label, NAMED, phrase) for phrase, label in BASE_PHRASES.items()
    ]
    return (
        scan_licenses(read_documents(spark, data_dir), [*RULES, *base_rules])
        .withColumn(
            "base", F.filter("matches", lambda match: match["rule"] >= len(RULES))
        )
        .selectExpr(
            "doc_id",
            "n_words",
            "CAST(size(base) AS bigint) AS n_base",
            "CAST(array_min(base.start) AS bigint) AS first_word",
            "CAST(array_max(base.start) AS bigint) AS last_word",
            "array_join(array_sort(array_distinct(base.label)), ',') AS base_labels",
            "array_join(array_sort(array_union(base.label, labels)), ',') AS labels",
            "score",
        )
    )


def _n_removed() -> Column:
    return F.expr(
        "aggregate(spans, 0L, (n, span) -> n + span.stop - span.start) AS n_removed"
    )
