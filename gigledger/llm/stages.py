"""Corpus preparation stages. Each takes the Spark session, the documents and the data directory.

Every stage processes full texts and returns empty output for empty input. All stages except
``tokenize`` preserve the input columns, regardless of their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gigledger.llm.byte_bpe import Vocabulary, encode
from gigledger.llm.corpus import read_labels
from gigledger.llm.exact_dedup import drop_exact_duplicates
from gigledger.llm.mixing import cycled_weights, plan_mix
from gigledger.llm.near_dedup import drop_near_duplicates
from gigledger.llm.quality_classifier import (
    GOOD,
    fit_classifier,
    grades_from_labels,
    filter_by_quality,
)
from gigledger.llm.queries import SOURCE_WEIGHTS


def keep_good_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep documents with P(``GOOD``) >= 0.5 under a classifier fitted on the ``labels`` table.

    Null text is scored as empty. If no document has a label, all documents are kept.
    """
    model = fit_classifier(docs, grades_from_labels(read_labels(spark, data_dir)))
    return filter_by_quality(docs, model, min_grade=GOOD)


def remove_exact_copies(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id. Null text is treated as empty."""
    return drop_exact_duplicates(docs)


def remove_near_copies(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster (80% Jaccard on five-word shingles).

    Rows with no words or a null id are kept, and a duplicated row is kept at most once.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample the documents by source weight and shuffle them, preserving the total word count.

    Each row appears zero to three times. A null source is treated as a separate source, and rows
    with no words are dropped.
    """
    return plan_mix(docs, cycled_weights(SOURCE_WEIGHTS)).documents()


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return each row's token ids and a digest of the decoded text. Null text has no tokens."""
    return encode(docs, Vocabulary.load(), offsets=False, decoded=True).selectExpr(
        "doc_id",
        "CAST(size(ids) AS bigint) AS n_tokens",
        "ids",
        "sha2(decoded, 256) AS decoded_sha256",
    )
