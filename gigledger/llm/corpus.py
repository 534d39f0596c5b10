"""Shared corpus helpers: table readers, shuffle cleanup, and document filtering and sampling."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gigledger.sources.scratch import materialize
from gigledger.sources.tables import read_parquet, repartition_small_input, table_path

DOCUMENT_SCHEMA = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}
LABEL_SCHEMA = {"doc_id": "bigint", "quality": "bigint", "toxic": "bigint"}

FILTER_SLOTS = 1 << 19
SHUFFLE_CLEANUP_CONFIG_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    path = table_path(data_dir, "documents")
    return repartition_small_input(read_parquet(spark, path, DOCUMENT_SCHEMA), path)


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet(spark, table_path(data_dir, "labels"), LABEL_SCHEMA)


def doc_id() -> Column:
    return F.col("doc_id").cast("bigint").alias("doc_id")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def variant() -> Column:
    """Return a text hash that distinguishes rows with the same ``doc_id`` but different text."""
    return F.hash(text_or_empty()).alias("variant")


def select_text_bytes(docs_df: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``variant`` and the ``text`` as UTF-8 bytes."""
    return docs_df.select(
        doc_id(), variant(), text_or_empty().cast("binary").alias("text")
    )


def pack_rows(docs_df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Pack all columns into a ``row`` struct to avoid name collisions with ``extra_cols``."""
    return docs_df.select(F.struct("*").alias("row"), *extra_cols)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete each step's shuffle files as soon as its result is materialized.

    Otherwise they remain until the next garbage collection, and a multi-step job needs disk space
    for all its shuffles at once. An explicit session setting is not overridden.
    """
    was_unset = spark.conf.get(SHUFFLE_CLEANUP_CONFIG_KEY, None) is None
    if was_unset:
        spark.conf.set(SHUFFLE_CLEANUP_CONFIG_KEY, "true")
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(SHUFFLE_CLEANUP_CONFIG_KEY)


def mark_candidates(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Add a ``candidate`` flag, true for all rows matching ``keys_df`` and a few false positives.

    The keys are hashed into a Bloom filter of at most ``FILTER_SLOTS`` 64-bit words, which is
    broadcast to avoid shuffling ``df``. The false-positive rate grows with the number of keys.
    """
    key_hash = F.xxhash64(*keys_df.columns)
    slot = F.pmod(F.shiftright(key_hash, 6), F.lit(FILTER_SLOTS))
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap_df = materialize(
        keys_df.groupBy(slot.alias("_slot")).agg(F.bit_or(bit_mask).alias("_bits"))
    )
    is_candidate = F.coalesce(F.col("_bits").bitwiseAND(bit_mask) != 0, F.lit(False))
    joined_df = df.join(F.broadcast(bitmap_df), slot == F.col("_slot"), "left")
    return joined_df.withColumn("candidate", is_candidate).drop("_slot", "_bits")


def sample_labelled_docs(
    docs_df: DataFrame, labels_df: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Sample at most ``max_rows`` documents by hash, returning ``doc_id``, ``label`` and ``text``.

    Null labels and labels with no matching document are ignored. A document with several labels
    gets the lowest, and an id with several texts gets the first in byte order.
    """
    sampled_labels_df = materialize(
        labels_df.select(doc_id(), F.col(label_col).cast("bigint").alias("label"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"))
        .join(docs_df.select(doc_id()).distinct(), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    labelled_df = select_text_bytes(docs_df).join(
        F.broadcast(sampled_labels_df), "doc_id"
    )
    return labelled_df.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
