"""Exact deduplication by progressive candidate filtering.

Texts are grouped by length, and those that share a length are grouped by a prefix hash. Only the
remaining duplicate candidates are read again and hashed in full with SHA-256. Every grouping uses
partial aggregation before the shuffle, so groups can be arbitrarily large.

Texts are compared byte for byte, with null treated as empty. Exactly one row is kept per distinct
text: the one with the largest ``doc_id``, with null ids ranked lowest and ties broken arbitrarily.
Long texts are not truncated, other columns cannot cause name collisions, and empty input returns
no rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gigledger.llm.corpus import doc_id, mark_candidates, text_or_empty
from gigledger.operators.joins import join_dimension
from gigledger.sources.scratch import materialize

PREFIX_BYTES = 64


def find_exact_duplicates(
    docs_df: DataFrame,
    *,
    prefix_bytes: int = PREFIX_BYTES,
    keep: Sequence[Column | str] = (),
) -> DataFrame:
    """Return each row's ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``keep`` columns.

    The text is neither shuffled nor materialized.
    """
    extra_cols = [F.struct(*keep).alias("extra")] if keep else []
    hashed_df = _with_digests(docs_df, prefix_bytes, *extra_cols).drop("candidate")
    # Materialize so that row numbers stay stable across task retries.
    numbered_df = materialize(
        hashed_df.withColumn("row_no", F.monotonically_increasing_id())
    )
    duplicate_groups_df = materialize(
        numbered_df.filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(
            F.max(F.struct("doc_id", "row_no")).alias("keeper"),
            F.count("*").alias("copies"),
        )
        .filter("copies > 1")
    )
    candidates_df = join_dimension(
        numbered_df.filter("digest IS NOT NULL"),
        duplicate_groups_df,
        ["digest"],
        spread_by=["row_no"],
        counts=duplicate_groups_df.select("digest", "copies"),
    )
    return candidates_df.unionByName(
        numbered_df.filter("digest IS NULL"), allowMissingColumns=True
    ).selectExpr(
        "doc_id",
        "coalesce(keeper.doc_id, doc_id) AS keep_id",
        "coalesce(copies, 1L) AS group_size",
        "coalesce(keeper.row_no = row_no, true) AS kept",
        *(["extra.*"] if keep else []),
    )


def drop_exact_duplicates(
    docs_df: DataFrame, *, prefix_bytes: int = PREFIX_BYTES
) -> DataFrame:
    """Deduplicate rows by text, preserving all columns. Only duplicate candidates are shuffled."""
    hashed_df = _with_digests(docs_df, prefix_bytes, F.struct("*").alias("row"))
    # Spark also applies the window group limit (one row per digest) before the shuffle.
    row_number = F.row_number().over(
        Window.partitionBy("digest").orderBy(F.desc_nulls_last("doc_id"))
    )
    deduped_df = (
        hashed_df.filter("candidate")
        .withColumn("place", row_number)
        .filter("place = 1")
    )
    return (
        hashed_df.filter("NOT candidate")
        .select("row.*")
        .union(deduped_df.select("row.*"))
    )


def _with_digests(
    docs_df: DataFrame, prefix_bytes: int, *extra_cols: Column
) -> DataFrame:
    """Return ``extra_cols``, ``doc_id``, a ``candidate`` flag and each candidate's ``digest``."""
    text_bytes = text_or_empty().cast("binary")
    key_cols = [
        F.length(text_bytes).alias("length"),
        F.xxhash64(F.substring(text_bytes, 1, prefix_bytes)).alias("prefix"),
    ]
    keys_df = materialize(docs_df.select(*key_cols))
    same_length_df = mark_candidates(
        keys_df, _find_duplicate_keys(keys_df, "length")
    ).filter("candidate")
    same_prefix_df = _find_duplicate_keys(same_length_df, "length", "prefix")

    texts_df = docs_df.select(
        *extra_cols, doc_id(), text_bytes.alias("text"), *key_cols
    )
    flagged_df = mark_candidates(texts_df, same_prefix_df)
    digest = F.when(F.col("candidate"), F.unhex(F.sha2("text", 256)))
    return flagged_df.withColumn("digest", digest).drop("text", "length", "prefix")


def _find_duplicate_keys(df: DataFrame, *key_cols: str) -> DataFrame:
    return df.groupBy(*key_cols).count().filter("count > 1").drop("count")
