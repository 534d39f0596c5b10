"""Line-level deduplication: remove lines shared by many documents from all but one of them.

Lines are shuffled as 128-bit hashes rather than text. The hashes are range-partitioned, sorted by
hash, document and position, and streamed; the first document in sort order keeps the line. The
result is a compressed bitmap of the lines to keep, which can be stored and applied later.

Text is split on line feeds, so null or empty text counts as one empty line. A line's dedup key is
the line with ASCII whitespace trimmed and A-Z lowercased. Rows that share a ``doc_id`` count as
one document, and rows with a null ``doc_id`` are neither counted nor deduplicated. Long texts are
not truncated, other columns are ignored, and empty input produces no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gigledger.llm.batches import Batches, change_mask, map_batches
from gigledger.llm.corpus import (
    doc_id,
    mark_candidates,
    releasing_shuffles,
    select_text_bytes,
    variant,
    text_or_empty,
)
from gigledger.sources.scratch import materialize, materialize_result

MIN_CHARS = 40
MIN_DOCUMENTS = 5

_LINE_POSITION_SCHEMA = "doc_id bigint, variant int, line int"


def build_keep_bitmaps(
    docs: DataFrame, *, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Return ``doc_id``, ``variant`` and a ``keep`` bitmap for each document with lines to drop.

    A key of at least ``min_chars`` code points that occurs in at least ``min_documents`` documents
    is kept only in the one with the largest id. The bitmap maps ``line // 64`` to a word whose bit
    ``line % 64`` is set if the line is kept. All-ones words and unchanged documents are omitted.
    """
    if min_documents < 1:
        raise ValueError("min_documents must be at least 1.")

    def compute_bitmaps() -> DataFrame:
        hash_lines = partial(_hash_lines, min_chars, min_documents)
        schema = f"{_LINE_POSITION_SCHEMA}, high bigint, low bigint, leading boolean"
        line_hashes = materialize(
            map_batches(
                select_text_bytes(docs).dropna(subset="doc_id"), hash_lines, schema
            )
        )
        sorted_hashes = (
            line_hashes.filter("leading")
            .drop("leading")
            .repartitionByRange("high")
            .sortWithinPartitions("high", "low", F.desc("doc_id"), "line")
        )
        dropped_lines = map_batches(
            sorted_hashes,
            partial(_iter_dropped_lines, min_documents),
            _LINE_POSITION_SCHEMA,
        )
        return (
            dropped_lines.union(
                line_hashes.filter("NOT leading").select(*dropped_lines.columns)
            )
            .groupBy("doc_id", "variant", F.shiftright("line", 6).alias("slot"))
            .agg(F.expr("~bit_or(shiftleft(1L, line & 63)) AS bits"))
            .groupBy("doc_id", "variant")
            .agg(
                F.expr(
                    "map_from_entries(sort_array(collect_list(struct(slot, bits)))) AS keep"
                )
            )
        )

    with releasing_shuffles(docs.sparkSession):
        return materialize_result(docs.sparkSession, compute_bitmaps)


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``n_lines``, ``n_dropped`` and the deduplicated ``text`` for each row.

    Only documents that may have a bitmap are shuffled for the join.
    """

    def is_line_kept(_: Column, line_idx: Column) -> Column:
        bits = F.coalesce(
            F.try_element_at("keep", F.shiftright(line_idx, 6)), F.lit(-1)
        )
        return F.getbit(bits, line_idx.bitwiseAND(63)) == 1

    join_keys = ["doc_id", "variant"]
    texts = docs.select(doc_id(), variant(), text_or_empty().alias("text"))
    flagged_texts = mark_candidates(texts, bitmaps.select(*join_keys))
    return (
        flagged_texts.filter("candidate")
        # Never broadcast: the bitmaps grow with the corpus and are larger in memory than on disk.
        .join(bitmaps.hint("merge"), join_keys, "left")
        .unionByName(flagged_texts.filter("NOT candidate"), allowMissingColumns=True)
        .select("doc_id", "keep", F.split("text", "\n").alias("lines"))
        .select(
            "doc_id",
            F.size("lines").alias("n_lines"),
            F.filter("lines", is_line_kept).alias("left"),
        )
        .select(
            "doc_id",
            F.col("n_lines").cast("bigint"),
            (F.col("n_lines") - F.size("left")).cast("bigint").alias("n_dropped"),
            F.array_join("left", "\n").alias("text"),
        )
    )


def _hash_lines(min_chars: int, min_documents: int, batches: Batches) -> Iterator[list]:
    """Yield each long line's position, hash, and whether its document is ``leading`` for the key.

    If ``min_documents`` documents in the same batch rank ahead of a document, its line is dropped
    regardless of other batches and can skip the sort. This keeps hot keys from skewing a range
    partition.
    """
    for batch in batches:
        row_indices, line_indices, digests = [], [], []
        for row_idx, text in enumerate(batch["text"].to_pylist()):
            for line_idx, key in enumerate(map(bytes.strip, text.lower().split(b"\n"))):
                # A UTF-8 code point is at most four bytes, so long keys need no decoding.
                if (
                    len(key) >= 4 * min_chars
                    or len(key.decode(errors="replace")) >= min_chars
                ):
                    row_indices.append(row_idx)
                    line_indices.append(line_idx)
                    digests.append(xxhash.xxh3_128_digest(key))
        doc_ids, variants = (
            batch[name].to_numpy()[row_indices] for name in ("doc_id", "variant")
        )
        high, low = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T
        order = np.lexsort((~doc_ids, low, high))
        is_leading = np.empty(len(order), bool)
        is_leading[order] = (
            _rank_docs_per_key(high[order], low[order], doc_ids[order])[1]
            < min_documents
        )
        yield [doc_ids, variants, line_indices, high, low, is_leading]


def _iter_dropped_lines(min_documents: int, batches: Batches) -> Iterator[list]:
    """Yield positions of lines to drop. Only the last key's leading documents are carried over."""
    carryover: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*carryover, batch])
        key_idx, rank = _rank_docs_per_key(
            *(batch[name].to_numpy() for name in ("high", "low", "doc_id"))
        )
        is_frequent = np.zeros(key_idx[-1] + 1, bool)
        is_frequent[key_idx[rank == min_documents - 1]] = True
        # A carried-over line may be emitted twice; clearing its bit is idempotent.
        yield batch.filter(is_frequent[key_idx] & (rank > 0)).columns[:3]
        carryover = [batch.filter((key_idx == key_idx[-1]) & (rank < min_documents))]


def _rank_docs_per_key(
    high: np.ndarray, low: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Given sorted lines, return each one's key index and its document's 0-based rank in that key."""
    is_new_key = change_mask(high, low)
    key_idx = np.cumsum(is_new_key) - 1
    doc_idx = np.cumsum(is_new_key | change_mask(doc_ids))
    return key_idx, doc_idx - doc_idx[is_new_key][key_idx]
