"""Co-locate potentially duplicate passages of a corpus so that tasks can compare them.

A *window* is a fixed number of consecutive bytes or words. Its *anchor* is the minimum hash of its
shorter n-grams, so identical windows have the same anchor, and adjacent windows usually share one
(Schleimer, Wilkerson and Aiken, "Winnowing", SIGMOD 2003). Windows whose anchor occurs only once
are pruned. Every other anchor has an *owner*: the first document that contains it. Consecutive
windows in a document with the same owner form a *region*. Only regions are compared, in *packs*
that group the owner's regions (the reference) with those of later documents.

If an owner's regions fit in one pack, that pack resolves them all. A skewed owner's own regions are
replicated across as many packs as needed. Unmatched windows in those packs remain unresolved, since
their duplicate may be in another pack. They are rerouted with the whole window as the anchor, so
the owner becomes the first document containing that exact window. Hashes are used only for routing:
collisions add work but never affect correctness.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gigledger.llm.batches import (
    change_mask,
    iter_chunks,
    to_list_array,
    map_batches,
    map_chunks,
)
from gigledger.llm.corpus import releasing_shuffles, select_text_bytes
from gigledger.llm.units import Bytes
from gigledger.operators.joins import join_dimension, get_shuffle_partitions
from gigledger.sources.scratch import materialize, materialize_result

PACK_BYTES = 512 << 10
PACK_KEYS = ("owner", "slice")

# Longer regions are split so that one very long document cannot overflow a pack.
REGION_WINDOWS = 1 << 15

_REGION_SCHEMA = "owner bigint, doc_id bigint, variant int, start int, text binary"
# Windows in [start, stop) are duplicates if text is null, and unresolved otherwise.
MATCH_SCHEMA = "doc_id bigint, variant int, start int, stop int, text binary"


@dataclass(frozen=True)
class SlidingWindows:
    """Sliding windows of ``length`` units (bytes or words)."""

    units: type[Bytes]
    length: int

    def __post_init__(self) -> None:
        if self.length < 2:
            raise ValueError("A window must be at least 2 long.")


def remove_duplicate_spans(
    docs: DataFrame, windows: SlidingWindows, compare: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return ``doc_id``, ``size``, the maximal removed ``spans`` and remaining ``text`` per row.

    ``compare`` maps a DataFrame of regions to a DataFrame with ``MATCH_SCHEMA``.
    """
    spark = docs.sparkSession
    texts = select_text_bytes(docs)
    unresolved = texts.dropna(subset="doc_id").withColumn("start", F.lit(0))
    anchor_length, pass_results = -(-windows.length // 3), []

    def run_match_pass() -> DataFrame:
        find_regions = partial(_find_shared_regions, unresolved, windows, anchor_length)
        return compare(materialize_result(spark, find_regions))

    with releasing_shuffles(spark):
        while not pass_results or not unresolved.isEmpty():
            pass_results.append(materialize_result(spark, run_match_pass))
            unresolved = pass_results[-1].filter("text IS NOT NULL").drop("stop")
            anchor_length = windows.length

    duplicate_ranges = (
        reduce(DataFrame.union, pass_results)
        .filter("text IS NULL")
        .groupBy("doc_id", "variant")
        .agg(F.sort_array(F.collect_set(F.struct("start", "stop"))).alias("repeats"))
    )
    return map_chunks(
        texts.join(duplicate_ranges, ["doc_id", "variant"], "left"),
        partial(_remove_spans, windows),
        "doc_id bigint, size bigint, spans array<struct<start: bigint, stop: bigint>>, text binary",
    )


def compare_in_packs(
    regions: DataFrame,
    windows: SlidingWindows,
    match: Callable[[pa.RecordBatch], np.ndarray],
    pack_bytes: int,
) -> DataFrame:
    """Partition regions into packs and compare the regions within each pack using ``match``.

    ``match`` receives complete packs, each in corpus order, and returns a mask with one entry per
    text unit indicating whether a duplicate window starts there.
    """
    skewed_owners = materialize(
        regions.filter("doc_id != owner")
        .groupBy("owner")
        .agg(F.ceil(F.sum(F.length("text")) / pack_bytes).alias("slices"))
        .filter("slices > 1")
    )
    slice_ids = F.expr(
        "IF(doc_id = owner, sequence(0, slices - 1), array(pmod(xxhash64(doc_id, start), slices)))"
    )
    # Duplicate input rows produce identical regions, which must not count as a second occurrence.
    sort_keys = [*PACK_KEYS, "doc_id", "variant", "start"]
    packs = (
        join_dimension(
            regions,
            skewed_owners,
            ["owner"],
            spread_by=["doc_id", "start"],
            counts=skewed_owners,
        )
        .fillna(1, "slices")
        .withColumn("slice", F.explode(slice_ids))
        .repartition(get_shuffle_partitions(regions.sparkSession), *PACK_KEYS)
        .dropDuplicates(sort_keys)
        .sortWithinPartitions(sort_keys)
    )

    def compare_batch(batch: pa.RecordBatch) -> list:
        return build_match_columns(
            batch, windows, match(batch), batch["slices"].to_numpy() > 1
        )

    return map_batches(
        packs,
        lambda batches: map(compare_batch, iter_chunks(batches, PACK_KEYS)),
        MATCH_SCHEMA,
    )


def build_match_columns(
    regions: pa.RecordBatch,
    windows: SlidingWindows,
    is_duplicate: np.ndarray,
    partial_view: np.ndarray | bool,
) -> list:
    """Build the ``MATCH_SCHEMA`` columns for a batch of regions.

    ``partial_view`` flags regions that were compared with only a subset of their candidates.
    """
    units = windows.units(regions["text"])
    may_match_elsewhere = partial_view & (
        regions["doc_id"].to_numpy() != regions["owner"].to_numpy()
    )
    is_unresolved = np.repeat(
        may_match_elsewhere, np.diff(units.bounds)
    ) & units.starts_gram(windows.length)
    starts, stops = _find_equal_runs(is_duplicate, is_duplicate | is_unresolved)
    doc_ids, variants, offsets = _locate_in_documents(regions, units, starts)
    texts = units.cut(starts, stops + windows.length - 1)
    return [
        doc_ids,
        variants,
        starts + offsets,
        stops + offsets,
        pa.array(texts, mask=is_duplicate[starts]),
    ]


def _find_shared_regions(
    pieces: DataFrame, windows: SlidingWindows, anchor_length: int
) -> DataFrame:
    """Find regions with shared anchors in ``pieces``, text fragments at document offset ``start``."""
    list_anchors = partial(_list_anchors, windows, anchor_length)
    anchor_lists = map_chunks(
        pieces, list_anchors, "doc_id bigint, start int, anchors array<bigint>"
    )
    anchors = materialize(anchor_lists).select(
        "doc_id", "start", F.explode("anchors").alias("anchor")
    )
    owners = materialize(
        anchors.groupBy("anchor")
        .agg(F.min("doc_id").alias("owner"), F.count("*").alias("uses"))
        .filter("uses > 1")
    )
    shared_anchors = join_dimension(
        anchors,
        owners.drop("uses"),
        ["anchor"],
        "inner",
        spread_by=["doc_id"],
        counts=owners.drop("owner"),
    )
    routes = shared_anchors.groupBy("doc_id", "start").agg(
        F.collect_set(F.struct("anchor", "owner")).alias("routes")
    )
    extract_regions = partial(_extract_regions, windows, anchor_length)
    return map_chunks(
        pieces.join(routes, ["doc_id", "start"]), extract_regions, _REGION_SCHEMA
    )


def _list_anchors(
    windows: SlidingWindows, anchor_length: int, pieces: pa.RecordBatch
) -> list:
    """List the anchors of each text fragment.

    Consecutive occurrences, as in repetitive text, are capped at two: enough to count as shared.
    """
    units = windows.units(pieces["text"])
    starts, _, anchors = _find_anchored_runs(units, windows.length, anchor_length)
    piece_idx = units.text_of(starts)
    keep_mask = np.ones(len(anchors), bool)
    keep_mask[2:] = (anchors[2:] != anchors[:-2]) | (anchors[2:] != anchors[1:-1])
    keep_mask[2:] |= piece_idx[2:] != piece_idx[:-2]
    bounds = np.searchsorted(starts[keep_mask], units.bounds)
    return [
        pieces["doc_id"],
        pieces["start"],
        to_list_array(anchors[keep_mask], bounds),
    ]


def _extract_regions(
    windows: SlidingWindows, anchor_length: int, pieces: pa.RecordBatch
) -> list:
    units = windows.units(pieces["text"])
    starts, stops, anchors = _find_anchored_runs(units, windows.length, anchor_length)
    routes = pieces["routes"].flatten()
    route_idx = (
        pc.index_in(anchors, value_set=routes.field("anchor")).fill_null(-1).to_numpy()
    )
    starts = starts[route_idx >= 0]
    stops = stops[route_idx >= 0]
    owners = routes.field("owner").to_numpy()[route_idx[route_idx >= 0]]

    doc_ids, variants, offsets = _locate_in_documents(pieces, units, starts)
    is_new_region = change_mask(owners, (starts + offsets) // REGION_WINDOWS) | (
        starts != np.roll(stops, 1)
    )
    texts = units.cut(
        starts[is_new_region], stops[np.roll(is_new_region, -1)] + windows.length - 1
    )
    return [
        owners[is_new_region],
        doc_ids[is_new_region],
        variants[is_new_region],
        (starts + offsets)[is_new_region],
        texts,
    ]


def _find_anchored_runs(
    units: Bytes, window_length: int, anchor_length: int
) -> tuple[np.ndarray, ...]:
    """Return the start, stop and anchor of each run of windows that share an anchor position."""
    hashes = units.gram_hashes(anchor_length)
    position_mask = np.uint64(0xFFFFFFFF)
    # Pack the position into the low 32 bits so the minimum also gives the argmin (leftmost on ties).
    rolling_min = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    grams_per_window = window_length - anchor_length + 1
    grams_covered = 1
    while grams_covered < grams_per_window:
        step = min(grams_covered, grams_per_window - grams_covered)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        grams_covered += step
    starts, stops = _find_equal_runs(
        rolling_min, units.starts_gram(window_length)[: len(rolling_min)]
    )
    return starts, stops, hashes[rolling_min[starts] & position_mask].view(np.int64)


def _find_equal_runs(
    values: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop of each run of equal values where ``mask`` is true."""
    bounds = np.append(np.flatnonzero(change_mask(values, mask)), len(values))
    is_selected = mask[bounds[:-1]]
    return bounds[:-1][is_selected], bounds[1:][is_selected]


def _locate_in_documents(
    pieces: pa.RecordBatch, units: Bytes, positions: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each position's document id, variant and the offset that makes it document-relative."""
    piece_idx = units.text_of(positions)
    doc_ids, variants, starts = (
        pieces[name].to_numpy() for name in ("doc_id", "variant", "start")
    )
    return (
        doc_ids[piece_idx],
        variants[piece_idx],
        starts[piece_idx] - units.bounds[piece_idx],
    )


def _remove_spans(windows: SlidingWindows, docs: pa.RecordBatch) -> list:
    units = windows.units(docs["text"])
    duplicate_ranges = docs["repeats"].flatten()
    doc_idx = np.repeat(
        np.arange(len(docs)), docs["repeats"].value_lengths().fill_null(0)
    )
    starts = duplicate_ranges.field("start").to_numpy() + units.bounds[doc_idx]
    ends = (
        duplicate_ranges.field("stop").to_numpy()
        + units.bounds[doc_idx]
        + windows.length
        - 1
    )
    stops = np.maximum.accumulate(ends)
    is_new_span = change_mask(doc_idx) | (starts > np.roll(stops, 1))
    starts = starts[is_new_span]
    stops = stops[np.roll(is_new_span, -1)]
    doc_offsets = units.bounds[doc_idx[is_new_span]]
    spans = pa.StructArray.from_arrays(
        [starts - doc_offsets, stops - doc_offsets], ["start", "stop"]
    )
    spans = to_list_array(spans, np.searchsorted(starts, units.bounds))
    return [docs["doc_id"], np.diff(units.bounds), spans, units.without(starts, stops)]
