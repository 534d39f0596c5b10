"""Executor-side shingle operations: MinHash signatures, sketch comparison and verification."""

from __future__ import annotations

from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from gigledger.llm.batches import change_mask, find_group_starts, to_list_array
from gigledger.llm.chosen_path import SKETCH_BITS, NUM_MINHASHES
from gigledger.llm.units import Words, mix64

SIGNATURE_SCHEMA = (
    "doc_id bigint, n_shingles bigint, digest binary, tokens array<int>, sketch binary"
)

# Multiplying by an odd number permutes the 32-bit hashes; each permutation yields one MinHash.
_PERMUTATIONS = np.array(
    [[xxhash.xxh32_intdigest(b"", seed) | 1] for seed in range(NUM_MINHASHES)],
    np.uint32,
)
_SHINGLE_BATCH_SIZE = 2048


def sign(width: int, docs: pa.RecordBatch) -> list:
    """Compute the size, digest, MinHash tokens and b-bit sketch of each document's shingle set."""
    words = Words(docs["text"], fold_case=True)
    hashes = words.gram_hashes(width)
    sizes = []
    digests = []
    tokens = np.full((len(docs), NUM_MINHASHES), 0xFFFFFFFF, np.uint32)
    for row, (start, end) in enumerate(pairwise(words.bounds.tolist())):
        if 0 < end - start < width:
            normalized_text = b" ".join(docs["text"][row].as_py().lower().split())
            shingles = np.array([xxhash.xxh3_64_intdigest(normalized_text)], np.uint64)
        else:
            shingles = _sorted_unique(hashes[start : max(start, end - width + 1)])
        sizes.append(len(shingles))
        digests.append(xxhash.xxh3_128_digest(shingles))
        hashes32 = (shingles >> np.uint64(32)).astype(np.uint32)
        for offset in range(0, len(hashes32), _SHINGLE_BATCH_SIZE):
            minhashes = (
                _PERMUTATIONS * hashes32[offset : offset + _SHINGLE_BATCH_SIZE]
            ).min(axis=1)
            np.minimum(tokens[row], minhashes, out=tokens[row])

    shifts = np.arange(64 - SKETCH_BITS, 64, dtype=np.uint64)[:, None]
    bit_planes = np.packbits(
        (mix64(tokens)[:, None] >> shifts & np.uint64(1)).astype(bool), axis=2
    )
    token_lists = to_list_array(
        tokens.view(np.int32).ravel(), np.arange(len(docs) + 1) * NUM_MINHASHES
    )
    return [
        docs["doc_id"],
        sizes,
        digests,
        token_lists,
        [sketch.tobytes() for sketch in bit_planes],
    ]


def resembling(min_agreement: int, members: pa.RecordBatch) -> list:
    """Compare all pairs of sketches that share a ``node`` but have a different ``label``.

    Returns the document ids in each connected component of matching sketches, rather than pairs.
    """
    sketches = np.frombuffer(b"".join(members["sketch"].to_pylist()), np.uint64)
    bit_planes = sketches.reshape(-1, SKETCH_BITS).T.copy()
    node_offsets = np.append(find_group_starts(members, ["node"]), len(members))
    node_end = np.repeat(node_offsets[1:], np.diff(node_offsets))
    labels = members["label"].to_numpy()

    rows, edges = np.arange(len(members)), [np.empty((2, 0), np.int64)]
    for distance in range(1, np.diff(node_offsets).max()):
        rows = rows[rows + distance < node_end[rows]]
        mismatch_bits = np.bitwise_or.reduce(
            [plane[rows] ^ plane[distance:][rows] for plane in bit_planes]
        )
        matches = rows[np.bitwise_count(mismatch_bits) <= NUM_MINHASHES - min_agreement]
        matches = matches[labels[matches] != labels[matches + distance]]
        edges.append(np.stack([matches, matches + distance]))

    roots = _find_component_roots(len(members), *np.concatenate(edges, axis=1))
    grouped_rows = np.flatnonzero(np.bincount(roots)[roots] > 1)
    grouped_rows = grouped_rows[np.argsort(roots[grouped_rows], kind="stable")]
    group_offsets = np.append(
        np.flatnonzero(change_mask(roots[grouped_rows])), len(grouped_rows)
    )
    return [to_list_array(members["doc_id"].to_numpy()[grouped_rows], group_offsets)]


def confirm(width: int, threshold: float, members: pa.RecordBatch) -> list:
    """Verify the candidates in each ``group`` by exact Jaccard similarity of their shingle sets.

    Returns each member's group and id, and the first and the minimum id in its connected component.
    """
    min_jaccard = Fraction(threshold).limit_denominator(10**6)
    words = Words(members["text"], fold_case=True)
    shingles, roots = words.gram_ids(width), []
    shingle_sets = [
        _sorted_unique(shingles[start : max(start, end - width + 1)])
        for start, end in pairwise(words.bounds.tolist())
    ]
    for start, end in pairwise([*find_group_starts(members, ["group"]), len(members)]):
        sizes = np.array([len(shingle_set) for shingle_set in shingle_sets[start:end]])
        intersections = _compute_intersection_sizes(shingle_sets[start:end], sizes)
        unions = sizes[:, None] + sizes - intersections
        adjacency = (
            intersections * min_jaccard.denominator >= unions * min_jaccard.numerator
        ) & (intersections > 0)
        roots.append(start + _find_component_roots(end - start, *np.nonzero(adjacency)))
    ids = members["doc_id"].to_numpy()
    roots = np.concatenate(roots)
    min_ids = ids.copy()
    np.minimum.at(min_ids, roots, ids)
    return [members["group"], ids, ids[roots], min_ids[roots]]


def _compute_intersection_sizes(
    sets: list[np.ndarray], sizes: np.ndarray
) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying the incidence matrix by its transpose.

    Only the off-diagonal entries are meaningful.
    """
    entries = np.sort(
        np.concatenate(sets) * len(sets) + np.repeat(np.arange(len(sets)), sizes)
    )
    elements, rows = np.divmod(entries, len(sets))
    is_run_start = change_mask(elements)
    is_shared = ~(is_run_start & np.roll(is_run_start, -1))
    rows = rows[is_shared]
    columns = np.cumsum(is_run_start[is_shared]) - 1
    intersections = np.zeros((len(sets), len(sets)), np.int64)
    for start in range(0, columns.max(initial=-1) + 1, _SHINGLE_BATCH_SIZE):
        chunk = slice(*np.searchsorted(columns, [start, start + _SHINGLE_BATCH_SIZE]))
        incidence = np.zeros((len(sets), columns[chunk][-1] - start + 1), np.float32)
        incidence[rows[chunk], columns[chunk] - start] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return intersections


def _find_component_roots(
    n_vertices: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest vertex in each vertex's connected component, given the edge endpoints."""
    roots = np.arange(n_vertices)
    while (is_unmerged := roots[left] != roots[right]).any():
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])
