"""Byte-level exact substring deduplication, using suffix arrays.

Spark partitions candidate duplicate passages into packs (see ``passages``), and each task sorts
the suffixes of its packs. The sort is stable and compares only up to the threshold length, so a
suffix that ties with its predecessor starts a substring that occurs earlier in the corpus.

Comparing two suffixes takes logarithmic time: polynomial prefix hashes give the hash of any
substring, a binary search over them finds the longest common prefix (LCP), and the next byte
determines the order. The final order is verified against the raw bytes, and the sort is retried
with a different base after a hash collision.
"""

from __future__ import annotations

from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gigledger.llm.batches import change_mask, concat_ranges
from gigledger.llm.passages import (
    PACK_KEYS,
    PACK_BYTES,
    SlidingWindows,
    compare_in_packs,
    remove_duplicate_spans,
)
from gigledger.llm.units import Bytes

MIN_BYTES = 100

# With a power-of-two modulus, some strings of twice this length collide for every base.
MAX_DEPTH = 512

_VERIFIED_AT_ONCE = 1 << 13


def remove_repeated_bytes(
    docs: DataFrame, *, min_bytes: int = MIN_BYTES, pack_bytes: int = PACK_BYTES
) -> DataFrame:
    """Remove every substring of ``min_bytes`` bytes that has an earlier occurrence.

    An earlier occurrence starts in a smaller ``doc_id`` or at a lower offset in the same text,
    overlaps included, and always refers to the original input. Returns one row per input row with
    ``doc_id``, ``n_bytes``, the maximal removed ``spans`` (zero-based, ``[start, stop)``) and the
    remaining bytes as ``kept``. Removal may split a multi-byte character.

    Null text is treated as empty. Duplicate rows count as one document and get identical results;
    other rows that share a ``doc_id`` are ordered by ``variant``. Rows with a null id are neither
    compared nor modified. Long texts are not truncated, other columns are ignored, and empty input
    returns no rows.
    """
    if min_bytes > MAX_DEPTH:
        raise ValueError(f"min_bytes must be at most {MAX_DEPTH}.")
    windows = SlidingWindows(Bytes, min_bytes)
    match_fn = partial(_match_packs, min_bytes)
    find_matches = partial(
        compare_in_packs, windows=windows, match=match_fn, pack_bytes=pack_bytes
    )
    return remove_duplicate_spans(docs, windows, find_matches).toDF(
        "doc_id", "n_bytes", "spans", "kept"
    )


class HashedText:
    """Prefix hashes for vectorised comparison of suffixes by their first ``depth`` bytes."""

    def __init__(self, data: np.ndarray, depth: int, base: int) -> None:
        self.data, self.depth = data, depth
        self._powers = np.cumprod(np.full(len(data) + 1, base, np.uint64))
        self._prefixes = np.append(np.uint64(0), np.cumsum(data * self._powers[:-1]))
        # Multiplying by this makes a substring's hash independent of its position.
        self._align = self._powers[::-1]
        self._whole = self.hashes(depth)

    def hashes(self, length: int) -> np.ndarray:
        """Return the hash of the ``length``-byte window starting at each position."""
        return (self._prefixes[length:] - self._prefixes[:-length]) * self._align[
            :-length
        ]

    def ties(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._whole[left] == self._whole[right]

    def common_extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the LCP length of each pair of suffixes, assuming they don't tie."""
        pairs = np.stack([left, right])
        start_hashes = self._prefixes[pairs]
        align = self._align[pairs]
        lcp = np.zeros(len(left), np.int64)
        for bit in reversed(range((self.depth - 1).bit_length())):
            candidate_lcp = np.minimum(lcp + (1 << bit), self.depth - 1)
            hashes = (self._prefixes[pairs + candidate_lcp] - start_hashes) * align
            lcp = np.where(hashes[0] == hashes[1], candidate_lcp, lcp)
        return lcp

    def precedes(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether ``left`` sorts first lexicographically, breaking ties by position."""
        is_before = left < right
        untied = np.flatnonzero(~self.ties(left, right))
        left, right = left[untied], right[untied]
        lcp = self.common_extension(left, right)
        is_before[untied] = self.data[left + lcp] < self.data[right + lcp]
        return is_before


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, packs: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts``; return them and a mask of ties with the previous suffix.

    Suffixes are first bucketed by pack and prefix hash, and are sorted only within each bucket.
    Singleton buckets cannot contain ties and are dropped.
    """
    for attempt in count():
        text = HashedText(data, depth, _base(attempt))
        prefix_hashes = text.hashes((depth + 1) // 2)[starts].view(np.int64) >> 32
        sort_keys = np.sort((prefix_hashes + packs) << 32 | starts)
        is_bucket_start = change_mask(sort_keys >> 32)
        in_shared_bucket = ~(is_bucket_start & np.roll(is_bucket_start, -1))
        is_bucket_start = is_bucket_start[in_shared_bucket]
        bucketed = sort_keys[in_shared_bucket] & 0xFFFFFFFF
        suffixes = _merge_sort(text, bucketed.copy(), is_bucket_start)
        ties = ~is_bucket_start & text.ties(suffixes, np.roll(suffixes, 1))
        if _verify_suffix_order(text, suffixes, is_bucket_start, ties):
            return suffixes, ties


def _base(attempt: int) -> int:
    """Return a pseudo-random hash base, congruent to 3 mod 8 for maximal multiplicative order."""
    return int(np.random.default_rng(attempt).integers(1 << 61)) * 8 + 3


def _merge_sort(
    text: HashedText, suffixes: np.ndarray, is_bucket_start: np.ndarray
) -> np.ndarray:
    """Sort all buckets in place with a vectorised natural merge sort."""
    interior = np.flatnonzero(~is_bucket_start)
    is_run_start = is_bucket_start.copy()
    is_run_start[interior] = ~text.precedes(suffixes[interior - 1], suffixes[interior])
    run_bounds = np.append(np.flatnonzero(is_run_start), len(suffixes))
    while not (is_first_run := is_bucket_start[run_bounds[:-1]]).all():
        run_ids = np.arange(len(is_first_run))
        right_runs = np.flatnonzero(
            (run_ids - np.maximum.accumulate(run_ids * is_first_run)) % 2
        )
        _merge(
            text,
            suffixes,
            run_bounds[right_runs - 1],
            run_bounds[right_runs],
            run_bounds[right_runs + 1],
        )
        run_bounds = np.delete(run_bounds, right_runs)
    return suffixes


def _merge(
    text: HashedText,
    suffixes: np.ndarray,
    start: np.ndarray,
    middle: np.ndarray,
    stop: np.ndarray,
) -> None:
    """Merge the runs on either side of each ``middle``, inserting the right by binary search."""
    right_indices = concat_ranges(middle, stop - middle)
    low = np.repeat(start, stop - middle)
    high = np.repeat(middle, stop - middle)
    rank = right_indices - high
    while len(active := np.flatnonzero(low < high)):
        probe = (low[active] + high[active]) // 2
        is_after = text.precedes(suffixes[probe], suffixes[right_indices[active]])
        low[active[is_after]] = probe[is_after] + 1
        high[active[~is_after]] = probe[~is_after]

    # Force insertion points to be monotonic so a hash collision can't overwrite a suffix.
    targets = np.maximum.accumulate(low) + rank
    slots = concat_ranges(start, stop - start)
    is_free = np.ones(len(suffixes), bool)
    is_free[targets] = False
    left_suffixes = suffixes[concat_ranges(start, middle - start)]
    suffixes[targets] = suffixes[right_indices]
    suffixes[slots[is_free[slots]]] = left_suffixes


def _verify_suffix_order(
    text: HashedText,
    suffixes: np.ndarray,
    is_bucket_start: np.ndarray,
    ties: np.ndarray,
) -> bool:
    """Check on the raw bytes that ties are equal and each bucket otherwise strictly ascends."""
    n_windows = max(len(text.data) - text.depth + 1, 0)
    windows = np.ndarray(n_windows, f"S{text.depth}", text.data, strides=(1,))
    for mask, predicate in ((ties, np.equal), (~is_bucket_start & ~ties, np.less)):
        indices = np.flatnonzero(mask)
        for batch in np.split(
            indices, range(_VERIFIED_AT_ONCE, len(indices), _VERIFIED_AT_ONCE)
        ):
            if not predicate(
                windows[suffixes[batch - 1]], windows[suffixes[batch]]
            ).all():
                return False
    return True


def _match_packs(depth: int, packs: pa.RecordBatch) -> np.ndarray:
    units = Bytes(packs["text"])
    n_windows = np.diff(units.bounds) - depth + 1
    pack_ids = np.repeat(
        np.cumsum(change_mask(*(packs[name].to_numpy() for name in PACK_KEYS))),
        n_windows,
    )
    suffixes, ties = sort_suffixes(
        units.data, concat_ranges(units.bounds[:-1], n_windows), pack_ids, depth
    )
    is_duplicate = np.zeros(len(units.data), bool)
    is_duplicate[suffixes[ties]] = True
    return is_duplicate
